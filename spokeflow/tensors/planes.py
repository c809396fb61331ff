"""The tensor projected onto both station factors: one small dense slice (plane) per time step."""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.vectors import dense_vector
from spokeflow.session import task_count
from spokeflow.sources.scratch import materialize
from spokeflow.tensors.eigen import local_eigenvectors
from spokeflow.tensors.matrices import (
    SUBTOTAL_SCHEMA,
    Batches,
    to_list_array,
    to_numpy_matrix,
    tree_sum_subtotals,
    split_batches,
    sum_partition_matrices,
)

# Up to this slice size, precompute the Gram matrix (at most 8 MB) to get the same products without rescanning.
_MAX_GRAM_SIZE = 1024

# Each chunk pairs an array of date codes with a matrix holding one flattened slice per code.
PlaneChunks = Iterator[tuple[np.ndarray, np.ndarray]]


class PlaneSource(NamedTuple):
    """A DataFrame with a ``date_code`` column, and a function that converts its batches to flattened slices."""

    rows: DataFrame
    to_planes: Callable[[pa.RecordBatch], np.ndarray]

    @classmethod
    def summing(cls, entries_df: DataFrame, size: int) -> "PlaneSource":
        """Build dense slices by summing ``value`` per ``date_code`` and ``position`` within the slice."""
        slices_df = (
            entries_df.groupBy("date_code", "position")
            .agg(F.sum("value").alias("value"))
            .groupBy("date_code")
            .agg(dense_vector("position", "value", size).alias("plane"))
        )
        materialized_df = materialize(slices_df).coalesce(
            task_count(entries_df.sparkSession)
        )
        return cls(materialized_df, lambda batch: to_numpy_matrix(batch["plane"]))

    def map(self, func: Callable[[PlaneChunks], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to each partition's slices on the executors."""
        to_planes = self.to_planes

        def map_partition(batches: Batches) -> Batches:
            return func(
                (chunk["date_code"].to_numpy(), to_planes(chunk))
                for chunk in split_batches(batches)
            )

        return self.rows.mapInArrow(map_partition, schema)


class TimeSlices(NamedTuple):
    """One slice of ``size`` values per time step, computed on the fly rather than materialized."""

    sources: list[PlaneSource]
    size: int

    def map(self, func: Callable[[PlaneChunks], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to each partition's slices and union the results across sources."""
        return reduce(
            DataFrame.union, (source.map(func, schema) for source in self.sources)
        )

    def rows(self) -> DataFrame:
        """Return each ``date_code`` with its row-major slice as ``plane`` and its sum of squares as ``energy``."""

        def to_record_batches(chunks: PlaneChunks) -> Batches:
            for date_codes, slices in chunks:
                yield pa.record_batch(
                    {
                        "date_code": date_codes,
                        "plane": to_list_array(slices),
                        "energy": (slices**2).sum(1),
                    }
                )

        return self.map(
            to_record_batches, "date_code bigint, plane array<double>, energy double"
        )

    def leading_patterns(self, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top eigenvalues, the column eigenvectors V, and ``G @ V`` for the slices' Gram matrix G.

        The amount of data broadcast and collected depends only on the ranks, not on the input size.
        """
        multiply = self._gram_times
        if self.size <= _MAX_GRAM_SIZE:
            subtotals_df = self.map(
                lambda chunks: sum_partition_matrices(
                    slices.T @ slices for _, slices in chunks
                ),
                SUBTOTAL_SCHEMA,
            )
            multiply = tree_sum_subtotals(subtotals_df, (self.size, self.size)).dot
        eigenvalues, eigenvectors = local_eigenvectors(multiply, self.size, rank)
        return eigenvalues, eigenvectors, multiply(eigenvectors)

    def _gram_times(self, basis: np.ndarray) -> np.ndarray:
        broadcast_basis = self.sources[0].rows.sparkSession.sparkContext.broadcast(
            basis
        )

        def multiply(chunks: PlaneChunks) -> Batches:
            return sum_partition_matrices(
                slices.T @ (slices @ broadcast_basis.value) for _, slices in chunks
            )

        product = tree_sum_subtotals(self.map(multiply, SUBTOTAL_SCHEMA), basis.shape)
        broadcast_basis.destroy()
        return product
