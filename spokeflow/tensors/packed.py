"""Tensor-matrix products for station factors that are small enough to broadcast.

The cells are shuffled once into one row of coordinate (COO) arrays per time slice. Each subsequent product
scans those rows without a shuffle. The time axis grows with the data, so it stays distributed.

A time slice too large for one row is split twice, once by origin and once by destination, so that the
cells each product needs to aggregate are colocated in a single row.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.session import spread_by, task_count
from spokeflow.sources.scratch import materialize
from spokeflow.tensors.eigen import TOLERANCE, local_eigenvectors
from spokeflow.tensors.matrices import (
    DESTINATION,
    ORIGIN,
    SUBTOTAL_SCHEMA,
    Batches,
    Factor,
    to_numpy_matrix,
    tree_sum_subtotals,
    split_batches,
    sum_partition_matrices,
)
from spokeflow.tensors.planes import TimeSlices, PlaneSource
from spokeflow.tensors.unfolding import Unfolding

CELLS_PER_ROW = 50_000
# Up to this many stations, precompute the Gram matrix (at most 32 MB) to get the same products without rescanning.
MAX_GRAM_STATIONS = 2048
_ROWS_PER_UNFOLDING = 10_000


class _Cells(NamedTuple):
    """The flattened cells of a batch of packed rows. Row i spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    origins: np.ndarray
    destinations: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Cells":
        offsets = batch["values"].offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            *(batch[name].flatten().to_numpy() for name in cls._fields[1:]),
        )

    def by_row(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.bounds.tolist()):
            yield self.origins[start:stop], self.destinations[start:stop], self.values[
                start:stop
            ]

    def unfolded(self, axis: str, n_stations: int) -> Unfolding:
        axis_codes, other_codes = (
            (self.origins, self.destinations)
            if axis == ORIGIN
            else (self.destinations, self.origins)
        )
        row_indices = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return Unfolding(
            n_stations, axis_codes, row_indices * n_stations + other_codes, self.values
        )


def _pack_cells(cells: DataFrame, n_stations: int, cells_per_row: int) -> DataFrame:
    """Pack cells into one row of arrays per time slice, hash-bucketing oversized slices on the ``split_by`` axis."""
    n_buckets = F.ceil(F.least("n_rows", F.lit(n_stations**2)) / cells_per_row)
    bucket_key = F.when(F.col("split_by") == ORIGIN, F.col("so_code")).otherwise(
        F.col("sd_code")
    )
    cell_struct = F.expr(
        "struct(int(so_code) AS origins, int(sd_code) AS destinations, double(value) AS `values`)"
    )
    group_cols = ("date_code", "split_by", "part")
    return (
        cells.withColumn(
            "split_by",
            F.explode_outer(F.when(n_buckets > 1, F.lit([ORIGIN, DESTINATION]))),
        )
        .withColumn("part", F.pmod(F.hash(bucket_key), n_buckets))
        .transform(spread_by, *group_cols)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(cell_struct)).alias("cells"))
        .select(
            "date_code",
            "split_by",
            "cells.origins",
            "cells.destinations",
            "cells.values",
        )
    )


class PackedTensor:
    """A sparse origin x destination x time tensor built from a DataFrame of cells.

    ``cells`` has the columns ``so_code``, ``sd_code``, ``date_code``, ``value`` and ``n_rows``.
    ``n_rows`` must be an upper bound on the number of cells with that ``date_code``.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_stations: int,
        n_times: int,
        cells_per_row: int = CELLS_PER_ROW,
    ) -> None:
        self.spark = cells.sparkSession
        self.n_stations = n_stations
        self.n_times = n_times
        packed_df = materialize(
            _pack_cells(cells, n_stations, cells_per_row), long_lists=True
        )
        self._rows = packed_df.coalesce(task_count(self.spark))
        self._any_split = (
            n_stations**2 > cells_per_row
            and not self._rows.filter("split_by IS NOT NULL").isEmpty()
        )

    def station_factor(
        self, axis: str, rank: int, tolerance: float = TOLERANCE
    ) -> Factor:
        """Compute the top left singular vectors of a station-axis unfolding, capped at ``n_stations``."""
        size = self.n_stations
        multiply = partial(self._gram_times, axis)
        if size <= MAX_GRAM_STATIONS:
            multiply = self._summed(axis, Unfolding.gram, (size, size)).dot
        return Factor.from_matrix(
            self.spark, local_eigenvectors(multiply, size, rank, tolerance)[1]
        )

    def planes(self, origin: Factor, destination: Factor) -> TimeSlices:
        """Project each time slice onto both factors: ``origin.T @ slice @ destination``."""
        origin_matrix = origin.to_matrix()
        destination_matrix = destination.to_matrix()
        size = origin.rank * destination.rank

        def project(batch: pa.RecordBatch) -> np.ndarray:
            slices = [
                (origin_matrix[origins].T * values) @ destination_matrix[destinations]
                for origins, destinations, values in _Cells.of(batch).by_row()
            ]
            return np.reshape(slices, (len(slices), size))

        sources = [PlaneSource(self._rows.filter("split_by IS NULL"), project)]
        if self._any_split:
            partial_slices_df = TimeSlices(
                [PlaneSource(self._rows.filter(F.col("split_by") == ORIGIN), project)],
                size,
            ).rows()
            entries_df = partial_slices_df.select(
                "date_code", F.posexplode("plane").alias("position", "value")
            )
            sources.append(PlaneSource.summing(entries_df, size))
        return TimeSlices(sources, size)

    def with_fitted(
        self, core: np.ndarray, origin: Factor, destination: Factor, time: Factor
    ) -> DataFrame:
        """Return the cells with a ``fitted`` column holding the Tucker model's reconstruction."""
        origin_matrix = origin.to_matrix()
        destination_matrix = destination.to_matrix()

        def reconstruct(batches: Batches) -> Batches:
            for chunk in split_batches(batches):
                cells, slices = _Cells.of(chunk), np.tensordot(
                    to_numpy_matrix(chunk["loadings"]), core, (1, 2)
                )
                fitted = [
                    np.einsum(
                        "ij,ij->i",
                        origin_matrix[origins] @ time_slice,
                        destination_matrix[destinations],
                    )
                    for (origins, destinations, _), time_slice in zip(
                        cells.by_row(), slices
                    )
                ]
                date_codes = np.repeat(
                    chunk["date_code"].to_numpy(), np.diff(cells.bounds)
                )
                columns = [
                    cells.origins,
                    cells.destinations,
                    date_codes,
                    cells.values,
                    np.concatenate(fitted),
                ]
                yield pa.record_batch(
                    columns, ["so_code", "sd_code", "date_code", "value", "fitted"]
                )

        joined_df = self._whole_by(ORIGIN).join(
            time.rows.selectExpr("code AS date_code", "loadings"), "date_code", "left"
        )
        return joined_df.mapInArrow(
            reconstruct,
            "so_code int, sd_code int, date_code bigint, value double, fitted double",
        )

    def _whole_by(self, axis: str) -> DataFrame:
        """Select packed rows that contain each cell exactly once, colocated by time and ``axis`` station."""
        return self._rows.filter(
            F.isnull("split_by") | (F.col("split_by") == axis)
        ).drop("split_by")

    def _summed(
        self,
        axis: str,
        compute_product: Callable[[Unfolding], np.ndarray],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Apply ``compute_product`` to each chunk of a station-axis unfolding and sum the results."""
        n_stations = self.n_stations

        def sum_partition(batches: Batches) -> Batches:
            chunks = split_batches(batches, max_rows=_ROWS_PER_UNFOLDING)
            return sum_partition_matrices(
                compute_product(_Cells.of(chunk).unfolded(axis, n_stations))
                for chunk in chunks
            )

        packed_df = self._whole_by(DESTINATION if axis == ORIGIN else ORIGIN)
        return tree_sum_subtotals(
            packed_df.mapInArrow(sum_partition, SUBTOTAL_SCHEMA), shape
        )

    def _gram_times(self, axis: str, basis: np.ndarray) -> np.ndarray:
        broadcast_basis = self.spark.sparkContext.broadcast(
            np.ascontiguousarray(basis.T)
        )
        product = self._summed(
            axis,
            lambda unfolding: unfolding.gram_times(broadcast_basis.value),
            basis.T.shape,
        )
        broadcast_basis.destroy()
        return product.T
