"""Tensor-matrix products for station factors that are too large to broadcast.

Each product is a join on a code column followed by a sum, so factors are never collected to the driver.
This shuffles the cells on every pass, so it is used only when ``PackedTensor`` is not an option.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.vectors import dense_vector
from spokeflow.session import task_count
from spokeflow.sources.scratch import materialize
from spokeflow.tensors.eigen import (
    TOLERANCE,
    lanczos_eigenvectors,
    get_block_width,
    initial_block_rows,
)
from spokeflow.tensors.matrices import (
    FACTOR_SCHEMA,
    ORIGIN,
    SUBTOTAL_SCHEMA,
    Batches,
    Factor,
    to_list_array,
    to_numpy_matrix,
    tree_sum_subtotals,
    split_batches,
    sum_partition_matrices,
)
from spokeflow.tensors.planes import TimeSlices, PlaneSource

_CELL_COLUMNS = ["so_code", "sd_code", "date_code", "value"]


def _map_to_factor_rows(
    df: DataFrame, compute_loadings: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def map_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                {
                    "code": chunk["code"],
                    "loadings": to_list_array(compute_loadings(chunk)),
                }
            )

    return df.mapInArrow(map_partition, FACTOR_SCHEMA)


class _JoinedBlock(Factor):
    """A distributed :class:`~spokeflow.tensors.eigen.Block` backed by a DataFrame."""

    def gram(self) -> np.ndarray:
        """Return the Gram matrix. Also materializes the rows, since the block is reused afterwards."""

        def compute_partition_gram(batches: Batches) -> Batches:
            return sum_partition_matrices(
                to_numpy_matrix(batch["loadings"]).T
                @ to_numpy_matrix(batch["loadings"])
                for batch in batches
            )

        self.rows = materialize(self.rows).coalesce(task_count(self.rows.sparkSession))
        return tree_sum_subtotals(
            self.rows.mapInArrow(compute_partition_gram, SUBTOTAL_SCHEMA),
            (self.rank, self.rank),
        )

    def times(self, matrix: np.ndarray) -> "_JoinedBlock":
        product_df = _map_to_factor_rows(
            self.rows, lambda chunk: to_numpy_matrix(chunk["loadings"]) @ matrix
        )
        return _JoinedBlock(product_df, self.size, matrix.shape[1])

    def beside(self, other: "_JoinedBlock") -> "_JoinedBlock":
        """Append the columns of ``other``, zero-filling codes that are missing from it."""
        joined_df = self.rows.join(
            other.rows.withColumnRenamed("loadings", "more").hint("merge"),
            "code",
            "left",
        )
        loadings = F.concat(
            "loadings", F.coalesce("more", F.array_repeat(F.lit(0.0), other.rank))
        )
        return _JoinedBlock(
            joined_df.select("code", loadings.alias("loadings")),
            self.size,
            self.rank + other.rank,
        )


def _contract_with_factor(cells: DataFrame, factor: Factor, join_key: str) -> DataFrame:
    """Replace the ``join_key`` axis with the factor's ``component``, summing ``value * loading``."""
    group_cols = cells.drop(join_key, "value").columns
    joined_df = cells.join(factor.entries(join_key).hint("merge"), join_key)
    return joined_df.groupBy(*group_cols, "component").agg(
        F.expr("sum(value * loading) AS value")
    )


class JoinedTensor:
    """A join-based :class:`~spokeflow.tensors.packed.PackedTensor` equivalent for any number of stations."""

    def __init__(self, cells: DataFrame, n_stations: int, n_times: int) -> None:
        self.spark = cells.sparkSession
        self.n_stations = n_stations
        self.n_times = n_times
        self._cells = materialize(
            cells.withColumn("value", F.col("value").cast("double")).select(
                _CELL_COLUMNS
            )
        )

    def station_factor(
        self, axis: str, rank: int, tolerance: float = TOLERANCE
    ) -> Factor:
        """Compute the top left singular vectors of a station-axis unfolding, capped at ``n_stations``."""
        size = self.n_stations
        width = get_block_width(rank, self.n_stations)
        codes_df = self.spark.range(size).toDF("code")
        initial_df = _map_to_factor_rows(
            codes_df, lambda chunk: initial_block_rows(chunk["code"].to_numpy(), width)
        )
        start = _JoinedBlock(initial_df, size, width)
        eigenvalues, eigenvectors = lanczos_eigenvectors(
            lambda block: self._gram_times(axis, block), start, rank, tolerance
        )
        return Factor(materialize(eigenvectors.rows), size, len(eigenvalues))

    def planes(self, origin: Factor, destination: Factor) -> TimeSlices:
        """Project each time slice onto the origin factor and then the destination factor."""
        origin_projected_df = _contract_with_factor(
            self._cells, origin, "so_code"
        ).withColumnRenamed("component", "row")
        entries_df = _contract_with_factor(origin_projected_df, destination, "sd_code")
        size = origin.rank * destination.rank
        position = F.col("row") * destination.rank + F.col("component")
        return TimeSlices(
            [PlaneSource.summing(entries_df.withColumn("position", position), size)],
            size,
        )

    def with_fitted(
        self, core: np.ndarray, origin: Factor, destination: Factor, time: Factor
    ) -> DataFrame:
        """Return the cells with a ``fitted`` column holding the Tucker model's reconstruction."""
        cells, code_cols = self._cells, _CELL_COLUMNS[:3]
        for code_col, factor in zip(code_cols, (origin, destination, time)):
            cells = cells.join(
                factor.rows.selectExpr(
                    f"code AS {code_col}", f"loadings AS {code_col}_loadings"
                ),
                code_col,
            )

        def reconstruct(batches: Batches) -> Batches:
            for chunk in split_batches(batches):
                loadings = (
                    to_numpy_matrix(chunk[f"{code_col}_loadings"])
                    for code_col in code_cols
                )
                fitted = np.einsum("ijk,ni,nj,nk->n", core, *loadings, optimize=True)
                yield chunk.select(_CELL_COLUMNS).append_column(
                    "fitted", pa.array(fitted)
                )

        return cells.mapInArrow(
            reconstruct, f"{self._cells.schema.toDDL()}, fitted double"
        )

    def _gram_times(self, axis: str, block: _JoinedBlock) -> _JoinedBlock:
        """Compute ``M @ M.T @ block``, where M is the unfolding along a station axis."""
        axis_col, other_col = (
            ("so_code", "sd_code") if axis == ORIGIN else ("sd_code", "so_code")
        )
        weights_df = _contract_with_factor(
            self._cells, block, axis_col
        ).withColumnRenamed("value", "weight")
        product_df = (
            self._cells.join(weights_df.hint("merge"), [other_col, "date_code"])
            .groupBy(F.col(axis_col).alias("code"), "component")
            .agg(F.expr("sum(value * weight) AS loading"))
            .groupBy("code")
            .agg(dense_vector("component", "loading", block.rank).alias("loadings"))
        )
        return _JoinedBlock(product_df, self.n_stations, block.rank)
