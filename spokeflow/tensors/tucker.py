"""Tucker and CP decompositions.

The station factors are the leading singular vectors of the tensor's two station unfoldings (the
higher-order SVD of De Lathauwer et al., 2000). The time factor is optimal given those two factors,
so the core captures at least as much of the tensor's squared norm as the higher-order SVD does.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.session import run_concurrently
from spokeflow.tensors.eigen import MAX_BASIS_BLOCKS, get_block_width
from spokeflow.tensors.joined import JoinedTensor
from spokeflow.tensors.matrices import (
    DESTINATION,
    FACTOR_SCHEMA,
    ORIGIN,
    Batches,
    Factor,
    to_list_array,
)
from spokeflow.tensors.packed import PackedTensor
from spokeflow.tensors.planes import TimeSlices, PlaneChunks

# Combined memory budget for the eigensolvers of both station axes. Allows about 60,000 stations at rank 30.
FACTOR_BROADCAST_LIMIT_BYTES = 1 << 30
# Components with an eigenvalue below this fraction of the largest are dominated by rounding error.
_NEGLIGIBLE_ENERGY = 1e-8
_CP_TOLERANCE = 1e-8

Tensor = PackedTensor | JoinedTensor


class Tucker(NamedTuple):
    """A Tucker model: a small dense core tensor with an orthonormal factor for each axis."""

    core: np.ndarray
    origin: Factor
    destination: Factor
    time: Factor

    @property
    def energy(self) -> float:
        """The core's squared Frobenius norm, i.e. the part of the tensor's sum of squares that the model explains."""
        return float(np.sum(self.core**2))


def build_sparse_tensor(
    cells: DataFrame, n_stations: int, n_times: int, station_rank: int
) -> Tensor:
    """Build a tensor that broadcasts the station factors if they fit the memory budget and joins them otherwise.

    Both strategies use the same algorithm and initialization, so their results differ only by rounding error.
    """
    can_broadcast = (
        2
        * MAX_BASIS_BLOCKS
        * n_stations
        * get_block_width(station_rank, n_stations)
        * 8
        <= FACTOR_BROADCAST_LIMIT_BYTES
    )
    return (PackedTensor if can_broadcast else JoinedTensor)(cells, n_stations, n_times)


def compute_station_factors(
    tensor: Tensor, origin_rank: int, destination_rank: int
) -> list[Factor]:
    """Compute the origin and destination factors concurrently."""
    return run_concurrently(
        tensor.spark,
        lambda: tensor.station_factor(ORIGIN, origin_rank),
        lambda: tensor.station_factor(DESTINATION, destination_rank),
    )


def _compute_time_loadings(
    time_slices: TimeSlices, projection: np.ndarray, complement: np.ndarray
) -> DataFrame:
    """Multiply each time slice by ``projection`` and append its row of ``complement``, or zeros if out of range."""
    padded = np.pad(complement, ((0, 1), (0, 0)))

    def project(chunks: PlaneChunks) -> Batches:
        for date_codes, slices in chunks:
            loadings = np.hstack(
                [slices @ projection, padded[np.minimum(date_codes, len(complement))]]
            )
            yield pa.record_batch(
                {"code": date_codes, "loadings": to_list_array(loadings)}
            )

    return time_slices.map(project, FACTOR_SCHEMA)


def fit_tucker(tensor: Tensor, ranks: tuple[int, int, int]) -> Tucker:
    """Fit a Tucker model with the given origin, destination and time ranks, each capped at its axis length."""
    origin, destination = compute_station_factors(tensor, *ranks[:2])
    time_slices = tensor.planes(origin, destination)
    rank = min(ranks[2], tensor.n_times)
    eigenvalues, eigenvectors, gram_products = time_slices.leading_patterns(rank)
    numerical_rank = int(
        np.sum(eigenvalues > _NEGLIGIBLE_ENERGY * eigenvalues.max(initial=0.0))
    )
    singular_values = np.sqrt(eigenvalues[:numerical_rank])
    eigenvectors = eigenvectors[:, :numerical_rank]

    time = Factor(
        _compute_time_loadings(
            time_slices, eigenvectors / singular_values, np.zeros((0, 0))
        ),
        tensor.n_times,
        numerical_rank,
    )
    if numerical_rank < rank:
        # The slices have a lower rank than requested. Complete the factor with vectors from its orthogonal
        # complement that are nonzero only in the first ``rank`` time steps; their core entries are zero.
        complement = np.linalg.qr(time.head(rank), mode="complete").Q[
            :, numerical_rank:
        ]
        time = Factor(
            _compute_time_loadings(
                time_slices, eigenvectors / singular_values, complement
            ),
            tensor.n_times,
            rank,
        )
    core = np.pad(
        gram_products[:, :numerical_rank] / singular_values,
        ((0, 0), (0, rank - numerical_rank)),
    )
    return Tucker(
        core.reshape(origin.rank, destination.rank, rank), origin, destination, time
    )


def factorize_routes(routes: DataFrame, n_stations: int, rank: int) -> DataFrame:
    """Return the optimal CP loadings of a (so_code, sd_code, value) matrix per station ``code`` and ``component``.

    For a matrix, CP reduces to the truncated SVD: orthonormal origin components and the corresponding
    least-squares destination components. Components beyond the number of stations are zero-filled.
    """
    cells = routes.selectExpr("*", "0L AS date_code", f"{routes.count()}L AS n_rows")
    origin = build_sparse_tensor(cells, n_stations, 1, rank).station_factor(
        ORIGIN, rank, _CP_TOLERANCE
    )
    destination_loadings_df = (
        routes.join(origin.entries("so_code"), "so_code")
        .groupBy(F.col("sd_code").alias("code"), "component")
        .agg(F.expr("sum(value * loading) AS destination_loading"))
    )
    return (
        origin.rows.withColumn("component", F.expr(f"explode(sequence(0, {rank - 1}))"))
        .select(
            "code", "component", F.get("loadings", "component").alias("origin_loading")
        )
        .join(destination_loadings_df, ["code", "component"], "left")
        .fillna(0.0)
    )
