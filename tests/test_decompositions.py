"""Tensor decompositions, checked against dense linear algebra."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from spokeflow.plans import cubes
from spokeflow.sources.tables import Table
from spokeflow.tensors import eigen, packed, tucker
from spokeflow.tensors.eigen import local_eigenvectors
from spokeflow.tensors.joined import JoinedTensor
from spokeflow.tensors.packed import PackedTensor
from spokeflow.tensors.store import TuckerStore
from spokeflow.tensors.tucker import fit_tucker
from spokeflow.tensors.unfolding import Unfolding
from tests.awkward import at, make_trip
from tests.support import as_pandas, run_reference_query, write_inputs

CODE_COLUMNS = ["so_code", "sd_code", "date_code"]
AXES = ("origin", "destination", "time")


def to_dense_cube(cells: pd.DataFrame) -> tuple[np.ndarray, list, list]:
    stations = sorted({*cells.startstation, *cells.endstation})
    times = sorted(set(cells.startdate))
    cube = np.zeros((len(stations), len(stations), len(times)))
    axis_labels = (
        (stations, cells.startstation),
        (stations, cells.endstation),
        (times, cells.startdate),
    )
    cube[
        tuple(
            pd.Index(categories).get_indexer(values)
            for categories, values in axis_labels
        )
    ] = cells.nooftrips
    return cube, stations, times


def hourly_cube(data_dir: str):
    return to_dense_cube(run_reference_query(data_dir, "coded_od_cube").to_pandas())


def project(cube: np.ndarray, factors) -> np.ndarray:
    for axis, factor in enumerate(factors):
        cube = np.moveaxis(np.tensordot(factor, cube, (0, axis)), 0, axis)
    return cube


def singular_vector_energy(cube: np.ndarray, ranks) -> float:
    factors = []
    for axis, rank in enumerate(ranks):
        unfolded = np.moveaxis(cube, axis, 0).reshape(cube.shape[axis], -1)
        if len(unfolded) <= unfolded.shape[1]:
            factors.append(np.linalg.eigh(unfolded @ unfolded.T)[1][:, -rank:])
        else:
            factors.append(
                np.linalg.qr(
                    unfolded @ np.linalg.eigh(unfolded.T @ unfolded)[1][:, -rank:]
                )[0]
            )
    return np.sum(project(cube, factors) ** 2)


def orthonormal_factors(
    result: pd.DataFrame, cube: np.ndarray, ranks
) -> list[np.ndarray]:
    factors = []
    for axis, size, rank in zip(AXES, cube.shape, ranks):
        factor = (
            result[result.axis == axis]
            .pivot(index="code", columns="component", values="loading")
            .to_numpy()
        )
        assert factor.shape == (size, min(rank, size))
        assert_allclose(factor.T @ factor, np.eye(min(rank, size)), atol=1e-8)
        factors.append(factor)
    return factors


def labels(result: pd.DataFrame, axis: str, column: str) -> list:
    return list(result[(result.axis == axis) & (result.component == 0)][column])


def test_binary_cube_decomposition_is_labelled_stored_and_deterministic(
    spark, data_dir, tmp_path
):
    sort_columns = ("axis", "code", "component")
    result = as_pandas(
        cubes.trip_cube_analysis(spark, data_dir, output_dir=str(tmp_path)),
        *sort_columns,
    )
    counts, stations, times = hourly_cube(data_dir)
    cube = np.sign(counts)
    core = project(cube, orthonormal_factors(result, cube, (30, 30, 35)))
    assert np.sum(core**2) >= 0.999 * singular_vector_energy(cube, (30, 30, 35))
    assert_allclose(
        TuckerStore(spark, f"{tmp_path}/trip_cube")
        .load(len(stations), len(times))
        .core,
        core,
        atol=1e-8,
    )
    areas = (
        run_reference_query(data_dir, "station_areas")
        .to_pandas()
        .set_index("station_name")
        .area
    )
    assert (
        labels(result, "origin", "station_name") == stations
        and labels(result, "time", "startdate") == times
    )
    assert labels(result, "destination", "area") == list(areas[stations]) and set(
        labels(result, "time", "area")
    ) == {None}
    assert_allclose(
        as_pandas(cubes.trip_cube_analysis(spark, data_dir), *sort_columns).loading,
        result.loading,
        atol=1e-8,
    )


def test_summer_cube_decomposition_retains_hosvd_energy(spark, data_dir):
    result = as_pandas(cubes.summer_cube_analysis(spark, data_dir), "code")
    cube, stations, times = to_dense_cube(
        run_reference_query(data_dir, "summer_od_counts").to_pandas()
    )
    core = project(cube, orthonormal_factors(result, cube, (25, 25, 30)))
    assert np.sum(core**2) >= 0.999 * singular_vector_energy(cube, (25, 25, 30))
    assert (
        labels(result, "destination", "station_name") == stations
        and labels(result, "time", "startdate") == times
    )


def test_partial_decomposition_stores_one_core_slice_per_hour(
    spark, data_dir, tmp_path
):
    result = as_pandas(
        cubes.tucker_partial(spark, data_dir, output_dir=str(tmp_path)), "code"
    )
    cube, _, _ = hourly_cube(data_dir)
    core = project(cube, orthonormal_factors(result, cube, (30, 30)))
    assert_allclose(result.core_energy, np.sum(core**2))
    assert np.sum(core**2) >= 0.999 * singular_vector_energy(cube, (30, 30))
    stored_core = as_pandas(
        Table(spark, f"{tmp_path}/partial_core").read(), "date_code"
    )
    assert_allclose(
        np.stack(stored_core.plane), core.reshape(-1, core.shape[2]).T, atol=1e-9
    )


def test_reconstructed_cells_match_dense_product_of_stored_model(
    spark, data_dir, tmp_path
):
    result = as_pandas(
        cubes.tucker_reconstruct(spark, data_dir, output_dir=str(tmp_path)),
        *CODE_COLUMNS,
    )
    cube, stations, times = hourly_cube(data_dir)
    model = TuckerStore(spark, f"{tmp_path}/cube_model").load(len(stations), len(times))
    reconstructed = project(model.core, [factor.to_matrix().T for factor in model[1:]])
    assert_allclose(result[CODE_COLUMNS].T, cube.nonzero())
    assert_allclose(
        [result.nooftrips, result.fitted],
        [cube[cube > 0], reconstructed[cube > 0]],
        atol=1e-9,
    )
    assert_allclose(result.core_energy, result.nooftrips @ result.fitted)
    assert result.core_energy[0] >= 0.999 * singular_vector_energy(cube, (10, 10, 15))


def test_route_factors_give_best_rank_two_approximation(spark, data_dir):
    result = as_pandas(cubes.cp_od_matrix(spark, data_dir), "code", "component")
    matrix = hourly_cube(data_dir)[0].sum(axis=2)
    origin, destination = (
        result[f"{axis}_loading"].to_numpy().reshape(-1, 2) for axis in AXES[:2]
    )
    reconstructed = origin @ destination.T
    assert_allclose(
        np.sum((matrix - reconstructed) ** 2),
        np.sum(np.linalg.svdvals(matrix)[2:] ** 2),
        rtol=1e-6,
    )
    routes = as_pandas(
        cubes.cp_reconstruct(spark, data_dir), "startstation", "endstation"
    )
    assert_allclose(
        [routes.fitted, routes.residual],
        [reconstructed[matrix > 0], (matrix - reconstructed)[matrix > 0]],
        atol=1e-8,
    )


def test_time_factor_basis_is_completed_when_slices_are_rank_deficient(spark, tmp_path):
    round_trips = [
        make_trip(day, at(f"2022-07-{day:02d}"), "Loop", "Loop") for day in range(1, 21)
    ]
    data_dir = write_inputs(tmp_path, rentals=round_trips)
    result = as_pandas(cubes.trip_cube_analysis(spark, data_dir), "code")
    cube = np.ones((1, 1, 20))
    assert_allclose(
        np.sum(project(cube, orthonormal_factors(result, cube, (30, 30, 35))) ** 2), 20
    )
    assert cubes.cp_od_matrix(spark, data_dir).count() == 2


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed dense cube with most trips in the first hour, and a DataFrame of its nonzero cells."""
    rng = np.random.default_rng(3)
    popularity = 1 / np.arange(1, 121) ** 0.5
    demand = [60, *rng.uniform(0.1, 1, 39)]
    cube = rng.poisson(
        np.einsum("i,j,k->ijk", popularity, popularity[::-1], demand)
    ).astype(float)
    indices = cube.nonzero()
    slice_sizes = np.count_nonzero(cube, axis=(0, 1))[indices[2]]
    return cube, spark.createDataFrame(
        pa.table(
            [*indices, cube[indices], slice_sizes], [*CODE_COLUMNS, "value", "n_rows"]
        )
    )


def fit_and_validate(tensor, cube: np.ndarray, ranks) -> tucker.Tucker:
    model = fit_tucker(tensor, ranks)
    factors = [factor.to_matrix() for factor in model[1:]]
    for factor, rank in zip(factors, ranks):
        assert_allclose(factor.T @ factor, np.eye(rank), atol=1e-7)
    assert_allclose(project(cube, factors), model.core, atol=0.05)
    assert model.energy >= 0.999 * singular_vector_energy(cube, ranks)
    reconstructed = project(model.core, [factor.T for factor in factors])
    assert_allclose(
        as_pandas(tensor.with_fitted(*model), *CODE_COLUMNS).fitted,
        reconstructed[cube > 0],
        atol=1e-9,
    )
    assert_allclose(np.sum(cube * reconstructed), model.energy)
    return model


@pytest.mark.parametrize("ranks", [(4, 3, 5), (40, 30, 6)])
def test_splitting_skewed_hour_preserves_fit(crowded, ranks):
    cube, cells_df = crowded
    split_model = fit_and_validate(
        PackedTensor(cells_df, 120, 40, cells_per_row=300), cube, ranks
    )
    assert_allclose(
        split_model.core,
        fit_tucker(PackedTensor(cells_df, 120, 40), ranks).core,
        atol=1e-6,
    )


def assert_same_model(actual: tucker.Tucker, expected: tucker.Tucker) -> None:
    assert_allclose(actual.core, expected.core, rtol=0, atol=1e-6)
    for actual_factor, expected_factor in zip(actual[1:], expected[1:]):
        assert_allclose(
            actual_factor.to_matrix(), expected_factor.to_matrix(), rtol=0, atol=1e-6
        )


def test_gram_scan_and_join_plans_produce_same_model(crowded, monkeypatch):
    cube, cells_df = crowded
    gram_model = fit_tucker(PackedTensor(cells_df, 120, 40), (4, 3, 5))

    monkeypatch.setattr(packed, "MAX_GRAM_STATIONS", 100)
    assert_same_model(
        fit_and_validate(
            PackedTensor(cells_df, 120, 40, cells_per_row=300), cube, (4, 3, 5)
        ),
        gram_model,
    )

    monkeypatch.setattr(tucker, "FACTOR_BROADCAST_LIMIT_BYTES", 1000)
    tensor = tucker.build_sparse_tensor(cells_df, 120, 40, station_rank=4)
    assert isinstance(tensor, JoinedTensor)
    assert_same_model(fit_and_validate(tensor, cube, (4, 3, 5)), gram_model)


def test_joined_factor_for_tied_stations_is_independent_of_partitioning(spark):
    def compute_factor(n_partitions: int) -> np.ndarray:
        diagonal_df = spark.range(12, numPartitions=n_partitions).selectExpr(
            *(f"id AS {column}" for column in CODE_COLUMNS), "1 AS value"
        )
        return JoinedTensor(diagonal_df, 12, 12).station_factor("origin", 3).to_matrix()

    assert_allclose(compute_factor(1), compute_factor(5), atol=1e-8)


@pytest.mark.parametrize("density", [0.0, 0.02, 0.1, 1.0])
def test_sparse_products_match_dense_products(density):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 9, (70, 200)) * (rng.random((70, 200)) < density).astype(
        float
    )
    rows, columns = matrix.nonzero()
    sparse = Unfolding(70, rows, columns * 1000, matrix[rows, columns])
    vectors = rng.normal(size=(3, 70))
    assert_allclose(sparse.gram(), matrix @ matrix.T)
    assert_allclose(sparse.gram_times(vectors), vectors @ matrix @ matrix.T)


def test_eigenvectors_of_repeated_eigenvalues_are_independent_of_summation_order():
    rng = np.random.default_rng(8)
    gram_factor = np.linalg.qr(rng.normal(size=(30, 7))).Q * np.sqrt(
        [9, 8, 8, 6, 6, 6, 1]
    )
    permuted_factor = gram_factor[:, rng.permutation(7)]
    values, vectors = local_eigenvectors((gram_factor @ gram_factor.T).dot, 30, 5)
    assert_allclose(gram_factor @ gram_factor.T @ vectors, vectors * values, atol=1e-12)
    assert_allclose(
        local_eigenvectors((permuted_factor @ permuted_factor.T).dot, 30, 5)[1],
        vectors,
        atol=1e-12,
    )


@pytest.mark.parametrize("true_rank", [3, 400])
def test_block_lanczos_finds_leading_eigenvalues(true_rank):
    gram_factor = np.random.default_rng(1).normal(size=(400, true_rank))
    gram = gram_factor @ gram_factor.T
    values, vectors = local_eigenvectors(gram.dot, 400, 8, tolerance=1e-9)
    assert_allclose(values, np.linalg.eigvalsh(gram)[::-1][:8], rtol=1e-6, atol=1e-8)
    assert_allclose(vectors.T @ vectors, np.eye(8), atol=1e-10)


def test_eigensolver_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(eigen, "MAX_PASSES", 2)
    with pytest.raises(np.linalg.LinAlgError, match="not settled"):
        local_eigenvectors(np.diag(np.arange(400.0)).dot, 400, 8)
