"""Jobs on the origin x destination x time cube of trips."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import EPOCH
from spokeflow.operators.cube import (
    TripCube,
    compute_slice_norms,
    public_hourly_trips,
    to_sparse_rows,
)
from spokeflow.operators.flows import ROUTE
from spokeflow.operators.station_codes import (
    ROUTE_CODES,
    assign_station_codes,
    with_station_codes,
)
from spokeflow.operators.stations import with_area
from spokeflow.periods import SUMMER, Period
from spokeflow.plans.stations import current_stations
from spokeflow.plans.trips import load_completed_trip_counts, summer_od_counts
from spokeflow.session import run_concurrently
from spokeflow.sources.exports import CsvTable, MatrixCsvTable
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import Table, output_root
from spokeflow.tensors.matrices import DESTINATION, ORIGIN, TIME
from spokeflow.tensors.store import TuckerStore
from spokeflow.tensors.tucker import (
    Tensor,
    Tucker,
    factorize_routes,
    fit_tucker,
    build_sparse_tensor,
    compute_station_factors,
)

Ranks = tuple[int, int, int]


def _hourly_trips(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    return public_hourly_trips(load_completed_trip_counts(spark, data_dir, period))


def _build_tensor(cube: TripCube, value: Column, station_rank: int) -> Tensor:
    return build_sparse_tensor(
        cube.cells().withColumn("value", value),
        cube.stations.size,
        cube.times.size,
        station_rank,
    )


def _fit_and_save_model(
    cube: TripCube, tensor: Tensor, ranks: Ranks, model_dir: str
) -> Tucker:
    """Fit a Tucker model, save it with the cube's labels and return the reloaded model."""
    stations = cube.stations.rows
    times = cube.times.rows.withColumnRenamed("date_code", "code")
    store = TuckerStore(tensor.spark, model_dir)
    store.save(
        fit_tucker(tensor, ranks),
        {ORIGIN: stations, DESTINATION: stations, TIME: times},
    )
    return store.load(cube.stations.size, cube.times.size)


def _loadings(factors: dict[str, DataFrame], *labels: str) -> DataFrame:
    """Convert factor matrices to long format, with one row per axis, code and component."""
    factor_dfs = (
        factor.withColumn("axis", F.lit(axis)) for axis, factor in factors.items()
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            factor_dfs,
        )
        .select("*", F.posexplode_outer("loadings").alias("component", "loading"))
        .select("axis", "code", "component", *labels, "loading")
    )


def coded_od_cube(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Return the cube's non-zero cells with dense station and hour codes, excluding trips to workshops."""
    cube = TripCube.of(_hourly_trips(spark, data_dir, period))
    return cube.cells().select(
        *ROUTE_CODES, "date_code", *ROUTE, "startdate", "nooftrips"
    )


def cube_slice_norms(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Compute the norms of each hourly slice and of the whole cube."""
    return compute_slice_norms(_hourly_trips(spark, data_dir, period))


def od_matrix_at_hour(
    spark: SparkSession, data_dir: str, *, hour: datetime | None = None
) -> DataFrame:
    """Return the origin x destination matrix for ``hour``, by default the hour with the most non-zero cells."""
    cube = TripCube.of(_hourly_trips(spark, data_dir, None))
    # An empty cube has no densest hour. Fall back to EPOCH, since any hour gives an empty result.
    hour = hour or cube.fullest_time() or EPOCH
    return to_sparse_rows(
        cube.routes.filter(Period(hour, hour).contains("startdate")), cube.stations
    )


def export_balance_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the wide hour x station ``balance_matrix`` with ``station_codes`` and ``hour_codes`` as CSV.

    Returns the non-zero entries, read back from the three exports and decoded.
    """
    root = output_root(spark, output_dir)
    cube = TripCube.of(_hourly_trips(spark, data_dir, period))
    station_lookup = cube.stations.rows.selectExpr(
        "code AS station_code", "station_name"
    )
    matrix, stations, hours = run_concurrently(
        spark,
        lambda: MatrixCsvTable(
            spark, f"{root}/balance_matrix", cube.stations.size
        ).replace(cube.balance_matrix()),
        lambda: CsvTable(spark, f"{root}/station_codes").replace(station_lookup),
        lambda: CsvTable(spark, f"{root}/hour_codes").replace(
            cube.times.rows.select("date_code", "startdate")
        ),
    )
    return (
        matrix.selectExpr(
            "startdate", "posexplode_outer(balances) AS (station_code, balance)"
        )
        .filter("balance != 0")
        .join(stations, "station_code", "left")
        .join(hours, "startdate", "left")
        .selectExpr(
            "date_code",
            "bigint(station_code) AS station_code",
            "startdate",
            "station_name",
            "balance",
        )
    )


def trip_cube_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    ranks: Ranks = (30, 30, 35),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a Tucker decomposition of binary hourly route usage and save it to ``trip_cube``.

    Returns the factor loadings, with stations labelled by city area and times by hour.
    """
    model_dir = f"{output_root(spark, output_dir)}/trip_cube"

    def decompose() -> Tucker:
        cube = TripCube.of(_hourly_trips(spark, data_dir, period))
        return _fit_and_save_model(
            cube, _build_tensor(cube, F.lit(1), max(ranks[:2])), ranks, model_dir
        )

    model, stations = run_concurrently(
        spark, decompose, lambda: materialize(current_stations(spark, data_dir))
    )
    factors = {
        ORIGIN: with_area(model.origin.rows, stations),
        DESTINATION: with_area(model.destination.rows, stations),
        TIME: model.time.rows,
    }
    return _loadings(factors, "station_name", "area", "startdate")


def summer_cube_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = SUMMER,
    ranks: Ranks = (25, 25, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a Tucker decomposition of short summer trips and save the cells, core and factors to ``summer_cube``."""
    model_dir = f"{output_root(spark, output_dir)}/summer_cube"
    counts = materialize(summer_od_counts(spark, data_dir, period=period))

    def decompose() -> Tucker:
        cube = TripCube.of(counts)
        return _fit_and_save_model(
            cube,
            _build_tensor(cube, F.col("nooftrips"), max(ranks[:2])),
            ranks,
            model_dir,
        )

    model, _ = run_concurrently(
        spark, decompose, lambda: CsvTable(spark, f"{model_dir}/cells").replace(counts)
    )
    factors = {
        ORIGIN: model.origin.rows,
        DESTINATION: model.destination.rows,
        TIME: model.time.rows,
    }
    return _loadings(factors, "station_name", "startdate")


def tucker_partial(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    rank: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose only the station axes, writing ``partial_factors`` and one slice per hour to ``partial_core``."""
    root = output_root(spark, output_dir)
    cube = TripCube.of(_hourly_trips(spark, data_dir, period))
    tensor = _build_tensor(cube, F.col("nooftrips"), rank)
    origin, destination = compute_station_factors(tensor, rank, rank)
    core_slices = (
        tensor.planes(origin, destination)
        .rows()
        .join(cube.times.rows.drop("n_rows"), "date_code", "left")
    )
    factors = {
        ORIGIN: origin.rows.join(cube.stations.rows, "code"),
        DESTINATION: destination.rows.join(cube.stations.rows, "code"),
    }
    core, loadings = run_concurrently(
        spark,
        lambda: Table(spark, f"{root}/partial_core").replace(core_slices),
        lambda: Table(spark, f"{root}/partial_factors").replace(
            _loadings(factors, "station_name")
        ),
    )
    (energy,) = core.agg(F.sum("energy")).first()
    return loadings.withColumn("core_energy", F.lit(energy or 0.0))


def tucker_reconstruct(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    ranks: Ranks = (10, 10, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Save a low-rank Tucker model to ``cube_model`` and reconstruct every non-zero cell from the saved model."""
    cube = TripCube.of(_hourly_trips(spark, data_dir, period))
    tensor = _build_tensor(cube, F.col("nooftrips"), max(ranks[:2]))
    model = _fit_and_save_model(
        cube, tensor, ranks, f"{output_root(spark, output_dir)}/cube_model"
    )
    reconstructed = tensor.with_fitted(*model).withColumnRenamed("value", "nooftrips")
    bigint_columns = {
        name: F.col(name).cast("bigint") for name in (*ROUTE_CODES, "nooftrips")
    }
    return reconstructed.withColumns(
        {**bigint_columns, "core_energy": F.lit(model.energy)}
    )


def _route_factors(
    spark: SparkSession, data_dir: str, period: Period | None, rank: int
) -> tuple[DataFrame, DataFrame]:
    """Return total trips per route, with station codes, and their CP factors."""
    totals = materialize(
        _hourly_trips(spark, data_dir, period)
        .groupBy(*ROUTE)
        .agg(F.sum("nooftrips").alias("value"))
    )
    stations = assign_station_codes(totals)
    routes = with_station_codes(totals, stations.rows)
    return routes, factorize_routes(routes, stations.size, rank).join(
        stations.rows, "code"
    )


def cp_od_matrix(
    spark: SparkSession, data_dir: str, *, period: Period | None = None, rank: int = 2
) -> DataFrame:
    """Factorize the origin x destination matrix into rank-one components and return their station loadings."""
    _, factors = _route_factors(spark, data_dir, period, rank)
    return factors.select(
        "code", "component", "station_name", "origin_loading", "destination_loading"
    )


def cp_reconstruct(
    spark: SparkSession, data_dir: str, *, period: Period | None = None, rank: int = 2
) -> DataFrame:
    """Reconstruct each route's trip count from the CP factors; a large ``residual`` indicates a poor fit."""
    routes, factors = _route_factors(spark, data_dir, period, rank)
    factors = materialize(factors)
    return (
        routes.join(
            factors.selectExpr("code AS so_code", "component", "origin_loading"),
            "so_code",
        )
        .join(
            factors.selectExpr("code AS sd_code", "component", "destination_loading"),
            ["sd_code", "component"],
        )
        .groupBy(*ROUTE, F.col("value").alias("nooftrips"))
        .agg(F.expr("sum(origin_loading * destination_loading) AS fitted"))
        .withColumn("residual", F.col("nooftrips") - F.col("fitted"))
    )
