"""A sparse origin x destination x time cube of trip counts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import sum_columns
from spokeflow.functions.times import hour_window_start
from spokeflow.functions.vectors import dense_vector
from spokeflow.operators.flows import ROUTE, explode_route_endpoints, summed_routes
from spokeflow.operators.ordering import IndexedRows, add_row_index
from spokeflow.operators.station_codes import assign_station_codes, with_station_codes
from spokeflow.session import run_concurrently, task_count
from spokeflow.sources.scratch import materialize

# Repair depots. They only receive bikes and would distort the station patterns.
WORKSHOPS = ("Workshop Tarnlode", "Workshop Oxmerrow")


def public_hourly_trips(routes: DataFrame) -> DataFrame:
    """Filter trips to workshops out of the route counts and truncate ``startdate`` to the hour."""
    return routes.filter(~F.col("endstation").isin(*WORKSHOPS)).withColumn(
        "startdate", hour_window_start("startdate")
    )


@dataclass(frozen=True)
class TripCube:
    """Materialized cells (``routes``, keyed by name) with contiguous axis codes. Both station axes share their codes.

    ``times`` has ``startdate``, ``date_code`` and ``n_rows``, the number of cells in that time slice.
    """

    routes: DataFrame
    stations: IndexedRows
    times: IndexedRows

    @classmethod
    def of(cls, trips: DataFrame) -> "TripCube":
        """Aggregate route counts into cells in a single scan of the input, then index the stations and times."""
        routes = materialize(summed_routes(trips))
        axes = [*ROUTE, "startdate"]
        labels = materialize(
            routes.groupingSets([[axis] for axis in axes], *axes).agg(
                F.count("*").alias("n_rows")
            )
        )
        slice_sizes = labels.select("startdate", "n_rows").dropna()
        stations, times = run_concurrently(
            routes.sparkSession,
            lambda: assign_station_codes(labels),
            lambda: add_row_index(slice_sizes, "startdate", "date_code"),
        )
        return cls(routes, stations, times)

    def cells(self) -> DataFrame:
        """Return the cells with their three axis codes and the ``n_rows`` of their time slice."""
        return with_station_codes(self.routes, self.stations.rows).join(
            self.times.rows, "startdate"
        )

    def fullest_time(self) -> datetime | None:
        """Return the ``startdate`` with the most cells, breaking ties by the earliest."""
        largest_slice = self.times.rows.orderBy(F.desc("n_rows"), "startdate").first()
        return largest_slice and largest_slice.startdate

    def balance_matrix(self) -> DataFrame:
        """Return one row per ``startdate``, in time order, with a ``balances`` array indexed by station code.

        Rows are partitioned by time range while still sparse, so the dense arrays are never shuffled.
        """
        n_partitions = task_count(self.routes.sparkSession)
        return (
            explode_route_endpoints(self.routes)
            .join(self.stations.rows, "station_name")
            .groupBy("startdate", "code")
            .agg(*sum_columns("balance"))
            .join(self.times.rows, "startdate")
            .withColumn(
                "time_range",
                F.expr(
                    f"int(date_code * {n_partitions} DIV {max(self.times.size, 1)})"
                ),
            )
            .repartitionById(n_partitions, "time_range")
            .groupBy("time_range", "startdate")
            .agg(dense_vector("code", "balance", self.stations.size).alias("balances"))
            .sortWithinPartitions("startdate")
            .drop("time_range")
        )


def compute_slice_norms(routes: DataFrame) -> DataFrame:
    """Compute the cell count, trip count and Euclidean norm of each time slice, plus the norms of the whole cube."""
    measures = F.count("*").alias("n_cells"), F.sum("nooftrips").alias("trips")
    sum_of_squares = F.sum(
        F.col("nooftrips").cast("double") * F.col("nooftrips")
    ).alias("energy")
    slices = add_row_index(
        summed_routes(routes).groupBy("startdate").agg(*measures, sum_of_squares),
        "startdate",
        "date_code",
    ).rows
    norms = slices.selectExpr(
        "sqrt(sum(energy)) AS cube_norm", "sqrt(sum(n_cells)) AS presence_norm"
    ).first()
    return slices.selectExpr(
        "date_code", "startdate", "n_cells", "trips", "sqrt(energy) AS plane_norm"
    ).withColumns(
        {name: F.lit(norm).cast("double") for name, norm in norms.asDict().items()}
    )


def to_sparse_rows(time_slice: DataFrame, stations: IndexedRows) -> DataFrame:
    """Convert a time slice to one sparse row per origin. Each row lists a destination at most once."""
    cells = F.sort_array(F.collect_list(F.struct("sd_code", "nooftrips")))
    return (
        with_station_codes(time_slice, stations.rows)
        .groupBy("startdate", "so_code", "startstation")
        .agg(
            cells.sd_code.alias("sd_codes"),
            cells.nooftrips.alias("trips"),
            F.sum("nooftrips").alias("row_total"),
        )
        .withColumn("plane_total", time_slice.agg(F.sum("nooftrips")).scalar())
    )
