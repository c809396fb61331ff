"""Jobs that ingest landed trip files."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import year_month
from spokeflow.operators.flows import (
    ROUTE_COUNT_SCHEMA,
    hourly_route_counts,
    select_routed_trips,
    summed_routes,
)
from spokeflow.periods import Period
from spokeflow.session import run_concurrently, repartition_small_scan, task_count
from spokeflow.sources import landing, trip_files
from spokeflow.sources.inputs import load
from spokeflow.sources.scratch import materialize, scratch_folder
from spokeflow.sources.tables import BatchTable, Table, output_root
from spokeflow.sources.upserts import BucketedTable, UpsertTable, PartitionedTable

BATCH_SCHEMA = f"batch_year int, {ROUTE_COUNT_SCHEMA}"
TRIP_SCHEMA = (
    "rental_id bigint, duration bigint, bike_id bigint, end_date timestamp_ntz, end_station_id bigint, "
    "end_station_name string, start_date timestamp_ntz, start_station_id bigint, start_station_name string"
)
CHANGE_SCHEMA = (
    f"{TRIP_SCHEMA}, outcome string, landed_at timestamp_ntz, line_id bigint"
)


def _load_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "trip_lines"))


def _load_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.parse_trips(
        _load_trip_lines(spark, data_dir), load(spark, data_dir, "trip_files")
    )


def select_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the trip CSVs in the file listing and distinguish e-bike files from older layouts."""
    return trip_files.classify_listing(load(spark, data_dir, "trip_files"))


def canonical_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of every header layout into one typed trip table."""
    return _load_landed_trips(spark, data_dir).drop("landed_at")


def trip_file_quality(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count valid and rejected lines per file and write the rejected lines to ``rejected_lines``."""
    listing = load(spark, data_dir, "trip_files")
    is_rejected = F.col("status") != trip_files.TRIP
    # Parse only once: aggregate valid trips to one row per file while keeping one row per rejected line.
    line_stats = materialize(
        trip_files.parse_lines(_load_trip_lines(spark, data_dir), listing)
        .withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in ("line_id", "csv_line")}
        )
        .groupBy("file_id", "status", "line_id", "csv_line")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(duration IS NULL) AS no_duration"),
            F.expr(
                "count_if(start_station_name IS NULL OR end_station_name IS NULL) AS no_station"
            ),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
    rejected_lines = line_stats.filter(is_rejected).selectExpr(
        "file_id", "line_id", "status AS reason", "csv_line"
    )
    Table(spark, f"{output_root(spark, output_dir)}/rejected_lines").replace(
        rejected_lines
    )

    def sum_for_status(name: str, status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col(name)).otherwise(0))

    file_stats = line_stats.groupBy("file_id").agg(
        F.sum("n").alias("n_lines"),
        sum_for_status("n", trip_files.UNREADABLE).alias("n_unreadable"),
        sum_for_status("n", trip_files.BAD_START).alias("n_bad_start"),
        sum_for_status("n", trip_files.TRIP).alias("n_trips"),
        sum_for_status("no_duration", trip_files.TRIP).alias("n_no_duration"),
        sum_for_status("no_station", trip_files.TRIP).alias("n_no_station"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )
    return (
        trip_files.selected_files(listing)
        .select("file_id")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )


def hourly_trip_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of hourly route counts at ``path``, partitioned by month."""
    return PartitionedTable(
        spark, path, ROUTE_COUNT_SCHEMA, summed_routes, year_month("startdate")
    )


def read_hourly_trips(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Read the hourly route counts for ``period``, scanning only the matching month partitions."""
    table = hourly_trip_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no finished table at {path}")
    return table.read_partitions(period.month_numbers).filter(
        period.contains("startdate")
    )


def ingest_folder(
    spark: SparkSession,
    input_folder: str,
    target: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the table at ``target`` with hourly route counts from the trip CSV files in ``input_folder``.

    If ``listing`` is None, the folder is listed and the headers are read from the files.
    """
    if listing is None:
        listing = landing.list_folder(spark, input_folder)
    trips = landing.read_trips(listing, input_folder)
    return hourly_trip_table(spark, target).replace(
        hourly_route_counts(select_routed_trips(trips))
    )


def ingest_trip_files(
    spark: SparkSession,
    data_dir: str,
    *,
    input_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load trip CSV files of every layout into the ``hourly_trips`` table.

    Files are read from ``input_folder``. If it is None, the ``trip_lines`` table is first staged as files.
    """
    listing = None
    if input_folder is None:
        input_folder = f"{scratch_folder(spark)}/landing"
        lines = load(spark, data_dir, "trip_lines")
        files = load(spark, data_dir, "trip_files")
        listing = landing.land_files(lines, files, input_folder)
    return ingest_folder(
        spark, input_folder, f"{output_root(spark, output_dir)}/hourly_trips", listing
    )


def _listing_aggregates() -> list[Column]:
    """Return aggregate expressions for a listing's ``version`` (a hash of its file ids) and its min and max file id."""
    version = F.hex(F.bit_xor(F.xxhash64("file_id"))).alias("version")
    return [
        version,
        F.min("file_id").alias("first_file"),
        F.max("file_id").alias("last_file"),
    ]


def _parse_trips_for_files(
    lines: DataFrame, listing: DataFrame, listing_stats: Row
) -> DataFrame:
    # Filter on the id range so that predicate pushdown can skip the row groups of other files.
    in_range = F.col("file_id").between(
        F.lit(listing_stats.first_file), F.lit(listing_stats.last_file)
    )
    return trip_files.parse_trips(
        repartition_small_scan(lines.filter(in_range)), listing
    )


def load_trip_batch(
    lines: DataFrame,
    listing: DataFrame,
    year: int,
    target: BatchTable,
    *,
    replace: bool,
) -> None:
    """Append hourly route counts for the files landed in ``year``, or overwrite the table if ``replace`` is set.

    Appending the same files again is a no-op. If the year's set of files has changed, its rows are replaced.
    """
    listing = listing.filter(F.year("landed_at") == year)
    listing_stats = listing.agg(*_listing_aggregates()).first()
    label = f"{year}_{listing_stats.version or 0}"
    if replace or label not in target.labels():
        counts = hourly_route_counts(
            select_routed_trips(_parse_trips_for_files(lines, listing, listing_stats))
        )
        (target.replace if replace else target.append)(
            counts.select(F.lit(year).alias("batch_year"), "*"), label
        )


def append_trip_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Grow ``hourly_trip_batches`` by one landing year at a time. A year is loaded again only if its files changed."""
    lines = load(spark, data_dir, "trip_lines")
    listing = load(spark, data_dir, "trip_files")
    target = BatchTable(
        spark, f"{output_root(spark, output_dir)}/hourly_trip_batches", BATCH_SCHEMA
    )
    for (year,) in sorted(listing.select(F.year("landed_at")).distinct().collect()):
        load_trip_batch(lines, listing, year, target, replace=not target.exists())
    return target.read_or_build(lambda: spark.createDataFrame([], BATCH_SCHEMA))


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest change per rental id. Spark applies the window limit within each task before the shuffle."""
    tiebreakers = ["outcome"] if "outcome" in changes.columns else []
    newest_first = Window.partitionBy("rental_id").orderBy(
        F.desc("landed_at"), F.desc("line_id"), *tiebreakers
    )
    return (
        changes.withColumn("age", F.row_number().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def _history_tables(
    spark: SparkSession, root: str
) -> tuple[BucketedTable, BucketedTable]:
    """Return the base history table and its change table. The initial load's label records the bucket count."""
    (n_buckets,) = map(
        int, Table(spark, f"{root}/trip_history").labels() or [task_count(spark)]
    )
    return (
        BucketedTable(
            spark, f"{root}/trip_history", TRIP_SCHEMA, "rental_id", n_buckets
        ),
        BucketedTable(
            spark,
            f"{root}/trip_changes",
            CHANGE_SCHEMA,
            "rental_id",
            n_buckets,
            _deduplicate_changes,
        ),
    )


def read_trip_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the merged trips that ``upsert_landed_trips`` maintains under ``root``, without a shuffle."""
    history, changes = (table.read() for table in _history_tables(spark, root))
    unchanged = history.join(changes, "rental_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return unchanged.unionByName(changes.select(unchanged.columns))


def upsert_landed_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed trips into the history by rental id, keeping the most recently landed record.

    ``trip_history`` is an initial snapshot of the rentals and ``trip_changes`` holds later upserts, with the same
    bucketing. Only files that are not yet in ``merged_files`` are parsed, and only their trips are shuffled.
    ``outcome`` records the last merge action for each row.
    """
    root = output_root(spark, output_dir)
    history, changes = _history_tables(spark, root)
    merged_files = UpsertTable(
        spark, f"{root}/merged_files", "file_id bigint", DataFrame.distinct
    )
    listing = load(spark, data_dir, "trip_files").join(
        merged_files.read(), "file_id", "left_anti"
    )
    listing_stats = listing.agg(*_listing_aggregates()).first()

    def ensure_history_exists() -> None:
        if not history.exists():
            history.replace(
                load(spark, data_dir, "rentals"), label=str(task_count(spark))
            )

    def parse_new_files() -> DataFrame:
        trips = _parse_trips_for_files(
            load(spark, data_dir, "trip_lines"), listing, listing_stats
        ).drop("file_id")
        return materialize(_deduplicate_changes(trips).filter("rental_id IS NOT NULL"))

    _, upserts = run_concurrently(spark, ensure_history_exists, parse_new_files)
    if listing_stats.version:
        upserts = upserts.withColumn("outcome", F.lit("inserted"))
        for table in (history, changes):
            existing_ids = (
                table.read()
                .select("rental_id")
                .distinct()
                .withColumn("known", F.lit("updated"))
            )
            upserts = upserts.join(existing_ids, "rental_id", "left").withColumn(
                "outcome", F.coalesce("known", "outcome")
            )
            upserts = upserts.drop("known")
        # If a run fails between these two writes, the retry merges the same lines again; the merge is idempotent.
        changes.merge(upserts, listing_stats.version)
        merged_files.merge(listing.select("file_id"), listing_stats.version)
    return read_trip_history(spark, root)
