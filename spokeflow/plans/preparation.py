"""Batch pipeline that builds the station model training tables from raw inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.operators import flows
from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.operators.day_sheets import explode_active_hours, merge_by_station_key
from spokeflow.operators.encoding import FEATURES, FeatureEncoder
from spokeflow.operators.series import StationSeries, daily_balance_arrays
from spokeflow.periods import HISTORY, Period
from spokeflow.plans import features
from spokeflow.plans.trips import load_completed_trip_counts
from spokeflow.session import run_concurrently
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import Table, output_root, table_name

MIN_ROWS = 10
SPLIT_NAMES = ("train", "val", "test")
SPLIT_SCHEMA = (
    f"station string, split string, {features.ENCODED_SCHEMA}, balance bigint"
)

# Inclusive date ranges of the training, validation and test sets.
TRAIN_DAYS = Period.of("2018-01-01", "2022-01-01")
VAL_DAYS = Period.of("2022-01-02", "2022-07-01")
TEST_DAYS = Period.of("2022-07-02", "2023-01-01")


def _join_features(
    series: StationSeries, encoded_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each station's hourly rows to the encoded features, dropping hours without features."""
    # Weather readings that are not on the hour are kept, with a balance of 0.
    time_cols = {
        "t": series.period.position("startdate"),
        "on_the_hour": F.minute("startdate") == 0,
    }
    features_df = encoded_df.fillna(0).withColumns(time_cols)
    return (
        series.rows()
        .drop("startdate")
        .join(with_join_hint(features_df, features_df.count()), "t")
        .selectExpr(
            "station",
            *extra_cols,
            "startdate",
            *FEATURES,
            "if(on_the_hour, balance, 0) AS balance",
        )
    )


def preprocess_net_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``net_balance`` (hourly arrivals minus departures per station) and ``raw_features``.

    The period's hourly route counts are cached, so later runs do not rescan the trips.
    """
    root = output_root(spark, output_dir)

    def write_balances() -> DataFrame:
        trips_df = load_completed_trip_counts(spark, data_dir, period)
        cache_table = Table(spark, f"{root}/{table_name('hourly_counts', period.tag)}")
        counts_df = cache_table.read_or_build(
            lambda: flows.hourly_route_counts(trips_df, by_time=True), min_rows=2
        )
        return Table(spark, f"{root}/net_balance").replace(flows.net_balance(counts_df))

    balances_df, _ = run_concurrently(
        spark,
        write_balances,
        lambda: features.build_raw_features(
            spark, data_dir, period=period, output_dir=root
        ),
    )
    return balances_df


def station_model_table(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    station: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the model table: hourly rows per station with encoded features and the balance as the target.

    Also writes ``net_balance``, ``raw_features`` and ``feature_encoder``. If a complete model table already
    exists for this period and station, it is returned and nothing is written.
    """
    root = output_root(spark, output_dir)

    def write_balances() -> DataFrame:
        daily_df = materialize(
            daily_balance_arrays(
                load_completed_trip_counts(spark, data_dir, None), period
            )
        )
        Table(spark, f"{root}/net_balance").replace(
            explode_active_hours(merge_by_station_key(daily_df))
        )
        return daily_df

    def build_model_table() -> DataFrame:
        daily_df, encoded_df = run_concurrently(
            spark,
            write_balances,
            lambda: features.store_features(spark, data_dir, period, root),
        )
        return _join_features(
            StationSeries.from_sheets(daily_df, period).only(station), encoded_df
        )

    table = Table(spark, f"{root}/{table_name('model_table', period.tag, station)}")
    return table.read_or_build(build_model_table).filter(period.contains("startdate"))


def _has_enough_rows(hourly: DataFrame, daily_df: DataFrame) -> bool:
    (n_feature_rows,) = hourly.selectExpr("coalesce(sum(raw_rows), 0)").first()
    n_balance_hours = explode_active_hours(
        merge_by_station_key(daily_df.withColumn("station_name", F.lit("all")))
    ).count()
    return min(n_feature_rows, n_balance_hours) >= MIN_ROWS


def station_split_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    train: Period = TRAIN_DAYS,
    val: Period = VAL_DAYS,
    test: Period = TEST_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each station's training, validation and test sets, fitting the weather scaling on training hours only.

    The three splits share one table, so they are overwritten together. An existing complete table is reused.
    With fewer than 10 balance hours or raw feature rows, nothing is written and the result is empty.
    """
    root = output_root(spark, output_dir)
    splits = dict(
        zip(SPLIT_NAMES, (date_range.whole_days() for date_range in (train, val, test)))
    )
    tags = (period.tag, *(date_range.tag for date_range in splits.values()))
    splits_table = Table(
        spark, f"{root}/{table_name('split_sets', *tags)}", SPLIT_SCHEMA
    )
    if splits_table.exists():
        return splits_table.read()

    hourly_df, daily_df = run_concurrently(
        spark,
        lambda: features.hourly_summary(spark, data_dir, period),
        lambda: materialize(
            daily_balance_arrays(
                load_completed_trip_counts(spark, data_dir, None), period
            )
        ),
    )
    if not _has_enough_rows(hourly_df, daily_df):
        return spark.createDataFrame([], SPLIT_SCHEMA)

    split_label = F.coalesce(
        *(
            F.when(date_range.contains("startdate"), name)
            for name, date_range in splits.items()
        )
    )
    encoder = FeatureEncoder.fit(
        hourly_df.filter(splits["train"].contains("startdate"))
    )
    encoder.save(Table(spark, f"{root}/{table_name('split_encoder', *tags)}"))
    encoded_df = (
        encoder.transform(hourly_df)
        .withColumn("split", split_label)
        .filter("split IS NOT NULL")
    )
    return splits_table.replace(
        _join_features(
            StationSeries.from_sheets(daily_df, period.whole_days()),
            encoded_df,
            "split",
        )
    )


def load_training_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the size of each station's stored splits and whether all three are large enough to fit a model."""

    def summarise_split(split: str) -> Column:
        split_hour = F.when(F.col("split") == split, F.col("startdate"))
        return F.struct(
            F.lit(split).alias("split"),
            F.count(split_hour).alias("n_rows"),
            F.count(F.when(F.col("balance") != 0, split_hour)).alias("active_hours"),
            F.min(split_hour).alias("first_hour"),
            F.max(split_hour).alias("last_hour"),
        )

    return (
        station_split_sets(spark, data_dir, period=period, output_dir=output_dir)
        .filter(
            F.col("startdate").between(
                timestamp_ntz_literal(period.first), timestamp_ntz_literal(period.last)
            )
        )
        .groupBy("station")
        .agg(F.array(*map(summarise_split, SPLIT_NAMES)).alias("sets"))
        .select(
            "station",
            F.inline("sets"),
            (F.array_min("sets.n_rows") >= MIN_ROWS).alias("usable"),
        )
    )
