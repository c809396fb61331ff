"""Jobs that build the hourly weather and calendar features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_ntz_literal
from spokeflow.operators import calendars
from spokeflow.operators.encoding import (
    COVARIATES,
    FeatureEncoder,
    summarise_conditions,
    summarise_rows,
    build_title_vectors,
)
from spokeflow.operators.ordering import add_row_index
from spokeflow.periods import HISTORY, Period
from spokeflow.session import run_concurrently
from spokeflow.sources.exports import CsvTable, read_csv, write_csv
from spokeflow.sources.feeds import WEATHER
from spokeflow.sources.inputs import SCHEMAS, load
from spokeflow.sources.scratch import materialize, scratch_folder
from spokeflow.sources.tables import Table, output_root

ENCODED_SCHEMA = (
    "startdate timestamp_ntz, new_line int, lockdown int, strike int, school_holidays int, daytime int, "
    "zone_central bigint, zone_north bigint, zone_west bigint, zone_south_west bigint, zone_south_east bigint, "
    "zone_east bigint, event bigint, temperature double, rainfall double, snowfall double, cloudcover double, "
    "wind_speed double, wind_direction double, year int, month int, day int, hour int, weekday int"
)


def _load_reference_csv(
    spark: SparkSession, data_dir: str, name: str, csv_dir: str | None, multi_line: bool
) -> DataFrame:
    """Read manually maintained reference data from ``<csv_dir>/<name>.csv``.

    If ``csv_dir`` is None, the input table of that name is first exported unchanged, one CSV file per task.
    """
    if csv_dir is None:
        csv_dir, multi_line = scratch_folder(spark), True
        write_csv(load(spark, data_dir, name), f"{csv_dir}/{name}.csv")
    return read_csv(
        spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], multi_line=multi_line
    )


def _load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.build_event_calendar(
        bank_holidays(spark, data_dir), load(spark, data_dir, "city_events")
    )


def _load_conditions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return calendars.build_hourly_conditions(
        hourly_weather(spark, data_dir).filter(
            period.whole_days().contains("startdate")
        ),
        load(spark, data_dir, "school_breaks"),
        load(spark, data_dir, "strike_days"),
    )


def hourly_summary(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return unscaled hourly features for every day in the period, materialized for reuse."""
    events = calendars.explode_event_dates(_load_calendar(spark, data_dir), period)
    return materialize(
        summarise_conditions(_load_conditions(spark, data_dir, period), events)
    )


def _encoder_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/feature_encoder")


def _fit_transform(
    hourly: DataFrame, period: Period
) -> tuple[FeatureEncoder, DataFrame]:
    hourly = hourly.filter(
        F.col("startdate").between(
            timestamp_ntz_literal(period.first), timestamp_ntz_literal(period.last)
        )
    )
    encoder = FeatureEncoder.fit(hourly)
    return encoder, encoder.transform(hourly)


def fit_and_encode(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[FeatureEncoder, DataFrame]:
    """Fit an encoder on the period's hourly features and return it with the encoded features."""
    return _fit_transform(hourly_summary(spark, data_dir, period), period)


def store_features(
    spark: SparkSession, data_dir: str, period: Period, root: str
) -> DataFrame:
    """Save ``raw_features`` and ``feature_encoder``, reading the inputs once, and return the encoded features."""
    conditions, events = run_concurrently(
        spark,
        lambda: materialize(_load_conditions(spark, data_dir, period)),
        lambda: materialize(
            calendars.explode_event_dates(_load_calendar(spark, data_dir), period)
        ),
    )

    def encode() -> DataFrame:
        encoder, encoded = _fit_transform(
            materialize(summarise_conditions(conditions, events)), period
        )
        encoder.save(_encoder_table(spark, root))
        return encoded

    raw_df = calendars.raw_features(conditions, events, period)
    return run_concurrently(
        spark, encode, lambda: Table(spark, f"{root}/raw_features").replace(raw_df)
    )[0]


def bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the holiday feed and the older, manually maintained list into one bank holiday table."""
    return calendars.combine_bank_holidays(
        load(spark, data_dir, "feed_documents"), load(spark, data_dir, "holiday_list")
    )


def event_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    multi_line: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine the holiday feed with the holiday and city event CSVs, and export ``event_calendar`` as CSV.

    Set ``multi_line`` if quoted values contain line breaks. This makes the input files non-splittable.
    """
    holiday_list, city_events = run_concurrently(
        spark,
        lambda: _load_reference_csv(
            spark, data_dir, "holiday_list", csv_dir, multi_line
        ),
        lambda: _load_reference_csv(
            spark, data_dir, "city_events", csv_dir, multi_line
        ),
    )
    holidays = calendars.combine_bank_holidays(
        load(spark, data_dir, "feed_documents"), holiday_list
    )
    export_table = CsvTable(spark, f"{output_root(spark, output_dir)}/event_calendar")
    return export_table.replace(calendars.build_event_calendar(holidays, city_events))


def event_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each calendar event to a city zone and flag the zones it affects."""
    return calendars.with_event_zone(_load_calendar(spark, data_dir)).drop(
        "event_end_date", "event_location"
    )


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather and sunrise/sunset feeds into hourly rows with a daytime flag."""
    return calendars.weather_with_daylight(load(spark, data_dir, "feed_documents"))


def build_raw_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    every_event_day: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``raw_features`` with hourly weather, events, school breaks and strikes for every day in the period.

    An event applies only to its first day, unless ``every_event_day`` is set.
    """
    events = calendars.explode_event_dates(
        _load_calendar(spark, data_dir), period, every_event_day
    )
    raw_df = calendars.raw_features(
        _load_conditions(spark, data_dir, period), events, period
    )
    return Table(spark, f"{output_root(spark, output_dir)}/raw_features").replace(
        raw_df
    )


def encode_hourly_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode each hour as 23 numeric features and save the fitted scaling parameters to ``feature_encoder``."""
    encoder, encoded = fit_and_encode(spark, data_dir, period)
    encoder.save(_encoder_table(spark, output_root(spark, output_dir)))
    return encoded


def _fill_missing_hours(encoded: DataFrame, period: Period) -> DataFrame:
    hours = encoded.sparkSession.range(period.n_hours).select(
        period.hour_at("id").alias("startdate")
    )
    return hours.join(
        encoded.select("startdate", *COVARIATES), "startdate", "left"
    ).fillna(0)


def covariate_series(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Return the 18 weather and calendar covariates for every hour of the period, filling missing values with 0."""
    return _fill_missing_hours(fit_and_encode(spark, data_dir, period)[1], period)


def covariates_with_future(
    spark: SparkSession, data_dir: str, period: Period, csv_dir: str | None, root: str
) -> DataFrame:
    """Extend the historical :func:`covariate_series` to the end of ``period`` using ``<root>/future_features``."""
    encoder, history = fit_and_encode(spark, data_dir, HISTORY)
    if not (encoder_table := _encoder_table(spark, root)).exists():
        encoder.save(encoder_table)
    future = prepare_future_covariates(
        spark, data_dir, csv_dir=csv_dir, output_dir=root
    )
    return _fill_missing_hours(
        history.unionByName(
            future.filter(F.col("startdate") > timestamp_ntz_literal(HISTORY.last))
        ),
        period,
    )


def prepare_future_covariates(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    multi_line: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode future covariates with the saved encoder and export them as CSV to ``future_features``.

    If no encoder is saved, one is first fitted on historical data. An existing complete export is reused.
    """
    root = output_root(spark, output_dir)

    def load_or_fit_encoder() -> FeatureEncoder:
        encoder_table = _encoder_table(spark, root)
        if not encoder_table.exists():
            encoder, _ = fit_and_encode(spark, data_dir, HISTORY)
            encoder.save(encoder_table)
        return FeatureEncoder.load(encoder_table)

    def encode() -> DataFrame:
        encoder, future_covariates = run_concurrently(
            spark,
            load_or_fit_encoder,
            lambda: _load_reference_csv(
                spark, data_dir, "future_covariates", csv_dir, multi_line
            ),
        )
        return encoder.transform(
            summarise_rows(future_covariates.fillna(0.0, subset=WEATHER))
        )

    return CsvTable(spark, f"{root}/future_features", ENCODED_SCHEMA).read_or_build(
        encode
    )


def event_title_one_hot(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a count vector of event titles for each hour and save the vocabulary to ``event_titles``."""
    conditions = materialize(
        _load_conditions(spark, data_dir, period).select("date", "startdate")
    )
    events = calendars.explode_event_dates(
        _load_calendar(spark, data_dir), period
    ).select("date", "event_title")
    titles = (
        events.join(conditions.select("date").distinct(), "date")
        .select("event_title")
        .dropna()
        .distinct()
    )
    vocabulary = add_row_index(titles, "event_title", "position")
    Table(spark, f"{output_root(spark, output_dir)}/event_titles").replace(
        vocabulary.rows
    )
    return build_title_vectors(conditions, events, vocabulary)
