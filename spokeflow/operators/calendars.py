"""Holiday calendars, city events and hourly conditions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null
from spokeflow.functions.geography import CITY_WIDE, OTHER, zone_name
from spokeflow.functions.parsing import parse_date, parse_decimal
from spokeflow.functions.times import DATE_PARTS, date_parts
from spokeflow.periods import Period
from spokeflow.session import spread_by
from spokeflow.sources.feeds import (
    WEATHER,
    parse_holidays,
    parse_sun_times,
    parse_weather_readings,
)

# The years for which each holiday source is reliable, and corrections to the feed's dates.
LAST_FEED_YEAR = 2023
HOLIDAY_LIST_YEARS = (2014, 2018)
MOVED_HOLIDAYS = {date(2023, 1, 2): date(2023, 1, 1)}

# Maps titles in the manually maintained holiday list to calendar titles.
HOLIDAY_TITLE_MAP = {
    "New Year's Day": "New_Years_Day",
    "May Day (Early May Bank Holiday)": "Early_May_bank_holiday",
    "Spring Bank Holiday": "Spring_bank_holiday",
    "Summer Bank Holiday": "Summer_bank_holiday",
    "Christmas": "Christmas_Day",
}

# The opening date of the new rail line, and lockdown ranges as (exclusive start, inclusive end).
NEW_LINE_OPENING_DATE = "2022-05-24"
LOCKDOWNS = (
    ("2020-03-24", "2020-05-28"),
    ("2020-11-05", "2020-12-02"),
    ("2021-01-04", "2021-04-12"),
)

EVENT_COLUMNS = (
    "event_title",
    "event_start_date",
    "event_end_date",
    "event_location",
    "event_latitude",
    "event_longitude",
)
_DAY_CONDITIONS = ("new_line", "lockdown", "school_holidays", "strike")
_FLAGGED_ZONES = ("Central", "North", "West", "South_West", "South_East", "East")
ZONE_FLAGS = tuple(f"zone_{zone.lower()}" for zone in _FLAGGED_ZONES)


def combine_bank_holidays(documents: DataFrame, holiday_list: DataFrame) -> DataFrame:
    """Union the bank holidays from the feed and the older list. Dates in both sources are not deduplicated."""
    corrected_date = F.col("holiday_date")
    for old_date, new_date in MOVED_HOLIDAYS.items():
        corrected_date = F.when(F.col("holiday_date") == old_date, new_date).otherwise(
            corrected_date
        )
    feed_holidays = (
        parse_holidays(documents)
        .filter(F.year("holiday_date") <= LAST_FEED_YEAR)
        .withColumns({"holiday_date": corrected_date, "origin": F.lit("feed")})
    )
    list_holidays = (
        holiday_list.filter(
            (F.col("bank_holiday") == 1)
            & F.year("holiday_date").between(*HOLIDAY_LIST_YEARS)
        )
        .selectExpr("holiday_name AS title", "holiday_date", "'list' AS origin")
        .replace(HOLIDAY_TITLE_MAP, subset="title")
    )
    return feed_holidays.unionByName(list_holidays)


def build_event_calendar(holidays: DataFrame, city_events: DataFrame) -> DataFrame:
    """Union holidays, as city-wide events, with the city events that have no null fields and a valid start date."""
    city_wide_location = [F.lit(CITY_WIDE)] * 3
    events = city_events.filter(all_not_null(*city_events.columns)).select(
        "title",
        parse_date("start_date"),
        parse_date("end_date"),
        "venue",
        "latitude",
        "longitude",
    )
    return (
        holidays.select("title", "holiday_date", "holiday_date", *city_wide_location)
        .toDF(*EVENT_COLUMNS)
        .union(events.toDF(*EVENT_COLUMNS).filter("event_start_date IS NOT NULL"))
    )


def with_event_zone(events: DataFrame) -> DataFrame:
    """Add the event's ``zone`` and a 0/1 flag per zone. A city-wide event sets every flag."""
    zone = (
        F.when(F.col("event_latitude") == CITY_WIDE, CITY_WIDE)
        .when(all_not_null("lat", "lon"), zone_name("lat", "lon"))
        .otherwise(OTHER)
    )
    flags = (
        f"int(zone IN ('{name}', '{CITY_WIDE}')) AS {flag}"
        for name, flag in zip(_FLAGGED_ZONES, ZONE_FLAGS)
    )
    return (
        events.withColumns(
            {
                "lat": parse_decimal("event_latitude"),
                "lon": parse_decimal("event_longitude"),
            }
        )
        .withColumn("zone", zone)
        .selectExpr("* EXCEPT (lat, lon)", *flags)
    )


def weather_with_daylight(documents: DataFrame) -> DataFrame:
    """Join weather readings to sunrise and sunset times by date and label each as daytime or nighttime."""
    sun_times = parse_sun_times(documents).withColumn(
        "date", F.col("sunrise").cast("date")
    )
    daytime = F.when(
        F.expr("sunrise <= startdate AND startdate < sunset"), "daytime"
    ).otherwise("nighttime")
    return (
        parse_weather_readings(documents)
        .withColumn("date", F.col("startdate").cast("date"))
        .join(sun_times, "date")
        .select(
            "startdate", "date", *WEATHER, "sunrise", "sunset", daytime.alias("daytime")
        )
    )


def build_hourly_conditions(
    weather: DataFrame, school_breaks: DataFrame, strike_days: DataFrame
) -> DataFrame:
    """Enrich weather rows with all daily conditions except events. Rows fan out per matching break and strike."""
    lockdown_expr = " OR ".join(
        f"(date > DATE '{start}' AND date <= DATE '{end}')" for start, end in LOCKDOWNS
    )
    return (
        weather.join(
            school_breaks.withColumnRenamed("break_date", "date"), "date", "left"
        )
        .join(strike_days.withColumnRenamed("strike_date", "date"), "date", "left")
        .selectExpr(
            "*",
            f"date >= DATE '{NEW_LINE_OPENING_DATE}' AS new_line",
            f"{lockdown_expr} AS lockdown",
        )
    )


def explode_event_dates(
    calendar: DataFrame, period: Period, every_day: bool = False
) -> DataFrame:
    """Return a row per event and ``date`` in the period: its start date, or each date it spans if ``every_day``."""
    period_start = F.lit(period.first.date())
    period_end = F.lit(period.last.date())
    if not every_day:
        return calendar.withColumn("date", F.col("event_start_date")).filter(
            F.col("date").between(period_start, period_end)
        )
    # An event whose end date is null or before its start date is treated as lasting one day.
    start_date = F.greatest("event_start_date", period_start)
    end_date = F.least(F.greatest("event_start_date", "event_end_date"), period_end)
    return calendar.filter(start_date <= end_date).withColumn(
        "date", F.explode(F.sequence(start_date, end_date))
    )


def raw_features(conditions: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Join the period's conditions to events by date, with null event columns on days without events.

    Those days get a placeholder event to allow an inner join, which, unlike an outer join, can split a
    skewed date with many events across tasks.
    """
    day = F.date_add(F.lit(period.first.date()), F.col("id").cast("int"))
    days = conditions.sparkSession.range(period.n_days).select(day.alias("date"))
    days_without_events = days.join(
        events.select("date").distinct(), "date", "left_anti"
    )
    padded_events = spread_by(
        events.unionByName(days_without_events, allowMissingColumns=True)
    )
    return (
        spread_by(conditions, "startdate")
        .join(padded_events, "date")
        .withColumns(date_parts("startdate"))
        .select(
            "startdate",
            *WEATHER,
            "date",
            *DATE_PARTS,
            "daytime",
            *EVENT_COLUMNS,
            *_DAY_CONDITIONS,
        )
    )
