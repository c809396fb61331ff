"""Wall-clock time ranges and the default periods used by jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    EPOCH,
    add_hours,
    floor_month,
    epoch_hour,
    timestamp_ntz_literal,
)

HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of wall-clock hours from ``first`` to ``last``. Every day has 24 hours, regardless of DST."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if any(
            bound.tzinfo or (bound - EPOCH) % HOUR for bound in (self.first, self.last)
        ):
            raise ValueError(
                "a period is bounded by whole wall-clock hours without a time zone"
            )
        if self.last < self.first:
            raise ValueError(
                f"the period ends at {self.last}, before its start at {self.first}"
            )

    @classmethod
    def of(cls, first: str, last: str) -> "Period":
        """Create a period from ISO dates or timestamps. A date without a time defaults to midnight."""
        return cls(datetime.fromisoformat(first), datetime.fromisoformat(last))

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse the ``FIRST/LAST`` format produced by ``str(period)``."""
        return cls.of(*text.split("/"))

    def __str__(self) -> str:
        return f"{self.first:%Y-%m-%dT%H:%M}/{self.last:%Y-%m-%dT%H:%M}"

    @property
    def n_hours(self) -> int:
        """The number of hours in the period."""
        return self.index_of(self.last) + 1

    @property
    def n_days(self) -> int:
        """The number of calendar days that the period overlaps."""
        return (self.last.date() - self.first.date()).days + 1

    @property
    def n_months(self) -> int:
        """The number of calendar months that the period overlaps."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    @property
    def month_numbers(self) -> range:
        """An integer range whose valid YYYYMM values (e.g. 202306) are exactly the period's months."""
        return range(
            self.first.year * 100 + self.first.month,
            self.last.year * 100 + self.last.month + 1,
        )

    @property
    def tag(self) -> str:
        """A path-safe identifier for the period."""
        return f"{self.first:%Y%m%d%H}_{self.last:%Y%m%d%H}"

    def whole_days(self) -> "Period":
        """Extend the period to cover its first and last days in full."""
        return Period(self.first.replace(hour=0), self.last.replace(hour=23))

    def before(self, cutoff: datetime) -> "Period":
        """Truncate the period to the hours before ``cutoff``."""
        return Period(self.first, min(self.last, cutoff - HOUR))

    def index_of(self, hour: datetime) -> int:
        """Return the zero-based index of ``hour`` relative to ``first``."""
        return (hour - self.first) // HOUR

    def contains(self, time_col: str) -> Column:
        """Return a predicate that is true when the hour of ``time_col`` is within the period."""
        return (F.col(time_col) >= timestamp_ntz_literal(self.first)) & (
            F.col(time_col) < timestamp_ntz_literal(self.last + HOUR)
        )

    def position(self, time_col: str) -> Column:
        """Return the zero-based hour index of ``time_col`` relative to ``first``."""
        return epoch_hour(time_col) - (self.first - EPOCH) // HOUR

    def hour_at(self, hour_index: Column | str) -> Column:
        """Return the timestamp at a zero-based hour index. Inverse of :meth:`position`."""
        return add_hours(timestamp_ntz_literal(self.first), hour_index)

    def month_at(self, month_index: Column | str) -> Column:
        """Return the first day of the month at ``month_index``, where 0 is the month of ``first``."""
        return F.add_months(floor_month(timestamp_ntz_literal(self.first)), month_index)


HISTORY = Period.of("2020-01-01", "2023-06-19")
HISTORY_MONTHS = Period.of("2020-01-01", "2023-06-30").whole_days()
SUMMER = Period.of("2022-06-21", "2022-09-23").whole_days()

# The end of the history is held out. Station models are trained on the hours before it.
VALIDATION = Period.of("2022-12-31", "2023-06-14").whole_days()
TEST = Period.of("2023-06-15", "2023-06-19")
