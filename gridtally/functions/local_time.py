"""Date and time helpers for the market's local time zone.

Rows are keyed by instants, because local 02:00 occurs twice when DST ends. Calendar fields are
derived by epoch arithmetic, so they are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    last_day,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
)

from gridtally.functions.literals import as_column
from gridtally.vocabulary import MONTH_COL, TIME_COL, TIME_ZONE

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

Instant = datetime | str

# Sentinel that is later than any parsable timestamp.
MAX_TIMESTAMP = "2100-01-03 00:00"


def to_instant(moment: Instant) -> datetime:
    """Convert a datetime or ISO string to an aware datetime; naive values are in market time."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment if moment.tzinfo else moment.replace(tzinfo=ZoneInfo(TIME_ZONE))


@dataclass(frozen=True)
class TimeRange:
    """A time interval from `start` to `end`, both inclusive."""

    start: Instant
    end: Instant

    def contains(self, instant: Column | str = TIME_COL) -> Column:
        return as_column(instant).between(to_instant(self.start), to_instant(self.end))

    def touches_month(self, month: Column | str = MONTH_COL) -> Column:
        """Return whether a month overlaps this range, so that scans can prune other months."""
        first, last = (
            month_end(lit(to_instant(bound))) for bound in (self.start, self.end)
        )
        return as_column(month).between(first, last)

    def touches_day(self, day_start: str = "day_start") -> Column:
        """Return whether the 24 hours starting at `day_start` overlap this range."""
        starts_by_end = col(day_start) <= to_instant(self.end)
        return starts_by_end & (add_hours(day_start, 24) > to_instant(self.start))

    def seconds(self) -> float:
        return to_instant(self.end).timestamp() - to_instant(self.start).timestamp()

    def overlap(self, other: "TimeRange") -> "TimeRange":
        """Return the intersection of the two ranges."""

        def to_epoch_seconds(moment: Instant) -> float:
            return to_instant(moment).timestamp()

        start = max(self.start, other.start, key=to_epoch_seconds)
        return TimeRange(start, min(self.end, other.end, key=to_epoch_seconds))


def reporting_window(as_of: Instant | None = None) -> TimeRange:
    """Return the range from local midnight on 1 January of the prior year to `as_of` (or now)."""
    zone = ZoneInfo(TIME_ZONE)
    end = datetime.now(zone) if as_of is None else to_instant(as_of).astimezone(zone)
    return TimeRange(datetime(end.year - 1, 1, 1, tzinfo=zone), end)


def _wall_clock_seconds(instant: Column | str) -> Column:
    return unix_seconds(from_utc_timestamp(instant, TIME_ZONE))


def local_day(instant: Column | str = TIME_COL) -> Column:
    """Return the date of the instant in the market time zone."""
    return date_from_unix_date(
        floor(_wall_clock_seconds(instant) / DAY_SECONDS).cast("int")
    )


def month_end(instant: Column | str = TIME_COL) -> Column:
    """Return the last day of the local month, which is used as the month label."""
    return last_day(local_day(instant))


def clock_hour(instant: Column | str = TIME_COL) -> Column:
    """Return the local hour of the day, 0 to 23."""
    return pmod(floor(_wall_clock_seconds(instant) / HOUR_SECONDS), lit(24)).cast("int")


def weekday(instant: Column | str = TIME_COL) -> Column:
    """Return the local day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(local_day(instant)) + 1


def is_weekend(instant: Column | str = TIME_COL) -> Column:
    """Return whether the local day is a Saturday or Sunday."""
    return weekday(instant) >= 6


def local_midnight(day: Column | str) -> Column:
    """Return the instant at which a local day starts."""
    wall_clock = timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)
    return to_utc_timestamp(wall_clock, TIME_ZONE)


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to an instant, regardless of DST transitions."""
    return timestamp_seconds(
        unix_seconds(instant) + lit(hours).cast("long") * HOUR_SECONDS
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of hours elapsed from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / (HOUR_SECONDS * 1e6)


def hours_in_day(day: Column | str) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on DST transition days."""
    return hours_between(local_midnight(day), local_midnight(date_add(day, 1))).cast(
        "int"
    )


def epoch_hour(instant: Column | str = TIME_COL) -> Column:
    """Return whole hours since the Unix epoch, which gives a gap-free hourly index."""
    return floor(unix_seconds(instant) / HOUR_SECONDS)


def from_epoch_hour(hour: Column) -> Column:
    """Return the instant at which an `epoch_hour` starts."""
    return timestamp_seconds(hour * HOUR_SECONDS)


def is_full_hour(instant: Column | str = TIME_COL) -> Column:
    """Return whether minutes and seconds are zero."""
    return unix_seconds(instant) % HOUR_SECONDS == 0
