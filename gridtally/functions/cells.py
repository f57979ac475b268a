"""Strict parsers and formatters for the string cells of tables loaded from CSV.

Spark's built-in casts are too lenient for financial data: they accept `NaN`, exponents and partial
timestamps, and its CSV reader parses `-1,5` as -15. These expressions return null for anything
outside the supported formats, and are independent of the session time zone and ANSI mode.
"""

from datetime import UTC, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    octet_length,
    overlay,
    repeat,
    replace,
    reverse,
    rpad,
    split,
    substring_index,
    timestamp_seconds,
    trim,
    unix_date,
    when,
)

from gridtally.functions.literals import as_column, map_lookup
from gridtally.functions.local_time import (
    DAY_SECONDS,
    HOUR_SECONDS,
    TimeRange,
    to_instant,
)

# Explicit missing-value markers; any other unparsable cell is an error in the source data.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "null", "NULL")

_TIMESTAMP_PATTERN = r"\A20\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:[+-]\d\d:\d\d|Z|)\z"
_DATE_PATTERN = r"\A\d\d?\.\d\d?\.20\d\d\z"

# Maps the suffix of an on-the-hour timestamp (standard time or DST) to seconds after UTC midnight.
_HOUR_SUFFIX_TO_SECONDS = {
    f" {hour:02}:00:00+{offset:02}:00": (hour - offset) * HOUR_SECONDS
    for offset in (1, 2)
    for hour in range(24)
}


def is_missing(cell: Column | str) -> Column:
    """Return whether the cell is null or one of `MISSING_TOKENS`."""
    return coalesce(trim(cell).isin(*MISSING_TOKENS), lit(True))


def parse_number(cell: Column | str, decimal_mark: str = ",") -> Column:
    """Parse an optional sign, 1 to 12 digits and an optional fractional part as a double."""
    text = as_column(cell)
    is_valid = text.rlike(rf"\A *[+-]?\d{{1,12}}(?:[{decimal_mark}]\d+)? *\z")
    if decimal_mark != ".":
        text = replace(text, lit(decimal_mark), lit("."))
    # Adding zero normalizes negative zero.
    return when(is_valid, text.try_cast("double") + 0.0)


def parse_digits(cell: Column | str, max_digits: int) -> Column:
    """Parse a cell consisting only of 1 to `max_digits` ASCII digits as a long."""
    text = as_column(cell)
    return when(text.rlike(rf"\A\d{{1,{max_digits}}}\z"), text.try_cast("long"))


def parse_date(cell: Column | str) -> Column:
    """Parse a valid `day.month.year` date in 2000-2099, with or without leading zeros."""
    text = trim(cell)
    year_first = array_join(reverse(split(text, r"\.")), "-")
    return when(text.rlike(_DATE_PATTERN), year_first.try_cast("date"))


def parse_timestamp(cell: Column | str) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` in 2000-2099 with `Z`, an offset, or no zone (UTC)."""
    text = trim(cell)
    zoned = when(octet_length(text) == 19, concat(text, lit("Z"))).otherwise(text)
    fallback = when(text.rlike(_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))
    return coalesce(_parse_full_hour(as_column(cell)), fallback)


def _parse_full_hour(text: Column) -> Column:
    """Parse the on-the-hour format of nearly all cells, several times faster than regex + cast."""
    raw = text.cast("binary")

    def slice_bytes(start: int, length: int) -> Column:
        return raw.substr(start, length).cast("string")

    has_dashes = (slice_bytes(5, 1) == "-") & (slice_bytes(8, 1) == "-")
    is_iso_date = (
        text.startswith("20") & has_dashes & slice_bytes(10, 1).between("0", "9")
    )
    midnight = unix_date(slice_bytes(1, 10).try_cast("date")).cast("long") * DAY_SECONDS
    # Read one character more than the key length, so that trailing text fails the lookup.
    offset_seconds = map_lookup(slice_bytes(11, 16), _HOUR_SUFFIX_TO_SECONDS, "bigint")
    return when(is_iso_date, timestamp_seconds(midnight + offset_seconds))


def time_range_prefilter(cell: Column | str, time_range: TimeRange) -> Column:
    """Build a predicate that matches every timestamp cell in the range, with few false positives.

    It compares strings, so it can be pushed down to Parquet statistics before any parsing. No UTC
    offset shifts the written date by more than a day, and cells with leading spaces always pass.
    """
    text = as_column(cell)
    first, last = (
        to_instant(bound).astimezone(UTC).date()
        for bound in (time_range.start, time_range.end)
    )
    in_bounds = (text >= str(first - timedelta(days=1))) & (
        text < str(last + timedelta(days=2))
    )
    return in_bounds | text.startswith(" ")


def format_decimal(value: Column | str, decimal_mark: str = ",") -> Column:
    """Format `value` without an exponent, so that it round-trips exactly through `parse_number`."""
    value = as_column(value)
    shortest = F.abs(value).cast("string")
    digits = replace(substring_index(shortest, "E", 1), lit("."))
    exponent = substring_index(shortest, "E", -1).try_cast("int")
    padded = rpad(digits, greatest(F.length(digits), exponent + 2), "0")
    fixed_point = (
        when(~shortest.contains("E"), shortest)
        .when(exponent < 0, concat(lit("0."), repeat(lit("0"), -exponent - 1), digits))
        # The largest valid cells round to 1e12, which has one digit too many to be parsed back.
        .when(F.abs(value) == 1e12, lit("999999999999.99999"))
        .otherwise(overlay(padded, lit("."), exponent + 2, 0))
    )
    sign = when(value < 0, "-").otherwise("")
    return concat(sign, replace(fixed_point, lit("."), lit(decimal_mark)))
