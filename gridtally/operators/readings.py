"""Parse raw observation tables into typed readings.

A reading is an observation with an id, a valid timestamp and a valid numeric value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from gridtally.functions.cells import (
    is_missing,
    time_range_prefilter,
    parse_number,
    parse_timestamp,
)
from gridtally.functions.local_time import TimeRange, add_hours, epoch_hour
from gridtally.operators.reshape import with_columns_no_inline
from gridtally.sources.layouts import Domain
from gridtally.vocabulary import TIME_COL


def parse_observation_values(observations: DataFrame, domain: Domain) -> DataFrame:
    """Parse each row's timestamp and value, keeping the raw strings in `time_text` and `value_text`."""
    raw = observations.withColumnsRenamed(
        {domain.time_column: "time_text", "value": "value_text"}
    )
    parsed_cols = {
        TIME_COL: parse_timestamp("time_text"),
        "value": parse_number("value_text", domain.observations.decimal_mark),
    }
    return with_columns_no_inline(raw, parsed_cols).withColumn(
        "domain", lit(domain.name)
    )


def is_valid_reading() -> Column:
    """Return whether a parsed row has a non-null id, timestamp and value."""
    return col("id").isNotNull() & col(TIME_COL).isNotNull() & col("value").isNotNull()


def rejection_reason() -> Column:
    """Return the rejection reason for a row from `parse_observation_values`, or null if it is valid."""
    value_reason = when(is_missing("value_text"), "missing_value").otherwise(
        "bad_value"
    )
    return (
        when(col("id").isNull(), "no_id")
        .when(col(TIME_COL).isNull(), "bad_time")
        .when(col("value").isNull(), value_reason)
    )


def to_readings(
    observations: DataFrame, domain: Domain, time_range: TimeRange | None = None
) -> DataFrame:
    """Return the valid readings from batch or streaming observations, without deduplicating."""
    predicate = is_valid_reading()
    if time_range:
        observations = observations.filter(
            time_range_prefilter(domain.time_column, time_range)
        )
        predicate &= time_range.contains()
    return (
        parse_observation_values(observations, domain)
        .filter(predicate)
        .drop("time_text", "value_text")
    )


def deduplicate_by_max_value(
    readings: DataFrame, series_keys: Sequence[str] = ("domain", "id")
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the maximum `value` rather than the latest."""
    return explode_daily_arrays(pack_daily_arrays(readings, series_keys))


def deduplicate_with_counts(
    readings: DataFrame, series_keys: Sequence[str] = ("domain", "id")
) -> DataFrame:
    """Deduplicate like `deduplicate_by_max_value`, adding the input row count per key as `readings`."""
    daily = pack_daily_arrays(readings, series_keys, hourly_counts().alias("readings"))
    return explode_daily_arrays(daily, "readings")


def with_utc_day_and_hour(df: DataFrame) -> DataFrame:
    """Add the UTC `hour` of day and `day_start`, the timestamp minus that many hours."""
    with_hour = df.withColumn("hour", (epoch_hour() % 24).cast("int"))
    return with_hour.withColumn("day_start", add_hours(TIME_COL, -col("hour")))


def pack_daily_arrays(
    readings: DataFrame, series_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per series and UTC day, with the 24 hourly maxima in the `values` array.

    Feeds load a day at a time, so a task shuffles 1/24 of the rows it would when grouping by hour.
    Timestamps that are not on the hour get separate rows, with the same offset in `day_start`.
    """
    max_exprs = ", ".join(f"max(if(hour = {hour}, value, null))" for hour in range(24))
    grouped = with_utc_day_and_hour(readings).groupBy(*series_keys, "day_start")
    return grouped.agg(expr(f"array({max_exprs})").alias("values"), *extra_aggs)


def hourly_counts() -> Column:
    """Return an aggregate for `pack_daily_arrays` that counts the rows in each of the day's 24 hours."""
    count_exprs = ", ".join(f"count(if(hour = {hour}, 1, null))" for hour in range(24))
    return expr(f"array({count_exprs})")


def explode_daily_arrays(daily: DataFrame, *extra_array_cols: str) -> DataFrame:
    """Explode the output of `pack_daily_arrays` into one row per timestamp with a non-null value.

    `extra_array_cols` names additional array columns that have one element per hour.
    """
    passthrough_cols = daily.drop("day_start", "values", *extra_array_cols).columns
    extra_values = [get(name, "hour").alias(name) for name in extra_array_cols]
    return (
        daily.select("*", posexplode("values").alias("hour", "value"))
        .filter(col("value").isNotNull())
        .select(
            *passthrough_cols,
            add_hours("day_start", col("hour")).alias(TIME_COL),
            "value",
            *extra_values,
        )
    )


def explode_daily_arrays_sorted(daily: DataFrame) -> DataFrame:
    """Like `explode_daily_arrays` for series keyed by `id`, with each partition sorted by id and timestamp.

    Only daily rows are shuffled and sorted, and the calendar bounds their number per series. A day's
    rows for timestamps that are not on the hour are grouped first so that they can be interleaved.
    """
    date = floor(epoch_hour("day_start") / 24).alias("date")
    timestamp = add_hours("day_start", col("hour"))
    return (
        daily.repartition("id")
        .groupBy("id", date)
        .agg(sort_array(collect_list(struct("day_start", "values"))).alias("parts"))
        .sortWithinPartitions("id", "date")
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select("id", "hour", inline("parts"))
        .select("id", timestamp.alias(TIME_COL), get("values", "hour").alias("value"))
        .filter(col("value").isNotNull())
    )


def find_duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Return every `id` and timestamp with duplicate readings, possibly with some false positives.

    Each series and day is aggregated to a row count and two bitmasks of its hours, which identify
    the hours that occur twice. If any hour occurs more often, all hours present that day are returned.
    """
    grouped = with_utc_day_and_hour(readings).groupBy("id", "day_start")
    masks = grouped.agg(
        count("*").alias("readings"),
        expr("bit_or(shiftleft(1, hour))").alias("present"),
        expr("bit_xor(shiftleft(1, hour))").alias("odd"),
    )
    present_mask = col("present")
    even_mask = col("present").bitwiseXOR(col("odd"))
    at_most_twice = col("readings") == bit_count(present_mask) + bit_count(even_mask)
    return (
        masks.withColumn(
            "crowded", when(at_most_twice, even_mask).otherwise(present_mask)
        )
        .filter(col("crowded") != 0)
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(getbit("crowded", "hour") == 1)
        .select("id", add_hours("day_start", col("hour")).alias(TIME_COL))
    )
