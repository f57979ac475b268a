"""Audit a settlement run by assigning an outcome to every input row.

A row gets the first matching outcome, in this order: `other_file`, `unreadable_time` or
`missing_time`, `unselected`, `outside_window`, `unreadable_value` or `missing_value`, `unsettled`,
`accepted`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, isnull, lit, when

from gridtally.functions.cells import is_missing, parse_number, parse_timestamp
from gridtally.functions.local_time import TimeRange
from gridtally.operators.readings import (
    pack_daily_arrays,
    hourly_counts,
    parse_observation_values,
)
from gridtally.operators.reshape import union_all
from gridtally.operators.revisions import index_hours
from gridtally.sources.layouts import Domain
from gridtally.vocabulary import (
    DAY_COL,
    PORTFOLIO_KEY,
    SYSTEM_MEASURE,
    TIME_COL,
    ZONE_COL,
)

# The outcome that aborts a run in strict mode.
BLOCKING_OUTCOME = "unreadable_time"

_ZONE_DAY_KEY = [ZONE_COL, "day_start"]


def _parse_error_reason(kind: str, raw_column: str, parsed: Column | str) -> Column:
    reason = when(is_missing(raw_column), f"missing_{kind}").otherwise(
        f"unreadable_{kind}"
    )
    return when(isnull(parsed), reason)


def _outside_window_reason(window: TimeRange) -> Column:
    return when(~window.contains(), "outside_window")


def aggregate_daily_observations(
    observations: DataFrame, domain: Domain, window: TimeRange
) -> DataFrame:
    """Compute the daily aggregates for both settlement and its audit in a single pass.

    Rows with a null `flaw` hold the `pack_daily_arrays` output for the window's readings, plus
    hourly `counts` and a `present` bitmask of the hours with data. The remaining rows count each
    series' rejected rows by `flaw`.
    """
    reject_reason = coalesce(
        _parse_error_reason("time", "time_text", TIME_COL),
        _outside_window_reason(window),
        _parse_error_reason("value", "value_text", "value"),
    )
    parsed = parse_observation_values(observations, domain).withColumn(
        "flaw", reject_reason
    )
    return pack_daily_arrays(
        parsed.withColumn(TIME_COL, when(isnull("flaw"), col(TIME_COL))),
        ["id", "flaw"],
        hourly_counts().alias("counts"),
        expr("bit_or(shiftleft(1, hour))").alias("present"),
        count("*").alias("n_rows"),
    )


def select_accepted_days(
    daily_aggregates: DataFrame, series: DataFrame, labels: tuple[str, ...]
) -> DataFrame:
    """Join the valid daily rows to each distinct combination of their series' `labels`."""
    return daily_aggregates.filter(isnull("flaw")).join(
        series.select("id", *labels).distinct(), "id"
    )


def extract_outcomes(
    extracts: DataFrame, window: TimeRange, files: Mapping[str, str]
) -> DataFrame:
    value_column = SYSTEM_MEASURE.source_id
    outcome = coalesce(
        when(~col("file_name").isin(*files), "other_file"),
        _parse_error_reason("time", "den", DAY_COL),
        _outside_window_reason(window),
        _parse_error_reason("value", value_column, parse_number(value_column)),
        lit("accepted"),
    )
    return index_hours(extracts, files).select(
        outcome.alias("outcome"), lit(1).alias("n_rows")
    )


def catalog_outcomes(catalog: DataFrame, series: DataFrame) -> DataFrame:
    """Assign outcomes to catalog rows, validating `timestamp` only if that column exists."""
    has_timestamp = "timestamp" in catalog.columns
    reject_reason = (
        _parse_error_reason("time", "timestamp", parse_timestamp("timestamp"))
        if has_timestamp
        else lit(None)
    )
    rows = catalog.select(
        "id", reject_reason.cast("string").alias("flaw"), lit(1).alias("n_rows")
    )
    return observation_outcomes(rows, series)


def observation_outcomes(row_counts: DataFrame, series: DataFrame) -> DataFrame:
    selected = series.select("id", lit(True).alias("is_selected")).distinct()
    outcome = coalesce(
        when(col("flaw").endswith("_time"), col("flaw")),
        when(isnull("is_selected"), "unselected"),
        col("flaw"),
        lit("accepted"),
    )
    per_series = row_counts.groupBy("id", "flaw").agg(F.sum("n_rows").alias("n_rows"))
    return per_series.join(selected, "id", "left").select(
        outcome.alias("outcome"), "n_rows"
    )


def volume_outcomes(
    daily_aggregates: DataFrame, series: DataFrame, zone_days: DataFrame
) -> DataFrame:
    """Like `observation_outcomes`, but readings that none of their zones settle are `unsettled`."""
    unsettled_count_expr = " + ".join(
        f"counts[{hour}] * (1 - getbit(settled, {hour}))" for hour in range(24)
    )
    reclassify_expr = (
        "stack(2, 'unsettled', missed, 'accepted', -missed) AS (outcome, n_rows)"
    )
    adjustments = (
        _with_settled_mask(
            select_accepted_days(daily_aggregates, series, (ZONE_COL,)), zone_days
        )
        .groupBy("id", "day_start", "counts")
        .agg(bit_or("settled").alias("settled"))
        .selectExpr(f"{unsettled_count_expr} AS missed")
        .selectExpr(reclassify_expr)
    )
    return observation_outcomes(daily_aggregates, series).unionByName(adjustments)


def count_outcomes(outcomes_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per source and outcome, omitting zero counts."""
    return (
        union_all(
            df.withColumn("source", lit(name))
            for name, df in outcomes_by_source.items()
        )
        .groupBy("source", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > 0)
        .withColumn("blocking", col("outcome") == BLOCKING_OUTCOME)
    )


def unsettled_hours(
    daily_aggregates: DataFrame, series: DataFrame, zone_days: DataFrame
) -> DataFrame:
    """Count the hours that have a reading but cannot be settled, per portfolio and zone."""
    grouped = select_accepted_days(daily_aggregates, series, PORTFOLIO_KEY).groupBy(
        *PORTFOLIO_KEY, "day_start"
    )
    return (
        _with_settled_mask(grouped.agg(bit_or("present").alias("present")), zone_days)
        .groupBy(*PORTFOLIO_KEY)
        .agg(expr("sum(bit_count(present & ~settled))").alias("unsettled_hours"))
    )


def _with_settled_mask(days: DataFrame, zone_days: DataFrame) -> DataFrame:
    """Add `settled`, a bitmask of the hours of the day that the zone can settle."""
    hour_mask = expr(
        "aggregate(hours.hour, 0, (bits, hour) -> bits | shiftleft(1, hour))"
    )
    masks = zone_days.select(*_ZONE_DAY_KEY, hour_mask.alias("settled"))
    return days.join(masks, _ZONE_DAY_KEY, "left").fillna(0, "settled")
