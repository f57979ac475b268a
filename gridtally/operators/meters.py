"""Data quality checks and imputation for metered volumes.

All operators start from the pivoted volumes, which have one row per portfolio and timestamp in the
reporting window. The window therefore bounds the row count per meter, even if a feed has duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    try_divide,
    when,
)

from gridtally.functions.local_time import (
    add_hours,
    clock_hour,
    hours_between,
    is_weekend,
    is_full_hour,
)
from gridtally.functions.pricing import round_for_comparison, settled_amount
from gridtally.operators.reshape import pivot_max, stack, sum_or_zero
from gridtally.operators.runs import time_runs
from gridtally.vocabulary import (
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_MONTH_KEY,
    PORTFOLIO_SEGMENT_KEY,
    SEGMENTS,
    TIME_COL,
)

METER_ROLES = tuple(f"metering_{segment}" for segment in SEGMENTS)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826


def unpivot_meter_values(volumes: DataFrame) -> DataFrame:
    """Unpivot to one row per portfolio, segment and timestamp with a non-null metered `value`."""
    cases = {segment: {"value": role} for segment, role in zip(SEGMENTS, METER_ROLES)}
    return stack(volumes, PORTFOLIO_HOUR_KEY, "segment", cases).filter(
        col("value").isNotNull()
    )


def detect_flatlines(meters: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find stuck meters that report the same non-zero volume for at least `min_hours` consecutive hours.

    A volume that differs from both adjacent rows is a run of length one. These rows are filtered
    out before grouping, where each would otherwise form its own group.
    """
    value = col("value")
    meter_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY).orderBy(TIME_COL)
    candidates = meters.filter(is_full_hour() & (value != 0))
    if min_hours > 1:
        is_repeated = (lag(value).over(meter_window) == value) | (
            lead(value).over(meter_window) == value
        )
        candidates = candidates.withColumn("repeats", is_repeated).filter("repeats")
    return (
        time_runs(candidates, [*PORTFOLIO_SEGMENT_KEY, "value"], 1)
        .filter(col("hours") >= min_hours)
        .select(*PORTFOLIO_SEGMENT_KEY, "first_hour", "last_hour", "hours", "value")
    )


def detect_outliers(
    meters: DataFrame, threshold: float = 5.0, min_values: int = 8
) -> DataFrame:
    """Find volumes far from the meter's median for the same clock hour and day type (weekday or weekend).

    The score is a robust z-score based on the median absolute deviation, so the outliers
    themselves cannot inflate the scale.
    """
    peer_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY, "clock_hour", "weekend")
    deviation = col("value") - col("typical")
    return (
        meters.withColumns({"clock_hour": clock_hour(), "weekend": is_weekend()})
        .withColumns(
            {
                "typical": median("value").over(peer_window),
                "size": count("*").over(peer_window),
            }
        )
        .withColumn("spread", median(F.abs(deviation)).over(peer_window))
        .withColumn("score", try_divide(deviation, _MAD_SCALE * col("spread")))
        .filter(
            (col("size") >= min_values)
            & (round_for_comparison(F.abs("score")) > threshold)
        )
        .select(*PORTFOLIO_SEGMENT_KEY, TIME_COL, "value", "typical", "spread", "score")
    )


def interpolate_gaps(meters: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate an estimate for each missing hour in gaps of up to `max_hours`."""
    meter_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY).orderBy(TIME_COL)
    step = col("step")
    gap_hours = col("gap_hours")
    return (
        meters.filter(is_full_hour())
        .withColumns(
            {
                "gap_hours": hours_between(
                    TIME_COL, lead(TIME_COL).over(meter_window)
                ).cast("int")
                - 1,
                "rise": lead("value").over(meter_window) - col("value"),
            }
        )
        .filter(gap_hours.between(1, max_hours))
        .withColumn("step", explode(sequence(lit(1), gap_hours)))
        .select(
            *PORTFOLIO_SEGMENT_KEY,
            add_hours(TIME_COL, step).alias(TIME_COL),
            (col("value") + col("rise") * step / (gap_hours + 1)).alias("estimate"),
            gap_hours,
        )
    )


def fill_with_estimates(volumes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Fill null meter values from `estimates` and flag them in `estimated_<segment>`."""
    estimate_cols = {segment: f"estimated_{segment}" for segment in SEGMENTS}
    estimate_values = estimates.withColumnRenamed("estimate", "value")
    filled = {
        role: coalesce(role, name)
        for role, name in zip(METER_ROLES, estimate_cols.values())
    }
    flags = {name: isnotnull(name) for name in estimate_cols.values()}
    pivoted = pivot_max(estimate_values, PORTFOLIO_HOUR_KEY, "segment", estimate_cols)
    return volumes.join(pivoted, list(PORTFOLIO_HOUR_KEY), "left").withColumns(
        filled | flags
    )


def compute_estimation_effect(hourly: DataFrame) -> DataFrame:
    """Compare each segment's monthly PnL using the flagged estimates against using zeros instead."""
    cases = {
        segment: {
            "is_estimate": f"estimated_{segment}",
            "metered": f"metering_{segment}",
            "after": f"pnl_balancing_{segment}",
            "unmetered": settled_amount(f"vspot_{segment}"),
        }
        for segment in SEGMENTS
    }
    is_estimate = col("is_estimate")
    pnl_before = when(is_estimate, col("unmetered")).otherwise(col("after"))
    return (
        stack(hourly, PORTFOLIO_MONTH_KEY, "segment", cases)
        .groupBy(*PORTFOLIO_MONTH_KEY, "segment")
        .agg(
            count("*").alias("hours"),
            count_if(is_estimate).alias("estimated_hours"),
            sum_or_zero(when(is_estimate, col("metered"))).alias("estimated_mwh"),
            F.sum(pnl_before).alias("pnl_before"),
            F.sum("after").alias("pnl_after"),
            F.sum(col("after") - pnl_before).alias("difference"),
        )
    )
