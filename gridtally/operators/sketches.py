"""Approximate aggregations using bounded-size sketches, built per task and merged after a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from gridtally.functions.local_time import local_day, month_end
from gridtally.vocabulary import MONTH_COL, PORTFOLIO_PNL, TIME_COL, ZONE_COL

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000

# 2 ** 15 registers take 16 KB and have a standard error of 0.6 percent.
_HLL_BITS = 15

# The frequent-items sketch's count error is below 3.5 / _MAX_TRACKED_SERIES of the total rows.
_MAX_TRACKED_SERIES = 3000


def estimate_pnl_quantiles(hourly: DataFrame) -> DataFrame:
    """Estimate tail quantiles and the median of hourly portfolio P&L per month, by zone and overall."""
    estimates = percentile_approx(
        PORTFOLIO_PNL, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        hourly.withColumn(MONTH_COL, month_end())
        .groupingSets([[ZONE_COL, MONTH_COL], [MONTH_COL]], ZONE_COL, MONTH_COL)
        .agg(count("*").alias("hours"), estimates.alias("estimates"))
        .select(
            when(col(ZONE_COL).isNull(), "total").otherwise("zone").alias("scope"),
            ZONE_COL,
            MONTH_COL,
            "hours",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def daily_arrivals(readings: DataFrame) -> DataFrame:
    """Count readings and build HLL sketches of series and series hours per local load date."""
    return readings.groupBy(local_day("loaded_at").alias("load_day")).agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64("id"), _HLL_BITS).alias("series"),
        hll_sketch_agg(xxhash64("id", TIME_COL), _HLL_BITS).alias("series_hours"),
    )


def estimate_distinct_arrivals(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_arrivals` into approximate distinct counts per day, per month and overall."""
    period = (
        when(col("load_day").isNotNull(), "day")
        .when(col("load_month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        daily_sketches.withColumn("load_month", trunc("load_day", "month"))
        .rollup("load_month", "load_day")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
            hll_sketch_estimate(hll_union_agg("series_hours")).alias(
                "approx_series_hours"
            ),
        )
        .select(
            period.alias("period"),
            coalesce("load_day", "load_month").alias("period_start"),
            "readings",
            "approx_series",
            "approx_series_hours",
        )
    )


def find_heavy_hitter_series(
    observations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the series that account for more than `min_share` of the rows in each load month.

    The sketch's error bound is deterministic, so a cutoff at 75% of `min_share` returns every
    such series and none below half of `min_share`.
    """
    if not 14 / _MAX_TRACKED_SERIES <= min_share <= 1:
        raise ValueError(
            f"A share of {min_share} is outside what the sketch can tell apart"
        )
    top_k = expr(f"approx_top_k(id, {int(2 / min_share) + 1}, {_MAX_TRACKED_SERIES})")
    return (
        observations.filter(col("id").isNotNull())
        .groupBy(month_end("loaded_at").alias(MONTH_COL))
        .agg(count("*").alias("month_rows"), top_k.alias("frequent"))
        .select(MONTH_COL, "month_rows", inline("frequent").alias("id", "approx_rows"))
        .filter(col("approx_rows") > 0.75 * min_share * col("month_rows"))
        .select(MONTH_COL, "id", "month_rows", "approx_rows")
    )
