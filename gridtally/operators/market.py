"""Market statistics, their impact on portfolios, and what-if scenarios.

Time-ordered operations run on zone-level data, with one row per zone and timestamp. Portfolio
hours are always joined on both zone and hour, so a zone with many portfolios is not a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    explode,
    last,
    lit,
    sequence,
    stddev_samp,
    when,
)

from gridtally.functions.local_time import (
    clock_hour,
    epoch_hour,
    is_weekend,
    month_end,
    is_full_hour,
)
from gridtally.functions.pricing import dual_price, settled_amount, imbalance_side
from gridtally.operators.reshape import stack, sum_or_zero, sums
from gridtally.operators.runs import time_runs
from gridtally.vocabulary import (
    LONG_LEG,
    MONTH_COL,
    NET_IMBALANCE,
    PORTFOLIO_KEY,
    PORTFOLIO_MONTH_KEY,
    PORTFOLIO_PNL,
    PORTFOLIO_SEGMENT_KEY,
    QUANTITY_COLUMN_BY_SEGMENT,
    SEGMENTS,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
    TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)


def summarize_prices(prices_df: DataFrame) -> DataFrame:
    """Compute monthly statistics per price series; peak is 08:00 to 20:00, Monday to Friday."""
    price = col("value")
    is_peak = ~is_weekend() & clock_hour().between(8, 19)
    return prices_df.groupBy(ZONE_COL, "name", month_end().alias(MONTH_COL)).agg(
        count("*").alias("hours"),
        count_if(price < 0).alias("negative_hours"),
        avg(price).alias("base_price"),
        avg(when(is_peak, price)).alias("peak_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        stddev_samp(price).alias("volatility"),
    )


def side_prices(zones_df: DataFrame) -> DataFrame:
    """Return the hourly prices for long and short positions; missing prices default to zero."""
    return zones_df.fillna(0.0, list(ZONE_ROLES)).select(
        *ZONE_HOUR_KEY,
        SYSTEM_IMBALANCE,
        dual_price(lit(1)).alias("long_price"),
        dual_price(lit(-1)).alias("short_price"),
    )


def find_imbalance_episodes(zones_df: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a zone was long, short or balanced."""
    hourly_df = zones_df.filter(is_full_hour() & col(SYSTEM_IMBALANCE).isNotNull())
    return time_runs(
        hourly_df.withColumn("side", imbalance_side(SYSTEM_IMBALANCE)),
        [ZONE_COL, "side"],
        1,
        F.sum(SYSTEM_IMBALANCE).alias("energy_mwh"),
        F.max(F.abs(SYSTEM_IMBALANCE)).alias("peak_mwh"),
    ).select(
        ZONE_COL, "first_hour", "last_hour", "side", "hours", "energy_mwh", "peak_mwh"
    )


def detect_price_spikes(
    zones_df: DataFrame, threshold: float = 6000.0, max_step_hours: int = 3
) -> DataFrame:
    """Sessionize the timestamps at which the imbalance price reached `threshold` into spikes."""
    high_price_df = zones_df.filter(col("imbalance") >= threshold)
    return time_runs(
        high_price_df,
        [ZONE_COL],
        max_step_hours,
        F.max("imbalance").alias("peak_price"),
    ).select(
        ZONE_COL,
        col("first_hour").alias("spike_start"),
        col("last_hour").alias("spike_end"),
        "peak_price",
    )


def compute_spike_exposure(hourly_df: DataFrame, spikes_df: DataFrame) -> DataFrame:
    """Compute each portfolio's net volume and P&L from the start to the end of each spike.

    Spikes are exploded to one row per overlapping hour, turning the range join into an equi-join.
    """
    spike_hours_df = spikes_df.withColumn(
        "hour", explode(sequence(epoch_hour("spike_start"), epoch_hour("spike_end")))
    )
    return (
        hourly_df.withColumn("hour", epoch_hour())
        .join(spike_hours_df, [ZONE_COL, "hour"])
        .filter(col(TIME_COL).between(col("spike_start"), col("spike_end")))
        .groupBy(ZONE_COL, "spike_start", "portfolio_id", "spike_end", "peak_price")
        .agg(
            count("*").alias("hours"),
            F.sum(NET_IMBALANCE).alias("net_mwh"),
            F.sum(PORTFOLIO_PNL).alias("pnl"),
        )
    )


def with_auction_price(zones_df: DataFrame) -> DataFrame:
    """Add `auction_price` in CZK, using the latest exchange rate as of the delivery time."""
    as_of_window = (
        Window.partitionBy(ZONE_COL)
        .orderBy(TIME_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exchange_rate = last("eur_czk", ignorenulls=True).over(as_of_window)
    return zones_df.withColumn("auction_price", col("spot_auction") * exchange_rate)


def compute_cost_vs_auction(hourly_df: DataFrame) -> DataFrame:
    """Compute the monthly cost of settling imbalances versus trading them at `auction_price`."""
    auction_price = col("auction_price")
    cost_exprs = {
        f"cost_{component}": col(quantity) * auction_price
        - col(f"pnl_balancing_{component}")
        for component, quantity in QUANTITY_COLUMN_BY_SEGMENT.items()
    }
    return hourly_df.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL)).agg(
        count(auction_price).alias("priced_hours"),
        count_if(auction_price.isNull()).alias("unpriced_hours"),
        *[sum_or_zero(cost).alias(name) for name, cost in cost_exprs.items()],
    )


def find_best_scaling(
    joined_df: DataFrame, percents: Sequence[int] = range(90, 111)
) -> DataFrame:
    """Find the scaling percentage for each forecast that minimizes cost against the auction.

    `joined_df` is the output of `settlement.join_zone_hours`, with missing values still null. All
    candidates are aggregated in a single pass; ties go to the one closest to 100.
    """
    priced_df = joined_df.fillna(0.0, list(ZONE_ROLES)).withColumns(
        {
            "long_loss": col("auction_price") - dual_price(lit(1)),
            "short_loss": col("auction_price") - dual_price(lit(-1)),
        }
    )
    columns_by_segment = {
        segment: {"forecast": f"vspot_{segment}", "actual": f"metering_{segment}"}
        for segment in SEGMENTS
    }
    forecast = col("forecast")
    actual = col("actual")
    long_loss = col("long_loss")
    short_loss = col("short_loss")

    def total_cost(percent: int):
        quantity = forecast * (percent / 100) - actual
        return F.sum(quantity * when(quantity > 0, long_loss).otherwise(short_loss))

    candidates = sorted(
        {100, *percents}, key=lambda percent: (abs(percent - 100), percent)
    )
    best_position = array_position("costs", array_min("costs")).cast("int")
    return (
        stack(
            priced_df,
            [*PORTFOLIO_KEY, long_loss, short_loss],
            "segment",
            columns_by_segment,
        )
        .dropna()
        .groupBy(*PORTFOLIO_SEGMENT_KEY)
        .agg(
            count("*").alias("hours"),
            array(*map(total_cost, candidates)).alias("costs"),
        )
        .select(
            *PORTFOLIO_SEGMENT_KEY,
            "hours",
            col("costs")[0].alias("base_cost"),
            array_min("costs").alias("best_cost"),
            element_at(lit(candidates), best_position).alias("best_percent"),
        )
    )


def compare_single_price(hourly_df: DataFrame) -> DataFrame:
    """Compare actual monthly P&L with the P&L of settling every quantity at the imbalance price."""
    monthly_df = hourly_df.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL)).agg(
        *sums(f"pnl_balancing_{component}" for component in QUANTITY_COLUMN_BY_SEGMENT),
        *[
            F.sum(col(quantity) * col("imbalance")).alias(f"single_{component}")
            for component, quantity in QUANTITY_COLUMN_BY_SEGMENT.items()
        ],
    )
    columns_by_component = {
        component: {
            "dual_pnl": f"pnl_balancing_{component}",
            "single_pnl": f"single_{component}",
        }
        for component in QUANTITY_COLUMN_BY_SEGMENT
    }
    return stack(
        monthly_df, PORTFOLIO_MONTH_KEY, "component", columns_by_component
    ).withColumn("difference", col("single_pnl") - col("dual_pnl"))


def compute_pooling_gain(hourly_df: DataFrame) -> DataFrame:
    """Compare each zone's monthly P&L as one netted balance group with separate settlement.

    Grouping sets aggregate by timestamp (pooled quantity) and by portfolio (the rest) in one pass.
    """
    zone_month_key = [ZONE_COL, MONTH_COL]
    timestamp_key = [TIME_COL, *ZONE_ROLES]
    is_portfolio_row = col("portfolio_id").isNotNull()
    return (
        hourly_df.withColumn(MONTH_COL, month_end())
        .groupingSets(
            [[*zone_month_key, *timestamp_key], [*zone_month_key, "portfolio_id"]],
            *zone_month_key,
            *timestamp_key,
            "portfolio_id",
        )
        .agg(
            *sums([NET_IMBALANCE, PORTFOLIO_PNL]),
            F.sum(F.abs(LONG_LEG) + F.abs(SHORT_LEG)).alias("gross"),
        )
        .groupBy(*zone_month_key)
        .agg(
            count("portfolio_id").alias("portfolios"),
            F.sum(when(is_portfolio_row, col("gross"))).alias("gross_mwh"),
            F.sum(when(~is_portfolio_row, F.abs(NET_IMBALANCE))).alias("pooled_mwh"),
            F.sum(when(is_portfolio_row, col(PORTFOLIO_PNL))).alias("separate_pnl"),
            F.sum(when(~is_portfolio_row, settled_amount(NET_IMBALANCE))).alias(
                "pooled_pnl"
            ),
        )
        .withColumn("gain", col("pooled_pnl") - col("separate_pnl"))
    )
