"""Reports over the hourly settlement, whether freshly computed or read from a stored table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    trunc,
    unix_date,
    when,
)

from gridtally.functions.local_time import clock_hour, local_day, month_end, weekday
from gridtally.functions.pricing import (
    round_for_comparison,
    segments_amount,
    settled_amount,
    imbalance_side,
)
from gridtally.operators.reshape import stack, sums
from gridtally.operators.skew import with_rank
from gridtally.session import checkpoint
from gridtally.vocabulary import (
    DAY_COL,
    LONG_LEG,
    MONTH_COL,
    NET_IMBALANCE,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_MONTH_KEY,
    PORTFOLIO_PNL,
    SEGMENTS,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
    TIME_COL,
    ZONE_COL,
)


def rollup(hourly: DataFrame) -> DataFrame:
    """Roll up PnL per portfolio, zone and overall, for each month, quarter, year and all time.

    Hours are pre-aggregated by month, so only monthly rows are expanded into the twelve subtotals.
    """
    metric_cols = ["hours", *PNL_COLUMNS]
    monthly = hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL)).agg(
        count("*").alias("hours"), *sums(PNL_COLUMNS)
    )
    periods = {
        **{
            unit: {"period_start": trunc(MONTH_COL, unit)}
            for unit in ("month", "quarter", "year")
        },
        "all": {"period_start": lit(None).cast("date")},
    }
    period_key = ["period", "period_start"]
    scope = (
        when(col(ZONE_COL).isNull(), "total")
        .when(col("portfolio_id").isNull(), "zone")
        .otherwise("portfolio")
    )
    return (
        stack(monthly, [*PORTFOLIO_KEY, *metric_cols], "period", periods)
        .groupingSets(
            [[*period_key, *PORTFOLIO_KEY], [*period_key, ZONE_COL], period_key],
            *period_key,
            *PORTFOLIO_KEY,
        )
        .agg(*sums(metric_cols))
        .select(
            scope.alias("scope"),
            "period",
            ZONE_COL,
            "portfolio_id",
            "period_start",
            *metric_cols,
        )
    )


def daily_pnl(hourly: DataFrame) -> DataFrame:
    """Sum portfolio PnL into `pnl` for each local day with settled hours."""
    return hourly.groupBy(*PORTFOLIO_KEY, local_day().alias(DAY_COL)).agg(
        F.sum(PORTFOLIO_PNL).alias("pnl")
    )


def with_running_totals(daily: DataFrame) -> DataFrame:
    """Add month-to-date, year-to-date, trailing 7-day and cumulative PnL, plus drawdown."""
    day_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("day_number")

    def sum_period_to_date(unit: str):
        period_window = Window.partitionBy(
            *PORTFOLIO_KEY, trunc(DAY_COL, unit)
        ).orderBy("day_number")
        return F.sum("pnl").over(period_window)

    peak = greatest(F.max("cumulative").over(day_window), lit(0.0))
    return (
        daily.withColumn("day_number", unix_date(DAY_COL))
        .withColumns(
            {
                "last_7_days": F.sum("pnl").over(day_window.rangeBetween(-6, 0)),
                "cumulative": F.sum("pnl").over(day_window),
            }
        )
        .withColumn("drawdown", peak - col("cumulative"))
        .select(
            *PORTFOLIO_KEY,
            DAY_COL,
            "pnl",
            sum_period_to_date("month").alias("month_to_date"),
            sum_period_to_date("year").alias("year_to_date"),
            "last_7_days",
            "cumulative",
            "drawdown",
        )
    )


def value_at_risk(
    daily: DataFrame, lookback_days: int = 60, min_days: int = 14, tail_percent: int = 5
) -> DataFrame:
    """Compute each day's historical value at risk and expected shortfall from the preceding days."""
    day_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy(unix_date(DAY_COL))
    history = collect_list("pnl").over(day_window.rangeBetween(-lookback_days, -1))
    tail_size = ceil(col("history_days") * tail_percent / 100).cast("int")
    threshold = array_max("tail")
    tail_total = aggregate("tail", lit(0.0), lambda acc, pnl: acc + pnl)
    return (
        daily.withColumn("history", history)
        .withColumn("history_days", array_size("history").cast("long"))
        .filter(col("history_days") >= min_days)
        .withColumn("tail", F.slice(sort_array("history"), 1, tail_size))
        .select(
            *PORTFOLIO_KEY,
            DAY_COL,
            "pnl",
            "history_days",
            (0.0 - threshold).alias("value_at_risk"),
            (0.0 - tail_total / tail_size).alias("expected_shortfall"),
            (round_for_comparison("pnl") < round_for_comparison(threshold)).alias(
                "breached"
            ),
        )
    )


def summarize_by_regime(hourly: DataFrame) -> DataFrame:
    """Aggregate monthly volume and PnL of each segment and leg by its own and the system's imbalance side."""
    quantity_cols = {
        **{segment: f"deviation_{segment}" for segment in SEGMENTS},
        "long_leg": LONG_LEG,
        "short_leg": SHORT_LEG,
    }
    cases = {
        component: {"quantity_mwh": quantity, "pnl": settled_amount(quantity)}
        for component, quantity in quantity_cols.items()
    }
    labelled = hourly.withColumns(
        {MONTH_COL: month_end(), "system_side": imbalance_side(SYSTEM_IMBALANCE)}
    )
    return (
        stack(labelled, [*PORTFOLIO_MONTH_KEY, "system_side"], "component", cases)
        .filter(col("quantity_mwh") != 0)
        .withColumn("side", imbalance_side("quantity_mwh"))
        .groupBy(*PORTFOLIO_MONTH_KEY, "component", "side", "system_side")
        .agg(count("*").alias("hours"), *sums(["quantity_mwh", "pnl"]))
        .withColumn("average_price", col("pnl") / col("quantity_mwh"))
    )


def reconcile_segments(hourly: DataFrame) -> DataFrame:
    """Reconcile total segment PnL to portfolio PnL through netting, volume and leg effects.

    Netting the segments changes the price; the metered net imbalance differs from their netted
    deviation; and the portfolio's two legs are priced separately rather than as one net position.
    """
    segments_pnl = segments_amount()
    netted_pnl = settled_amount(
        sum(col(f"deviation_{segment}") for segment in SEGMENTS)
    )
    net_imbalance_pnl = settled_amount(NET_IMBALANCE)
    portfolio_pnl = col(PORTFOLIO_PNL)
    return hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL)).agg(
        F.sum(segments_pnl).alias("segments_pnl"),
        F.sum(netted_pnl - segments_pnl).alias("netting_effect"),
        F.sum(net_imbalance_pnl - netted_pnl).alias("volume_effect"),
        F.sum(portfolio_pnl - net_imbalance_pnl).alias("leg_effect"),
        F.sum(portfolio_pnl).alias("portfolio_pnl"),
    )


def get_costliest_hours(hourly: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` lowest-PnL hours per portfolio and month; each task also applies the limit locally."""
    rank_window = Window.partitionBy(*PORTFOLIO_MONTH_KEY).orderBy(
        round_for_comparison(PORTFOLIO_PNL), TIME_COL
    )
    output_cols = [
        TIME_COL,
        PORTFOLIO_PNL,
        NET_IMBALANCE,
        SYSTEM_IMBALANCE,
        "imbalance",
        "counter_imbalance",
    ]
    return (
        hourly.withColumn(MONTH_COL, month_end())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select(*PORTFOLIO_MONTH_KEY, "place", *output_cols)
    )


def rank_portfolios(hourly: DataFrame) -> DataFrame:
    """Rank each zone's portfolios by monthly PnL per metered MWh, including the previous month's rank."""
    metered_volume = sum(F.abs(f"metering_{segment}") for segment in SEGMENTS)
    monthly = checkpoint(
        hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL))
        .agg(
            F.sum(metered_volume).alias("volume_mwh"), F.sum(PORTFOLIO_PNL).alias("pnl")
        )
        .filter(col("volume_mwh") > 0)
        .withColumn("pnl_per_mwh", col("pnl") / col("volume_mwh"))
        .withColumn("score", round_for_comparison("pnl_per_mwh"))
    )
    month_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy(MONTH_COL)
    is_consecutive = lag(MONTH_COL).over(month_window) == date_sub(
        trunc(MONTH_COL, "month"), 1
    )
    return (
        with_rank(monthly, [ZONE_COL, MONTH_COL], "score")
        .select(
            *PORTFOLIO_MONTH_KEY, "volume_mwh", "pnl", "pnl_per_mwh", "place", "peers"
        )
        .withColumn(
            "previous_place", when(is_consecutive, lag("place").over(month_window))
        )
    )


def compute_weekly_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate each segment's deviation and PnL by weekday and clock hour."""
    slot_cols = ["weekday", "clock_hour"]
    with_slots = hourly.withColumns({"weekday": weekday(), "clock_hour": clock_hour()})
    cases = {
        segment: {
            "deviation": f"deviation_{segment}",
            "pnl": f"pnl_balancing_{segment}",
        }
        for segment in SEGMENTS
    }
    return (
        stack(with_slots, [*PORTFOLIO_KEY, *slot_cols], "segment", cases)
        .groupBy(*PORTFOLIO_KEY, "segment", *slot_cols)
        .agg(
            count("*").alias("hours"),
            avg("deviation").alias("mean_deviation"),
            avg(F.abs("deviation")).alias("mean_abs_deviation"),
            F.sum("pnl").alias("pnl"),
            avg((col("deviation") > 0).cast("int")).alias("long_share"),
        )
    )
