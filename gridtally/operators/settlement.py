"""Hourly settlement: pivot, join, price, and aggregate by month.

The order of three rules matters. An hour with no readings for an entire domain is dropped.
Missing series are filled with zero only in the remaining hours. The short leg is negated only
after conflicting readings have been resolved to their maximum.

Both shuffle keys include the timestamp, so a large zone or portfolio does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    get,
    inline,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from gridtally.functions import pricing
from gridtally.functions.local_time import add_hours, month_end
from gridtally.operators.readings import with_utc_day_and_hour
from gridtally.operators.reshape import pivot_max, sums
from gridtally.vocabulary import (
    MONTH_COL,
    NET_IMBALANCE,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_PNL,
    SEGMENTS,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
    TIME_COL,
    VOLUME_ROLES,
    ZONE_COL,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)

# Label columns that readings need before they can be pivoted.
VOLUME_LABELS = (*PORTFOLIO_KEY, "role")
ZONE_LABELS = (ZONE_COL, "role")


def pivot_volumes(
    readings: DataFrame, roles: Sequence[str] = VOLUME_ROLES
) -> DataFrame:
    """Pivot to one row per portfolio and timestamp with each role's maximum, or null if missing."""
    return pivot_max(readings, PORTFOLIO_HOUR_KEY, "role", roles)


def pivot_zones(readings: DataFrame, roles: Sequence[str] = ZONE_ROLES) -> DataFrame:
    """Pivot to one row per zone and timestamp with the maximum of each market or price role."""
    return pivot_max(readings, ZONE_HOUR_KEY, "role", roles)


def has_price() -> Column:
    """Return whether at least one of the two prices is non-null."""
    return col("imbalance").isNotNull() | col("counter_imbalance").isNotNull()


def can_settle() -> Column:
    """Return whether a zone hour has both the system imbalance and a price."""
    return col(SYSTEM_IMBALANCE).isNotNull() & has_price()


def join_zone_hours(
    volumes: DataFrame, zones: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join portfolio hours to the zone hours that can be settled, preserving nulls."""
    joined = volumes.join(zones.filter(can_settle()), [*ZONE_HOUR_KEY, *extra_keys])
    leading_cols = [*PORTFOLIO_HOUR_KEY, *ZONE_ROLES, *VOLUME_ROLES]
    return joined.select(
        *leading_cols, *[name for name in joined.columns if name not in leading_cols]
    )


def pack_zone_days(zones: DataFrame) -> DataFrame:
    """Collect the hours that can be settled into an `hours` array per zone and UTC day."""
    hours = collect_list(struct("hour", *ZONE_ROLES)).alias("hours")
    return (
        with_utc_day_and_hour(zones.filter(can_settle()))
        .groupBy(ZONE_COL, "day_start")
        .agg(hours)
    )


def join_zone_days(volume_days: DataFrame, zone_days: DataFrame) -> DataFrame:
    """Compute `join_zone_hours` from labelled `pack_daily_arrays` and `pack_zone_days` output.

    Volumes are pivoted and joined at daily grain, and exploded to hours after the last shuffle.
    """

    def elementwise_max(role: str) -> Column:
        arrays_sql = f"collect_list(if(role = '{role}', values, null))"
        merge_sql = "(one, other) -> zip_with(one, other, (x, y) -> greatest(x, y))"
        return expr(
            f"reduce(slice({arrays_sql}, 2, size({arrays_sql})), get({arrays_sql}, 0), {merge_sql})"
        ).alias(role)

    return (
        volume_days.groupBy(*PORTFOLIO_KEY, "day_start")
        .agg(*map(elementwise_max, VOLUME_ROLES))
        .join(zone_days, [ZONE_COL, "day_start"])
        .select("*", inline("hours"))
        .select(
            *PORTFOLIO_KEY,
            add_hours("day_start", col("hour")).alias(TIME_COL),
            *ZONE_ROLES,
            *[get(role, "hour").alias(role) for role in VOLUME_ROLES],
        )
        .dropna("all", subset=VOLUME_ROLES)
    )


def fill_missing_zero(joined: DataFrame) -> DataFrame:
    """Fill null quantities and prices with zero."""
    roles = (*ZONE_ROLES, *VOLUME_ROLES)
    return joined.withColumns({role: coalesce(role, lit(0.0)) for role in roles})


def negate_short_leg(volumes: DataFrame) -> DataFrame:
    """Negate the stored short leg, which represents a negative quantity."""
    return volumes.withColumn(SHORT_LEG, pricing.signed_short_leg())


def prepare_settlement_inputs(joined: DataFrame) -> DataFrame:
    """Return the eleven non-null settlement inputs for each joined hour."""
    return negate_short_leg(fill_missing_zero(joined))


def with_settlement_results(inputs: DataFrame) -> DataFrame:
    """Add the segment deviations, the portfolio and segment P&L, and the net imbalance."""
    deviations = {segment: pricing.deviation(segment) for segment in SEGMENTS}
    return inputs.withColumns(
        {
            **{f"deviation_{segment}": value for segment, value in deviations.items()},
            PORTFOLIO_PNL: pricing.portfolio_amount(),
            **{
                f"pnl_balancing_{segment}": pricing.settled_amount(value)
                for segment, value in deviations.items()
            },
            NET_IMBALANCE: pricing.net_imbalance(),
        }
    )


def settle(
    volumes: DataFrame, zones: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute hourly settlement from the output of `pivot_volumes` and `pivot_zones`."""
    return with_settlement_results(
        prepare_settlement_inputs(join_zone_hours(volumes, zones, extra_keys))
    )


def sum_pnl_by_month(hourly: DataFrame) -> DataFrame:
    """Sum the four P&L columns per portfolio and local month that has settled hours."""
    return hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL)).agg(
        *sums(PNL_COLUMNS)
    )


def fill_empty_months(monthly: DataFrame) -> DataFrame:
    """Add zero-filled rows for missing months between a portfolio's first and last month."""
    return fill_calendar(monthly, MONTH_COL, "month", PNL_COLUMNS)


def monthly_pnl(hourly: DataFrame) -> DataFrame:
    """Sum the four P&L columns per portfolio and local month, zero-filling missing months."""
    return fill_empty_months(sum_pnl_by_month(hourly))


def monthly_statement(hourly: DataFrame) -> DataFrame:
    """Return `monthly_pnl` with the number of settled `hours`."""
    grouped = hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL))
    totals = grouped.agg(count("*").alias("hours"), *sums(PNL_COLUMNS))
    return fill_calendar(totals, MONTH_COL, "month", ("hours", *PNL_COLUMNS))


def fill_calendar(
    df: DataFrame, period_col: str, unit: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each portfolio's missing days or month ends, with `value_cols` set to zero.

    Each row is exploded into the periods up to the next row, so the input is scanned only once.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*PORTFOLIO_KEY).orderBy(period_col)
    )
    step = col("step")
    if unit == "month":
        num_periods = months_between(next_period, period_col).cast("int")
        period_date = last_day(add_months(period_col, step))
    else:
        num_periods = datediff(next_period, period_col)
        period_date = date_add(period_col, step)
    return (
        df.withColumn("span", coalesce(num_periods, lit(1)))
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *PORTFOLIO_KEY,
            period_date.alias(period_col),
            *[
                when(step == 0, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ],
        )
    )
