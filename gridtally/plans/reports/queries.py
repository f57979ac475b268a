"""Reports and chart data derived from the hourly settlement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.local_time import Instant, TimeRange
from gridtally.operators import charts, results, sketches
from gridtally.plans.settlement.queries import pnl_monthly, settle
from gridtally.plans.views import CHART_RANGE, DEFAULT_AS_OF, Views


def slice_time_range(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = DEFAULT_AS_OF,
    shown: TimeRange | None = CHART_RANGE,
) -> DataFrame:
    """Return the settled hours within a time range, inclusive of both bounds."""
    views = Views(spark, data_dir, as_of)
    return views.settled_hours(shown or views.recent_hours())


def hourly_panel_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = DEFAULT_AS_OF,
    shown: TimeRange | None = CHART_RANGE,
    panels: Mapping[str, Sequence[str]] = charts.PANELS,
    units: Sequence[str] = charts.PANEL_UNITS,
) -> DataFrame:
    """Return line chart data with each panel's series and units over a time range."""
    views = Views(spark, data_dir, as_of)
    shown = shown or views.recent_hours()
    return charts.hourly_panels(views.settled_hours(shown), shown, panels, units)


def monthly_series_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = DEFAULT_AS_OF,
    column: str = "pnl_balancing_b2c",
) -> DataFrame:
    """Return bar chart data with the monthly totals of one of the four P&L columns."""
    return charts.monthly_bars(pnl_monthly(spark, data_dir, as_of), column)


def panel_downsample(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Downsample the portfolio panel to four points per week over the full reporting window."""
    return charts.weekly_extremes(settle(spark, data_dir, as_of))


def pnl_rollup(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up P&L by portfolio and zone, with monthly, quarterly, yearly and all-time totals."""
    return results.rollup(settle(spark, data_dir, as_of))


def pnl_daily_running(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily portfolio P&L with running totals and drawdown."""
    return results.with_running_totals(
        results.daily_pnl(settle(spark, data_dir, as_of))
    )


def pnl_by_regime(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate volume and P&L by whether the portfolio and the grid were long or short."""
    return results.summarize_by_regime(settle(spark, data_dir, as_of))


def segment_reconciliation(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile each portfolio's monthly P&L with the sum of its segments."""
    return results.reconcile_segments(settle(spark, data_dir, as_of))


def worst_hours(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the five costliest hours per portfolio and month, with their market conditions."""
    return results.get_costliest_hours(settle(spark, data_dir, as_of))


def portfolio_ranking(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Rank portfolios within each zone and month by P&L per metered MWh."""
    return results.rank_portfolios(settle(spark, data_dir, as_of))


def deviation_profile(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Profile each segment's deviations and losses by hour of the week."""
    return results.compute_weekly_profile(settle(spark, data_dir, as_of))


def approx_pnl_quantiles(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of hourly portfolio P&L, per zone and month."""
    return sketches.estimate_pnl_quantiles(settle(spark, data_dir, as_of))
