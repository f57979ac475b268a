"""Individual settlement steps exposed as queries, for tracing how an amount was calculated."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions import pricing
from gridtally.functions.local_time import Instant, clock_hour, local_day
from gridtally.operators import catalog, reshape, settlement
from gridtally.plans.settlement.queries import align_hours
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.sources.layouts import DOMAINS, VOLUMES
from gridtally.vocabulary import (
    DAY_COL,
    LONG_LEG,
    NET_IMBALANCE,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_PNL,
    ROLE_BY_SERIES_NAME,
    SEGMENT_PNL_COLUMNS,
    SEGMENTS,
    SERIES_FILTERS,
    SERIES_HOUR_KEY,
    SHORT_LEG,
    TIME_COL,
    VOLUME_ROLES,
    ZONE_ROLES,
)

_SERIES_NAME_KEY = (*PORTFOLIO_KEY, "name")
_DEVIATION_COLUMNS = tuple(f"deviation_{segment}" for segment in SEGMENTS)


def parse_timestamp_tz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time string with its parsed timestamp, local day and hour, and row count."""
    time_counts = (
        Views(spark, data_dir)
        .cells(*DOMAINS)
        .groupBy("domain", "time_text", TIME_COL)
        .count()
    )
    calendar_columns = {DAY_COL: local_day(), "clock_hour": clock_hour()}
    return time_counts.withColumnRenamed("count", "n_rows").withColumns(
        calendar_columns
    )


def filter_reporting_window(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the readings from 1 January of the previous year until `as_of`."""
    views = Views(spark, data_dir, as_of)
    return views.readings(*DOMAINS, during=views.window).select(
        *SERIES_HOUR_KEY, "value"
    )


def filter_catalog(
    spark: SparkSession,
    data_dir: str,
    allowed: catalog.CatalogFilter = SERIES_FILTERS["portfolio"],
) -> DataFrame:
    """Return the portfolio catalog rows that match a filter, unchanged."""
    return catalog.filter_catalog(
        Views(spark, data_dir).table(VOLUMES.catalog), allowed
    )


def join_catalog_series(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Join the selected series' readings in the reporting window to their portfolio, zone and name."""
    views = Views(spark, data_dir, as_of)
    readings = reshape.union_all(
        views.selected_readings(domain, _SERIES_NAME_KEY) for domain in DOMAINS
    )
    return readings.select(*SERIES_HOUR_KEY, "value", *_SERIES_NAME_KEY)


def pivot_max(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot portfolio readings by catalog name, taking the maximum per series and hour."""
    views = Views(spark, data_dir, as_of)
    readings = views.labelled(VOLUMES, _SERIES_NAME_KEY, during=views.window)
    return reshape.pivot_max(
        readings, PORTFOLIO_HOUR_KEY, "name", SERIES_FILTERS["portfolio"]["name"]
    )


def rename_columns(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Rename the portfolio pivot's columns from catalog names to segment role names."""
    return pivot_max(spark, data_dir, as_of).withColumnsRenamed(ROLE_BY_SERIES_NAME)


def negate_short_leg(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the stored and signed short leg for each portfolio hour."""
    volumes = Views(spark, data_dir, as_of).volume_hours()
    return volumes.select(
        *PORTFOLIO_HOUR_KEY, SHORT_LEG, pricing.signed_short_leg().alias("signed")
    )


def join_align_hours(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the hours present in market, price and portfolio data, before nulls are filled."""
    return Views(spark, data_dir, as_of).matched_hours()


def fill_missing_zero(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the hours that can be settled, with missing volumes and prices filled with zero."""
    return settlement.fill_missing_zero(join_align_hours(spark, data_dir, as_of))


def dual_price(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the price applied to each segment and leg in every settled hour."""
    quantities = {
        **{segment: pricing.deviation(segment) for segment in SEGMENTS},
        "long_leg": LONG_LEG,
        "short_leg": SHORT_LEG,
    }
    prices = [
        pricing.dual_price(quantity).alias(f"price_{name}")
        for name, quantity in quantities.items()
    ]
    return align_hours(spark, data_dir, as_of).select(*PORTFOLIO_HOUR_KEY, *prices)


def imbalance_pnl(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the eight settlement result columns from the aligned inputs."""
    settled = settlement.with_settlement_results(align_hours(spark, data_dir, as_of))
    return settled.drop(*ZONE_ROLES, *VOLUME_ROLES)


def segment_deviation(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return forecast minus metered volume for each segment and hour."""
    return imbalance_pnl(spark, data_dir, as_of).select(
        *PORTFOLIO_HOUR_KEY, *_DEVIATION_COLUMNS
    )


def pnl_segment(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return each segment's hourly P&L: its deviation times its price."""
    return imbalance_pnl(spark, data_dir, as_of).select(
        *PORTFOLIO_HOUR_KEY, *SEGMENT_PNL_COLUMNS
    )


def pnl_portfolio(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the portfolio's hourly P&L, with the long and short legs priced separately."""
    return imbalance_pnl(spark, data_dir, as_of).select(
        *PORTFOLIO_HOUR_KEY, PORTFOLIO_PNL
    )


def net_imbalance(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the portfolio's hourly net imbalance: long leg minus short leg."""
    return imbalance_pnl(spark, data_dir, as_of).select(
        *PORTFOLIO_HOUR_KEY, NET_IMBALANCE
    )
