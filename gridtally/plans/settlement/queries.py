"""Queries that compute the hourly and monthly settlement from the six input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.local_time import Instant, clock_hour, local_day
from gridtally.operators import restatement, settlement
from gridtally.operators.catalog import SERIES_COLUMNS, CatalogFilter
from gridtally.operators.reshape import union_all
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.sources.layouts import DOMAINS, MARKET, PRICES, VOLUMES
from gridtally.vocabulary import DAY_COL, SERIES_FILTERS, TIME_COL


def settle(
    spark: SparkSession, data_dir: str, as_of: Instant | None = None
) -> DataFrame:
    """Settle every portfolio hour from 1 January of the previous year to `as_of` (default: now)."""
    return Views(spark, data_dir, as_of).settled_hours()


def parse_observations(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the typed readings from all three domains, with their local day and hour."""
    views = Views(spark, data_dir, as_of)
    return views.readings(*DOMAINS).select(
        "domain",
        "id",
        TIME_COL,
        "value",
        local_day().alias(DAY_COL),
        clock_hour().alias("clock_hour"),
        views.window.contains().alias("in_window"),
    )


def select_series(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, CatalogFilter] = SERIES_FILTERS,
) -> DataFrame:
    """Return the series used in settlement, each with its role.

    `filters` maps each domain to the allowed values of its catalog columns.
    """
    views = Views(spark, data_dir, filters=filters)
    return union_all(
        views.series(domain).select(*SERIES_COLUMNS) for domain in DOMAINS
    ).distinct()


def pivot_portfolio(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the eight stored volumes for each portfolio hour, leaving missing values null."""
    return Views(spark, data_dir, as_of).volume_hours()


def align_hours(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the eleven inputs for each portfolio hour that can be settled."""
    return settlement.prepare_settlement_inputs(
        Views(spark, data_dir, as_of).matched_hours()
    )


def settle_hourly(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute deviations and P&L for each portfolio hour, as of a fixed timestamp."""
    return settle(spark, data_dir, as_of)


def pnl_monthly(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly P&L per portfolio, filling inactive months with zeros."""
    return settlement.monthly_pnl(settle(spark, data_dir, as_of))


def settle_by_revision(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Settle each month separately for every revision and compute the true-ups between them."""
    return restatement.compute_true_ups(_load_revised_hours(spark, data_dir, as_of))


def true_up_attribution(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute each true-up to changes in volumes, grid direction, prices and coverage."""
    return restatement.attribute_true_ups(_load_revised_hours(spark, data_dir, as_of))


def _load_revised_hours(
    spark: SparkSession, data_dir: str, as_of: Instant | None
) -> DataFrame:
    views = Views(spark, data_dir, as_of, restatement.revision_filters())
    volumes = views.labelled(
        VOLUMES,
        [*settlement.VOLUME_LABELS, "revision", "measured"],
        restatement.label_revised_volume_series(views.series(VOLUMES)),
        views.window,
    )
    zone_series = [
        (MARKET, views.series(MARKET).withColumnRenamed("type", "revision")),
        (PRICES, restatement.label_revised_price_series(views.series(PRICES))),
    ]
    zones = union_all(
        views.labelled(
            domain, [*settlement.ZONE_LABELS, "revision"], series, views.window
        )
        for domain, series in zone_series
    )
    return restatement.revised_hours(volumes, zones)


def pnl_restatement(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the P&L booked at each month's close with the P&L after late-arriving meter data."""
    views = Views(spark, data_dir, as_of)
    volumes = views.selected_readings(VOLUMES, settlement.VOLUME_LABELS)
    return restatement.compare_booked_to_final(volumes, views.zone_hours(views.window))
