"""Queries for prices, system imbalance and what-if settlement scenarios."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.local_time import Instant
from gridtally.operators import market, restatement, revisions, settlement
from gridtally.operators.readings import deduplicate_by_max_value
from gridtally.operators.reshape import pivot_max
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.session import checkpoint
from gridtally.sources.layouts import PRICES
from gridtally.vocabulary import REVISIONS, TIME_COL, ZONE_COL


def price_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each electricity price series by month: base, peak, extremes and negative hours."""
    views = Views(spark, data_dir)
    series = views.series(PRICES, {"commodity": ["EE"]}).filter(col("name").isNotNull())
    labelled = views.labelled(PRICES, [ZONE_COL, "name"], series)
    return market.summarize_prices(
        deduplicate_by_max_value(labelled, [ZONE_COL, "name"])
    )


def system_imbalance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's system imbalance into consecutive runs of surplus, shortage or balance."""
    return market.find_imbalance_episodes(Views(spark, data_dir).system_hours())


def price_spike_exposure(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's P&L during each imbalance price spike."""
    views = Views(spark, data_dir, as_of)
    zones = checkpoint(views.zone_hours())
    hourly = settlement.settle(views.volume_hours(), zones)
    return market.compute_spike_exposure(hourly, market.detect_price_spikes(zones))


def imbalance_cost_vs_spot(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the monthly imbalance cost with trading the same volumes on the day-ahead market."""
    views = Views(spark, data_dir, as_of)
    zones = market.with_auction_price(views.zone_hours_with_auction())
    return market.compute_cost_vs_auction(
        settlement.settle(views.volume_hours(), zones)
    )


def best_forecast_factor(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Find the scaling factor, from 90% to 110%, that would have minimized each forecast's cost."""
    views = Views(spark, data_dir, as_of)
    zones = market.with_auction_price(views.zone_hours_with_auction())
    return market.find_best_scaling(
        settlement.join_zone_hours(views.volume_hours(), zones)
    )


def single_price_comparison(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's gain or loss if single pricing replaced dual pricing."""
    return market.compare_single_price(Views(spark, data_dir, as_of).settled_hours())


def zone_pooling_gain(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the gain from settling each zone's portfolios as one balance group."""
    return market.compute_pooling_gain(Views(spark, data_dir, as_of).settled_hours())


def price_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of both imbalance prices between revisions, per zone and month."""
    views = Views(spark, data_dir, filters=restatement.revision_filters())
    series = restatement.label_revised_price_series(views.series(PRICES))
    readings = views.labelled(PRICES, [ZONE_COL, "role", "revision"], series)
    columns = {label: revisions.value_column(label) for label in REVISIONS}
    hours = pivot_max(readings, [ZONE_COL, "role", TIME_COL], "revision", columns)
    drift = revisions.compute_revision_drift(
        hours, list(combinations(REVISIONS, 2)), [ZONE_COL, "role"]
    )
    return drift.withColumnRenamed("role", "price_name").drop("sign_flips")
