"""Queries that run a streaming job over a replay of the stored tables and return its final table.

The job is stopped after every batch and resumed from its checkpoint for the next. In production,
run the same jobs with a `landing.read_landing_stream` source and a trigger instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridtally.functions.local_time import Instant, local_day
from gridtally.operators.revisions import FILE_KEY
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.session import new_scratch_path
from gridtally.sources.layouts import (
    EXTRACTS,
    INBOX,
    MARKET,
    PRICES,
    VOLUMES,
    TableLayout,
)
from gridtally.streaming.feeds import FeedMonitor, FileIngest, LiveFeed
from gridtally.streaming.landing import (
    TableReplay,
    assign_batches_by_hash,
    assign_batches_by_arrival,
    run_replays,
)
from gridtally.streaming.market import CurrentImbalance, SidePrices
from gridtally.streaming.portfolios import (
    HourlySettlement,
    ImbalanceAlerts,
    MonthlyResults,
)
from gridtally.vocabulary import DAY_COL, MONTH_COL, TIME_COL

DEFAULT_NUM_BATCHES = 3


def _replay_in_load_order(views: Views, output_dir: str, batches: int) -> TableReplay:
    df = views.table(VOLUMES.observations)
    return TableReplay(
        df,
        VOLUMES.observations,
        assign_batches_by_arrival(df, "loaded_at", batches),
        output_dir,
    )


def _replay_in_hash_order(
    views: Views, layout: TableLayout, keys: tuple, output_dir: str, batches: int
) -> TableReplay:
    return TableReplay(
        views.table(layout), layout, assign_batches_by_hash(keys, batches), output_dir
    )


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest each observation file in the inbox once and aggregate the readings by series and day."""
    output_dir = output_dir or new_scratch_path(spark, "file-ingest")
    inbox = _replay_in_hash_order(
        Views(spark, data_dir), INBOX, ("file_id",), output_dir, batches
    )
    job = FileIngest(spark, output_dir)
    run_replays(spark, job.writer(inbox.stream), inbox)
    return (
        job.readings.read()
        .groupBy("domain", "id", local_day().alias(DAY_COL))
        .agg(
            count("*").alias("readings"),
            F.sum("value").alias("sum_value"),
            F.min(TIME_COL).alias("first_delivery"),
            F.max(TIME_COL).alias("last_delivery"),
        )
    )


def stream_current_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the current system imbalance after replaying the extract files out of order."""
    output_dir = output_dir or new_scratch_path(spark, "current-imbalance")
    extracts = _replay_in_hash_order(
        Views(spark, data_dir), EXTRACTS, FILE_KEY, output_dir, batches
    )
    job = CurrentImbalance(spark, output_dir)
    run_replays(spark, job.writer(extracts.stream), extracts)
    return job.current.read().drop(MONTH_COL)


def stream_dedup_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the deduplicated portfolio readings that arrived within a week of delivery."""
    output_dir = output_dir or new_scratch_path(spark, "live-feed")
    observations = _replay_in_load_order(Views(spark, data_dir), output_dir, batches)
    job = LiveFeed(spark, output_dir)
    run_replays(spark, job.writer(observations.stream), observations)
    return job.feed.read().select("id", TIME_COL, "value")


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count each portfolio's received, invalid and late rows per one-day sliding window."""
    output_dir = output_dir or new_scratch_path(spark, "feed-monitor")
    views = Views(spark, data_dir)
    observations = _replay_in_load_order(views, output_dir, batches)
    job = FeedMonitor(views.table(VOLUMES.catalog), output_dir)
    run_replays(spark, job.writer(observations.stream), observations)
    return job.windows()


def stream_align_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Compute the hourly long and short prices from an imbalance stream and a price stream."""
    output_dir = output_dir or new_scratch_path(spark, "side-prices")
    views = Views(spark, data_dir)
    system_imbalance, prices = (
        _replay_in_hash_order(views, layout, layout.columns, output_dir, batches)
        for layout in (MARKET.observations, PRICES.observations)
    )
    job = SidePrices(views, output_dir)
    run_replays(
        spark,
        job.writer(system_imbalance.stream, prices.stream),
        system_imbalance,
        prices,
    )
    return job.prices.read().drop(MONTH_COL)


def stream_settle_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the hourly settlement results, updated incrementally as portfolio readings arrive."""
    output_dir = output_dir or new_scratch_path(spark, "live-settlement")
    views = Views(spark, data_dir, as_of)
    observations = _replay_in_load_order(views, output_dir, batches)
    job = HourlySettlement(views, output_dir)
    job.catch_up()
    run_replays(spark, job.writer(observations.stream), observations)
    return job.hours.read().drop(MONTH_COL)


def stream_pnl_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the monthly results after replaying the inbox's corrections out of order."""
    output_dir = output_dir or new_scratch_path(spark, "live-monthly")
    views = Views(spark, data_dir, as_of)
    inbox = _replay_in_hash_order(views, INBOX, ("file_id",), output_dir, batches)
    job = MonthlyResults(views, output_dir)
    run_replays(spark, job.writer(inbox.stream), inbox)
    return job.book.monthly.read()


def stream_imbalance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return one alert per sustained period in which a portfolio was heavily long or short."""
    output_dir = output_dir or new_scratch_path(spark, "alerts")
    views = Views(spark, data_dir)
    observations = _replay_in_load_order(views, output_dir, batches)
    job = ImbalanceAlerts(spark, output_dir)
    run_replays(
        spark, job.writer(observations.stream, views.series(VOLUMES)), observations
    )
    return job.alerts()
