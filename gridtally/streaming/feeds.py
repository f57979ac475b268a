"""Streaming jobs that ingest and monitor incoming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from gridtally.functions.local_time import hours_between, month_end
from gridtally.operators import deliveries
from gridtally.operators.readings import (
    find_duplicate_candidates,
    is_valid_reading,
    parse_observation_values,
    to_readings,
)
from gridtally.operators.reshape import sums
from gridtally.operators.sieve import split_by_candidate_keys
from gridtally.operators.skew import join_lookup
from gridtally.session import checkpoint, run_concurrently
from gridtally.sources.layouts import DOMAINS, VOLUMES
from gridtally.sources.tables import Table
from gridtally.streaming.landing import for_each_batch
from gridtally.vocabulary import MONTH_COL, SERIES_HOUR_KEY, TIME_COL

BATCH_ID_COL = "batch_id"


def _append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append to a table partitioned by batch id. A retried batch overwrites its own partitions."""
    table.replace_partitions(df.withColumn(BATCH_ID_COL, lit(batch_id).cast("long")))


def _drop_seen_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: list[str], batch_id: int
) -> DataFrame:
    return df.join(
        existing_df.filter(col(BATCH_ID_COL) < batch_id), key_cols, "left_anti"
    )


class FileIngest:
    """Ingests each observation file exactly once, even if it is delivered multiple times."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self.readings = Table(spark, output_dir, "delivered_readings", [BATCH_ID_COL])
        self.quarantine = Table(spark, output_dir, "refused_deliveries", [BATCH_ID_COL])
        self.loaded_files = Table(spark, output_dir, "loaded_files", [BATCH_ID_COL])

    def writer(self, inbox_df: DataFrame) -> DataStreamWriter:
        observation_kinds = [domain.observations.name for domain in DOMAINS]
        files_df = inbox_df.filter(col("kind").isin(observation_kinds))
        return for_each_batch(files_df, self._output_dir, "file_ingest", self.apply)

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        """Load new files, deduplicating by content digest so past contents need not be stored."""
        dedup_key = ["kind", "digest"]
        # A file with no content is never a duplicate, and is quarantined under its own id.
        digest = coalesce(deliveries.content_digest(), col("file_id").cast("string"))
        digests_df = files_df.select("file_id", "kind", digest.alias("digest"))
        new_files_df = digests_df.groupBy(*dedup_key).agg(
            F.min("file_id").alias("file_id")
        )
        if self.loaded_files.exists():
            new_files_df = _drop_seen_keys(
                new_files_df, self.loaded_files.read(), dedup_key, batch_id
            )
        new_files_df = checkpoint(new_files_df)

        lines_df = deliveries.materialize_series_lines(
            files_df.join(new_files_df, "file_id", "left_semi")
        )
        readings_df = deliveries.filter_valid_readings(lines_df).select(
            *SERIES_HOUR_KEY, "value", "file_id", "position"
        )
        run_concurrently(
            lambda: _append_batch(self.readings, readings_df, batch_id),
            lambda: _append_batch(
                self.quarantine,
                deliveries.to_quarantine_rows(lines_df, "reason"),
                batch_id,
            ),
            lambda: _append_batch(self.loaded_files, new_files_df, batch_id),
        )


class LiveFeed:
    """Publishes deduplicated portfolio readings and routes late arrivals to a separate table.

    A forecast can be resent at any time before delivery, so an arrival-time watermark cannot
    bound its duplicates. The output table serves as the deduplication state instead: each batch is
    checked only against the delivery months it contains, and the lateness threshold excludes old
    months. Readings with a unique series and timestamp are published without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, late_after_hours: int = 168
    ):
        self._output_dir = output_dir
        self._late_after_hours = late_after_hours
        self.feed = Table(spark, output_dir, "live_feed", [MONTH_COL, BATCH_ID_COL])
        self.late = Table(spark, output_dir, "late_readings", [BATCH_ID_COL])

    def writer(self, observations_df: DataFrame) -> DataStreamWriter:
        readings_df = to_readings(observations_df, VOLUMES).drop("domain")
        return for_each_batch(readings_df, self._output_dir, "live_feed", self.apply)

    def apply(self, readings_df: DataFrame, batch_id: int) -> None:
        dedup_key = ["id", TIME_COL, "value"]
        is_late = hours_between(TIME_COL, "loaded_at") > self._late_after_hours
        on_time_df = readings_df.filter(~is_late).select(
            *dedup_key, month_end().alias(MONTH_COL)
        )
        published_df = on_time_df.filter(lit(False))
        if self.feed.exists():
            published_df = (
                self.feed.read_around(on_time_df)
                .filter(col(BATCH_ID_COL) < batch_id)
                .drop(BATCH_ID_COL)
            )
        combined_df = on_time_df.withColumn("is_new", lit(True)).unionByName(
            published_df.withColumn("is_new", lit(False))
        )
        candidates_df, unique_df = split_by_candidate_keys(
            combined_df, find_duplicate_candidates(combined_df)
        )
        deduped_df = candidates_df.groupBy(*dedup_key, MONTH_COL).agg(
            bool_and("is_new").alias("is_new")
        )
        new_df = unique_df.unionByName(deduped_df).filter("is_new").drop("is_new")
        run_concurrently(
            lambda: _append_batch(self.feed, new_df, batch_id),
            lambda: _append_batch(self.late, readings_df.filter(is_late), batch_id),
        )


class FeedMonitor:
    """Counts total, invalid and late rows per portfolio in 24-hour windows sliding by 6 hours.

    Each batch writes partial counts, which `windows` aggregates. The query is stateless and has
    no watermark, so out-of-order rows are always counted.
    """

    def __init__(self, catalog: DataFrame, output_dir: str, late_after_hours: int = 48):
        self._owners = catalog.select("id", "portfolio_id").distinct()
        self._output_dir = output_dir
        self._late_after_hours = late_after_hours
        self._counts = Table(
            catalog.sparkSession, output_dir, "feed_windows", [BATCH_ID_COL]
        )

    def writer(self, observations_df: DataFrame) -> DataStreamWriter:
        lag_hours = when(
            is_valid_reading(), hours_between(TIME_COL, "loaded_at")
        ).alias("lag_hours")
        lags_df = parse_observation_values(observations_df, VOLUMES).select(
            "id", "loaded_at", lag_hours
        )
        return for_each_batch(lags_df, self._output_dir, "feed_monitor", self.apply)

    def apply(self, lags_df: DataFrame, batch_id: int) -> None:
        lag_hours = col("lag_hours")
        counts_df = (
            join_lookup(lags_df, self._owners, ["id"], spread_by="loaded_at")
            .withColumn(
                "window_start", window("loaded_at", "24 hours", "6 hours")["start"]
            )
            .groupBy("portfolio_id", "window_start")
            .agg(
                count("*").alias("n_rows"),
                count_if(lag_hours.isNull()).alias("bad_rows"),
                count_if(lag_hours > self._late_after_hours).alias("late_rows"),
                F.max(lag_hours).alias("max_lag_hours"),
            )
        )
        _append_batch(self._counts, counts_df, batch_id)

    def windows(self) -> DataFrame:
        """Return one row per portfolio and window, aggregated over all processed batches."""
        grouped = self._counts.read().groupBy("portfolio_id", "window_start")
        max_lag = F.max("max_lag_hours").alias("max_lag_hours")
        return grouped.agg(*sums(["n_rows", "bad_rows", "late_rows"]), max_lag)
