"""Observation and catalog stores. All jobs are idempotent and safe to rerun after an interruption."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from gridtally.functions.local_time import Instant, month_end, reporting_window
from gridtally.operators import corrections, deliveries
from gridtally.operators.readings import (
    deduplicate_with_counts,
    is_valid_reading,
    deduplicate_by_max_value,
    rejection_reason,
)
from gridtally.operators.reshape import union_all
from gridtally.plans.views import Views
from gridtally.session import (
    checkpoint,
    new_scratch_path,
    run_concurrently,
    get_shared_root,
    unsorted_writes,
)
from gridtally.sources.files import Location
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import DOMAINS, INBOX, Domain
from gridtally.sources.tables import Table
from gridtally.vocabulary import MONTH_COL, SERIES_HOUR_KEY, TIME_COL, ZONE_COL

_PARTITION_COLUMNS = ("domain", MONTH_COL)

# Surrogate key that distinguishes duplicate readings: the load id and a row id within that load.
_READING_KEY = ("load_id", "reading_no")


def reading_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    """Return a table for `assign_reading_keys` output, partitioned by domain and delivery month."""
    return KeyedTable(
        spark, output_dir, name, ["id", *_READING_KEY], ["id"], _PARTITION_COLUMNS
    )


def load_series_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed value per series and timestamp to `series` and return a monthly summary.

    Every input row is either counted in a stored row's `readings` or written to `rejected_rows`.
    """
    output_dir = output_dir or new_scratch_path(spark, "series")
    store = Table(spark, output_dir, "series", _PARTITION_COLUMNS, bucket_by=["id"])
    rejected = Table(spark, output_dir, "rejected_rows")
    _load_store_and_rejects(Views(spark, data_dir).cells(*DOMAINS), store, rejected)
    return (
        store.read()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count_distinct("id").alias("n_series"),
            count("*").alias("stored_rows"),
            F.sum("readings").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
    )


def _load_store_and_rejects(
    observations: DataFrame, store: Table, rejected: Table
) -> None:
    """Parse once into a staging directory partitioned by rejection reason, then load both tables."""
    spark = observations.sparkSession
    raw_columns = {
        name: when(~is_valid_reading(), col(name))
        for name in ("time_text", "value_text")
    }
    classified = observations.withColumns({**raw_columns, "reason": rejection_reason()})
    with Location(spark, get_shared_root(spark)).workspace("cells") as staging_dir:
        with unsorted_writes(spark):
            classified.write.parquet((staging_dir / "rows").path, partitionBy="reason")
        parsed = spark.read.schema(classified.schema).parquet(
            (staging_dir / "rows").path
        )
        deduplicated = deduplicate_with_counts(parsed.filter(isnull("reason")))
        run_concurrently(
            lambda: store.replace(deduplicated.withColumn(MONTH_COL, month_end())),
            lambda: rejected.replace(
                parsed.filter(isnotnull("reason")).drop(TIME_COL, "value")
            ),
        )


def assign_reading_keys(readings: DataFrame) -> DataFrame:
    """Convert newly scanned readings to the live store schema, with a unique key even for duplicates."""
    return readings.select(
        *SERIES_HOUR_KEY,
        "value",
        lit(uuid.uuid4().hex).alias("load_id"),
        monotonically_increasing_id().alias("reading_no"),
        month_end().alias(MONTH_COL),
    )


def archive_expired_readings(
    live: KeyedTable, archive: KeyedTable, as_of: Instant | None = None
) -> None:
    """Move readings older than the reporting window to the archive.

    Rows are upserted into the archive before being removed from the live store, so an interruption
    loses no data and a rerun creates no duplicates. A rerun repeats the copy only if the live store
    or the window has changed. Retained month partitions are neither read nor written.
    """
    cutoff_date = reporting_window(as_of).start.date()
    idempotency_key = f"{live.fingerprint} before {cutoff_date}"
    if archive.note != idempotency_key:
        archive.upsert(
            live.read().filter(col(MONTH_COL) < cutoff_date), note=idempotency_key
        )
    live.retire(lambda partition: partition[MONTH_COL] < cutoff_date.isoformat())


def expire_reporting_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = "2024-04-15 12:00",
) -> DataFrame:
    """Archive expired readings and return a summary per series and storage location.

    The `live` table is initialised from the inputs if it does not exist in `output_dir`.
    """
    output_dir = output_dir or new_scratch_path(spark, "retention")
    stores = {
        name: reading_table(spark, output_dir, name) for name in ("live", "archive")
    }
    if not stores["live"].exists():
        stores["live"].upsert(
            assign_reading_keys(Views(spark, data_dir).readings(*DOMAINS))
        )
    archive_expired_readings(stores["live"], stores["archive"], as_of)
    store_dfs = [
        table.read().withColumn("location", lit(name)) for name, table in stores.items()
    ]
    return (
        union_all(store_dfs)
        .groupBy("location", "domain", "id")
        .agg(
            count("*").alias("readings"),
            F.min(TIME_COL).alias("first_delivery"),
            F.max(TIME_COL).alias("last_delivery"),
        )
    )


def merge_corrections(
    store: KeyedTable, quarantine: KeyedTable, inbox: DataFrame
) -> None:
    """Merge the observation files in `inbox` into the store and quarantine invalid rows."""
    lines = deliveries.materialize_series_lines(inbox)
    valid_readings = deliveries.filter_valid_readings(lines).withColumn(
        MONTH_COL, month_end()
    )
    latest_corrections = corrections.get_latest_corrections(valid_readings, store.key)
    corrected = corrections.apply_corrections(
        store.read_matching(valid_readings), latest_corrections, store.key
    )
    run_concurrently(
        lambda: quarantine.upsert(deliveries.to_quarantine_rows(lines, "reason")),
        lambda: store.upsert(corrected),
    )


def upsert_series_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections from the inbox into `corrected_series` and return the full table.

    The table is initialised from the inputs if it does not exist in `output_dir`. `change` compares
    each value with the one from that initial load.
    """
    output_dir = output_dir or new_scratch_path(spark, "corrections")
    views = Views(spark, data_dir)
    store = KeyedTable(
        spark,
        output_dir,
        "corrected_series",
        SERIES_HOUR_KEY,
        ["id"],
        _PARTITION_COLUMNS,
    )
    if not store.exists():
        initial_readings = deduplicate_by_max_value(
            views.readings(*DOMAINS)
        ).withColumn(MONTH_COL, month_end())
        store.upsert(corrections.with_correction_columns(initial_readings))
    line_key = ["file_id", "position"]
    quarantine = KeyedTable(
        spark, output_dir, "refused_corrections", line_key, bucket_by=["file_id"]
    )
    merge_corrections(store, quarantine, views.table(INBOX))

    change = when(isnull("file_id"), "kept").otherwise(
        corrections.outcome("loaded_value", "value")
    )
    return store.read().select(
        *SERIES_HOUR_KEY, "value", "file_id", change.alias("change")
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge existing and incoming catalog rows into one table per domain, keyed by id."""
    output_dir = output_dir or new_scratch_path(spark, "catalogs")
    views = Views(spark, data_dir)
    incoming = checkpoint(deliveries.parse_catalog_records(views.table(INBOX)))

    def merge_catalog(domain: Domain) -> DataFrame:
        candidates = corrections.union_catalog_candidates(
            views.table(domain.catalog), incoming, domain
        )
        table = KeyedTable(
            spark, output_dir, f"{domain.name}_catalog", ["id"], bucket_by=["id"]
        )
        table.merge(candidates, corrections.latest_catalog_rows)
        return table.read().withColumn("domain", lit(domain.name))

    catalogs = union_all(
        run_concurrently(*[partial(merge_catalog, domain) for domain in DOMAINS])
    )
    return catalogs.select(
        "domain",
        "id",
        "source_id",
        "name",
        ZONE_COL,
        "exported_at",
        "file_id",
        "is_new",
    )
