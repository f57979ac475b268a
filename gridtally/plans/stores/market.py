"""System imbalance stores. All jobs are idempotent and safe to rerun after an interruption."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from gridtally.functions.local_time import month_end
from gridtally.operators import corrections, revisions
from gridtally.operators.readings import deduplicate_by_max_value
from gridtally.operators.reshape import pivot_max
from gridtally.plans.views import Views
from gridtally.session import checkpoint, new_scratch_path, run_concurrently
from gridtally.sources.inputs import read_table
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import EXTRACTS, MARKET
from gridtally.sources.tables import ProgressTracker, Table
from gridtally.vocabulary import (
    CURRENT,
    MONTH_COL,
    REVISION_FILES,
    REVISIONS,
    SYSTEM_IMBALANCE,
    TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)

_IMBALANCE_KEY = (ZONE_COL, "type", TIME_COL)


def imbalance_table(spark: SparkSession, base_dir: str, name: str) -> KeyedTable:
    """Return a table keyed by zone, revision and hour, and partitioned by month."""
    return KeyedTable(spark, base_dir, name, _IMBALANCE_KEY, [ZONE_COL], [MONTH_COL])


class RevisionStore:
    """System imbalance catalog and observations, loaded incrementally by revision."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.catalog = KeyedTable(
            spark, base_dir, "revision_catalog", ["id"], bucket_by=["id"]
        )
        self.observations = imbalance_table(spark, base_dir, "revision_series")

    def add(self, extracts: DataFrame, files: Mapping[str, str]) -> None:
        """Upsert the revisions in `files` and update the current series for the affected hours."""
        catalog = revisions.build_catalog(extracts, files=files)
        run_concurrently(
            lambda: self.catalog.upsert(catalog),
            lambda: self.observations.upsert(self._new_rows(extracts, files)),
        )

    def _new_rows(self, extracts: DataFrame, files: Mapping[str, str]) -> DataFrame:
        """Return the new revisions' rows, plus `current` recomputed from new and stored revisions."""
        new_revisions = list(files.values())
        hourly = revisions.pivot_revisions(extracts, files=files).withColumn(
            MONTH_COL, month_end()
        )
        if self.observations.exists():
            hourly = checkpoint(hourly)
            other_columns = [
                revisions.value_column(label)
                for label in REVISIONS
                if label not in new_revisions
            ]
            stored = _pivot_by_type(self.observations.read_around(hourly)).select(
                *ZONE_HOUR_KEY, *other_columns
            )
            hourly = revisions.with_current_revision(
                hourly.join(stored, list(ZONE_HOUR_KEY), "left")
            )
        else:
            hourly = revisions.with_current_revision(hourly, new_revisions)
        observations = revisions.to_observations(
            hourly, types=[*new_revisions, CURRENT]
        )
        return observations.withColumn(MONTH_COL, month_end())


def _pivot_by_type(observations: DataFrame) -> DataFrame:
    columns = {label: revisions.value_column(label) for label in (*REVISIONS, CURRENT)}
    return pivot_max(observations, ZONE_HOUR_KEY, "type", columns)


def append_revision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the latest revision to the store and return its effect on `current`.

    The store is initialised from the older revisions if it does not exist in `output_dir`.
    """
    store = RevisionStore(spark, output_dir or new_scratch_path(spark, "revisions"))
    extracts = read_table(spark, data_dir, EXTRACTS)
    *older_files, latest_file = REVISION_FILES.items()
    if not (store.catalog.exists() and store.observations.exists()):
        store.add(extracts, dict(older_files))
    store.add(extracts, dict([latest_file]))

    *older_columns, latest_column = map(revisions.value_column, REVISIONS)
    return (
        _pivot_by_type(store.observations.read())
        .filter(col(latest_column).isNotNull())
        .select(
            *ZONE_HOUR_KEY,
            coalesce(*reversed(older_columns)).alias("old_value"),
            col("value_current").alias("new_value"),
        )
        .withColumn("change", corrections.outcome("old_value", "new_value"))
    )


def refresh(
    store: KeyedTable, change_log: Table, progress: ProgressTracker, snapshot: DataFrame
) -> DataFrame:
    """Synchronise the store with `snapshot` and return the applied changes.

    Refreshes are numbered sequentially. Changes go to a write-ahead log before they are applied, so
    an interrupted refresh resumes from the log and each change is published exactly once.
    """
    completed_steps = progress.finished()
    first_refresh_id = refresh_id = (
        sum(step.startswith("applied") for step in completed_steps) + 1
    )
    if f"logged-{refresh_id}" in completed_steps:
        _apply_logged_changes(store, change_log, progress, refresh_id)
        refresh_id += 1
    changes = corrections.compute_changes(store.read(), snapshot, _IMBALANCE_KEY)
    change_log.replace_partitions(changes.withColumn("refresh", lit(refresh_id)))
    progress.finish(f"logged-{refresh_id}")
    _apply_logged_changes(store, change_log, progress, refresh_id)
    return change_log.read().filter(col("refresh") >= first_refresh_id).drop("refresh")


def _apply_logged_changes(
    store: KeyedTable, change_log: Table, progress: ProgressTracker, refresh_id: int
) -> None:
    changes = (
        change_log.read()
        .filter(col("refresh") == refresh_id)
        .withColumn(MONTH_COL, month_end())
    )
    upserts = changes.select(
        *_IMBALANCE_KEY, col("new_value").alias("value"), MONTH_COL
    ).dropna()
    store.upsert(upserts, removed=changes.filter(isnull("new_value")))
    progress.finish(f"applied-{refresh_id}")


def refresh_market_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Synchronise `system_imbalance` with the extracts, logging to `system_imbalance_changes`.

    The store is initialised from the market tables if it does not exist in `output_dir`. Series are
    matched by zone and type, because the two sources do not share ids.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    views = Views(spark, data_dir)
    store = imbalance_table(spark, output_dir, "system_imbalance")
    if not store.exists():
        readings = views.labelled(
            MARKET,
            [ZONE_COL, "type"],
            views.series(MARKET, {"name": [SYSTEM_IMBALANCE]}),
        )
        store.upsert(
            deduplicate_by_max_value(readings, [ZONE_COL, "type"]).withColumn(
                MONTH_COL, month_end()
            )
        )
    return refresh(
        store,
        Table(spark, output_dir, "system_imbalance_changes", ["refresh"]),
        ProgressTracker(spark, output_dir, "refresh"),
        revisions.to_observations(revisions.reconcile_revisions(views.table(EXTRACTS))),
    )
