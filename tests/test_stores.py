"""Test stored table contents after jobs are interrupted, rerun or run with a later as-of date."""

from datetime import date
from pathlib import Path
from gridtally.plans.settlement.jobs import backfill, hourly_table, resettle_corrections
from gridtally.plans.stores.market import (
    RevisionStore,
    append_revision,
    refresh_market_store,
)
from gridtally.plans.stores.series import expire_reporting_window
from gridtally.plans.views import Views
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.tables import ProgressTracker
from gridtally.vocabulary import MONTH_COL, TIME_COL
from tests.builders import (
    Inputs,
    at,
    snapshot_file_mtimes,
    collect_sorted_rows,
    read_rows_written_since,
)
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import stopped_before


def query_reference_view(data_dir: str, view_name: str):
    return run_sql(data_dir, f"SELECT * FROM {view_name}")


def test_backfill_skips_completed_months_and_extends_partial_month(
    spark, tmp_path, output_dir
):
    days = ["2023-01-10", "2023-02-10", "2023-03-10", "2023-03-20"]
    inputs = Inputs()
    for day in days:
        inputs.hour(day, system=1, imbalance=1, long=1)
    data_dir = inputs.write(tmp_path)
    mid_march_views, april_views = (
        Views(spark, data_dir, as_of) for as_of in ("2023-03-15", "2023-04-01")
    )

    assert backfill(mid_march_views, output_dir, max_months=1) == [date(2023, 1, 31)]
    january_files = set(Path(output_dir).rglob("*.parquet"))
    for call_number in (1, 2):
        with stopped_before(ProgressTracker, "finish", call_number):
            backfill(mid_march_views, output_dir)
    assert backfill(mid_march_views, output_dir) == [date(2023, 3, 31)]
    assert backfill(mid_march_views, output_dir) == []
    assert backfill(april_views, output_dir) == [date(2023, 3, 31)]
    assert january_files < set(Path(output_dir).rglob("*.parquet"))
    assert collect_sorted_rows(hourly_table(spark, output_dir).read(), TIME_COL) == [
        (at(day),) for day in days
    ]


def test_resumed_revision_append_matches_full_ingest(spark, awkward_dir, output_dir):
    with stopped_before(KeyedTable, "_publish", 3):
        append_revision(spark, awkward_dir, output_dir)
    changes_df = append_revision(spark, awkward_dir, output_dir)
    store = RevisionStore(spark, output_dir)
    assert_same_rows(changes_df, query_reference_view(awkward_dir, "append_revision"))
    assert_same_rows(
        store.catalog.read(), query_reference_view(awkward_dir, "series_catalog")
    )
    observations_df = store.observations.read().drop(MONTH_COL)
    assert_same_rows(
        observations_df, query_reference_view(awkward_dir, "ingest_revisions")
    )


def test_expiry_does_not_rewrite_live_store_files(spark, tmp_path, output_dir):
    inputs = Inputs().hour("2022-12-31 23:00", long=1).hour("2023-01-01 00:00", long=2)
    data_dir = inputs.write(tmp_path)
    expire_reporting_window(spark, data_dir, output_dir, as_of="2023-12-31")
    mtimes_before = snapshot_file_mtimes(output_dir)
    summary_df = expire_reporting_window(
        spark, data_dir, output_dir, as_of="2024-01-01"
    )
    assert collect_sorted_rows(summary_df, "location", "readings") == [
        ("archive", 1),
        ("live", 1),
    ]
    assert [
        row["value"] for row in read_rows_written_since(output_dir, mtimes_before)
    ] == [1]
    assert mtimes_before.items() < snapshot_file_mtimes(output_dir).items()
