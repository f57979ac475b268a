"""Test incremental table writes and recovery from interrupted commits."""

from pathlib import Path

import pytest

from gridtally.sources import keyed_tables
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.tables import Table
from tests.builders import (
    snapshot_file_mtimes,
    collect_sorted_rows,
    read_rows_written_since,
)
from tests.interruptions import stopped_before

KEY_COLUMNS = ["part", "key"]
INITIAL_ROWS = [("a", 1, 1.0), ("a", 2, 2.0), ("b:/=", 3, 3.0)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "part string, key int, value double"
    )


@pytest.fixture
def open_table(spark, output_dir):
    return lambda: KeyedTable(spark, output_dir, "things", ["key"], ["key"], ["part"])


@pytest.fixture(params=["plain", "keyed"])
def write(request, spark, output_dir, open_table):
    if request.param == "keyed":
        return lambda df: open_table().upsert(df)
    return (
        lambda df: Table(spark, output_dir, "things", ["part"], ["key"])
        .replace(df)
        .read()
    )


def content(table: KeyedTable) -> list[tuple]:
    return collect_sorted_rows(table.read(), *KEY_COLUMNS, "value")


def test_upsert_writes_only_incoming_rows_exactly_once(open_table, frame, output_dir):
    open_table().upsert(frame(INITIAL_ROWS))
    mtimes_before = snapshot_file_mtimes(output_dir)
    snapshot_df = open_table().read()
    open_table().upsert(frame([("a", 2, 20.0), ("c", None, 4.0)]))
    assert [
        row["value"] for row in read_rows_written_since(output_dir, mtimes_before)
    ] == [20.0, 4.0]
    assert mtimes_before.items() < snapshot_file_mtimes(output_dir).items()

    open_table().upsert(frame([("c", None, 5.0)]))
    assert content(open_table()) == [
        INITIAL_ROWS[0],
        ("a", 2, 20.0),
        INITIAL_ROWS[2],
        ("c", None, 5.0),
    ]
    assert collect_sorted_rows(snapshot_df, *KEY_COLUMNS, "value") == INITIAL_ROWS


def test_supports_dropping_a_partition_and_deleting_all_rows(open_table, frame):
    table = open_table()
    table.upsert(frame(INITIAL_ROWS))
    table.retire(lambda partition: partition["part"] == "b:/=")
    assert content(table) == INITIAL_ROWS[:2]
    table.upsert(frame([]), removed=frame(INITIAL_ROWS))
    assert content(table) == []
    table.upsert(frame(INITIAL_ROWS), removed=frame(INITIAL_ROWS))
    assert content(table) == INITIAL_ROWS


def test_readers_see_last_committed_version_and_never_write(
    open_table, frame, output_dir
):
    open_table().upsert(frame(INITIAL_ROWS))
    with stopped_before(KeyedTable, "_publish"):
        open_table().upsert(frame([("a", 1, 10.0)]))
    mtimes_before = snapshot_file_mtimes(output_dir)
    assert content(open_table()) == INITIAL_ROWS
    assert snapshot_file_mtimes(output_dir) == mtimes_before
    assert len(open_table().obsolete_folders()) == 1

    open_table().upsert(frame([("a", 2, 11.0)]))
    assert content(open_table()) == [INITIAL_ROWS[0], ("a", 2, 11.0), INITIAL_ROWS[2]]


def test_second_concurrent_writer_fails(open_table, frame):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.upsert(frame(INITIAL_ROWS))
    with pytest.raises(OSError):
        second_writer.upsert(frame([("a", 1, 10.0)]))
    assert content(open_table()) == INITIAL_ROWS


def test_compaction_merges_small_deltas_without_rewriting_large_base(
    open_table, frame, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MAX_CHANGES", 1)
    table = open_table()
    large_partition_rows = [("a", key, key / 7) for key in range(5000)]
    table.upsert(frame([*large_partition_rows, ("b", 1, 1.0), ("b", 2, 2.0)]))
    table.upsert(
        frame([("a", 1, -1.0), ("b", 1, -1.0)]),
        removed=frame([large_partition_rows[0], ("b", 2, 0.0)]),
    )
    table.upsert(frame([("a", 1, -2.0), ("b", 1, -2.0)]))
    assert content(open_table()) == [
        ("a", 1, -2.0),
        *large_partition_rows[2:],
        ("b", 1, -2.0),
    ]
    obsolete_folder_partitions = [
        Path(folder).parent.name for folder in table.obsolete_folders()
    ]
    assert sorted(obsolete_folder_partitions) == ["part=a"] * 2 + ["part=b"] * 3


def test_bucket_count_is_fixed_at_table_creation(open_table, frame, configure):
    configure({"spark.gridtally.buckets": "5"})
    open_table().upsert(frame(INITIAL_ROWS))
    configure({"spark.gridtally.buckets": "2"})
    open_table().upsert(frame(INITIAL_ROWS))
    assert content(open_table()) == INITIAL_ROWS


def test_write_rejects_schema_mismatch(write, frame):
    stored_df = write(frame(INITIAL_ROWS))
    with pytest.raises(ValueError, match="has the columns"):
        write(frame(INITIAL_ROWS).drop("value"))
    assert collect_sorted_rows(stored_df, *KEY_COLUMNS, "value") == INITIAL_ROWS


def test_write_does_not_overwrite_directory_with_unrelated_files(
    write, frame, output_dir
):
    unrelated_file = Path(output_dir, "things", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        write(frame(INITIAL_ROWS))
    assert unrelated_file.read_text() == "keep"
