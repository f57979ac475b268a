"""Test that WARC reads are independent of split size and that pages round-trip exactly."""

import gzip
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtally.definitions import get_definition_sql
from gridtally.llm.queries import archive_pages
from gridtally.llm.warc import read_warc, write_warc
from gridtally.llm.warc_members import GZIP_MAGIC, Archive
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_table_rows, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level, mtime=0)


def read_in_splits(content: bytes, split_size: int) -> list:
    starts = range(0, len(content), split_size)
    return [
        member
        for start in starts
        for member in Archive(pa.BufferReader(content)).owned(start, start + split_size)
    ]


@pytest.mark.parametrize("split", [997, 10_000, 70_000, 10**7])
def test_payloads_resembling_gzip_members_are_not_parsed_as_records(split):
    rng = random.Random(1)
    nested = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(50))
    blocks = [
        b"",
        GZIP_MAGIC * 900,
        nested,
        gzip.compress(b"no record") * 60,
        nested[:9000],
        b"end",
    ]
    content = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert [member.block for member in read_in_splits(content, split)] == blocks


def test_each_record_is_read_exactly_once_at_any_split_size():
    blocks = [b"a", make_gzip_member(b"inner") * 2, b"", b"WARC/1.0\r\n\r\n"]
    content = b"".join(make_gzip_member(block, level=0) for block in blocks)
    for split_size in range(1, len(content) + 1):
        assert [
            member.block for member in read_in_splits(content, split_size)
        ] == blocks


@pytest.mark.parametrize("split", [1, 7, 64, 10**6])
def test_corrupt_ranges_are_reported_once_and_reading_continues(split):
    # Deliberately corrupted: garbage bytes, a bad checksum and a truncated final member.
    parts = [
        b"stray",
        make_gzip_member(b"a"),
        make_gzip_member(b"b")[:-6] + bytes(6),
        make_gzip_member(b"c"),
        make_gzip_member(b"d")[:-9],
    ]
    members = read_in_splits(b"".join(parts), split)
    assert [member.end - member.start for member in members] == [
        len(part) for part in parts
    ]
    assert [member.block for member in members if member.headers] == [b"a", b"c"]


def test_whole_file_gzip_is_rejected_unless_nested_in_payload():
    whole_file_gzip = gzip.compress(
        gzip.decompress(make_gzip_member(b"a") + make_gzip_member(b"b"))
    )
    with pytest.raises(ValueError, match="cannot be split"):
        read_in_splits(whole_file_gzip, 100)
    assert [
        member.block
        for member in read_in_splits(make_gzip_member(whole_file_gzip, level=0), 20)
    ] == [whole_file_gzip]


def test_edge_case_pages_round_trip_at_any_split_size(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    urls = [None, "http://example.org/a b\r\nWARC-Type: forged"] * len(htmls)
    pages_df = spark.createDataFrame(
        list(zip(range(len(htmls)), urls, htmls)), PAGES_SCHEMA
    )
    warc_dir = str(tmp_path / "crawl 100%")
    assert write_warc(with_colliding_columns(pages_df), warc_dir) == len(htmls)

    default_rows, split_rows = (
        sorted(read_warc(spark, warc_dir, size).collect()) for size in (None, 500)
    )
    assert default_rows == split_rows
    payloads = {int(row.headers["page-id"]): row.payload.decode() for row in split_rows}
    assert payloads == {page_id: html or "" for page_id, html in enumerate(htmls)}
    types_and_statuses = {(row.record_type, row.http_status) for row in split_rows}
    assert types_and_statuses == {("response", "HTTP/1.1 200 OK")}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(warc_dir).iterdir()
    )
    assert decompressed.count(b"WARC-Record-ID: <urn:uuid:") == len(htmls)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, warc_dir)


def test_rows_with_duplicate_or_null_ids_each_produce_a_record(spark, output_dir):
    rows = [(page_id, "u", "x" * 100) for page_id in (1, 1, 2, 2, None)]
    write_warc(spark.createDataFrame(rows, PAGES_SCHEMA), output_dir)
    records_df = read_warc(spark, output_dir).selectExpr(
        "headers['page-id'] AS page", "record_type"
    )
    expected = [(None, "response"), *[("1", "response")] * 2, *[("2", "revisit")] * 2]
    assert collect_sorted_rows(records_df, "page", "record_type") == expected


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_smallest_id(
    spark, small_dir, tmp_path
):
    htmls = ["é" * 50, "é" * 49 + "x", None, "", "y" * 5000] * 3 + ["hot" * 40] * 200
    extra_rows = [
        {"page_id": -index, "url": None, "html": html}
        for index, html in enumerate(htmls, 1)
    ]
    pages = pa.Table.from_pylist(read_table_rows(small_dir, "pages") + extra_rows)
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = (
        duckdb.connect()
        .register("pages", pages)
        .sql(get_definition_sql("archive_pages"))
    )
    assert_same_rows(archive_pages(spark, str(tmp_path)), expected.to_arrow_table())


def test_empty_input_writes_no_records(spark, output_dir):
    assert write_warc(spark.createDataFrame([], PAGES_SCHEMA), output_dir) == 0
    assert read_warc(spark, output_dir).collect() == []
