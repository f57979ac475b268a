"""A splittable reader and a writer for web archives (WARC 1.1, one gzip member per record).

The reader needs no index. Each task scans its byte range for the gzip magic number, validates each
candidate by decoding its WARC headers, and reads the records that start inside the range.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridtally.llm.frames import sanitize_text
from gridtally.llm.tasks import create_output_folder, create_file, open_file
from gridtally.llm.warc_members import BLANK_LINE, Archive, Member, parse_headers
from gridtally.operators.skew import with_group_aggregate
from gridtally.session import checkpoint

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_status": pa.string(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read `.warc.gz` files from a file path, folder or glob pattern, one row per record.

    `path`, `offset` and `length` locate the record. `headers` and `http_headers` map lowercase
    names to values. `payload` is the raw HTTP body, or the whole content block of a non-HTTP
    record. Each corrupt byte range produces one row with `record_type` "damaged", and reading
    resumes after it. Empty files and folders produce no rows.

    The result does not depend on `split_bytes`, which defaults to
    `spark.sql.files.maxPartitionBytes`. A file compressed as a single gzip member is not
    splittable and fails the job.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
        .where(col("length") > 0)
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    ranges = files.select("path", explode(starts).alias("start"))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, start in zip(*batch.to_pydict().values()):
                yield from _read_range(file_path, start, start + split_bytes)

    n_partitions = spark.sparkContext.defaultParallelism + total_bytes // max(
        split_bytes, _BATCH_BYTES
    )
    return ranges.repartition(n_partitions).mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_range(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(path) as file:
        for member in Archive(file).owned(start, end):
            rows.append(_member_to_row(path, member))
            buffered_bytes += len(member.block) + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _member_to_row(path: str, member: Member) -> dict:
    row = {"path": path, "offset": member.start, "length": member.end - member.start}
    if member.headers is None:
        return row | {"record_type": "damaged"}
    row |= {"record_type": member.headers.get("warc-type"), "headers": member.headers}
    if not member.headers.get("content-type", "").startswith("application/http"):
        return row | {"payload": member.block}
    http_header, _, body = member.block.partition(BLANK_LINE)
    status = http_header.partition(b"\r\n")[0].decode("utf-8", "replace")
    return row | {
        "http_status": status,
        "http_headers": parse_headers(http_header),
        "payload": body,
    }


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Write `pages` (page_id, url, html) as WARC files in a new folder and return the record count.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest page_id is stored as a response and the rest
    as revisits that refer to it. Every row produces a record: duplicate rows produce identical
    records, and a row with a null page_id is always a response. Spaces and control characters in
    a url become `%20`, and a null url becomes `about:blank`. Other columns are ignored.

    Each task writes one file, which is fully overwritten on retry.
    """
    output_dir = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = regexp_replace(col("url").cast("string"), r"[\x00-\x20\x7F]", "%20")
    captures = pages.select(
        "page_id",
        coalesce(uri, lit("about:blank")).alias("uri"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    # Find duplicates using only ids and digests, so payloads are never grouped by digest.
    is_large = length("payload") >= min_revisit_bytes
    large_pages = captures.where(is_large & isnotnull("page_id")).select(
        "page_id", "digest"
    )
    candidates = checkpoint(large_pages.distinct()).withColumn(
        "original", col("page_id")
    )
    with_original = with_group_aggregate(
        candidates, ["digest"], F.min, "original", spread_by="page_id"
    )
    revisits = with_original.where(col("original") != col("page_id"))
    records = captures.join(revisits, ["page_id", "digest"], "left").select(
        _format_record(date)
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, count = next(batches, None), 0
        if first_batch is not None:
            with create_file(
                f"{output_dir}/{TaskContext.get().partitionId():06d}.warc.gz"
            ) as file:
                for batch in chain([first_batch], batches):
                    count += batch.num_rows
                    for record in batch.column(0):
                        file.write(
                            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                        )
        yield pa.record_batch({"records": [count]})

    return (
        records.mapInArrow(write_file, "records long").agg(F.sum("records")).first()[0]
        or 0
    )


def _format_record(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            PAGE_ID_FIELD: col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(body),
        },
    )
    return concat(warc_header, http_header, body, lit(BLANK_LINE)).alias("record")


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", col(id_column).cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
