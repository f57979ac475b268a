"""Queries that read delivered CSV files and export series as CSV.

The readers use the `inbox_files` table, or the CSV files in `folder` if one is given.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.local_time import Instant, add_hours, to_instant
from gridtally.operators import deliveries
from gridtally.operators.readings import pack_daily_arrays, explode_daily_arrays_sorted
from gridtally.operators.reshape import union_all
from gridtally.operators.skew import estimate_size_bytes
from gridtally.plans.views import Views
from gridtally.session import checkpoint, new_scratch_path, run_concurrently
from gridtally.sources.csv_tables import read_series_csv, write_ordered_series_csv
from gridtally.sources.inbox import read_inbox_folder
from gridtally.sources.inputs import read_table
from gridtally.sources.layouts import DOMAINS, INBOX, Domain
from gridtally.sources.tables import Table
from gridtally.vocabulary import TIME_COL

# Stored observations up to this size are exported uncompressed, which is about 20 times larger.
MAX_UNCOMPRESSED_EXPORT_BYTES = 4 << 20


def _read_inbox(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    return (
        read_inbox_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, INBOX)
    )


def validate_inbox_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate delivered files, writing rejected files and malformed lines to `quarantined_lines`."""
    validated_lines = checkpoint(
        deliveries.validate_lines(_read_inbox(spark, data_dir, folder))
    )
    quarantine = Table(
        spark, output_dir or new_scratch_path(spark, "inbox"), "quarantined_lines"
    )
    quarantine.replace(deliveries.to_quarantine_rows(validated_lines))
    return deliveries.build_file_report(validated_lines)


def scan_revision_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read delivered revision extracts, deriving each record's hour from its line position."""
    return deliveries.parse_extract_records(_read_inbox(spark, data_dir, folder))


def scan_catalog_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read delivered catalog files of all three layouts into a single typed catalog."""
    columns = [
        "domain",
        *deliveries.CATALOG_TEXT_COLUMNS,
        "exported_at",
        "portfolio_id",
    ]
    records = deliveries.parse_catalog_records(_read_inbox(spark, data_dir, folder))
    return records.select("file_id", "position", *columns)


def scan_series_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    domains: Sequence[Domain] = DOMAINS,
) -> DataFrame:
    """Read the records of delivered observation files; unparseable fields become null."""
    file_kinds = [domain.observations.name for domain in domains]
    files = _read_inbox(spark, data_dir, folder).filter(col("kind").isin(file_kinds))
    records = deliveries.parse_series_lines(files).filter(deliveries.is_record())
    return records.select("file_id", "position", "domain", "id", TIME_COL, "value")


def export_series_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append_from: Instant = "2023-01-01 00:00",
    compression: str | None = None,
) -> DataFrame:
    """Export one value per series and timestamp to a directory per domain, and read the files back.

    Rows before `append_from` overwrite the directory, and the rest are appended.
    `compression` is `none` or `gzip`; by default, gzip is used only if the input exceeds
    `MAX_UNCOMPRESSED_EXPORT_BYTES`.
    """
    output_dir = output_dir or new_scratch_path(spark, "export")
    views = Views(spark, data_dir)
    if compression is None:
        input_bytes = sum(
            estimate_size_bytes(views.table(domain.observations)) for domain in DOMAINS
        )
        compression = "gzip" if input_bytes > MAX_UNCOMPRESSED_EXPORT_BYTES else "none"
    cutoff = to_instant(append_from)
    # Per write mode: a coarse filter for overlapping days, then an exact filter on timestamps.
    filters_by_mode = {
        "overwrite": (col("day_start") < cutoff, col(TIME_COL) < cutoff),
        "append": (add_hours("day_start", 24) > cutoff, col(TIME_COL) >= cutoff),
    }

    def export_domain(domain: Domain) -> DataFrame:
        path = f"{output_dir}/{domain.name}_series"
        daily_arrays = checkpoint(pack_daily_arrays(views.readings(domain), ["id"]))
        for mode, (day_filter, time_filter) in filters_by_mode.items():
            readings = explode_daily_arrays_sorted(
                daily_arrays.filter(day_filter)
            ).filter(time_filter)
            write_ordered_series_csv(readings, path, domain, mode, compression)
        return read_series_csv(spark, path, domain)

    exported = run_concurrently(*[partial(export_domain, domain) for domain in DOMAINS])
    return union_all(exported).select(
        "domain", "id", "time_text", "value", "value_text"
    )
