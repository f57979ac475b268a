"""Validate delivered CSV files (one per row) against their layouts and parse them by header name.

The scan stage only splits each file into blocks of lines. The blocks are repartitioned before
parsing, so a very large file is processed by many tasks instead of one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    explode_outer,
    forall,
    get,
    lit,
    nullif,
    posexplode_outer,
    sequence,
    sha2,
    transform,
    trim,
    when,
)

from gridtally.functions.cells import (
    parse_date,
    parse_digits,
    parse_number,
    parse_timestamp,
)
from gridtally.functions.delimited import split_fields, split_lines
from gridtally.functions.identity import revision_label
from gridtally.functions.literals import map_lookup
from gridtally.operators.readings import rejection_reason
from gridtally.operators.reshape import with_columns_no_inline
from gridtally.operators.revisions import hour_at_position
from gridtally.operators.skew import LINES_PER_BLOCK, with_group_aggregate
from gridtally.session import checkpoint
from gridtally.sources.layouts import DELIVERED_LAYOUTS, DOMAINS, EXTRACTS, TableLayout
from gridtally.vocabulary import DAY_COL, SERIES_HOUR_KEY, TIME_COL

CATALOG_TEXT_COLUMNS = tuple(
    "id source_id name balance_zone subzone class type source unit granularity id_side "
    "commodity product_type tenor currency distribution_zone".split()
)

_FILE_COLUMNS = ("file_id", "kind", "file_name", "received_at", "status")


def inspect_files(inbox_df: DataFrame) -> DataFrame:
    """Add each file's `lines`, `separator`, `header` and `status`.

    A header is valid if it contains each column of the layout exactly once, in any order.
    """
    separators = {layout.name: layout.separator for layout in DELIVERED_LAYOUTS}
    required_columns = {layout.name: layout.header for layout in DELIVERED_LAYOUTS}
    first_line = get("lines", 0)
    header = col("header")

    def appears_once(name: Column) -> Column:
        return array_size(header) - array_size(array_remove(header, name)) == 1

    status = (
        when(col("separator").isNull(), "unknown_kind")
        .when(first_line.isNull(), "empty")
        .when(
            forall(map_lookup("kind", required_columns, "array<string>"), appears_once),
            "ok",
        )
        .otherwise("bad_header")
    )
    files_df = with_columns_no_inline(
        inbox_df,
        {"lines": split_lines("content"), "separator": map_lookup("kind", separators)},
    )
    header_fields = split_fields(first_line, col("separator"))
    return with_columns_no_inline(
        with_columns_no_inline(files_df, {"header": header_fields}), {"status": status}
    )


def read_lines(
    inbox_df: DataFrame, layouts: Sequence[TableLayout] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data line, with `position`, `line` and each layout column as a string.

    A rejected or header-only file yields one row with a null position. `defect` is the rejected
    file's status, `malformed` for a line with invalid quoting or field count, and otherwise null.
    `carry` lists additional file-level columns to pass through to each line.
    """
    column_names = list(
        dict.fromkeys(name for layout in layouts for name in layout.header)
    )
    columns_by_kind = {
        layout.name: [name if name in layout.header else None for name in column_names]
        for layout in layouts
    }
    field_indices = transform(
        map_lookup("kind", columns_by_kind, "array<string>"),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    files_df = with_columns_no_inline(
        inspect_files(inbox_df),
        {"width": array_size("header"), "places": field_indices},
    )
    lines_df = _explode_data_lines(
        files_df, [*_FILE_COLUMNS, *carry, "separator", "width", "places"]
    )
    fields = [get("fields", get("places", index)) for index in range(len(column_names))]
    is_malformed = col("line").isNotNull() & ~array_size("fields").eqNullSafe(
        col("width")
    )
    defect = when(col("status") != "ok", col("status")).when(is_malformed, "malformed")
    return with_columns_no_inline(
        lines_df, {"fields": split_fields(col("line"), col("separator"))}
    ).select(
        *_FILE_COLUMNS,
        *carry,
        "position",
        "line",
        defect.alias("defect"),
        *[
            nullif(field, lit("")).alias(name)
            for name, field in zip(column_names, fields)
        ],
    )


def _explode_data_lines(
    files_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode files into `position` and `line`; both are null for rejected or header-only files."""
    last_index = array_size("lines") - 1
    block_start = col("start")
    has_data = (col("status") == "ok") & (last_index > 0)
    block_starts = when(has_data, sequence(lit(1), last_index, lit(LINES_PER_BLOCK)))
    return (
        files_df.withColumn("start", explode_outer(block_starts))
        .select(
            *passthrough_cols,
            block_start,
            F.slice("lines", block_start + 1, LINES_PER_BLOCK).alias("block"),
        )
        .repartition("file_id", block_start)
        .select(
            *passthrough_cols,
            block_start,
            posexplode_outer("block").alias("offset", "line"),
        )
        .withColumn("position", (block_start + col("offset")).cast("long"))
    )


def is_record() -> Column:
    """Return whether a `read_lines` row is a well-formed data line of an accepted file."""
    return col("position").isNotNull() & col("defect").isNull()


def content_digest() -> Column:
    """Hash the file content so duplicates can be detected without shuffling the content."""
    return sha2("content", 256)


def validate_lines(inbox_df: DataFrame) -> DataFrame:
    """Return rejected lines and valid counts for `to_quarantine_rows` and `build_file_report`."""
    lines_df = read_lines(
        with_columns_no_inline(inbox_df, {"digest": content_digest()}), carry=["digest"]
    )
    rejected_line_cols = {
        name: when(~is_record(), col(name)) for name in ("position", "line")
    }
    return (
        lines_df.withColumns({**rejected_line_cols, "is_record": is_record()})
        .groupBy("file_id", "kind", "status", "digest", "defect", *rejected_line_cols)
        .agg(count_if("is_record").alias("records"))
    )


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Summarize `validate_lines` per file: status, valid and malformed counts, `duplicate_of`."""
    counts_df = validated_df.groupBy("file_id", "kind", "status").agg(
        F.sum("records").alias("records"),
        count_if(col("defect") == "malformed").alias("malformed"),
    )
    digests_df = (
        validated_df.filter(col("digest").isNotNull())
        .select("file_id", "kind", "digest", col("file_id").alias("duplicate_of"))
        .distinct()
    )
    duplicates_df = (
        with_group_aggregate(
            digests_df, ["kind", "digest"], F.min, "duplicate_of", spread_by="file_id"
        )
        .filter(col("duplicate_of") < col("file_id"))
        .select("file_id", "duplicate_of")
    )
    return counts_df.join(duplicates_df, "file_id", "left")


def to_quarantine_rows(lines_df: DataFrame, reason_col: str = "defect") -> DataFrame:
    """Return rejected lines and files with their reason. A rejected file has a null position."""
    rejected_df = lines_df.filter(col(reason_col).isNotNull())
    return rejected_df.select(
        "file_id", "kind", "position", "line", col(reason_col).alias("reason")
    )


def _read_layout_lines(
    inbox_df: DataFrame, layouts: Sequence[TableLayout]
) -> DataFrame:
    kinds = [layout.name for layout in layouts]
    return read_lines(inbox_df.filter(col("kind").isin(kinds)), layouts)


def parse_extract_records(inbox_df: DataFrame) -> DataFrame:
    """Parse revision extracts into typed records, deriving timestamps from line position."""
    day = parse_date("den")
    records_df = _read_layout_lines(inbox_df, [EXTRACTS]).filter(is_record())
    dated_df = records_df.withColumns({DAY_COL: day, "first_day": day})
    return with_group_aggregate(
        dated_df, ["file_id"], F.min, "first_day", spread_by="position"
    ).select(
        "file_id",
        "position",
        revision_label("file_name").alias("revision"),
        DAY_COL,
        parse_digits(trim("hodina"), 2).cast("int").alias("hodina"),
        parse_number("systemova_odchylka_mwh").alias("value"),
        hour_at_position("first_day").alias(TIME_COL),
    )


def parse_catalog_records(inbox_df: DataFrame) -> DataFrame:
    """Parse the records of all three catalog layouts; columns missing from a layout are null."""
    records_df = _read_layout_lines(
        inbox_df, [domain.catalog for domain in DOMAINS]
    ).filter(is_record())
    return records_df.withColumns(
        {
            "domain": map_lookup(
                "kind", {domain.catalog.name: domain.name for domain in DOMAINS}
            ),
            "exported_at": parse_timestamp("timestamp"),
            "portfolio_id": parse_digits("portfolio_id", 18),
        }
    )


def parse_series_lines(inbox_df: DataFrame) -> DataFrame:
    """Parse observation files into typed `read_lines` rows, with a `reason` on rejected rows."""
    domain_by_kind = {domain.observations.name: domain for domain in DOMAINS}
    lines_df = _read_layout_lines(inbox_df, [domain.observations for domain in DOMAINS])
    raw_df = with_columns_no_inline(
        lines_df,
        {
            "domain": map_lookup(
                "kind", {kind: domain.name for kind, domain in domain_by_kind.items()}
            ),
            "time_text": coalesce(*sorted({domain.time_column for domain in DOMAINS})),
            "value_text": col("value"),
        },
    )
    value_exprs = [
        when(
            col("kind") == kind,
            parse_number("value_text", domain.observations.decimal_mark),
        )
        for kind, domain in domain_by_kind.items()
    ]
    typed_df = with_columns_no_inline(
        raw_df,
        {TIME_COL: parse_timestamp("time_text"), "value": coalesce(*value_exprs)},
    )
    return typed_df.withColumn(
        "reason", when(is_record(), rejection_reason()).otherwise(col("defect"))
    )


def materialize_series_lines(inbox_df: DataFrame) -> DataFrame:
    """Checkpoint `parse_series_lines` for jobs that need both valid and quarantined rows."""
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    provenance_cols = ("file_id", "kind", "received_at", "position")
    lines_df = parse_series_lines(inbox_df).select(
        *provenance_cols, *SERIES_HOUR_KEY, "value", rejected_line, "defect", "reason"
    )
    return checkpoint(lines_df)


def filter_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Return the rows of `parse_series_lines` that are valid readings."""
    return lines_df.filter(is_record() & col("reason").isNull())
