"""Read and write tables as CSV, using each source's dialect."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from gridtally.functions.cells import parse_number, format_decimal
from gridtally.operators.reshape import union_all
from gridtally.sources.layouts import DOMAINS, Domain, TableLayout
from gridtally.vocabulary import TIME_COL, TIME_ZONE

# Local time with its UTC offset, which disambiguates the repeated hour when DST ends.
DELIVERY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
MICROSECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# Compressed and multiline files are not splittable, so each is read by a single task. Cap the
# file size to keep those tasks small.
ROWS_PER_FILE = 2_000_000


def csv_path(base_dir: str, layout: TableLayout) -> str:
    """Return a table's CSV path under `base_dir`: a single file or a directory of part files."""
    return f"{base_dir}/{layout.name}.csv"


def choose_compression(layout: TableLayout) -> str:
    """Return the codec for a table copy: gzip for observations, whose ids and dates repeat heavily."""
    return (
        "gzip" if any(layout is domain.observations for domain in DOMAINS) else "none"
    )


def _csv_options(layout: TableLayout) -> dict[str, str | bool]:
    return {
        "sep": layout.separator,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: TableLayout,
    multi_line: bool = True,
) -> DataFrame:
    """Read the layout's columns by header name, with their declared types.

    Spark applies a schema by position, so the declared fields are reordered to match the header.
    A part file with a different header fails the job instead of silently swapping columns.
    Large files are split across tasks only with `multi_line=False`, which requires that no field
    contains a line break.
    """
    options = {**_csv_options(layout), "multiLine": multi_line, "enforceSchema": False}
    header = spark.read.options(**_csv_options(layout)).csv(path).columns
    fields_by_name = {field.name: field for field in layout.schema}
    schema = StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in header]
    )
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(*[name for name in layout.columns if name in header])


def read_csv_files(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read CSV files, detecting the header and multiline mode of each one.

    Files without multiline fields are split across tasks.
    """
    file_groups = inspect_csv_files(spark, path) or [(path, True)]
    return union_all(
        read_csv(spark, files, layout, multi_line) for files, multi_line in file_groups
    )


def inspect_csv_files(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """Group the files under `path`, recursively, by header and by presence of multiline fields.

    This takes one splittable scan of the text. Only file names are collected to the driver, which
    already holds them for Spark's own file listing.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(line != "")
        .select(
            "_metadata.file_path",
            monotonically_increasing_id().alias("place"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            (line.contains('"') & (quote_count % 2 == 1)).alias("is_unfinished"),
            xxhash64(line).alias("line"),
        )
    )
    file_groups = (
        lines.groupBy("file_path")
        .agg(
            min_by("line", when(col("in_first_split"), col("place"))).alias("header"),
            bool_or("is_unfinished").alias("multi_line"),
        )
        .groupBy("header", "multi_line")
        .agg(sort_array(collect_list("file_path")).alias("files"))
    )

    def escape_glob(uri: str) -> str:
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))

    return [
        (list(map(escape_glob, group.files)), group.multi_line)
        for group in file_groups.collect()
    ]


def write_csv(
    df: DataFrame,
    path: str,
    layout: TableLayout,
    mode: str = "overwrite",
    time_format: str = MICROSECOND_TIME_FORMAT,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write values unchanged, with one header per file; `mode` is `overwrite` or `append`."""
    df.write.mode(mode).partitionBy(list(partition_by)).options(
        **_csv_options(layout),
        emptyValue="",
        timeZone=TIME_ZONE,
        timestampFormat=time_format,
        maxRecordsPerFile=ROWS_PER_FILE,
        compression=compression,
    ).option("zlib.compress.level", "BEST_SPEED").csv(path)


def write_series_csv(
    readings: DataFrame,
    path: str,
    domain: Domain,
    mode: str = "overwrite",
    repeats: bool = True,
    compression: str = "none",
) -> None:
    """Write typed readings in the domain's CSV dialect, sorted by id and timestamp.

    Range partitioning spreads a long series over consecutive files. With `repeats=False` (no
    duplicate timestamps) the calendar bounds the size of a series, so hash partitioning by id is
    enough and avoids the range sampling pass.
    """
    partitioned = (
        readings.repartitionByRange("id", TIME_COL)
        if repeats
        else readings.repartition("id")
    )
    sorted_readings = partitioned.sortWithinPartitions("id", TIME_COL)
    write_ordered_series_csv(sorted_readings, path, domain, mode, compression)


def write_ordered_series_csv(
    readings: DataFrame, path: str, domain: Domain, mode: str, compression: str = "none"
) -> None:
    """Like `write_series_csv`, but for readings that are already sorted within partitions."""
    layout = domain.observations
    formatted = readings.select(
        "id",
        col(TIME_COL).alias(domain.time_column),
        format_decimal("value", layout.decimal_mark).alias("value"),
    )
    write_csv(
        formatted, path, layout, mode, DELIVERY_TIME_FORMAT, compression=compression
    )


def read_series_csv(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Read the output of `write_series_csv`, including the raw `time_text` and `value_text`.

    Every record in these files is a valid reading, so an empty id is an empty string, not a null.
    """
    layout = domain.observations
    time_col = col(domain.time_column)
    return read_csv(spark, path, layout).select(
        lit(domain.name).alias("domain"),
        coalesce("id", lit("")).alias("id"),
        time_col.alias("time_text"),
        time_col.try_cast("timestamp").alias(TIME_COL),
        col("value").alias("value_text"),
        parse_number("value", layout.decimal_mark).alias("value"),
    )
