"""Onboarding of a supplier with a single portfolio and zone from plain CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from gridtally.functions.cells import parse_digits
from gridtally.operators import deliveries
from gridtally.operators.reshape import union_all
from gridtally.sources.csv_tables import csv_path, read_csv
from gridtally.sources.files import Location
from gridtally.sources.inbox import read_inbox_folder
from gridtally.sources.inputs import InputError
from gridtally.sources.layouts import EXTRACTS, SERIES_LAYOUTS, VOLUMES
from gridtally.sources.tables import Table
from gridtally.vocabulary import REVISION_FILES, ZONE_COL


def parse_extract_files(files: DataFrame, balance_zone: str) -> DataFrame:
    """Parse one zone's raw extract files into rows of the extracts table.

    Any prefix before a known file name is stripped. Malformed lines are kept as rows with null
    fields, because each line represents an hour.
    """
    rejected_files = deliveries.inspect_files(files).filter(col("status") != "ok")
    if first_rejected := rejected_files.select("file_name", "status").first():
        raise InputError(
            f"Extract {first_rejected.file_name} cannot be read: {first_rejected.status}"
        )
    file_name_matches = [
        when(col("file_name").endswith(name), name) for name in REVISION_FILES
    ]
    fields = {name: when(deliveries.is_record(), col(name)) for name in EXTRACTS.header}
    return (
        deliveries.read_lines(files, [EXTRACTS])
        .filter(col("position").isNotNull())
        .select(
            lit(balance_zone).alias(ZONE_COL),
            coalesce(*file_name_matches, "file_name").alias("file_name"),
            (col("position") + 1).alias("line_no"),
            *[field.alias(name) for name, field in fields.items()],
        )
        .withColumn("hodina", parse_digits(trim("hodina"), 2).cast("int"))
    )


def import_supplier_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    extracts_dir: str,
    balance_zone: str,
    portfolio_id: int = 1,
) -> DataFrame:
    """Convert a supplier's CSV files to input tables for all jobs, and return their row counts.

    `data_dir` contains the catalogs and observations as `<table>.csv`, and `extracts_dir` the
    market operator's revision files. `balance_zone` must match the spelling in the catalogs.
    """
    extract_files = read_inbox_folder(spark, extracts_dir, EXTRACTS.name)
    tables = {EXTRACTS.name: parse_extract_files(extract_files, balance_zone)}
    for layout in SERIES_LAYOUTS:
        if Location(spark, csv_path(data_dir, layout)).exists():
            df = read_csv(spark, csv_path(data_dir, layout), layout, multi_line=False)
            if layout is VOLUMES.catalog and "portfolio_id" not in df.columns:
                df = df.withColumn("portfolio_id", lit(portfolio_id).cast("long"))
            tables[layout.name] = df
    return union_all(
        Table(spark, output_dir, f"{name}.parquet")
        .replace(df)
        .read()
        .agg(lit(name).alias("table"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
