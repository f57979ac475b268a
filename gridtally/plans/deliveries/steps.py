"""Queries that each cover a single CSV dialect or write mode."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.readings import is_valid_reading
from gridtally.plans.deliveries.queries import scan_series_csv
from gridtally.plans.views import Views
from gridtally.session import new_scratch_path
from gridtally.sources.csv_tables import read_series_csv, write_series_csv
from gridtally.sources.layouts import MARKET, VOLUMES
from gridtally.vocabulary import TIME_COL


def scan_series_csv_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered market data, which is comma-delimited with quoted decimal-comma values."""
    return scan_series_csv(spark, data_dir, domains=[MARKET])


def scan_series_csv_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered portfolio data, which is semicolon-delimited with decimal commas."""
    return scan_series_csv(spark, data_dir, domains=[VOLUMES])


def sink_csv_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `market_readings` CSV directory with the stored readings, and read it back."""
    return _read_exported_readings(
        spark, _export_stored_readings(spark, data_dir, output_dir)
    )


def sink_csv_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `market_readings`, append the delivered market readings, and read it back."""
    path = _export_stored_readings(spark, data_dir, output_dir)
    delivered_readings = scan_series_csv_decimal_comma(spark, data_dir).filter(
        is_valid_reading()
    )
    write_series_csv(delivered_readings, path, MARKET, "append")
    return _read_exported_readings(spark, path)


def _export_stored_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    path = f"{output_dir or new_scratch_path(spark, 'readings')}/market_readings"
    write_series_csv(Views(spark, data_dir).readings(MARKET), path, MARKET, "overwrite")
    return path


def _read_exported_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_series_csv(spark, path, MARKET).select("id", TIME_COL, "value")
