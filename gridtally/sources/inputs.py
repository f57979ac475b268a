"""Read input tables stored in a directory as `<name>.parquet` or `<name>.csv`.

Extracts can also be read from the market operator's raw files, stored as
`imbalance_extracts/<zone>/<file name>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from gridtally.operators.reshape import union_all
from gridtally.sources.csv_tables import (
    csv_path,
    inspect_csv_files,
    read_csv,
    read_csv_files,
)
from gridtally.sources.files import Location
from gridtally.sources.layouts import EXTRACTS, VOLUMES, TableLayout
from gridtally.vocabulary import ZONE_COL

# Per-table boolean declaring whether CSV fields contain line breaks. Setting it to either value
# skips file inspection, so all of the table's files must have the same header.
LINE_BREAKS_SETTING = "spark.gridtally.csv.{table}.lineBreaks"

# A supplier's own catalog has no portfolio ids, so all of its series default to this portfolio.
DEFAULT_PORTFOLIO_ID = 1


class InputError(ValueError):
    """Raised when an input table or a required column is missing."""


def read_table(spark: SparkSession, folder: str, layout: TableLayout) -> DataFrame:
    """Read an input table with its declared schema.

    Spark fills declared but missing columns with nulls, which would silently produce an empty
    settlement. Required columns are therefore validated, and missing optional ones are omitted.
    """
    parquet_location = Location(spark, f"{folder}/{layout.name}.parquet")
    if parquet_location.exists():
        df = _read_parquet(parquet_location, layout)
    elif Location(spark, csv_path(folder, layout)).exists():
        df = _read_csv(spark, csv_path(folder, layout), layout)
    elif layout is EXTRACTS and Location(spark, f"{folder}/{layout.name}").exists():
        df = _read_extract_files(spark, f"{folder}/{layout.name}")
    else:
        raise InputError(
            f"Table {layout.name} is absent: no such .parquet or .csv in {folder}"
        )
    actual_cols = df.columns
    missing_cols = [name for name in layout.required if name not in actual_cols]
    if missing_cols:
        raise InputError(
            f"Table {layout.name} in {folder} lacks the columns {', '.join(missing_cols)}"
        )
    return df


def _read_csv(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    line_breaks_conf = spark.conf.get(
        LINE_BREAKS_SETTING.format(table=layout.name), None
    )
    if line_breaks_conf is None:
        df = read_csv_files(spark, path, layout)
    else:
        df = read_csv(
            spark, path, layout, multi_line=line_breaks_conf.lower() != "false"
        )
    if layout is VOLUMES.catalog and "portfolio_id" not in df.columns:
        df = df.withColumn("portfolio_id", lit(DEFAULT_PORTFOLIO_ID).cast("long"))
    return df


def _read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw extracts, deriving the zone from the directory and line numbers from record order.

    An extract has one record per hour, so it is small enough to be read by a single task.
    Hive-style `name=value` partition directories are also supported, with one file in each.
    """

    def percent_decode(col: Column) -> Column:
        return url_decode(replace(col, lit("+"), lit("%2B")))

    def parse_path_component(depth: int, col_name: str) -> Column:
        relative_path = substring_index("_metadata.file_path", f"/{EXTRACTS.name}/", -1)
        component = percent_decode(get(split(relative_path, "/"), depth))
        partition_value = percent_decode(substr(component, lit(len(col_name) + 2)))
        return when(component.startswith(f"{col_name}="), partition_value).otherwise(
            component
        )

    metadata_cols = [
        parse_path_component(0, ZONE_COL).alias(ZONE_COL),
        parse_path_component(1, "file_name").alias("file_name"),
        monotonically_increasing_id().alias("line_no"),
    ]
    file_groups = inspect_csv_files(spark, folder)
    if not file_groups:
        return spark.createDataFrame([], EXTRACTS.schema)
    return union_all(
        read_csv(spark, files, EXTRACTS).select(*metadata_cols, "*")
        for files, _ in file_groups
    )


def _read_parquet(location: Location, layout: TableLayout) -> DataFrame:
    actual_cols = set(location.parquet_columns())
    if not actual_cols.issuperset(layout.columns):
        # Partition columns are not stored in the data files, and column names may differ in case.
        actual_cols = {
            name.lower() for name in location.spark.read.parquet(location.path).columns
        }
    schema = StructType([field for field in layout.schema if field.name in actual_cols])
    return location.spark.read.schema(schema).parquet(location.path)
