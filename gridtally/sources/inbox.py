"""Read a directory of delivered CSV files into the inbox table schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, when, xxhash64

from gridtally.sources.layouts import DELIVERED_LAYOUTS, EXTRACTS


def read_inbox_folder(
    spark: SparkSession, folder: str, kind: str | None = None
) -> DataFrame:
    """Return one row per non-empty UTF-8 file under `folder`, with a path hash as its id.

    Unless `kind` is given, it is inferred by matching the file name prefix against the layout
    names. Files with no match are treated as revision extracts.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_name = substring_index("path", "/", -1)
    kind_cases = [
        when(file_name.startswith(layout.name), layout.name)
        for layout in DELIVERED_LAYOUTS
    ]
    return files_df.select(
        xxhash64("path").alias("file_id"),
        (lit(kind) if kind else coalesce(*kind_cases, lit(EXTRACTS.name))).alias(
            "kind"
        ),
        file_name.alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string"),
    )
