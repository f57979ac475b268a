"""Plain Parquet tables with full or per-partition overwrite, and job progress markers.

See `keyed_tables` for tables that support row-level upserts and deletes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gridtally.session import unsorted_writes
from gridtally.sources.files import Location

BUCKET_COL = "bucket"
BUCKETS_SETTING = "spark.gridtally.buckets"
_CORES_PER_BUCKET = 16


def default_buckets(spark: SparkSession) -> int:
    """A new table's bucket count: `spark.gridtally.buckets`, or in proportion to the cluster."""
    default_count = max(1, spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET)
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))


@dataclass(frozen=True)
class Partitioning:
    """A directory partitioning scheme: by column values, then by hash bucket."""

    partition_by: Sequence[str]
    bucket_by: Sequence[str]
    buckets: int

    @property
    def columns(self) -> list[str]:
        return [*self.partition_by, *([BUCKET_COL] if self.bucket_by else [])]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Assign buckets and rebalance so each partition of a bucketed table gets few files.

        Unlike a repartition, a rebalance splits a large partition across several tasks. With a
        single bucket there are few enough partitions to write without a shuffle.
        """
        df = self._bucketed(df)
        needs_rebalance = self.bucket_by and self.buckets > 1
        return df.hint("rebalance", *self.columns) if needs_rebalance else df

    def around(self, keys_df: DataFrame) -> Column:
        """Build a partition pruning predicate from the columns available in `keys_df`.

        The distinct partition values are collected to the driver. Their count is bounded by the
        number of calendar periods times the number of buckets.
        """
        pruning_cols = [
            name for name in self.columns if name in (*keys_df.columns, BUCKET_COL)
        ]
        partition_key = concat_ws(
            "/", *[col(name).cast("string") for name in pruning_cols]
        )
        partitions_df = self._bucketed(keys_df).select(partition_key).distinct()
        return partition_key.isin([value for (value,) in partitions_df.collect()])

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        return df.withColumn(
            BUCKET_COL, pmod(xxhash64(*self.bucket_by), lit(self.buckets))
        )


class Table:
    """A Parquet table at `<folder>/<name>`, partitioned by `partition_by` and a `bucket_by` hash.

    The number of buckets is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, f"{folder}/{name}")
        self._notes = Location(spark, f"{folder}/_tables/{name}")
        self._description = self._notes / "table.json"
        self._schema = None
        num_buckets = default_buckets(spark)
        if self._description.exists():
            metadata = json.loads(self._description.read_line())
            self._schema = StructType.fromJson(metadata["schema"])
            num_buckets = metadata["buckets"]
        self._partitioning = Partitioning(partition_by, bucket_by, num_buckets)

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return self._schema is not None

    def read(self) -> DataFrame:
        """Read the full table. The result is only valid until the next write."""
        return self._stored().drop(BUCKET_COL)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain `keys_df`, pruning on the columns it provides."""
        return (
            self._stored().filter(self._partitioning.around(keys_df)).drop(BUCKET_COL)
        )

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the full table with `df`, which must not be derived from this table."""
        return self._store(df, "static")

    def replace_partitions(self, df: DataFrame) -> "Table":
        """Overwrite only the partitions present in `df`."""
        return self._store(df, "dynamic" if self.exists() else "static")

    def _stored(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}"
            )
        df = self.spark.read.schema(self._schema).parquet(self.location.path)
        return df.select(*self._schema.names)

    def _store(self, df: DataFrame, overwrite_mode: str) -> "Table":
        df = self._partitioning.arrange(df)
        if self.exists():
            if set(df.columns) != set(self._schema.names):
                raise ValueError(
                    f"{self.location.path} has the columns {self._schema.names}"
                )
        elif not self._notes.exists() and self.location.names():
            raise FileExistsError(
                f"{self.location.path} holds files that are not this table's"
            )
        self._notes.make_folder()
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(
                self.location.path, partitionBy=self._partitioning.columns or None
            )
        if not self.exists():
            metadata = {
                "schema": df.schema.jsonValue(),
                "buckets": self._partitioning.buckets,
            }
            self._description.write_line(json.dumps(metadata))
            self._schema = df.schema
        return self


class ProgressTracker:
    """Tracks the completed steps of a resumable job, using one marker file per step."""

    def __init__(self, spark: SparkSession, folder: str, job_name: str):
        self._markers = Location(spark, f"{folder}/_progress/{job_name}")

    def finished(self) -> list[str]:
        return [name.removesuffix(".done") for name in self._markers.names("*.done")]

    def finish(self, step: str) -> None:
        (self._markers / f"{step}.done").touch()
