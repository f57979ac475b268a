"""Merge-on-read Parquet tables with a primary key, where write cost scales with the change size.

Each write puts only the upserted rows, plus tombstones for deleted keys, in a new segment
directory. It is committed by creating a small version manifest that lists each partition's
segments. Readers load the latest manifest and keep the latest row per key. Files are immutable, so
an interrupted write leaves the last version intact, and a DataFrame remains a snapshot of the
version it was read from. If two writers start from the same version, the second commit fails.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from gridtally.operators.sieve import split_by_candidate_keys
from gridtally.session import unsorted_writes
from gridtally.sources.files import Location
from gridtally.sources.tables import BUCKET_COL, Partitioning, default_buckets

# Maximum number of delta segments per partition before compaction is triggered.
MAX_CHANGES = 16

_SEGMENT, _REMOVED = "segment", "removed"
# A partition's base (first) segment is rewritten only when its deltas exceed this size ratio.
_REWRITE_THRESHOLD = 0.25
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class KeyedTable:
    """A table at `<folder>/<name>` with at most one row per `key` in each partition.

    It is partitioned by `partition_by` and hash-bucketed by `bucket_by`, a subset of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str],
        bucket_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, f"{folder}/{name}")
        self.key = list(dict.fromkeys([*key, *partition_by]))
        self._versions = self.location / "_versions"
        self._version = {"number": 0, "buckets": default_buckets(spark), "segments": {}}
        if manifest_files := self._versions.names("*.json"):
            self._version = json.loads(
                (self._versions / manifest_files[-1]).read_line()
            )
        self._partitioning = Partitioning(
            partition_by, bucket_by, self._version["buckets"]
        )

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return self._version["number"] > 0

    @property
    def note(self) -> str | None:
        """The most recent commit note, such as a job's progress marker."""
        return self._version.get("note")

    @property
    def fingerprint(self) -> str:
        """A hash that is equal for two versions only if they reference exactly the same files."""
        return hashlib.sha256(
            json.dumps(self._version["segments"]).encode()
        ).hexdigest()

    def read(self) -> DataFrame:
        """Read the full table. Filters on partition columns are pushed down to the scan."""
        return self._resolve(self._version["segments"]).drop(BUCKET_COL)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that may contain `keys`, pruning on the columns `keys` provides."""
        snapshot_df = self._resolve(self._version["segments"])
        return snapshot_df.filter(self._partitioning.around(keys)).drop(BUCKET_COL)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match `keys` on the key columns it provides."""
        join_cols = [name for name in self.key if name in keys.columns]
        return _null_safe_filter_join(
            self.read_around(keys), keys.select(join_cols), "left_semi"
        )

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, note: str | None = None
    ) -> DataFrame:
        """Delete the keys in `removed`, upsert `df`, and return the upserted rows as written."""
        manifest = (
            {"schema": df.schema.jsonValue()}
            | self._version
            | {"note": note or self.note}
        )
        expected_cols = StructType.fromJson(manifest["schema"]).names
        if set(df.columns) != set(expected_cols):
            raise ValueError(f"{self.location.path} has the columns {expected_cols}")
        if not self._versions.exists() and self.location.names():
            raise FileExistsError(
                f"{self.location.path} holds files that are not this table's"
            )
        self._versions.make_folder()

        changes_df = df.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias(_REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        added = self._write(changes_df)
        existing = manifest["segments"]
        updated = {
            partition: existing.get(partition, []) + names
            for partition, names in added.items()
        }
        self._publish(manifest, existing | updated)
        self._compact()
        return self._resolve(added).drop(BUCKET_COL)

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union `df` with existing rows for its keys, apply `reduce_fn`, and upsert the result."""
        if self.exists():
            df = self.read_matching(df).unionByName(df)
        return self.upsert(reduce_fn(df))

    def retire(self, is_expired: Callable[[dict[str, str]], bool]) -> None:
        """Drop expired partitions from the manifest without deleting any data files.

        `is_expired` receives each partition's values as strings.
        """
        retained_segments = {
            partition: segments
            for partition, segments in self._version["segments"].items()
            if not is_expired(
                dict(map(unquote, part.split("=")) for part in partition.split("/"))
            )
        }
        self._publish(self._version, retained_segments)

    def obsolete_folders(self) -> list[str]:
        """List directories this version does not reference.

        They are safe to delete once no job is using the table.
        """
        all_paths = self.location.names(f"{_SEGMENT}=*/{self._partition_pattern()}")
        unreferenced_paths = set(all_paths).difference(
            _segment_paths(self._version["segments"])
        )
        return [f"{self.location.path}/{path}" for path in sorted(unreferenced_paths)]

    def _partition_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self._partitioning.columns)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write a segment named to sort after all earlier ones; return it keyed by partition."""
        segment = (
            f"{_SEGMENT}=v{self._version['number'] + 1:09d}-{uuid.uuid4().hex[:12]}"
        )
        target = self.location / segment
        writer = self._partitioning.arrange(df).write.options(
            **_parquet_write_options(df.sparkSession)
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(target.path, partitionBy=self._partitioning.columns)
        return {
            partition: [segment]
            for partition in target.names(self._partition_pattern())
        }

    def _publish(self, manifest: dict, segments: dict[str, list[str]]) -> None:
        manifest = manifest | {"number": manifest["number"] + 1, "segments": segments}
        (self._versions / f"{manifest['number']:09d}.json").write_line(
            json.dumps(manifest)
        )
        self._version = manifest

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}"
            )
        schema = StructType.fromJson(self._version["schema"])
        schema.add(BUCKET_COL, "long").add(_REMOVED, "boolean").add(_SEGMENT, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        paths = [f"{self.location.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(schema.names)

    def _latest_changes(self, segments: dict[str, list[str]]) -> DataFrame:
        latest_first = Window.partitionBy(*self.key, BUCKET_COL).orderBy(
            desc(_SEGMENT), _REMOVED
        )
        changes_df = self._scan(_segment_paths(segments, slice(1, None)))
        ranked_df = changes_df.withColumn(_SEGMENT, row_number().over(latest_first))
        return ranked_df.filter(col(_SEGMENT) == 1).drop(_SEGMENT)

    def _resolve(self, segments: dict[str, list[str]]) -> DataFrame:
        """Apply deltas to the base rows, ranking only deltas to avoid shuffling unchanged rows."""
        df = self._scan(_segment_paths(segments, slice(1))).drop(_SEGMENT)
        if any(len(names) > 1 for names in segments.values()):
            changes_df = self._latest_changes(segments)
            df = _null_safe_filter_join(
                df, changes_df.select(*self.key, BUCKET_COL), "left_anti"
            ).unionByName(changes_df)
        return df.filter(~col(_REMOVED)).drop(_REMOVED)

    def _compact(self) -> None:
        """Compact partitions that have more than `MAX_CHANGES` delta segments.

        Minor compaction merges only the deltas. Major compaction also rewrites the base segment,
        and is used once the delta-to-base size ratio exceeds `_REWRITE_THRESHOLD`.
        """
        existing = self._version["segments"]
        minor, major = {}, {}
        for partition, names in existing.items():
            if len(names) > MAX_CHANGES + 1:
                base_size, *delta_sizes = [
                    (self.location / name / partition).size() for name in names
                ]
                (major if sum(delta_sizes) > _REWRITE_THRESHOLD * base_size else minor)[
                    partition
                ] = names
        segments = {
            partition: names
            for partition, names in existing.items()
            if partition not in major
        }
        if minor:
            merged = self._write(self._latest_changes(minor))
            segments |= {
                partition: names[:1] + merged[partition]
                for partition, names in minor.items()
            }
        if major:
            segments |= self._write(
                self._resolve(major).withColumn(_REMOVED, lit(False))
            )
        if minor or major:
            self._publish(self._version, segments)


def _parquet_write_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet options that store keys compactly, respecting any session-level codec.

    Parquet v1 uses plain encoding for sequence numbers, and for ids once they overflow a file's
    dictionary. Parquet v2 uses delta encoding instead.
    """
    return {
        "parquet.writer.version": "v2",
        "compression": spark.conf.get(_CODEC_SETTING, "zstd"),
    }


def _segment_paths(
    segments: dict[str, list[str]], segment_slice: slice = slice(None)
) -> list[str]:
    return [
        f"{name}/{partition}"
        for partition, names in segments.items()
        for name in names[segment_slice]
    ]


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of `keys`."""
    candidates_df, unmatched_df = split_by_candidate_keys(df, keys)
    aliased_keys_df = keys.toDF(*[f"wanted_{name}" for name in keys.columns])
    join_conditions = [expr(f"`{name}` <=> `wanted_{name}`") for name in keys.columns]
    if how == "left_semi":
        return candidates_df.join(aliased_keys_df.distinct(), join_conditions, how)
    return candidates_df.join(aliased_keys_df, join_conditions, how).unionByName(
        unmatched_df
    )
