"""Spark session defaults and the shared directory for checkpoints and scratch outputs."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Covers every domain and month of a reporting window. Beyond this limit Spark falls back to sorting.
_MAX_OPEN_FILES = 80

# Reference count: a session appears once per active write that overrides `OPEN_FILES_SETTING`.
_borrowing_sessions: list[SparkSession] = []
_borrowing_sessions_lock = threading.Lock()

# Runtime tuning for these jobs. None of these settings affects results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Queries have scan stages in common; identical class names let them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Observations compress to a few bytes per row, so even small inputs benefit from several tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid the sort-based aggregation fallback for per-day sketches and per-portfolio lists.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `settings` and the cluster config override `DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName("gridtally").config(
        map={
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, DEFAULT_SPARK_CONF)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition instead of sorting and spilling its rows.

    An explicitly configured value is left unchanged. Otherwise the setting is unset again when the
    session's last write ends. Spark reads it during both planning and execution, so any partitioned
    write of unsorted rows that may run concurrently must also use this context manager.
    """
    with _borrowing_sessions_lock:
        uses_override = spark in _borrowing_sessions or set_defaults(
            spark, {OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)}
        )
        if uses_override:
            _borrowing_sessions.append(spark)
    try:
        yield
    finally:
        with _borrowing_sessions_lock:
            if uses_override:
                _borrowing_sessions.remove(spark)
                if spark not in _borrowing_sessions:
                    spark.conf.unset(OPEN_FILES_SETTING)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gridtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Waits for all actions, then returns their results or raises the first failure.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
