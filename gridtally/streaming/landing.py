"""Read landing directories as streams and replay stored tables into them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from gridtally.session import set_defaults, get_shared_root, unsorted_writes
from gridtally.sources.files import Location
from gridtally.sources.layouts import TableLayout


def read_landing_stream(
    spark: SparkSession, folder: str, layout: TableLayout
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the layout's schema."""
    reader = spark.readStream.schema(layout.schema).option("recursiveFileLookup", True)
    # By default Spark skips files much older than the latest seen, but late files must still load.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    job_name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each micro-batch and its batch id.

    Each batch is first staged in the shared directory. This lets `batch_fn` read it several times
    without recomputation, and gives its plans accurate size statistics and adaptive query
    execution, neither of which is available in a streaming query's own session.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with Location(spark, get_shared_root(spark)).workspace(job_name) as staging_dir:
            path = (staging_dir / "rows").path
            batch_df.write.parquet(path)
            batch_fn(spark.read.schema(batch_df.schema.toDDL()).parquet(path), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(stage_and_process)
    return writer.option("checkpointLocation", f"{output_dir}/_checkpoints/{job_name}")


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop.

    Streaming queries have no adaptive query execution, so shuffle partitions default to one per
    core unless set on the session. The query copies its config at start, so the default can be
    unset immediately afterwards.
    """
    num_cores = spark.sparkContext.defaultParallelism
    temp_conf_keys = set_defaults(
        spark, {"spark.sql.shuffle.partitions": str(num_cores)}
    )
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for conf_key in temp_conf_keys:
            spark.conf.unset(conf_key)
    query.awaitTermination()


def assign_batches_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> Column:
    """Return batch numbers that split rows into roughly equal batches ordered by `arrival_col`."""
    epoch_seconds = unix_seconds(arrival_col)
    quantiles = lit([i / num_batches for i in range(1, num_batches)]).cast(
        "array<double>"
    )
    hourly_counts_df = df.groupBy(
        (epoch_seconds - epoch_seconds % 3600).alias("second")
    ).count()
    (cutoffs,) = hourly_counts_df.agg(
        percentile("second", quantiles, col("count"))
    ).first()
    return sum(
        ((epoch_seconds > cutoff).cast("int") for cutoff in cutoffs or []), lit(0)
    )


def assign_batches_by_hash(key_cols: Sequence[str], num_batches: int) -> Column:
    """Return batch numbers from a hash of `key_cols`, so rows with equal keys share a batch."""
    return pmod(xxhash64(*key_cols), lit(num_batches))


class TableReplay:
    """Replays a stored table, unmodified, into a landing directory in numbered batches."""

    def __init__(
        self, df: DataFrame, layout: TableLayout, batch_expr: Column, output_dir: str
    ):
        root = Location(df.sparkSession, f"{output_dir}/replay/{layout.name}")
        self._waiting = root / "waiting"
        self._landed = root / "landed"
        if not self._landed.exists():
            writer = df.withColumn("batch", batch_expr).write.partitionBy("batch")
            with unsorted_writes(df.sparkSession):
                writer.parquet(self._waiting.path, mode="overwrite")
            if not self._waiting.names("batch=*"):
                # Write one batch even for an empty table, so the job still creates its outputs.
                df.write.parquet((self._waiting / "batch=0").path)
            self._landed.make_folder()
        self.stream = read_landing_stream(df.sparkSession, self._landed.path, layout)

    def land_next(self) -> bool:
        """Move the next pending batch to the landing directory. Return False if none remain."""
        pending_ids = sorted(
            int(name.split("=")[1]) for name in self._waiting.names("batch=*")
        )
        if pending_ids:
            (self._waiting / f"batch={pending_ids[0]}").move_to(
                self._landed / f"batch-{pending_ids[0]}"
            )
        return bool(pending_ids)


def run_replays(
    spark: SparkSession, writer: DataStreamWriter, *replays: TableReplay
) -> None:
    """Replay batches one at a time, restarting the job from its checkpoint for each."""

    def land_next_batches() -> bool:
        return any([replay.land_next() for replay in replays])

    land_next_batches()
    run_available_now(spark, writer)
    while land_next_batches():
        run_available_now(spark, writer)
