"""Gaps-and-islands operators that find consecutive runs of rows by time or by line number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, session_window, when

from gridtally.functions.local_time import HOUR_SECONDS, hours_between
from gridtally.operators.skew import line_block
from gridtally.vocabulary import TIME_COL


def time_runs(
    rows: DataFrame, keys: Sequence[str], max_step_hours: int, *measures: Column
) -> DataFrame:
    """Sessionize each key's rows into runs of timestamps at most `max_step_hours` apart.

    Returns `first_hour`, `last_hour`, the row count `hours` and the `measures` for each run.
    Rows must be unique per key and timestamp, so that the time range bounds the rows per key.
    """
    # Timestamps are whole seconds; the extra millisecond makes the gap limit inclusive.
    gap_duration = f"{max_step_hours * HOUR_SECONDS * 1000 + 1} milliseconds"
    return (
        rows.groupBy(*keys, session_window(TIME_COL, gap_duration))
        .agg(
            F.min(TIME_COL).alias("first_hour"),
            F.max(TIME_COL).alias("last_hour"),
            count("*").alias("hours"),
            *measures,
        )
        .drop("session_window")
    )


def assign_chain_ids(
    intervals: DataFrame, keys: Sequence[str], max_step_hours: int
) -> DataFrame:
    """Add a `chain` id shared by a key's intervals that overlap or are within `max_step_hours`.

    Each interval runs from `first_hour` to `last_hour`.
    """
    time_window = Window.partitionBy(*keys).orderBy("first_hour")
    prev_max_end = F.max("last_hour").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "chain", hours_between(prev_max_end, "first_hour") > max_step_hours
    )
    return flagged.withColumn("chain", count_if("chain").over(time_window))


def find_line_runs(
    rows: DataFrame, keys: Sequence[str], line_col: str, label_col: str
) -> DataFrame:
    """Find maximal runs of rows with the same non-null `label_col`, ordered by `line_col`.

    Returns `first_line`, `last_line` and `n_rows` for each run. Runs are first computed within
    blocks of lines. Only a block's first and last run can cross a block boundary, so the task
    that merges a key's runs processes at most two rows per block.
    """
    block_window = Window.partitionBy(*keys, "block")
    block_runs = (
        _assign_run_ids(
            rows.withColumn("block", line_block(line_col)),
            [*keys, "block"],
            line_col,
            label_col,
        )
        .groupBy(*keys, "block", "stretch", label_col)
        .agg(
            F.min(line_col).alias("first_line"),
            F.max(line_col).alias("last_line"),
            count("*").alias("n_rows"),
        )
    )
    is_first_run = col("stretch") == 1
    is_boundary_run = is_first_run | (
        col("stretch") == F.max("stretch").over(block_window)
    )
    block_runs = block_runs.withColumns(
        {
            "inner_block": when(~is_boundary_run, col("block")),
            "may_continue": is_first_run,
        }
    )
    merged_runs = _assign_run_ids(
        block_runs, [*keys, "inner_block"], "first_line", label_col, col("may_continue")
    )
    return (
        merged_runs.groupBy(*keys, "inner_block", "stretch", label_col)
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(*keys, "first_line", "last_line", "n_rows", label_col)
    )


def _assign_run_ids(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    label_col: str,
    may_continue: Column | bool = True,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    continues_run = lag(label_col).over(window).eqNullSafe(col(label_col)) & lit(
        may_continue
    )
    return rows.withColumn("stretch", (~continues_run).cast("long")).withColumn(
        "stretch", F.sum("stretch").over(window)
    )
