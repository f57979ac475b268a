"""Data quality checks for revision extracts, run on the output of `revisions.index_hours`.

Ingestion derives each timestamp from the row's position. These checks compare it with the day
and hour stated in the row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gridtally.functions.cells import is_missing, parse_number
from gridtally.functions.local_time import hours_between
from gridtally.operators.revisions import FILE_KEY, hour_at_position
from gridtally.operators.runs import find_line_runs
from gridtally.vocabulary import DAY_COL, SYSTEM_MEASURE, TIME_COL


def shift_hours() -> Column:
    """Return the hours from the stated to the assigned timestamp, or null if none is stated."""
    stated_time = when(
        col("hodina").between(1, 25), hour_at_position(DAY_COL, "hodina")
    )
    return hours_between(stated_time, TIME_COL).cast("long")


def summarize_files(indexed_df: DataFrame) -> DataFrame:
    """Report each file's size, date range, invalid values, misplaced rows and pass/fail status.

    Missing values are expected in an extract and do not fail the check.
    """
    value_col = SYSTEM_MEASURE.source_id
    is_misplaced = shift_hours() != 0
    error_count = col("bad_days") + col("unreadable_values") + col("misplaced_rows")
    return (
        indexed_df.groupBy(*FILE_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min(DAY_COL).alias("first_day"),
            F.max(DAY_COL).alias("last_day"),
            count_if(col(DAY_COL).isNull()).alias("bad_days"),
            count_if(is_missing(value_col)).alias("missing_values"),
            count_if(~is_missing(value_col) & parse_number(value_col).isNull()).alias(
                "unreadable_values"
            ),
            count_if(is_misplaced).alias("misplaced_rows"),
            F.min(when(is_misplaced, col("line_no"))).alias("first_misplaced_line"),
        )
        .withColumn("passed", error_count == 0)
    )


def find_shifted_runs(indexed_df: DataFrame) -> DataFrame:
    """Find runs of consecutive rows in each file that share the same non-zero hour shift."""
    shifts_df = indexed_df.select(
        *FILE_KEY, "line_no", shift_hours().alias("shift_hours")
    ).dropna()
    return find_line_runs(shifts_df, FILE_KEY, "line_no", "shift_hours").filter(
        col("shift_hours") != 0
    )
