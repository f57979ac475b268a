"""Settlement jobs that write output. Each is idempotent and safe to rerun after an interruption."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridtally.functions.cells import time_range_prefilter, parse_timestamp
from gridtally.functions.local_time import Instant, TimeRange, local_day, month_end
from gridtally.operators import deliveries, meters, restatement, settlement
from gridtally.operators.reshape import with_columns_no_inline, sums
from gridtally.plans.settlement.book import Book
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.session import (
    checkpoint,
    new_scratch_path,
    run_concurrently,
    get_shared_root,
    unsorted_writes,
)
from gridtally.sources.csv_tables import choose_compression, csv_path, write_csv
from gridtally.sources.files import Location
from gridtally.sources.layouts import INBOX, SERIES_LAYOUTS, VOLUMES, TableLayout
from gridtally.sources.tables import ProgressTracker, Table
from gridtally.vocabulary import (
    DAY_COL,
    MONTH_COL,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_MONTH_KEY,
    TIME_COL,
)


def hourly_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the hourly settlement table, partitioned by delivery month."""
    return Table(
        spark, output_dir, "settlement_hourly", [MONTH_COL], bucket_by=PORTFOLIO_KEY
    )


def write_csv_tables(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Copy the six input tables unchanged to CSV directories, each in its source's CSV dialect.

    Observation files are gzipped.
    """
    views = Views(spark, data_dir)

    def copy_table(layout: TableLayout) -> None:
        path = csv_path(output_dir, layout)
        write_csv(
            views.table(layout), path, layout, compression=choose_compression(layout)
        )

    run_concurrently(*[partial(copy_table, layout) for layout in SERIES_LAYOUTS])


def settle_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the inputs as CSV under `csv`, settle from only those files and aggregate by day."""
    csv_dir = f"{output_dir or new_scratch_path(spark, 'inputs')}/csv"
    write_csv_tables(spark, data_dir, csv_dir)
    return (
        Views(spark, csv_dir, as_of)
        .settled_hours()
        .groupBy(*PORTFOLIO_KEY, local_day().alias(DAY_COL))
        .agg(count("*").alias("hours"), *sums(PNL_COLUMNS))
    )


def list_delivery_months(views: Views) -> list[date]:
    """Return the end date of each month in the window with portfolio observations (at most 24)."""
    raw_times = views.table(VOLUMES.observations).select(VOLUMES.time_column)
    raw_times = raw_times.filter(
        time_range_prefilter(VOLUMES.time_column, views.window)
    ).distinct()
    timestamps = with_columns_no_inline(
        raw_times, {TIME_COL: parse_timestamp(VOLUMES.time_column)}
    )
    months = timestamps.filter(views.window.contains()).select(month_end()).distinct()
    return sorted(month for (month,) in months.collect())


def backfill(
    views: Views, output_dir: str, max_months: int | None = None
) -> list[date]:
    """Write the hourly settlement by month, oldest first, and return the months written.

    Pending months are settled in one scan of the inputs, then published and marked complete one at
    a time. Completed months are skipped and the others are overwritten. The marker for the month
    containing `as_of` is specific to that timestamp, so a later run extends that month.
    """
    table = hourly_table(views.spark, output_dir)
    progress = ProgressTracker(views.spark, output_dir, "backfill")
    as_of = views.window.end

    def marker_name(month: date) -> str:
        return (
            str(month)
            if month < as_of.date()
            else f"{month}-until-{as_of.timestamp():.0f}"
        )

    finished = progress.finished()
    months = [
        month
        for month in list_delivery_months(views)
        if marker_name(month) not in finished
    ]
    if months := months[:max_months]:
        time_range = TimeRange(
            str(months[0].replace(day=1)), str(months[-1] + timedelta(days=1))
        )
        hours = with_columns_no_inline(
            views.settled_hours(time_range), {MONTH_COL: month_end()}
        )
        with Location(views.spark, get_shared_root(views.spark)).workspace(
            "backfill"
        ) as staging:
            with unsorted_writes(views.spark):
                hours.write.parquet((staging / "hours").path, partitionBy=MONTH_COL)
            staged = views.spark.read.schema(hours.schema).parquet(
                (staging / "hours").path
            )
            for month in months:
                table.replace_partitions(staged.filter(col(MONTH_COL) == month))
                progress.finish(marker_name(month))
    if not table.exists():
        table.replace(
            views.settled_hours().withColumn(MONTH_COL, month_end()).filter(lit(False))
        )
    return months


def backfill_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
    months_per_run: Sequence[int | None] = (1, None),
) -> DataFrame:
    """Backfill the hourly table and summarize its contents per portfolio and month.

    By default, the first run stops after the earliest month and a second run resumes from there.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    views = Views(spark, data_dir, as_of)
    for max_months in months_per_run:
        backfill(views, output_dir, max_months)
    return (
        hourly_table(spark, output_dir)
        .read()
        .groupBy(*PORTFOLIO_MONTH_KEY)
        .agg(
            count("*").alias("hours"),
            F.min(TIME_COL).alias("first_delivery"),
            F.max(TIME_COL).alias("last_delivery"),
            *sums(PNL_COLUMNS),
        )
    )


def resettle_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Resettle the portfolio months affected by corrections in the inbox.

    Creates the `book_hourly` and `book_monthly` tables first if they do not exist.
    Returns each portfolio month's delta against the uncorrected settlement, so a rerun
    produces the same rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "resettlement")
    views = Views(spark, data_dir, as_of)
    book = Book(views, output_dir, keep_hours=True).open()

    corrections = deliveries.filter_valid_readings(
        deliveries.parse_series_lines(views.table(INBOX))
    )
    resettled = book.post(book.resettle(book.record(corrections)))
    return restatement.compute_resettlement_deltas(book.uncorrected(), resettled)


def settle_with_estimated_meters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Settle with short meter gaps interpolated and return the impact per segment and month.

    Writes the hourly settlement to `estimated_hourly`, with estimated values flagged.
    """
    views = Views(spark, data_dir, as_of)
    volumes = checkpoint(views.volume_hours())
    imputed = meters.fill_with_estimates(
        volumes, meters.interpolate_gaps(meters.unpivot_meter_values(volumes))
    )
    hourly = settlement.settle(imputed, views.zone_hours(views.window))
    output_dir = output_dir or new_scratch_path(spark, "estimated")
    table = Table(
        spark, output_dir, "estimated_hourly", [MONTH_COL], bucket_by=PORTFOLIO_KEY
    )
    return meters.compute_estimation_effect(
        table.replace(hourly.withColumn(MONTH_COL, month_end())).read()
    )
