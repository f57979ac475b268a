"""Evaluate forecasts against metered volumes.

Nulls are not zero-filled: an hour is included only if it has both values. Windows are partitioned
by portfolio and segment, so each holds at most one row per timestamp of the reporting window.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    try_divide,
    when,
)

from gridtally.functions.local_time import local_day, month_end
from gridtally.operators.reshape import stack
from gridtally.vocabulary import (
    DAY_COL,
    MONTH_COL,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_SEGMENT_KEY,
    SEGMENTS,
    TIME_COL,
)

FORECAST_ROLES = tuple(
    f"{kind}_{segment}" for kind in ("vspot", "metering") for segment in SEGMENTS
)


def build_forecast_pairs(volumes_df: DataFrame) -> DataFrame:
    """Return one row per portfolio, segment and timestamp with both `forecast` and `actual`."""
    columns_by_segment = {
        segment: {"forecast": f"vspot_{segment}", "actual": f"metering_{segment}"}
        for segment in SEGMENTS
    }
    return stack(volumes_df, PORTFOLIO_HOUR_KEY, "segment", columns_by_segment).dropna()


def _forecast_error() -> Column:
    return col("forecast") - col("actual")


def chronological_split(
    df: DataFrame, keys: Sequence[str], min_rows: int = 0
) -> DataFrame:
    """Flag the earliest 80% of each group as `is_training`; drop groups below `min_rows` rows."""
    time_window = Window.partitionBy(*keys).orderBy(TIME_COL)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumns(
            {
                "place": row_number().over(time_window),
                "size": count("*").over(full_window),
            }
        )
        .where(col("size") >= min_rows)
        .withColumn("is_training", col("place") <= floor(col("size") * 4 / 5))
        .drop("place", "size")
    )


def compute_accuracy_metrics(pairs_df: DataFrame) -> DataFrame:
    """Compute monthly bias, MAE, RMSE and volume-weighted absolute percentage error (WAPE)."""
    abs_error = F.abs(_forecast_error())
    return pairs_df.groupBy(
        *PORTFOLIO_KEY, month_end().alias(MONTH_COL), "segment"
    ).agg(
        count("*").alias("hours"),
        avg(_forecast_error()).alias("bias"),
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        try_divide(F.sum(abs_error), F.sum(F.abs("actual"))).alias("wape"),
    )


def smoothed_bias(pairs_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute the end-of-day exponentially weighted mean error, seeded with the first error.

    The recurrence is linear, so each day's errors are pre-aggregated into one weighted sum. The
    recurrence then runs over daily rather than hourly rows, in one ordered pass per series.
    """
    decay = 1 - alpha
    time_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY).orderBy(TIME_COL)
    day_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY, DAY_COL)
    error_weight = when(col("place") == 1, 1.0).otherwise(alpha) * F.pow(
        decay, "later_today"
    )
    daily_df = (
        pairs_df.withColumns(
            {DAY_COL: local_day(), "place": row_number().over(time_window)}
        )
        .withColumn("later_today", F.max("place").over(day_window) - col("place"))
        .groupBy(*PORTFOLIO_SEGMENT_KEY, DAY_COL)
        .agg(
            count("*").alias("hours"),
            F.sum(error_weight * _forecast_error()).alias("added"),
        )
    )

    def compute_ewma(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, ewma_values = pdf.sort_values(DAY_COL), [0.0]
        for hours, contribution in zip(pdf["hours"], pdf["added"]):
            ewma_values.append(ewma_values[-1] * decay**hours + contribution)
        return pdf.assign(added=ewma_values[1:])

    smoothed_df = daily_df.groupBy(*PORTFOLIO_SEGMENT_KEY).applyInPandas(
        compute_ewma, daily_df.schema
    )
    return smoothed_df.withColumnRenamed("added", "smoothed_bias")


def calibrate(pairs_df: DataFrame, min_train_hours: int = 48) -> DataFrame:
    """Fit a least-squares line from forecast to actual volume and evaluate it on the later hours.

    The split, fit and evaluation share one partitioning, so the pairs are shuffled only once.
    """
    segment_window = Window.partitionBy(*PORTFOLIO_SEGMENT_KEY)
    train_forecast = col("trained_on")
    fit_exprs = {
        "train_hours": count(train_forecast).over(segment_window),
        "varies": F.min(train_forecast).over(segment_window)
        < F.max(train_forecast).over(segment_window),
        "intercept": regr_intercept("actual", train_forecast).over(segment_window),
        "slope": regr_slope("actual", train_forecast).over(segment_window),
    }
    calibrated_forecast = col("intercept") + col("slope") * col("forecast")
    return (
        chronological_split(pairs_df, PORTFOLIO_SEGMENT_KEY)
        .withColumn("trained_on", when(col("is_training"), col("forecast")))
        .withColumns(fit_exprs)
        .where(
            ~col("is_training")
            & col("varies")
            & (col("train_hours") >= min_train_hours)
        )
        .groupBy(*PORTFOLIO_SEGMENT_KEY, "train_hours")
        .agg(
            count("*").alias("test_hours"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            avg(F.abs(_forecast_error())).alias("mae_before"),
            avg(F.abs(calibrated_forecast - col("actual"))).alias("mae_after"),
        )
    )
