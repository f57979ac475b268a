"""Short-term models for volumes, system imbalance direction and the imbalance price.

Each model has three steps: `*_examples` builds features and flags the earliest 80% of rows for
training, `fit_*` trains on those rows only, and `predict_*` applies a model to any examples.
Lagged features use window frames that end `LEAD_HOURS` before delivery, which prevents leakage
of data that would not be available at prediction time.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    greatest,
    last,
    least,
    lit,
    sin,
    tanh,
    try_divide,
    unix_seconds,
    when,
)

from gridtally.functions.local_time import HOUR_SECONDS, clock_hour
from gridtally.functions.pricing import imbalance_side
from gridtally.operators.forecasts import chronological_split
from gridtally.operators.huber import dot, fit_huber
from gridtally.operators.skew import join_lookup
from gridtally.session import checkpoint
from gridtally.vocabulary import (
    PORTFOLIO_SEGMENT_KEY,
    SYSTEM_IMBALANCE,
    TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)

LEAD_HOURS = 2
MIN_EXAMPLES = 100

# Price residuals beyond this many CZK/MWh count as spikes.
SPIKE_RESIDUAL = 500.0

# Larger relative errors are assumed to be meter faults and are clipped to this magnitude.
_MAX_RELATIVE_ERROR = 0.5

# Exponential decay factor applied to the last known value for each additional hour of age.
_HOURLY_DECAY = 0.85

_PRICE_FEATURES = (
    "spot_auction",
    SYSTEM_IMBALANCE,
    "is_short",
    "spot_if_short",
    "system_if_short",
)


def _history_features(signal_col: str, keys: Sequence[str]) -> list[Column]:
    """Return the last known signal value, decayed by age, and its expanding mean (0 without history)."""
    epoch_seconds = unix_seconds(TIME_COL)
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, -LEAD_HOURS * HOUR_SECONDS)
    )
    latest_seconds = F.max(when(col(signal_col).isNotNull(), epoch_seconds)).over(
        history_window
    )
    decay = F.pow(
        _HOURLY_DECAY, (epoch_seconds - latest_seconds) / HOUR_SECONDS - LEAD_HOURS
    )
    latest = last(signal_col, ignorenulls=True).over(history_window) * decay
    return [
        coalesce(feature, lit(0.0))
        for feature in (latest, avg(signal_col).over(history_window))
    ]


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _training_mean(value: Column) -> Column:
    return avg(when(col("is_training"), value)).over(Window.partitionBy(ZONE_COL))


def volume_examples(pairs: DataFrame) -> DataFrame:
    """Build examples for predicting the relative forecast error from earlier errors.

    Forecast errors persist for hours. Relative errors are comparable between segments of any
    size, so a single model covers all segments.
    """
    relative_error = (col("actual") - col("forecast")) / col("size")
    clipped_error = greatest(
        lit(-_MAX_RELATIVE_ERROR), least(lit(_MAX_RELATIVE_ERROR), relative_error)
    )
    return (
        chronological_split(pairs, PORTFOLIO_SEGMENT_KEY, MIN_EXAMPLES)
        .withColumns({"size": F.abs("forecast"), "second": unix_seconds(TIME_COL)})
        .withColumn("label", when(col("size") > 0, clipped_error))
        .withColumn(
            "features", array(*_history_features("label", PORTFOLIO_SEGMENT_KEY))
        )
        .drop("second")
    )


def fit_volume_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression weighted by volume, since the cost of an error scales with volume."""
    training = examples.filter("is_training").select(
        "features",
        coalesce("label", lit(0.0)).alias("label"),
        greatest("size", lit(1e-9)).alias("size"),
    )
    estimator = LinearRegression(solver="normal", weightCol="size", regParam=1e-6)
    return estimator.fit(_vectorize_features(training))


def predict_volumes(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add `predicted`: the forecast, corrected by its expected error."""
    corrected = col("forecast") + col("size") * col("prediction")
    return model.transform(_vectorize_features(examples)).withColumn(
        "predicted", corrected
    )


def direction_examples(zones: DataFrame) -> DataFrame:
    """Build examples from recent imbalance and time of day, since the system direction tends to persist.

    Imbalances are scaled by the zone's expanding mean absolute imbalance, so one model covers all zones.
    """
    expanding_window = Window.partitionBy(ZONE_COL).orderBy(TIME_COL)
    mean_abs_imbalance = avg(F.abs(SYSTEM_IMBALANCE)).over(expanding_window)
    angle = clock_hour() * (2 * math.pi / 24)
    time_of_day = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    return (
        chronological_split(zones, [ZONE_COL], MIN_EXAMPLES)
        .withColumns(
            {
                "is_short": col(SYSTEM_IMBALANCE) < 0,
                "second": unix_seconds(TIME_COL),
                "strength": tanh(try_divide(SYSTEM_IMBALANCE, 3 * mean_abs_imbalance)),
            }
        )
        .withColumns(
            {
                "baseline": _training_mean(col("is_short").cast("int")),
                "features": array(
                    *_history_features("strength", [ZONE_COL]), *time_of_day
                ),
            }
        )
        .drop("second", "strength")
    )


def fit_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts whether the system is short."""
    training = examples.filter("is_training").withColumn(
        "label", col("is_short").cast("double")
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    return estimator.fit(_vectorize_features(training))


def predict_directions(
    model: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Add the `probability` that the system will be short."""
    scored = model.transform(_vectorize_features(examples))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def build_price_examples(zones: DataFrame) -> DataFrame:
    """Build examples from the auction price and system imbalance.

    Interaction terms let both effects differ between a short and a long system.
    """
    hourly = zones.select(
        *ZONE_HOUR_KEY,
        SYSTEM_IMBALANCE,
        "spot_auction",
        col("imbalance").alias("actual")
    )
    is_short = (col(SYSTEM_IMBALANCE) < 0).cast("double")
    return chronological_split(hourly.dropna(), [ZONE_COL], MIN_EXAMPLES).withColumns(
        {
            "baseline": _training_mean(col("actual")),
            "is_short": is_short,
            "spot_if_short": is_short * col("spot_auction"),
            "system_if_short": is_short * col(SYSTEM_IMBALANCE),
        }
    )


def fit_price_model(examples: DataFrame) -> DataFrame:
    """Return coefficients per zone, fitted with Huber regression so price spikes do not dominate."""
    training = examples.filter("is_training")
    fitted = fit_huber(
        training,
        [ZONE_COL],
        _PRICE_FEATURES,
        "actual",
        SPIKE_RESIDUAL,
        spread_by=TIME_COL,
    )
    return fitted.select(
        ZONE_COL, "intercept", lit(list(_PRICE_FEATURES)).alias("inputs"), "slopes"
    )


def predict_prices(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the `predicted` imbalance price."""
    price = col("intercept") + dot(col("slopes"), array(*_PRICE_FEATURES))
    return join_lookup(examples, model, [ZONE_COL], spread_by=TIME_COL).withColumn(
        "predicted", price
    )


def fit_price_curves(zones: DataFrame, min_points: int = 30) -> DataFrame:
    """Fit a Huber regression of imbalance price on system imbalance per zone and imbalance side."""
    points = checkpoint(
        zones.filter(
            (col(SYSTEM_IMBALANCE) != 0) & col("imbalance").isNotNull()
        ).select(
            *ZONE_HOUR_KEY,
            imbalance_side(SYSTEM_IMBALANCE).alias("side"),
            SYSTEM_IMBALANCE,
            "imbalance"
        )
    )
    return (
        fit_huber(
            points,
            [ZONE_COL, "side"],
            [SYSTEM_IMBALANCE],
            "imbalance",
            SPIKE_RESIDUAL,
            spread_by=TIME_COL,
        )
        .filter(col("varies") & (col("points") >= min_points))
        .select(
            ZONE_COL,
            "side",
            "points",
            "loss",
            "intercept",
            col("slopes")[0].alias("slope"),
        )
    )
