"""Forecast quality metrics, and models that are trained, saved, and tested on a time-based holdout."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridtally.functions.local_time import Instant
from gridtally.operators import forecasts, load_shapes, meters, models
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.session import checkpoint, new_scratch_path
from gridtally.sources.tables import Table
from gridtally.vocabulary import PORTFOLIO_SEGMENT_KEY, TIME_COL, ZONE_HOUR_KEY


def _load_forecast_pairs(
    spark: SparkSession, data_dir: str, as_of: Instant | None
) -> DataFrame:
    volumes = Views(spark, data_dir, as_of).volume_hours(forecasts.FORECAST_ROLES)
    return forecasts.build_forecast_pairs(volumes)


def _filter_holdout(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("is_training"))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the monthly bias and error of each segment's forecast."""
    return forecasts.compute_accuracy_metrics(
        _load_forecast_pairs(spark, data_dir, as_of)
    )


def smoothed_forecast_bias(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the exponentially weighted moving average of each forecast's bias after each day."""
    return forecasts.smoothed_bias(_load_forecast_pairs(spark, data_dir, as_of))


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit a linear correction per forecast, and write it with its test errors to `calibration`."""
    table = Table(
        spark, output_dir or new_scratch_path(spark, "calibration"), "calibration"
    )
    return table.replace(
        forecasts.calibrate(_load_forecast_pairs(spark, data_dir, as_of))
    ).read()


def intraday_volume_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and save `volume_model`, then predict holdout volumes two hours ahead."""
    examples = checkpoint(
        models.volume_examples(_load_forecast_pairs(spark, data_dir, as_of))
    )
    columns = [*PORTFOLIO_SEGMENT_KEY, TIME_COL, "forecast", "actual", "predicted"]
    if examples.isEmpty():
        return examples.withColumn("predicted", col("forecast")).select(*columns)
    path = f"{output_dir or new_scratch_path(spark, 'models')}/volume_model"
    models.fit_volume_model(examples).write().overwrite().save(path)
    model = LinearRegressionModel.load(path)
    return models.predict_volumes(model, _filter_holdout(examples)).select(*columns)


def system_direction_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save `direction_model`, then score the holdout hours.

    The score is the probability that the system is short, predicted two hours ahead.
    """
    examples = checkpoint(
        models.direction_examples(Views(spark, data_dir).system_hours())
    )
    columns = [*ZONE_HOUR_KEY, "is_short", "baseline", "probability"]
    if examples.isEmpty():
        return examples.withColumn("probability", col("baseline")).select(*columns)
    path = f"{output_dir or new_scratch_path(spark, 'models')}/direction_model"
    models.fit_direction_model(examples).write().overwrite().save(path)
    model = LogisticRegressionModel.load(path)
    return models.predict_directions(model, _filter_holdout(examples)).select(*columns)


def imbalance_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the `price_model` coefficients, then predict holdout imbalance prices."""
    examples = checkpoint(
        models.build_price_examples(Views(spark, data_dir).zone_hours_with_auction())
    )
    table = Table(spark, output_dir or new_scratch_path(spark, "models"), "price_model")
    coefficients = table.replace(models.fit_price_model(examples)).read()
    predictions = models.predict_prices(coefficients, _filter_holdout(examples))
    return predictions.select(*ZONE_HOUR_KEY, "actual", "baseline", "predicted")


def robust_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imbalance price against system imbalance per zone and side, robust to price spikes."""
    return models.fit_price_curves(Views(spark, data_dir).zone_hours())


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster meters by average daily load shape, and write the centroids to `load_shapes`."""
    volumes = Views(spark, data_dir, as_of).volume_hours(meters.METER_ROLES)
    clustered = load_shapes.cluster_shapes(
        load_shapes.compute_daily_shapes(meters.unpivot_meter_values(volumes))
    )
    centroids = clustered.groupBy("cluster", "mean_shares").agg(
        count("*").alias("meters")
    )
    Table(
        spark, output_dir or new_scratch_path(spark, "shapes"), "load_shapes"
    ).replace(centroids)
    return clustered.select(*PORTFOLIO_SEGMENT_KEY, "peak_hour", "cluster", "distance")
