"""Test models for holdout accuracy, absence of look-ahead leakage and convergence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sin, timestamp_seconds, when

from gridtally.operators import models
from gridtally.operators.huber import fit_huber
from gridtally.plans.forecasting import queries as forecasting
from gridtally.vocabulary import PORTFOLIO_SEGMENT_KEY, SYSTEM_IMBALANCE, TIME_COL
from tests.builders import HOUR, Inputs, at

HELD_OUT_ZONE_HOURS_SQL = """
    SELECT balance_zone, delivery_start, {target} AS {name},
           avg(CAST({target} AS DOUBLE)) FILTER (place <= 4 * size // 5)
               OVER (PARTITION BY balance_zone) AS baseline
    FROM (SELECT *, row_number() OVER (PARTITION BY balance_zone ORDER BY delivery_start) AS place,
                 count(*) OVER (PARTITION BY balance_zone) AS size
          FROM zone_hours {rest})
    QUALIFY size >= 100 AND place > 4 * size // 5
"""


@pytest.mark.parametrize(
    ("examples", "measured"),
    [(models.volume_examples, "actual"), (models.direction_examples, SYSTEM_IMBALANCE)],
)
def test_features_lag_measurements_by_at_least_two_hours(spark, examples, measured):
    quarter_hour = col("id")
    base_df = spark.range(200).withColumns(
        {
            **{name: lit("x") for name in PORTFOLIO_SEGMENT_KEY},
            TIME_COL: timestamp_seconds(quarter_hour * 900),
            "forecast": lit(1.0),
            measured: 1 + sin(quarter_hour) / 10,
        }
    )
    perturbed_df = base_df.withColumn(
        measured, when(quarter_hour == 170, -1.0).otherwise(col(measured))
    )
    before_df, after_df = (
        examples(df).select("id", "features") for df in (base_df, perturbed_df)
    )
    assert after_df.subtract(before_df).agg(F.min("id")).first()[0] == 170 + 8


def test_models_handle_constant_inputs(spark, tmp_path):
    inputs = Inputs()
    for offset in range(100):
        market = {"system": 0, "imbalance": 7, "spot_auction": 0.1}
        inputs.hour(
            at("2023-01-01") + offset * HOUR, **market, vspot_b2c=0, metering_b2c=1
        )
    data_dir = inputs.write(tmp_path)
    volumes = forecasting.intraday_volume_model(spark, data_dir).toPandas()
    directions = forecasting.system_direction_model(spark, data_dir).toPandas()
    prices = forecasting.imbalance_price_model(spark, data_dir).toPandas()
    assert list(volumes.predicted) == list(directions.probability) == [0] * 20
    assert list(prices.predicted) == pytest.approx([7] * 20)


def huber_loss(residuals: np.ndarray, delta: float = 500) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).sum()


def assert_is_minimum(x, y, intercept: float, slope: float, loss: float) -> None:
    """Assert that the fitted line minimizes the Huber loss.

    The loss is convex and smooth, so a zero gradient implies a global minimum.
    """
    residuals = y - intercept - slope * x
    clipped_residuals = residuals.clip(-500, 500)
    assert loss == pytest.approx(huber_loss(residuals), rel=1e-9, abs=1e-6)
    assert abs(clipped_residuals.mean()) < 1e-4
    assert abs((clipped_residuals * (x - x.mean()) / x.std()).mean()) < 1e-4


@pytest.mark.parametrize("chunk_points", [20, 1000])
def test_fit_huber_minimizes_loss_with_and_without_chunking(spark, chunk_points):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 300, 200)
    spikes = np.where(rng.random(200) < 0.1, 40_000, 0)
    cases = {
        "spiky": (x, 3000 - 9 * x + rng.normal(0, 300, 200) + spikes),
        "exact": (x, 5 + 2 * x),
        "flat": (x, np.zeros(200)),
        "nearly all outliers": (x[:31], rng.standard_cauchy(31) * 1e7),
        "far from the origin": (x + 1e7, 2 * x + rng.normal(0, 900, 200)),
    }
    points = pd.concat(
        pd.DataFrame({"case": k, "x": x, "y": y}) for k, (x, y) in cases.items()
    )
    fits = fit_huber(
        spark.createDataFrame(points), ["case"], ["x"], "y", 500, "x", chunk_points
    )
    fits = fits.collect()
    assert {fit.case: fit.points for fit in fits} == {
        k: len(x) for k, (x, _) in cases.items()
    }
    for fit in fits:
        assert_is_minimum(*cases[fit.case], fit.intercept, fit.slopes[0], fit.loss)
