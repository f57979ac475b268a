"""Test that approximate results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, now, when

from gridtally.operators.sketches import find_heavy_hitter_series
from gridtally.plans.quality.queries import approx_heavy_series, approx_series_coverage
from gridtally.plans.reports.queries import approx_pnl_quantiles
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, sql: str, num_key_columns: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_finds_all_heavy_hitters_and_excludes_infrequent_series(spark, data_dir):
    sql = """
        SELECT month_end, id, n, sum(n) OVER (PARTITION BY month_end)::BIGINT
        FROM (SELECT $month(loaded_at) AS month_end, id, count(*) AS n FROM observation_cells
              WHERE domain = 'portfolio' AND id IS NOT NULL GROUP BY ALL)
    """
    exact_counts = query_exact_results(data_dir, sql, 2)
    heavy_hitters = {
        row[:2]: row for row in approx_heavy_series(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count > 0.01 * total
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        count, total = exact_counts[key]
        assert row.month_rows == total and count >= 0.005 * total
        assert abs(row.approx_rows - count) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    series_id = (
        when(row_id % 95 == 0, "heavy")
        .when(row_id % 205 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(200_000).select(series_id.alias("id"), now().alias("loaded_at"))
    (heavy_hitter,) = find_heavy_hitter_series(df).collect()
    assert (
        heavy_hitter.id == "heavy"
        and abs(heavy_hitter.approx_rows - 200_000 / 95) < 0.002 * 200_000
    )
