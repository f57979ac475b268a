"""Queries for portfolio and cross-portfolio risk."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.local_time import Instant
from gridtally.operators import results
from gridtally.plans.settlement.queries import settle
from gridtally.plans.views import DEFAULT_AS_OF


def pnl_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return results.value_at_risk(results.daily_pnl(settle(spark, data_dir, as_of)))
