"""Streaming jobs that incrementally update the hourly market tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from gridtally.functions.literals import map_lookup
from gridtally.functions.local_time import month_end
from gridtally.operators import market, revisions, settlement
from gridtally.operators.catalog import join_labelled_readings
from gridtally.operators.reshape import max_aggregates, union_all
from gridtally.plans.views import Views
from gridtally.session import checkpoint
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import MARKET, PRICES
from gridtally.streaming.landing import for_each_batch
from gridtally.vocabulary import (
    MONTH_COL,
    REVISION_FILES,
    SYSTEM_MEASURE,
    TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)


def _zone_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    return KeyedTable(spark, output_dir, name, ZONE_HOUR_KEY, [ZONE_COL], [MONTH_COL])


class CurrentImbalance:
    """Maintains the latest revision of each hour as complete extract files arrive in any order."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        files: Mapping[str, str] = REVISION_FILES,
    ):
        self._output_dir = output_dir
        self._files = files
        self.current = _zone_table(spark, output_dir, "current_imbalance")

    def writer(self, extracts_df: DataFrame) -> DataStreamWriter:
        projected_df = extracts_df.select(
            *revisions.FILE_KEY, "line_no", "den", SYSTEM_MEASURE.source_id
        )
        return for_each_batch(
            projected_df, self._output_dir, "current_imbalance", self.apply
        )

    def apply(self, extracts_df: DataFrame, batch_id: int) -> None:
        values_df = revisions.parse_measures(extracts_df, files=self._files).select(
            *ZONE_HOUR_KEY,
            month_end().alias(MONTH_COL),
            col(SYSTEM_MEASURE.source_id).alias("value"),
            "revision",
        )
        self.current.merge(checkpoint(values_df.dropna()), self._newest)

    def _newest(self, values_df: DataFrame) -> DataFrame:
        labels = list(self._files.values())
        revision_rank = map_lookup(
            "revision", {label: index for index, label in enumerate(labels)}, "int"
        )
        return values_df.groupBy(*ZONE_HOUR_KEY, MONTH_COL).agg(
            max_by("value", revision_rank).alias("value"),
            lit(labels)[F.max(revision_rank)].alias("revision"),
        )


class SidePrices:
    """Publishes an hour's long and short prices once both its imbalance and a price are available.

    The two streams are merged into a table of three values per hour instead of using a
    stream-stream join, so late data is never dropped and no streaming state accumulates.
    """

    def __init__(self, views: Views, output_dir: str):
        self._views = views
        self._output_dir = output_dir
        self._inputs = _zone_table(views.spark, output_dir, "market_hours")
        self.prices = _zone_table(views.spark, output_dir, "side_prices")

    def writer(self, system_df: DataFrame, prices_df: DataFrame) -> DataStreamWriter:
        readings_df = union_all(
            join_labelled_readings(
                stream_df, domain, self._views.series(domain), settlement.ZONE_LABELS
            )
            for stream_df, domain in ((system_df, MARKET), (prices_df, PRICES))
        )
        values_df = readings_df.select(*settlement.ZONE_LABELS, TIME_COL, "value")
        return for_each_batch(values_df, self._output_dir, "side_prices", self.apply)

    def apply(self, readings_df: DataFrame, batch_id: int) -> None:
        upserted_df = self._inputs.merge(
            settlement.pivot_zones(readings_df).withColumn(MONTH_COL, month_end()),
            lambda df: df.groupBy(*ZONE_HOUR_KEY, MONTH_COL).agg(
                *max_aggregates(ZONE_ROLES)
            ),
        )
        prices_df = market.side_prices(upserted_df.filter(settlement.can_settle()))
        self.prices.upsert(prices_df.withColumn(MONTH_COL, month_end()))
