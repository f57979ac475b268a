"""Streaming jobs that incrementally update portfolio settlement results and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from gridtally.functions.literals import map_lookup
from gridtally.functions.local_time import TimeRange, add_hours, month_end
from gridtally.operators import deliveries, settlement
from gridtally.operators.catalog import join_labelled_readings, join_labelled_values
from gridtally.operators.corrections import PRECEDENCE_COLUMNS
from gridtally.operators.reshape import max_aggregates
from gridtally.operators.runs import assign_chain_ids
from gridtally.operators.settlement import VOLUME_LABELS
from gridtally.plans.settlement.book import Book
from gridtally.plans.views import Views
from gridtally.session import checkpoint
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import VOLUMES
from gridtally.streaming.landing import for_each_batch
from gridtally.vocabulary import (
    LONG_LEG,
    MONTH_COL,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    QUANTITY_COLUMN_BY_SEGMENT,
    SERIES_HOUR_KEY,
    SHORT_LEG,
    TIME_COL,
    VOLUME_ROLES,
)

_PORTFOLIO_SIDE_KEY = (*PORTFOLIO_KEY, "side")


def _monthly_table(
    spark: SparkSession, output_dir: str, name: str, key_columns: tuple
) -> KeyedTable:
    return KeyedTable(spark, output_dir, name, key_columns, PORTFOLIO_KEY, [MONTH_COL])


class HourlySettlement:
    """Settles each hour on its first reading and recomputes it whenever another one arrives.

    Late and early readings are never dropped. A state table holds the maximum readings per hour,
    and the reporting window is applied only at settlement. If `views` has no fixed `as_of`, each
    batch uses its processing time and also settles the hours that became due since the last batch.
    """

    def __init__(self, views: Views, output_dir: str):
        self._views = views
        self._output_dir = output_dir
        self._volumes = _monthly_table(
            views.spark, output_dir, "live_volumes", PORTFOLIO_HOUR_KEY
        )
        self.hours = _monthly_table(
            views.spark, output_dir, "live_settlement", PORTFOLIO_HOUR_KEY
        )

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        raw_observations = observations.select(*VOLUMES.observations.header)
        return for_each_batch(
            raw_observations, self._output_dir, "hourly_settlement", self.apply
        )

    def apply(self, observations: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored volumes and settle the affected hours.

        Labels are joined here rather than in the stream, so a large catalog is joined per day.
        """
        series = self._views.series(VOLUMES)
        readings = join_labelled_values(observations, VOLUMES, series, VOLUME_LABELS)
        changed_volumes = self._volumes.merge(
            checkpoint(
                settlement.pivot_volumes(readings).withColumn(MONTH_COL, month_end())
            ),
            lambda df: df.groupBy(*PORTFOLIO_HOUR_KEY, MONTH_COL).agg(
                *max_aggregates(VOLUME_ROLES)
            ),
        )
        self.catch_up(changed_volumes)

    def catch_up(self, changed_volumes: DataFrame | None = None) -> None:
        """Settle the hours that have become due, along with any `changed_volumes`."""
        views = self._views.refreshed()
        window, pending = views.window, changed_volumes
        new_range = TimeRange(self.hours.note or window.end, window.end)
        if new_range.seconds() > 0:
            pending = self._volumes.read().filter(
                new_range.touches_month() & new_range.contains()
            )
            pending = (
                pending
                if changed_volumes is None
                else pending.unionByName(changed_volumes.filter(~new_range.contains()))
            )
        if pending is not None:
            settled = settlement.settle(
                pending.filter(window.contains()), views.zone_hours(window)
            )
            results = settled.select(
                *PORTFOLIO_HOUR_KEY,
                *QUANTITY_COLUMN_BY_SEGMENT.values(),
                *PNL_COLUMNS,
                MONTH_COL,
            )
            self.hours.upsert(results, note=window.end.isoformat())


class MonthlyResults:
    """Applies correction files to a `Book`, recomputing only the results each batch affects."""

    def __init__(self, views: Views, output_dir: str):
        self._output_dir = output_dir
        self.book = Book(views, output_dir).open()

    def writer(self, inbox: DataFrame) -> DataStreamWriter:
        readings = deliveries.filter_valid_readings(
            deliveries.parse_series_lines(inbox)
        )
        corrections = readings.select(*SERIES_HOUR_KEY, *PRECEDENCE_COLUMNS, "value")
        return for_each_batch(
            corrections, self._output_dir, "monthly_results", self.apply
        )

    def apply(self, corrections: DataFrame, batch_id: int) -> None:
        self.book.catch_up()
        self.book.post(self.book.resettle(self.book.record(corrections)))


class ImbalanceAlerts:
    """Maintains one alert per sustained period (spell) in which a portfolio is heavily long or short.

    A late reading can merge two spells, and a streaming session window cannot retract its output.
    Breaches and spells are therefore persisted, including short spells, which may still grow.
    A spell is stored in every month it overlaps, and a batch reads only the months within
    `max_step_hours` of its breaches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold_mwh: float = 1.0,
        max_step_hours: int = 2,
        min_breaches: int = 3,
    ):
        self._output_dir = output_dir
        self._threshold_mwh = threshold_mwh
        self._max_step_hours = max_step_hours
        self._min_breaches = min_breaches
        self._breaches = _monthly_table(
            spark, output_dir, "breaches", (*_PORTFOLIO_SIDE_KEY, TIME_COL)
        )
        self._spells = _monthly_table(
            spark, output_dir, "spells", (*_PORTFOLIO_SIDE_KEY, "first_hour")
        )

    def writer(self, observations: DataFrame, series: DataFrame) -> DataStreamWriter:
        series_with_side = series.withColumn(
            "side", map_lookup("role", {LONG_LEG: "long", SHORT_LEG: "short"})
        )
        breaches = (
            join_labelled_readings(
                observations,
                VOLUMES,
                series_with_side.dropna(subset="side"),
                _PORTFOLIO_SIDE_KEY,
            )
            .filter(col("value") >= self._threshold_mwh)
            .select(
                *_PORTFOLIO_SIDE_KEY, TIME_COL, month_end().alias(MONTH_COL), "value"
            )
        )
        return for_each_batch(
            breaches, self._output_dir, "imbalance_alerts", self.apply
        )

    def apply(self, breaches: DataFrame, batch_id: int) -> None:
        """Update the stored spells and breaches from a micro-batch.

        The spells table records the batch ID, so a retry does not double-count breaches.
        """
        breach_peaks = breaches.groupBy(*_PORTFOLIO_SIDE_KEY, TIME_COL, MONTH_COL).agg(
            F.max("value").alias("peak_mwh")
        )
        if not self._breaches.exists():
            self._breaches.upsert(breach_peaks.drop("peak_mwh").filter(lit(False)))
        if self._spells.note != str(batch_id):
            self._extend_spells(breach_peaks, batch_id)
        self._breaches.upsert(breach_peaks.drop("peak_mwh"))

    def alerts(self) -> DataFrame:
        """Return the spells with at least `min_breaches` breaches."""
        renames = {"first_hour": "first_breach", "last_hour": "last_breach"}
        spells = (
            self._spells.read()
            .filter(col(MONTH_COL) == month_end("first_hour"))
            .drop(MONTH_COL)
        )
        return spells.filter(col("breaches") >= self._min_breaches).withColumnsRenamed(
            renames
        )

    def _extend_spells(self, breach_peaks: DataFrame, batch_id: int) -> None:
        known_breaches = self._breaches.read_around(breach_peaks).withColumn(
            "known", lit(True)
        )
        intervals = breach_peaks.join(
            known_breaches, self._breaches.key, "left"
        ).select(
            *_PORTFOLIO_SIDE_KEY,
            col(TIME_COL).alias("first_hour"),
            col(TIME_COL).alias("last_hour"),
            isnull("known").cast("long").alias("breaches"),
            "peak_mwh",
            lit(None).cast("timestamp").alias("stored_as"),
        )
        if self._spells.exists():
            bounds = (
                add_hours(TIME_COL, sign * self._max_step_hours) for sign in (-1, 1)
            )
            nearby_spells = self._spells.read_matching(
                breach_peaks.select(*_PORTFOLIO_SIDE_KEY, _explode_months(*bounds))
            )
            stored_spells = (
                nearby_spells.drop(MONTH_COL)
                .distinct()
                .withColumn("stored_as", col("first_hour"))
            )
            intervals = intervals.unionByName(stored_spells)
        merged_spells = checkpoint(
            assign_chain_ids(intervals, _PORTFOLIO_SIDE_KEY, self._max_step_hours)
            .groupBy(*_PORTFOLIO_SIDE_KEY, "chain")
            .agg(
                F.min("first_hour").alias("first_hour"),
                F.max("last_hour").alias("last_hour"),
                F.sum("breaches").alias("breaches"),
                F.max("peak_mwh").alias("peak_mwh"),
                collect_list("stored_as").alias("replaces"),
                bool_or(isnull("stored_as")).alias("is_touched"),
            )
            .filter("is_touched")
            .select("*", _explode_months(col("first_hour"), col("last_hour")))
        )
        replaced_spells = merged_spells.withColumn("first_hour", explode("replaces"))
        self._spells.upsert(
            merged_spells.drop("chain", "replaces", "is_touched"),
            replaced_spells,
            str(batch_id),
        )


def _explode_months(start: Column, end: Column) -> Column:
    """Explode a time range into one month-end date per month it overlaps."""
    first_month, last_month = (
        trunc(month_end(timestamp), "month") for timestamp in (start, end)
    )
    month_starts = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    return explode(transform(month_starts, lambda day: last_day(day))).alias(MONTH_COL)
