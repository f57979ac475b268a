"""Persisted settlement that is updated incrementally as corrections arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    row_number,
    when,
)

from gridtally.functions.local_time import (
    MAX_TIMESTAMP,
    TimeRange,
    month_end,
    reporting_window,
)
from gridtally.operators import settlement
from gridtally.operators.corrections import PRECEDENCE_COLUMNS, get_latest_corrections
from gridtally.operators.reshape import pivot_max, union_all
from gridtally.operators.settlement import VOLUME_LABELS
from gridtally.operators.sieve import split_by_candidate_keys
from gridtally.operators.skew import get_broadcast_threshold, join_lookup
from gridtally.plans.views import Views
from gridtally.session import checkpoint, run_concurrently
from gridtally.sources.files import Location
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import DOMAINS
from gridtally.sources.tables import Table
from gridtally.vocabulary import (
    MONTH_COL,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_MONTH_KEY,
    SERIES_HOUR_KEY,
    TIME_COL,
    VOLUME_ROLES,
    ZONE_COL,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)

_SERIES_KEY = ("domain", "id")
_LABELS = (*VOLUME_LABELS, "slot")
_CELL_KEY = (*_LABELS, TIME_COL, MONTH_COL)

# Broadcast up to this many portfolio months to avoid shuffling all of their hourly rows.
_MAX_BROADCAST_MONTHS = 500_000


class Book:
    """Store for settlement inputs, their corrections and the monthly P&L.

    Inputs are pivoted once and never rewritten. There is one row per portfolio hour, plus one row
    with a null portfolio per zone hour. Corrections are much smaller, so they are stored in a
    separate table and override the inputs at read time (merge-on-read). Both tables are
    partitioned by month and bucketed by zone, so resettling a portfolio month reads only the
    matching partitions and buckets.

    A correction replaces the value of a single series, whereas a role takes the maximum across its
    series. When several series map to one role, each therefore gets its own `slot` and its own row.

    The first call to `open` fixes the catalogs and the window start. The window end advances with
    `as_of`: inputs and corrections for later hours are stored, then settled once they are in range.
    """

    def __init__(self, views: Views, folder: str, keep_hours: bool = False):
        self._views, spark = views, views.spark
        self._opened_at = Location(spark, f"{folder}/_book_opened_at")
        self._series = Table(spark, folder, "book_series")
        self._inputs = Table(
            spark, folder, "book_inputs", [MONTH_COL], bucket_by=[ZONE_COL]
        )
        self._corrections = KeyedTable(
            spark, folder, "book_corrections", _CELL_KEY, [ZONE_COL], [MONTH_COL]
        )
        self.monthly = KeyedTable(
            spark, folder, "book_monthly", PORTFOLIO_MONTH_KEY, PORTFOLIO_KEY
        )
        self.hourly = None
        self._first_hours = None
        if keep_hours:
            self.hourly = KeyedTable(
                spark,
                folder,
                "book_hourly",
                PORTFOLIO_HOUR_KEY,
                PORTFOLIO_KEY,
                [MONTH_COL],
            )

    def open(self) -> "Book":
        """Create any missing tables and settle the hours that became due since the last run."""
        if not self._opened_at.exists():
            self._opened_at.write_line(self._views.window.end.isoformat())
        initial_window = reporting_window(self._opened_at.read_line())
        self._window = TimeRange(
            initial_window.start, self.monthly.note or initial_window.end.isoformat()
        )
        if not self._inputs.exists():
            self._store_inputs()
        if self.hourly and not self.hourly.exists():
            self._first_hours = self.hourly.upsert(self.uncorrected())
        if not self.monthly.exists():
            settled = self.hourly.read() if self.hourly else self.uncorrected()
            self.monthly.upsert(settlement.monthly_pnl(settled))
        self.catch_up()
        return self

    def catch_up(self) -> None:
        """Advance the window end to `as_of` and settle the new hours. The end never moves back."""
        new_range = TimeRange(
            self._window.end, self._views.refreshed().window.end.isoformat()
        )
        if new_range.seconds() > 0:
            self._window, self._first_hours = (
                TimeRange(self._window.start, new_range.end),
                None,
            )
            rows = union_all(table.read() for table in self._tables())
            due_rows = rows.filter(new_range.touches_month() & new_range.contains())
            self.post(checkpoint(self.resettle(self._affected_by(due_rows))))

    def uncorrected(self) -> DataFrame:
        """Return the hourly settlement of the original inputs, ignoring all corrections.

        If this instance just wrote that settlement for the same window, it is read back rather
        than recomputed.
        """
        if self._first_hours is not None:
            return self._first_hours
        return settlement.settle(
            *_pivot_inputs(self._inputs.read().filter(self._window.contains()))
        )

    def record(self, corrections: DataFrame) -> DataFrame:
        """Merge the latest correction per key and return the portfolio months that may change."""
        incoming = corrections.select(
            *SERIES_HOUR_KEY, *PRECEDENCE_COLUMNS, "value", month_end().alias(MONTH_COL)
        )
        in_range = incoming.filter(self._kept_hours().contains())
        labelled = join_lookup(in_range, self._series.read(), _SERIES_KEY, TIME_COL)
        latest = checkpoint(get_latest_corrections(labelled, _CELL_KEY))
        _, affected_months = run_concurrently(
            lambda: self._corrections.merge(
                latest, lambda df: get_latest_corrections(df, _CELL_KEY)
            ),
            lambda: self._affected_by(latest.filter(self._window.contains())),
        )
        return affected_months

    def resettle(self, portfolio_months: DataFrame) -> DataFrame:
        """Recompute the given portfolio months' hourly settlement with all recorded corrections."""
        inputs, *corrections = (
            table.read_around(portfolio_months) for table in self._tables()
        )
        rows = union_all([inputs, *map(checkpoint, corrections)])
        volumes, zones = _pivot_inputs(rows.filter(self._window.contains()))
        if (
            get_broadcast_threshold(rows) >= 0
            and portfolio_months.count() <= _MAX_BROADCAST_MONTHS
        ):
            portfolio_months = broadcast(portfolio_months)
        affected_volumes = volumes.join(
            portfolio_months, list(PORTFOLIO_MONTH_KEY), "left_semi"
        )
        return settlement.settle(affected_volumes, zones)

    def post(self, resettled: DataFrame) -> DataFrame:
        """Upsert the results of the resettled portfolio months and return their hourly rows.

        With `keep_hours`, the hourly rows are computed once and read back from the hourly table.
        """
        if self.hourly:
            resettled = self.hourly.upsert(resettled)
        self._post_months(resettled)
        return resettled

    def _post_months(self, resettled: DataFrame) -> None:
        updated = checkpoint(settlement.sum_pnl_by_month(resettled))
        existing = self.monthly.read_matching(updated.select(*PORTFOLIO_KEY))
        unchanged = existing.join(updated, list(PORTFOLIO_MONTH_KEY), "left_anti")
        filled = settlement.fill_empty_months(unchanged.unionByName(updated))
        self.monthly.upsert(filled, note=self._window.end)

    def _affected_by(self, rows: DataFrame) -> DataFrame:
        """Return the portfolio months affected by `rows`.

        A zone-level row affects every portfolio in that zone.
        """
        months = rows.select(*PORTFOLIO_MONTH_KEY)
        zone_months = (
            months.filter(isnull("portfolio_id")).drop("portfolio_id").distinct()
        )
        portfolios = self._series.read().select(*PORTFOLIO_KEY)
        zone_portfolio_months = join_lookup(
            portfolios, zone_months, [ZONE_COL], "portfolio_id"
        )
        return checkpoint(months.unionByName(zone_portfolio_months).dropna().distinct())

    def _tables(self) -> list[Table | KeyedTable]:
        return [table for table in (self._inputs, self._corrections) if table.exists()]

    def _kept_hours(self) -> TimeRange:
        return TimeRange(self._window.start, MAX_TIMESTAMP)

    def _store_inputs(self) -> None:
        views, window = self._views, self._kept_hours()
        selected = (
            union_all(map(views.series, DOMAINS))
            .select(*_SERIES_KEY, *VOLUME_LABELS)
            .distinct()
        )
        slot = row_number().over(Window.partitionBy(*VOLUME_LABELS).orderBy("id"))
        series = self._series.replace(selected.withColumn("slot", slot)).read()
        readings = union_all(
            views.labelled(
                domain, _LABELS, series.filter(col("domain") == domain.name), window
            )
            for domain in DOMAINS
        )
        hours = pivot_max(
            readings, [*PORTFOLIO_HOUR_KEY, "slot"], "role", ZONE_ROLES + VOLUME_ROLES
        )
        self._inputs.replace(hours.withColumn(MONTH_COL, month_end()))


def _pivot_inputs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the stored inputs and any corrections in `rows` into volume hours and zone hours.

    A portfolio hour with no correction and only one slot has a single row and skips aggregation.
    The remaining rows are repartitioned by zone and hour so both aggregations share one shuffle.
    """
    needs_merge = col("slot") > 1
    if "role" in rows.columns:
        needs_merge |= isnotnull("role")

    def effective_value(role: str) -> Column:
        if "role" not in rows.columns:
            return F.max(role)
        return coalesce(F.max(when(col("role") == role, col("value"))), F.max(role))

    def pivot(
        df: DataFrame, keys: tuple[str, ...], roles: tuple[str, ...]
    ) -> DataFrame:
        return (
            df.repartition(*ZONE_HOUR_KEY)
            .groupBy(*keys, "slot")
            .agg(*[effective_value(role).alias(role) for role in roles])
            .groupBy(*keys)
            .agg(*[F.max(role).alias(role) for role in roles])
        )

    is_zone_row = isnull("portfolio_id")
    volumes = rows.filter(~is_zone_row)
    to_merge, passthrough = split_by_candidate_keys(
        volumes, volumes.filter(needs_merge).select(*PORTFOLIO_HOUR_KEY)
    )
    merged = pivot(to_merge, (*PORTFOLIO_HOUR_KEY, MONTH_COL), VOLUME_ROLES)
    return (
        merged.unionByName(passthrough.select(merged.columns)),
        pivot(rows.filter(is_zone_row), ZONE_HOUR_KEY, ZONE_ROLES),
    )
