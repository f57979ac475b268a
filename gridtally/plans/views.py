"""Lazy views over an input directory, used as the starting point for all queries."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.local_time import Instant, TimeRange, reporting_window
from gridtally.operators import settlement
from gridtally.operators.catalog import (
    CatalogFilter,
    assign_roles,
    is_broadcastable,
    join_labelled_days,
    join_labelled_readings,
    join_labelled_values,
)
from gridtally.operators.readings import parse_observation_values, to_readings
from gridtally.operators.reshape import union_all
from gridtally.operators.settlement import VOLUME_LABELS, ZONE_LABELS
from gridtally.sources.inputs import read_table
from gridtally.sources.layouts import MARKET, PRICES, VOLUMES, Domain, TableLayout
from gridtally.vocabulary import (
    SERIES_FILTERS,
    SYSTEM_IMBALANCE,
    VOLUME_ROLES,
    ZONE_ROLES,
)

# Default as-of timestamp for named queries, fixed so that their results are reproducible.
# `as_of=None`, the CLI default, means the current time.
DEFAULT_AS_OF = "2023-04-05 12:00"

# Default chart time range for named queries. `shown=None`, also the CLI default, means the last
# thirty days.
CHART_RANGE = TimeRange("2023-01-01 00:00", "2023-01-31 00:00")

# Price series used to derive the day-ahead price in CZK, mapped to their commodities.
AUCTION_SERIES = {"spot_auction": "EE", "eur_czk": "FX"}


class Views:
    """Lazy views of the tables in `data_dir` and the settlement stages at `as_of` (default: now).

    `tables` maps table names to DataFrames to use instead of reading from the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: Instant | None = None,
        filters: Mapping[str, CatalogFilter] = SERIES_FILTERS,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.window = reporting_window(as_of)
        self._data_dir = data_dir
        self._as_of = as_of
        self._filters = filters
        self._given = tables or {}
        self._tables = dict(self._given)

    def refreshed(self) -> "Views":
        """Return new views that reread the directory and advance the window unless `as_of` is fixed."""
        return Views(
            self.spark, self._data_dir, self._as_of, self._filters, self._given
        )

    def recent_hours(self) -> TimeRange:
        """Return the thirty-day range ending at `as_of`."""
        return TimeRange(self.window.end - timedelta(days=30), self.window.end)

    def table(self, layout: TableLayout) -> DataFrame:
        """Return a raw input table."""
        if layout.name not in self._tables:
            self._tables[layout.name] = read_table(self.spark, self._data_dir, layout)
        return self._tables[layout.name]

    def cells(self, *domains: Domain) -> DataFrame:
        """Return all observation rows with both raw text and parsed values."""
        return union_all(
            parse_observation_values(self.table(domain.observations), domain)
            for domain in domains
        )

    def readings(self, *domains: Domain, during: TimeRange | None = None) -> DataFrame:
        """Return the readings of all series, including those missing from the catalog."""
        return union_all(
            to_readings(self.table(domain.observations), domain, during)
            for domain in domains
        )

    def series(
        self, domain: Domain, catalog_filter: CatalogFilter | None = None
    ) -> DataFrame:
        """Return the catalog rows matching a filter (default: the settlement filter), with their roles."""
        if catalog_filter is None:
            catalog_filter = self._filters.get(domain.name, {})
        return assign_roles(self.table(domain.catalog), domain, catalog_filter)

    def labelled(
        self,
        domain: Domain,
        labels: Sequence[str],
        series: DataFrame | None = None,
        during: TimeRange | None = None,
    ) -> DataFrame:
        """Return the readings of `series` (default: the settlement series) joined to `labels`.

        Where a reading has duplicates, only the maximum value is guaranteed to be included.
        """
        series = self.series(domain) if series is None else series
        return join_labelled_values(
            self.table(domain.observations), domain, series, labels, during
        )

    def selected_readings(self, domain: Domain, labels: Sequence[str]) -> DataFrame:
        """Return every reading used in settlement, with all its columns and `labels`."""
        observations = self.table(domain.observations)
        return join_labelled_readings(
            observations, domain, self.series(domain), labels, self.window
        )

    def system_hours(self) -> DataFrame:
        """Return the system imbalance per zone and timestamp, with no time filter."""
        return settlement.pivot_zones(
            self.labelled(MARKET, ZONE_LABELS), [SYSTEM_IMBALANCE]
        )

    def zone_hours(self, during: TimeRange | None = None) -> DataFrame:
        """Return the system imbalance and both prices per zone and timestamp."""
        domain_dfs = (
            self.labelled(domain, ZONE_LABELS, during=during)
            for domain in (MARKET, PRICES)
        )
        return settlement.pivot_zones(union_all(domain_dfs))

    def zone_hours_with_auction(self) -> DataFrame:
        """Return unfiltered `zone_hours` plus the auction price in EUR and the exchange rate."""
        auction_series = [
            self.series(PRICES, {"commodity": [commodity], "name": [name]})
            for name, commodity in AUCTION_SERIES.items()
        ]
        prices = self.labelled(
            PRICES, ZONE_LABELS, union_all([self.series(PRICES), *auction_series])
        )
        readings = union_all([self.labelled(MARKET, ZONE_LABELS), prices])
        return settlement.pivot_zones(readings, [*ZONE_ROLES, *AUCTION_SERIES])

    def volume_hours(self, roles: Sequence[str] = VOLUME_ROLES) -> DataFrame:
        """Return the volumes per portfolio and timestamp within the reporting window."""
        readings = self.labelled(VOLUMES, VOLUME_LABELS, during=self.window)
        return settlement.pivot_volumes(readings, roles)

    def matched_hours(self, during: TimeRange | None = None) -> DataFrame:
        """Return the window's portfolio hours that can be settled, optionally limited to `during`."""
        during = self.window.overlap(during) if during else self.window
        series = self.series(VOLUMES)
        zones = self.zone_hours(during)
        if is_broadcastable(series, VOLUME_LABELS):
            readings = self.labelled(VOLUMES, VOLUME_LABELS, series, during)
            return settlement.join_zone_hours(settlement.pivot_volumes(readings), zones)
        observations = self.table(VOLUMES.observations)
        days = join_labelled_days(observations, VOLUMES, series, VOLUME_LABELS, during)
        return settlement.join_zone_days(days, settlement.pack_zone_days(zones))

    def settled_hours(self, during: TimeRange | None = None) -> DataFrame:
        """Return the hourly settlement for the reporting window, optionally limited to `during`."""
        return settlement.with_settlement_results(
            settlement.prepare_settlement_inputs(self.matched_hours(during))
        )
