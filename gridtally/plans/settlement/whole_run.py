"""End-to-end pipeline: ingestion, settlement, reports and an audit of every input row.

The pipeline is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.local_time import Instant, TimeRange
from gridtally.operators import audit, charts, settlement
from gridtally.operators.readings import explode_daily_arrays
from gridtally.operators.settlement import VOLUME_LABELS, ZONE_LABELS
from gridtally.plans.ingest.queries import read_market_tables, write_market_tables
from gridtally.plans.views import CHART_RANGE, DEFAULT_AS_OF, Views
from gridtally.session import checkpoint, new_scratch_path, run_concurrently
from gridtally.sources.inputs import InputError
from gridtally.sources.layouts import EXTRACTS, MARKET, PRICES, VOLUMES, Domain
from gridtally.sources.tables import Table
from gridtally.vocabulary import REVISION_FILES

PRESETS = ("portfolio", "b2c")


def run_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: Instant | None = None,
    shown: TimeRange | None = None,
    presets: Sequence[str] = PRESETS,
    strict: bool = False,
    files: Mapping[str, str] = REVISION_FILES,
    compression: str = "none",
) -> DataFrame:
    """Run the pipeline, by default as of now, and return the settled hours and P&L per month.

    `data_dir` may contain a single supplier's own CSV files. Writes the market tables under
    `market`, plus `pnl_monthly`, `hourly_panels` (the last thirty days by default),
    `input_outcomes` and `unsettled_hours`. If a day or time cannot be parsed, a `strict` run writes
    only `input_outcomes` and raises `InputError`. `compression` (`none` or `gzip`) applies to the
    market observations.
    """
    views = Views(spark, data_dir, as_of)
    market_dir = f"{output_dir}/market"
    # A strict run must validate before overwriting any output, so it ingests to a scratch path first.
    inputs = _RunInputs(
        views,
        new_scratch_path(spark, "market") if strict else market_dir,
        files,
        compression,
    )

    def write_table(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        return Table(spark, output_dir, name, partition_by).replace(df).read()

    def write_outcomes() -> DataFrame:
        return write_table("input_outcomes", inputs.outcomes())

    def write_panels() -> None:
        chart_range = shown or views.recent_hours()
        panels = {name: charts.PANELS[name] for name in presets}
        write_table(
            "hourly_panels",
            charts.hourly_panels(inputs.settled(chart_range), chart_range, panels),
            "preset",
        )

    if strict and (blocking := sorted(write_outcomes().filter("blocking").collect())):
        counts = ", ".join(f"{row.n_rows} in {row.source}" for row in blocking)
        raise InputError(f"Rows with an unreadable day or time: {counts}")
    monthly, *_ = run_concurrently(
        lambda: write_table(
            "pnl_monthly", settlement.monthly_statement(inputs.settled(views.window))
        ),
        write_panels,
        lambda: write_table("unsettled_hours", inputs.unsettled_hours()),
        partial(inputs.ingest, market_dir) if strict else write_outcomes,
    )
    return monthly


def settlement_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
    shown: TimeRange | None = CHART_RANGE,
    presets: Sequence[str] = PRESETS,
    strict: bool = False,
) -> DataFrame:
    """Call `run_settlement` as of a fixed timestamp and return the monthly results."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    return run_settlement(
        spark, data_dir, output_dir, as_of, shown, presets, strict
    ).drop("hours")


def audit_settlement_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Instant | None = DEFAULT_AS_OF,
    shown: TimeRange | None = CHART_RANGE,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline and return row counts by input table and outcome."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    run_settlement(spark, data_dir, output_dir, as_of, shown, strict=strict)
    return Table(spark, output_dir, "input_outcomes").read()


class _RunInputs:
    """Pipeline inputs, each parsed once and checkpointed as one row per series and day."""

    def __init__(
        self, views: Views, market_dir: str, files: Mapping[str, str], compression: str
    ):
        self._views = views
        self._files = files
        self._compression = compression
        self._series = {
            domain.name: views.series(domain) for domain in (PRICES, VOLUMES)
        }
        _, self._prices, self._volumes = run_concurrently(
            partial(self.ingest, market_dir),
            partial(self._tally, PRICES),
            partial(self._tally, VOLUMES),
        )
        market_tables = read_market_tables(views.spark, market_dir)
        market_views = Views(views.spark, market_dir, tables=market_tables)
        imbalance = market_views.labelled(MARKET, ZONE_LABELS, during=views.window)
        prices = audit.select_accepted_days(
            self._prices, self._series[PRICES.name], ZONE_LABELS
        )
        zones = settlement.pivot_zones(
            imbalance.union(explode_daily_arrays(prices).select(imbalance.columns))
        )
        self._zone_days = checkpoint(settlement.pack_zone_days(zones))

    def ingest(self, market_dir: str) -> None:
        extracts = self._views.table(EXTRACTS)
        write_market_tables(
            extracts, market_dir, files=self._files, compression=self._compression
        )

    def settled(self, during: TimeRange) -> DataFrame:
        """Return the hourly settlement for the days that overlap `during`."""
        days = audit.select_accepted_days(
            self._volumes, self._series[VOLUMES.name], VOLUME_LABELS
        )
        matched = settlement.join_zone_days(
            days.filter(during.touches_day()), self._zone_days
        )
        return settlement.with_settlement_results(
            settlement.prepare_settlement_inputs(matched)
        )

    def unsettled_hours(self) -> DataFrame:
        return audit.unsettled_hours(
            self._volumes, self._series[VOLUMES.name], self._zone_days
        )

    def outcomes(self) -> DataFrame:
        get_table, (price_series, volume_series) = (
            self._views.table,
            self._series.values(),
        )
        extract_outcomes = audit.extract_outcomes(
            get_table(EXTRACTS), self._views.window, self._files
        )
        volume_outcomes = audit.volume_outcomes(
            self._volumes, volume_series, self._zone_days
        )
        return audit.count_outcomes(
            {
                EXTRACTS.name: extract_outcomes,
                PRICES.catalog.name: audit.catalog_outcomes(
                    get_table(PRICES.catalog), price_series
                ),
                PRICES.observations.name: audit.observation_outcomes(
                    self._prices, price_series
                ),
                VOLUMES.catalog.name: audit.catalog_outcomes(
                    get_table(VOLUMES.catalog), volume_series
                ),
                VOLUMES.observations.name: volume_outcomes,
            }
        )

    def _tally(self, domain: Domain) -> DataFrame:
        observations = self._views.table(domain.observations)
        return checkpoint(
            audit.aggregate_daily_observations(observations, domain, self._views.window)
        )
