"""Test streaming jobs: micro-batch reads and writes, late data and future-dated rows."""

from datetime import date, timedelta
from unittest.mock import patch

from gridtally.functions.local_time import reporting_window
from gridtally.plans import views as views_module
from gridtally.plans.views import Views
from gridtally.sources.layouts import INBOX, VOLUMES, TableLayout
from gridtally.streaming.feeds import FeedMonitor
from gridtally.streaming.landing import run_available_now, read_landing_stream
from gridtally.streaming.portfolios import (
    HourlySettlement,
    ImbalanceAlerts,
    MonthlyResults,
)
from gridtally.vocabulary import LONG_LEG, MONTH_COL, PORTFOLIO_PNL, TIME_COL
from tests.builders import (
    HOUR,
    Inputs,
    at,
    snapshot_file_mtimes,
    collect_sorted_rows,
    read_rows_written_since,
)

MARKET_VALUES = {"system": 1, "imbalance": 100, "counter": 40}


class LandingFolder:
    """File stream source that ingests one table from each `Inputs` as a micro-batch."""

    def __init__(self, spark, base_dir, layout: TableLayout = VOLUMES.observations):
        self._spark = spark
        self._folder = base_dir
        self._layout = layout
        self._batches = 0
        (base_dir / "landing").mkdir()
        self.stream = read_landing_stream(spark, str(base_dir / "landing"), layout)

    def send(self, inputs: Inputs, writer) -> None:
        self._batches += 1
        inputs.write_table(
            self._layout, self._folder / "landing" / f"{self._batches}.parquet"
        )
        run_available_now(self._spark, writer)


def patch_reporting_time(default_as_of: str):
    return patch.object(
        views_module,
        "reporting_window",
        lambda as_of: reporting_window(as_of or default_as_of),
    )


def build_correction_inputs(portfolio: int, day: str, value: int) -> Inputs:
    content = f"id;delivery_datetime;value\nZ/{portfolio}/{LONG_LEG};{day} 00:00:00+01:00;{value}"
    return Inputs().deliver(VOLUMES.observations.name, content)


def test_feed_monitor_counts_file_arriving_a_month_late(spark, tmp_path, output_dir):
    march = at("2023-03-01 00:00Z")
    january = at("2023-01-25 06:00Z")
    first_batch = Inputs().hour(march, long=1)
    second_batch = Inputs().hour(march + 30 * HOUR, long=1)
    late_batch = Inputs().hour(january, long="none")
    for lag in (48 * HOUR, 48 * HOUR + timedelta(seconds=36)):
        late_batch.hour(january - lag, loaded_at=january, long=1)
    source = LandingFolder(spark, tmp_path)
    job = FeedMonitor(
        Views(spark, first_batch.write(tmp_path)).table(VOLUMES.catalog), output_dir
    )
    for batch in (first_batch, second_batch, late_batch):
        source.send(batch, job.writer(source.stream))
    actual = collect_sorted_rows(
        job.windows(),
        "window_start",
        "n_rows",
        "bad_rows",
        "late_rows",
        "max_lag_hours",
    )
    assert actual[:4] == [
        (january - offset * HOUR, 3, 1, 1, 48.01) for offset in (18, 12, 6, 0)
    ]
    assert len(actual) == 12


def test_future_readings_settle_once_reporting_time_reaches_them(
    spark, tmp_path, output_dir
):
    inputs = Inputs()
    for day in ("2023-01-10", "2023-01-20", "2023-02-10"):
        inputs.hour(day, **MARKET_VALUES, long=1, short=0).hour(
            day, portfolio=2, long=2
        )
    source = LandingFolder(spark, tmp_path)
    with patch_reporting_time("2023-01-15"):
        job = HourlySettlement(Views(spark, inputs.write(tmp_path)), output_dir)
        source.send(inputs, job.writer(source.stream))
        mtimes_before = snapshot_file_mtimes(output_dir)
        source.send(Inputs().hour("2023-01-10", long=5), job.writer(source.stream))
    assert [
        row["portfolio_id"]
        for row in read_rows_written_since(output_dir, mtimes_before)
    ] == [1, 1]
    assert collect_sorted_rows(job.hours.read(), PORTFOLIO_PNL) == [(200,), (500,)]

    with patch_reporting_time("2023-01-20"):
        source.send(Inputs().hour("2023-01-20", short=1), job.writer(source.stream))
    assert job.hours.read().count() == 4
    with patch_reporting_time("2023-03-01"):
        job.catch_up()
    actual = collect_sorted_rows(
        job.hours.read(), "portfolio_id", TIME_COL, PORTFOLIO_PNL
    )
    assert [pnl for _, _, pnl in actual] == [500, 60, 100, 200, 200, 200]


def test_correction_writes_only_affected_portfolio_and_defers_future_hours(
    spark, tmp_path, output_dir
):
    inputs = (
        Inputs()
        .hour("2023-01-10", **MARKET_VALUES, long=1)
        .hour("2023-01-10", portfolio=2, long=2)
    )
    inputs.hour("2023-03-10", **MARKET_VALUES)
    source = LandingFolder(spark, tmp_path, INBOX)
    with patch_reporting_time("2023-01-15"):
        job = MonthlyResults(Views(spark, inputs.write(tmp_path)), output_dir)
        mtimes_before = snapshot_file_mtimes(output_dir)
        for day in ("2023-01-10", "2023-03-10"):
            source.send(build_correction_inputs(1, day, 7), job.writer(source.stream))
    assert {
        row["portfolio_id"]
        for row in read_rows_written_since(output_dir, mtimes_before)
    } == {1}
    assert collect_sorted_rows(
        job.book.monthly.read(), "portfolio_id", PORTFOLIO_PNL
    ) == [(1, 700), (2, 200)]

    with patch_reporting_time("2023-03-10"):
        job.book.catch_up()
    assert collect_sorted_rows(
        job.book.monthly.read().filter("portfolio_id = 1"), MONTH_COL, PORTFOLIO_PNL
    ) == [
        (date(2023, 1, 31), 700),
        (date(2023, 2, 28), 0),
        (date(2023, 3, 31), 700),
    ]


def test_late_reading_merges_breach_sessions_across_month_boundary(
    spark, tmp_path, output_dir
):
    month_boundary = at("2023-02-01")
    october_start = at("2022-10-10")
    first_batch = Inputs().hour(month_boundary - 6 * HOUR, long=0.999)
    for offset in (-7, -4, -3, -2, 2, 4, 7):
        first_batch.hour(month_boundary + offset * HOUR, long=1)
    for offset in (0, 2, 4):
        first_batch.hour(october_start + offset * HOUR, long=2)
    source = LandingFolder(spark, tmp_path)
    job = ImbalanceAlerts(spark, output_dir)
    writer = job.writer(
        source.stream, Views(spark, first_batch.write(tmp_path)).series(VOLUMES)
    )

    def collect_alerts() -> list[tuple]:
        return collect_sorted_rows(
            job.alerts(), "first_breach", "last_breach", "breaches", "peak_mwh"
        )

    source.send(first_batch, writer)
    october_alert = (october_start, october_start + 4 * HOUR, 3, 2)
    assert collect_alerts() == [
        october_alert,
        (month_boundary - 4 * HOUR, month_boundary - 2 * HOUR, 3, 1),
    ]

    # Temporarily corrupt the October partition to verify that the next batch does not read it.
    october_files = {
        path: path.read_bytes()
        for path in snapshot_file_mtimes(output_dir)
        if "=2022-10-31" in str(path)
    }
    for path, content in october_files.items():
        path.write_bytes(bytes(len(content)))
    source.send(
        Inputs().hour(month_boundary, long=1).hour(month_boundary + 2 * HOUR, long=9),
        writer,
    )
    for path, content in october_files.items():
        path.write_bytes(content)
    assert october_files and collect_alerts() == [
        october_alert,
        (month_boundary - 4 * HOUR, month_boundary + 4 * HOUR, 6, 9),
    ]
