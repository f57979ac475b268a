"""Test the boundary conditions of business rules against hand-computed results."""

from datetime import date, timedelta

import pytest

from gridtally.cli import discover_queries
from gridtally.sources.layouts import MARKET, PRICES, VOLUMES
from gridtally.vocabulary import (
    DAY_COL,
    LONG_LEG,
    PORTFOLIO_PNL,
    SYSTEM_IMBALANCE,
    TIME_COL,
)
from tests.builders import HOUR, Inputs, at, collect_sorted_rows

MONDAY = at("2023-01-02")
LONG_GRID = {"system": 1, "imbalance": 100, "counter": 40}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, inputs: Inputs, *columns: str) -> list[tuple]:
        rows = collect_sorted_rows(
            discover_queries()[name](spark, inputs.write(tmp_path / name)), *columns
        )
        return [
            tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


def build_revision_inputs(inputs: Inputs, revision: str, rows: list[tuple]) -> Inputs:
    """Add one revision's series and observations to ``inputs``.

    Each row is (hour offset, system imbalance, imbalance price, counter-imbalance price, long leg).
    """
    series = [
        (MARKET, SYSTEM_IMBALANCE),
        (PRICES, f"imbalance_{revision}"),
        (PRICES, f"counter_imbalance_{revision}"),
        (VOLUMES, LONG_LEG),
    ]
    for column_index, (domain, name) in enumerate(series, 1):
        inputs.series(domain, revision + name, name, type=revision)
        for row in rows:
            inputs.observe(
                domain, revision + name, MONDAY + row[0] * HOUR, row[column_index]
            )
    return inputs


def test_value_at_risk_requires_14_days_of_history_in_60_day_window(run):
    inputs = Inputs()
    for day, volume in [
        *zip(range(14), range(2, 16)),
        (14, 2),
        (60, 1),
        (62, 1),
        (64, 1),
    ]:
        inputs.hour(MONDAY + day * 24 * HOUR, **LONG_GRID, long=volume)
    assert run(
        "pnl_value_at_risk",
        inputs,
        DAY_COL,
        "history_days",
        "value_at_risk",
        "breached",
    ) == [
        (date(2023, 1, 16), 14, -200, False),
        (date(2023, 3, 3), 15, -200, True),
        (date(2023, 3, 5), 14, -100, False),
    ]


def test_data_loaded_exactly_at_month_close_is_not_booked(run):
    close_time = at("2023-02-03")
    inputs = Inputs().hour(
        MONDAY, loaded_at=close_time - timedelta(seconds=1), **LONG_GRID, long=1
    )
    inputs.hour(MONDAY, loaded_at=close_time, long=2)
    inputs.hour(MONDAY + HOUR, loaded_at=close_time, **LONG_GRID, long=4)
    columns = ("hours_booked", "hours_final", "pnl_booked", "pnl_final")
    assert run("pnl_restatement", inputs, *columns) == [(1, 2, 100, 600)]


def test_true_up_compares_only_consecutive_revisions(run):
    february_offset = 31 * 24
    inputs = build_revision_inputs(
        Inputs(), "V0", [(0, 1, 100, 40, 1), (february_offset, 1, 100, 40, 1)]
    )
    build_revision_inputs(
        inputs, "V1", [(0, -1, 100, 50, 3), (february_offset, 1, 100, 40, None)]
    )
    build_revision_inputs(inputs, "V2", [(february_offset, 1, 110, 40, 2)])
    assert run(
        "settle_by_revision", inputs, "month_end", "revision", PORTFOLIO_PNL, "true_up"
    ) == [
        (date(2023, 1, 31), "V0", 100, None),
        (date(2023, 1, 31), "V1", 150, 50),
        (date(2023, 2, 28), "V0", 100, None),
        (date(2023, 2, 28), "V2", 220, None),
    ]


def test_true_up_decomposes_into_volume_direction_price_and_coverage(run):
    inputs = build_revision_inputs(
        Inputs(), "V0", [(0, 1, 100, 40, 1), (1, 1, 100, 40, 5)]
    )
    build_revision_inputs(
        inputs, "V1", [(0, -1, 100, 50, 3), (2, 1, 0, 0, 1), (3, 1, 7, 0, 1)]
    )
    effect_columns = [
        f"{cause}_effect" for cause in ("volume", "direction", "price", "coverage")
    ]
    actual = run(
        "true_up_attribution",
        inputs,
        "step",
        "shared_hours",
        *effect_columns,
        "true_up",
    )
    assert actual == [("V0_V1", 1, 200, -180, 30, 7 - 500, 157 - 600)]
    drift = run(
        "price_revision_drift",
        inputs,
        "price_name",
        "hours",
        "changed_hours",
        "mean_change",
    )
    assert drift == [("counter_imbalance", 1, 1, 10), ("imbalance", 1, 0, 0)]


def test_uses_latest_exchange_rate_as_of_delivery(run):
    inputs = (
        Inputs().hour(MONDAY + HOUR, eur_czk=20).hour(MONDAY + 3 * HOUR, eur_czk=99)
    )
    for offset in range(3):
        inputs.hour(
            MONDAY + offset * HOUR, **LONG_GRID, long=1, spot_auction=10 + offset
        )
    columns = ("priced_hours", "unpriced_hours", "cost_portfolio")
    assert run("imbalance_cost_vs_spot", inputs, *columns) == [(2, 1, 220 + 240 - 200)]


def test_spike_threshold_is_inclusive_and_spikes_within_three_hours_merge(run):
    inputs = Inputs()
    for offset, price in enumerate([5999.99, 6000, 1, 1, 7000, 1, 1, 1, 6500]):
        inputs.hour(MONDAY + offset * HOUR, system=1, imbalance=price, long=1)
    assert run(
        "price_spike_exposure", inputs, "spike_start", "hours", "peak_price", "pnl"
    ) == [
        (MONDAY + HOUR, 4, 7000, 13_002),
        (MONDAY + 8 * HOUR, 1, 6500, 6500),
    ]


def test_outlier_requires_eight_values_and_score_above_five(run):
    inputs = Inputs()
    baseline = [9, 9, 9, 10, 10, 11, 11]
    readings_by_segment = {
        "b2b": [*baseline, 17.414],
        "b2c": [*baseline, 17.413],
        "prod": [*baseline[1:], 99],
    }
    for segment, values in readings_by_segment.items():
        for week, value in enumerate(values):
            inputs.hour(MONDAY + week * 168 * HOUR, **{f"metering_{segment}": value})
    actual = run("meter_outliers", inputs, "segment", "value", "typical", "spread")
    assert actual == [("b2b", 17.414, 10, 1)]


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(run):
    inputs = Inputs()
    for offset, value in [(0, 0), (7, 14), (15, 1)]:
        inputs.hour(MONDAY + offset * HOUR, metering_b2c=value)
    for offset in (1, 6, 8):
        inputs.hour(MONDAY + offset * HOUR, **LONG_GRID, vspot_b2c=5)
    assert run("fill_meter_gaps", inputs, TIME_COL, "estimate", "gap_hours") == [
        (MONDAY + offset * HOUR, 2 * offset, 6) for offset in range(1, 7)
    ]
    columns = (
        "segment",
        "hours",
        "estimated_hours",
        "estimated_mwh",
        "pnl_before",
        "pnl_after",
    )
    assert run("settle_with_estimated_meters", inputs, *columns) == [
        ("b2b", 3, 0, 0, 0, 0),
        ("b2c", 3, 2, 14, 1500, 300 - 280 + 500),
        ("prod", 3, 0, 0, 0, 0),
    ]


def test_calibration_requires_48_training_hours(run):
    inputs = Inputs()
    for offset in range(60):
        inputs.hour(
            MONDAY + offset * HOUR,
            vspot_b2b=offset,
            metering_b2b=2 * offset + 1 + 3 * (offset > 47),
        )
        inputs.hour(MONDAY + offset * HOUR, vspot_b2c=offset or None, metering_b2c=1)
    columns = (
        "segment",
        "train_hours",
        "test_hours",
        "intercept",
        "slope",
        "mae_after",
    )
    assert run("forecast_calibration", inputs, *columns) == [("b2b", 48, 12, 1, 2, 3)]


def test_smoothing_starts_from_first_error_and_does_not_decay_over_gaps(run):
    inputs = Inputs()
    for offset, error in [(22, 20), (23, 0), (24, 39), (2000, 0)]:
        inputs.hour(MONDAY + offset * HOUR, vspot_b2b=error, metering_b2b=0)
    assert run("smoothed_forecast_bias", inputs, DAY_COL, "hours", "smoothed_bias") == [
        (date(2023, 1, 2), 2, 19),
        (date(2023, 1, 3), 1, 20),
        (date(2023, 3, 26), 1, 19),
    ]


def test_catalog_upsert_prefers_incoming_row_on_tie_and_ignores_older_row(run):
    inputs = Inputs()
    lines = [",".join(PRICES.catalog.header)]
    for series_id, export_time in [
        ("tie", "10:00:00"),
        ("older", "09:59:59"),
        ("new", ""),
    ]:
        if series_id != "new":
            inputs.series(PRICES, series_id, "stored", timestamp="2023-04-01 10:00:00")
        lines.append(f"{series_id},,delivered,Z,,2023-04-01 {export_time},,,,,")
    inputs.deliver(PRICES.catalog.name, "\n".join(lines))
    assert run("upsert_catalog", inputs, "id", "name", "file_id", "is_new") == [
        ("new", "delivered", 1, True),
        ("older", "stored", None, False),
        ("tie", "delivered", 1, False),
    ]
