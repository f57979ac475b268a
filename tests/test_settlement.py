"""Test the settlement rules against hand-calculated cases."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.functions.local_time import TimeRange
from gridtally.plans.reports.queries import hourly_panel_feed, monthly_series_feed
from gridtally.plans.settlement.queries import (
    pnl_monthly,
    select_series,
    settle,
    settle_hourly,
)
from gridtally.sources.inputs import InputError
from gridtally.sources.layouts import VOLUMES
from gridtally.vocabulary import (
    MONTH_COL,
    NET_IMBALANCE,
    PORTFOLIO_PNL,
    SHORT_LEG,
    TIME_COL,
    ZONE_COL,
)
from tests.builders import HOUR, Inputs, at, collect_sorted_rows
from tests.comparison import assert_same_rows

START = at("2023-01-02 00:00")
MARKET_VALUES = {"system": 50, "imbalance": 100, "counter": 40}


def test_imbalance_price_applies_only_when_deviation_matches_system_sign(
    spark, tmp_path
):
    cases = [
        # deviation, system, imbalance, counter, expected PnL
        (2, 50, 100, 40, 200),
        (-2, 50, 100, 40, -80),
        (2, -50, 100, 40, 80),
        (-2, -50, 100, 40, -200),
        (2, 0, 100, 40, 80),
        (0, 0, 100, 40, 0),
        (2, 50, -100, 40, -200),
        (-2, 50, 100, None, 0),
    ]
    inputs = Inputs()
    for offset, (deviation, system, imbalance, counter, _) in enumerate(cases):
        inputs.hour(
            START + offset * HOUR, system=system, imbalance=imbalance, counter=counter
        )
        inputs.hour(START + offset * HOUR, vspot_prod=5 + deviation, metering_prod=5)
    actual = collect_sorted_rows(
        settle_hourly(spark, inputs.write(tmp_path)), TIME_COL, "pnl_balancing_prod"
    )
    assert [pnl for _, pnl in actual] == [case[-1] for case in cases]


def test_long_and_short_legs_are_priced_separately(spark, tmp_path):
    inputs = Inputs()
    for offset, system in enumerate([50, -50, 0]):
        inputs.hour(
            START + offset * HOUR, **MARKET_VALUES | {"system": system}, long=3, short=1
        )
    actual = collect_sorted_rows(
        settle_hourly(spark, inputs.write(tmp_path)),
        TIME_COL,
        PORTFOLIO_PNL,
        NET_IMBALANCE,
    )
    assert [row[1:] for row in actual] == [(260, 2), (20, 2), (80, 2)]


def test_deduplicates_by_max_value_before_negating_short_leg(spark, tmp_path):
    inputs = Inputs().hour(START, **MARKET_VALUES, short=3).hour(START, short=1)
    assert collect_sorted_rows(
        settle_hourly(spark, inputs.write(tmp_path)), SHORT_LEG
    ) == [(-3,)]


def test_missing_domain_drops_hour_and_missing_series_defaults_to_zero(spark, tmp_path):
    inputs = (
        Inputs()
        .hour(START, **MARKET_VALUES, vspot_b2c=5)
        .hour(START + HOUR, system=50, vspot_b2c=5)
        .hour(START + 2 * HOUR, imbalance=100, vspot_b2c=5)
        .hour(START + 3 * HOUR, **MARKET_VALUES, vspot_b2c="NaN")
    )
    settled_df = settle_hourly(spark, inputs.write(tmp_path))
    assert collect_sorted_rows(settled_df, TIME_COL, "deviation_b2c") == [(START, 5)]


def test_prices_are_per_zone_and_repeated_dst_hours_stay_distinct(spark, tmp_path):
    first = at("2022-10-30 02:00+02:00")
    second = at("2022-10-30 02:00+01:00")
    inputs = (
        Inputs()
        .hour(first, **MARKET_VALUES, long=1)
        .hour(second, **MARKET_VALUES, long=2)
    )
    inputs.hour(first, zone="Y", system=1, imbalance=7, long=1).hour(
        second, zone="Y", long=1
    )
    actual = collect_sorted_rows(
        settle_hourly(spark, inputs.write(tmp_path)), ZONE_COL, TIME_COL, PORTFOLIO_PNL
    )
    assert actual == [("Y", first, 7), ("Z", first, 100), ("Z", second, 200)]


def test_reporting_window_spans_start_of_previous_year_to_as_of_inclusive(
    spark, tmp_path
):
    bounds = [at("2023-01-01 00:00"), at("2024-04-15 12:00")]
    inputs = Inputs()
    for timestamp in (bounds[0] - HOUR, *bounds, bounds[1] + HOUR):
        inputs.hour(timestamp, **MARKET_VALUES, long=1)
    settled_df = settle(spark, inputs.write(tmp_path), as_of="2024-04-15 12:00")
    assert collect_sorted_rows(settled_df, TIME_COL) == [(bound,) for bound in bounds]


def test_as_of_defaults_to_now(spark, tmp_path):
    now = datetime.now(UTC).replace(microsecond=0)
    inputs = (
        Inputs()
        .hour(now - HOUR, **MARKET_VALUES, long=1)
        .hour(now + HOUR, **MARKET_VALUES, long=1)
    )
    assert collect_sorted_rows(settle(spark, inputs.write(tmp_path)), TIME_COL) == [
        (now - HOUR,)
    ]


def test_monthly_pnl_uses_local_time_and_fills_missing_months(spark, tmp_path):
    inputs = Inputs().hour("2022-11-30 12:00", **MARKET_VALUES, long=1)
    inputs.hour("2023-01-31 23:00Z", **MARKET_VALUES, long=2)
    assert collect_sorted_rows(
        pnl_monthly(spark, inputs.write(tmp_path)), MONTH_COL, PORTFOLIO_PNL
    ) == [
        (date(2022, 11, 30), 100),
        (date(2022, 12, 31), 0),
        (date(2023, 1, 31), 0),
        (date(2023, 2, 28), 200),
    ]


READINGS = st.tuples(
    st.integers(1, 2),
    st.integers(0, 3),
    st.sampled_from(["long", "short", "vspot_b2b", "metering_b2b"]),
    st.integers(-3, 3),
)


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(READINGS, min_size=15, max_size=30, unique=True))
def test_settlement_is_unaffected_by_duplicates_and_other_portfolios(
    spark, tmp_path_factory, readings
):
    def settle_first_portfolio(rows: list[tuple]):
        inputs = Inputs()
        for portfolio, offset, role, value in rows:
            market_values = MARKET_VALUES | {"system": offset - 1}
            inputs.hour(
                START + offset * HOUR,
                portfolio=portfolio,
                **market_values,
                **{role: value}
            )
        data_dir = inputs.write(tmp_path_factory.mktemp("readings"))
        return settle_hourly(spark, data_dir).filter("portfolio_id = 1")

    baseline_readings = [reading for reading in readings if reading[0] == 1]
    assert_same_rows(
        settle_first_portfolio(readings + readings[::-1]),
        settle_first_portfolio(baseline_readings),
    )


def test_omitted_filter_selects_all_series_and_empty_list_selects_none(spark, tmp_path):
    inputs = (
        Inputs()
        .hour(START, **MARKET_VALUES, long=1)
        .series(VOLUMES, "own", "spotreba_vlastni")
    )
    selected_df = select_series(spark, inputs.write(tmp_path), {"prices": {"name": []}})
    assert collect_sorted_rows(selected_df, "domain") == [
        ("market",),
        ("portfolio",),
        ("portfolio",),
    ]


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="portfolio_data_head is absent"):
        settle(spark, str(tmp_path))
    path = Path(Inputs().write(tmp_path), "market_prices_ts.parquet")
    pq.write_table(pq.read_table(path).drop_columns("value"), path)
    with pytest.raises(InputError, match="market_prices_ts .* lacks the columns value"):
        settle(spark, str(tmp_path))


def test_panel_feed_accepts_custom_time_range_series_and_units(spark, tmp_path):
    inputs = Inputs()
    for offset in range(4):
        inputs.hour(START + offset * HOUR, **MARKET_VALUES, long=offset)
    time_range = TimeRange(START + HOUR, START + 2 * HOUR)
    feed_df = hourly_panel_feed(
        spark,
        inputs.write(tmp_path),
        shown=time_range,
        panels={"net": [NET_IMBALANCE]},
        units=["[MWh]"],
    )
    assert collect_sorted_rows(feed_df, "preset", "unit", "value") == [
        ("net", "[MWh]", 1),
        ("net", "[MWh]", 2),
    ]


def test_chart_feeds_reject_invalid_arguments(spark, empty_dir):
    with pytest.raises(ValueError, match="5 series but 1 units"):
        hourly_panel_feed(spark, empty_dir, units=["[CZK]"])
    with pytest.raises(ValueError, match="Cannot chart 'imbalance'"):
        monthly_series_feed(spark, empty_dir, column="imbalance")
