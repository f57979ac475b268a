"""Test the shuffle and write volume per reading, using synthetic data."""

import gzip
import random
import re
from collections.abc import Callable
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest

from gridtally.cli import discover_queries
from gridtally.operators import meters
from gridtally.operators.sieve import split_by_candidate_keys
from gridtally.plans.deliveries import queries as deliveries
from gridtally.plans.stores.series import (
    archive_expired_readings,
    assign_reading_keys,
    reading_table,
)
from gridtally.session import OPEN_FILES_SETTING, unsorted_writes
from gridtally.sources.keyed_tables import KeyedTable
from gridtally.sources.layouts import VOLUMES
from gridtally.vocabulary import LONG_LEG
from tests.builders import HOUR, Inputs, at, collect_sorted_rows
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.interruptions import stopped_before

PORTFOLIOS, HOURS = 20, 960
READING_COUNT = 2 * PORTFOLIOS * HOURS


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write 40 days of data across a year boundary, with a few conflicts, duplicates and corrections."""
    rng = random.Random(1)
    inputs = Inputs()
    start = at("2022-12-10")
    inputs.series(VOLUMES, "second", LONG_LEG)
    for offset in range(HOURS):
        timestamp = start + offset * HOUR
        inputs.hour(timestamp, system=rng.choice([-1, 1]), imbalance=100, counter=40)
        for portfolio in range(PORTFOLIOS):
            long, metered = (rng.randrange(50) for _ in range(2))
            inputs.hour(timestamp, portfolio=portfolio, long=long, metering_b2b=metered)
        if offset % 50 == 0:
            inputs.observe(VOLUMES, "second", timestamp, 25)
            for duplicate_index in range(1 + offset % 3):
                inputs.hour(
                    timestamp,
                    loaded_at=timestamp + duplicate_index * 100 * HOUR,
                    long=7,
                )
    lines = [
        f"Z/{portfolio_id}/{LONG_LEG};2022-12-10 00:00:00+01:00;1"
        for portfolio_id in range(PORTFOLIOS)
    ]
    inputs.deliver(
        VOLUMES.observations.name, "\n".join(["id;delivery_datetime;value", *lines])
    )
    price_csv = "id,delivery_start,value\nZ//imbalance,2023-01-02 00:00:00+01:00,5"
    return inputs.deliver("market_prices_ts", price_csv).write(
        tmp_path_factory.mktemp("busy")
    )


def measure_shuffled_rows(spark, action: Callable) -> tuple[object, int]:
    """Run an action and return its result and the number of rows the local executor shuffled."""
    metrics_system = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor_metrics = (
        metrics_system.getSourcesByName("executor").head().metricRegistry()
    )
    shuffle_counter = executor_metrics.counter("shuffleRecordsWritten")
    count_before = shuffle_counter.getCount()
    result = action()
    return result, shuffle_counter.getCount() - count_before


@pytest.fixture
def shuffled_per_reading(
    spark, configure, busy_dir, output_dir
) -> Callable[[str], float]:
    """Return a function that runs a query, checks its result and returns shuffled rows per reading.

    The broadcast threshold is one byte, so queries are planned as if every table were large.
    """
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "1", "spark.gridtally.buckets": "1"}
    )

    def run_query(name: str) -> float:
        query = discover_queries()[name]
        output_args = (
            [output_dir] if "output_dir" in signature(query).parameters else []
        )
        actual, shuffle_count = measure_shuffled_rows(
            spark, lambda: query(spark, busy_dir, *output_args).toArrow()
        )
        assert_same_rows(actual, run_sql(busy_dir, f"SELECT * FROM {name}"))
        return shuffle_count / READING_COUNT

    return run_query


def test_candidate_key_split_has_no_false_negatives_and_preserves_rows(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = spark.range(20_000).selectExpr("nullif(id % 10000, 0) AS key", "id AS n")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = split_by_candidate_keys(df, keys_df)
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("key IS NULL OR key < 100").isEmpty()
    assert candidates_df.count() < 220


def test_nested_unsorted_writes_restore_session_config(spark, configure):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    configure({OPEN_FILES_SETTING: "3"})
    with unsorted_writes(spark):
        pass
    assert spark.conf.get(OPEN_FILES_SETTING) == "3"


def get_bytes_per_reading(directory: str) -> float:
    return (
        sum(path.stat().st_size for path in Path(directory).rglob("part-*"))
        / READING_COUNT
    )


def test_export_sorts_sub_hourly_timestamps_chronologically(
    spark, tmp_path, output_dir
):
    inputs = Inputs()
    times = ["00:45", "01:00", "01:15", "01:30", "02:00", "02:15", "03:00"]
    for time_of_day in reversed(times):
        inputs.hour(f"2023-01-02 {time_of_day}", long=1)
    data_dir = inputs.write(tmp_path)
    deliveries.export_series_csv(
        spark, data_dir, output_dir, "2023-01-02 02:10", "gzip"
    )
    times_per_file = [
        [
            line.split()[1][:5]
            for line in gzip.decompress(part_file.read_bytes()).splitlines()[1:]
        ]
        for part_file in Path(output_dir, "portfolio_series").glob("part-*")
    ]
    expected = [time_of_day.encode() for time_of_day in times]
    assert sorted(filter(None, times_per_file)) == [expected[:5], expected[5:]]


def test_hourly_measures_are_not_grouped_by_source_id(spark, awkward_dir):
    plan = get_physical_plan(
        discover_queries()["current_all_measures"](spark, awkward_dir)
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert grouping_keys and not any("source_id" in keys for keys in grouping_keys)


def test_only_repeated_volumes_are_grouped_into_runs(spark, tmp_path):
    inputs, start = Inputs(), at("2023-01-02")
    for offset, value in enumerate([1, 2, 3, 3, 3, 3, 4, 5, 5, 0, 5, 5, 6]):
        inputs.hour(start + offset * HOUR, metering_b2b=value)
    with patch.object(meters, "time_runs", wraps=meters.time_runs) as time_runs_spy:
        flatlines_df = discover_queries()["meter_flatlines"](
            spark, inputs.write(tmp_path)
        )
    assert collect_sorted_rows(flatlines_df, "first_hour", "hours", "value") == [
        (start + 2 * HOUR, 4, 3)
    ]
    assert time_runs_spy.call_args.args[0].count() == 8


def generate_daily_readings(spark, num_series: int):
    """Generate keyed hourly readings for 10 December 2022, using MD5 hashes as series IDs."""
    readings_df = spark.range(24 * num_series, numPartitions=1).selectExpr(
        "'portfolio' AS domain",
        "md5(string(id div 24)) AS id",
        "timestampadd(HOUR, id % 24, timestamp'2022-12-10 00:00:00+01:00') AS delivery_start",
        "double(pmod(hash(id), 50)) AS value",
    )
    return assign_reading_keys(readings_df)


@pytest.mark.parametrize("series", [4_000, 40_000])
def test_bytes_per_reading_stay_low_at_high_series_cardinality(
    spark, configure, output_dir, series
):
    configure({"spark.gridtally.buckets": "1"})
    readings_df = generate_daily_readings(spark, series)
    stored_df = reading_table(spark, output_dir, "live").upsert(readings_df)
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(*))"]
    assert (
        stored_df.selectExpr(checksum_exprs).first()
        == readings_df.selectExpr(checksum_exprs).first()
    )
    bytes_written = sum(
        path.stat().st_size for path in Path(output_dir).rglob("part-*")
    )
    assert bytes_written / (24 * series) < 2.5


def test_keyed_table_uses_session_compression_codec(spark, configure, output_dir):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    reading_table(spark, output_dir, "live").upsert(generate_daily_readings(spark, 1))
    assert {path.suffixes[-2] for path in Path(output_dir).rglob("part-*")} == {".gz"}


def test_resumed_expiry_archives_readings_added_since_interruption(spark, output_dir):
    live, archive = (
        reading_table(spark, output_dir, name) for name in ("live", "archive")
    )
    live.upsert(generate_daily_readings(spark, 1))
    with stopped_before(KeyedTable, "retire"):
        archive_expired_readings(live, archive, "2024-04-15")
    live.upsert(generate_daily_readings(spark, 1))
    archive_expired_readings(live, archive, "2024-04-15")
    assert (live.read().count(), archive.read().count()) == (0, 48)


def test_resumed_expiry_archives_readings_expired_since_interruption(spark, output_dir):
    live, archive = (
        reading_table(spark, output_dir, name) for name in ("live", "archive")
    )
    live.upsert(generate_daily_readings(spark, 1))
    with stopped_before(KeyedTable, "retire"):
        archive_expired_readings(live, archive, "2023-12-31")
    archive_expired_readings(live, archive, "2024-01-01")
    assert (live.read().count(), archive.read().count()) == (0, 24)
