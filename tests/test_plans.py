"""Test the physical plan properties that settlement needs to scale on a large cluster."""

import re

import pytest

from gridtally.plans.settlement.queries import settle_hourly
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_settlement_prunes_columns_and_pushes_down_time_filter(spark, small_dir):
    plan = get_physical_plan(settle_hourly(spark, small_dir))
    scans = [line for line in plan.splitlines() if "_ts.parquet" in line]
    assert len(scans) == 3
    for scan in scans:
        assert re.search(
            r"ReadSchema: struct<id:string,delivery_\w+:string,value:string>", scan
        )
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(delivery_\w+,2021-12-30\)", scan
        )


def test_settlement_parses_each_cell_once(spark, small_dir):
    assert get_physical_plan(settle_hourly(spark, small_dir)).count("RLIKE") == 3 * 2


def test_shuffle_keys_for_readings_include_delivery_start(spark, small_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", get_physical_plan(settle_hourly(spark, small_dir))
    )
    reading_keys = [key for key in shuffle_keys if "role#" not in key]
    assert len(reading_keys) == 3
    assert all("delivery_start" in key for key in reading_keys)


def test_volumes_are_shuffled_only_by_day_when_broadcast_is_disabled(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(settle_hourly(spark, small_dir))
    shuffle_keys = [
        re.sub(r"#\w+", "", key)
        for key in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]
    # Only the pivot of market and price readings shuffles on the delivery timestamp.
    timestamp_keys = [key for key in shuffle_keys if "delivery_start" in key]
    assert timestamp_keys == ["balance_zone, delivery_start, 8"]
    assert "portfolio_id, balance_zone, day_start, 8" in shuffle_keys
    assert "HashJoin" not in plan
