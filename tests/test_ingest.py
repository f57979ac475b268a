"""Test position-based timestamps, revision precedence, series IDs and market table output."""

from pathlib import Path

from gridtally.plans.ingest import queries
from gridtally.plans.ingest.queries import (
    current_revision,
    hourly_index,
    ingest_revisions,
    series_catalog,
)
from gridtally.plans.ingest.steps import sort_by_delivery
from gridtally.vocabulary import TIME_COL
from tests.builders import Inputs, at, collect_sorted_rows
from tests.interruptions import stopped_before


def make_hourly_rows(values: list, day: str = "1.1.2023") -> list[tuple]:
    return [(day, hour, value) for hour, value in enumerate(values, start=1)]


def test_rows_map_to_elapsed_hours_across_dst_transitions(spark, tmp_path):
    inputs = Inputs().extract(0, make_hourly_rows(["1"] * 24, "26.03.2023"))
    inputs.extract(1, make_hourly_rows(["1"] * 25, "29.10.2023"))
    hours = [
        hour
        for (hour,) in collect_sorted_rows(
            hourly_index(spark, inputs.write(tmp_path)), TIME_COL
        )
    ]
    assert [hours[2], hours[23]] == [at("2023-03-26 03:00"), at("2023-03-27 00:00")]
    assert hours[26:28] == [at("2023-10-29 02:00+02:00"), at("2023-10-29 02:00+01:00")]
    assert hours[-1] == at("2023-10-29 23:00")


def test_hour_column_is_ignored_so_missing_line_shifts_later_rows(spark, tmp_path):
    inputs = Inputs().extract(
        0, [("1.1.2023", 1, "1"), ("unknown", 2, None), ("1.1.2023", 4, "1")]
    )
    hours = collect_sorted_rows(hourly_index(spark, inputs.write(tmp_path)), TIME_COL)
    assert hours == [(at(f"2023-01-01 0{hour}:00"),) for hour in range(3)]


def test_current_revision_uses_latest_non_missing_value_including_zero(spark, tmp_path):
    inputs = (
        Inputs()
        .extract(0, make_hourly_rows(["1", "1", "1", "1", "1", None]))
        .extract(1, make_hourly_rows(["2", "2", "2", "2"]))
        .extract(2, make_hourly_rows(["3", None, "0", "NaN", "", "", "3"]))
    )
    data_dir = inputs.write(tmp_path)
    current = collect_sorted_rows(
        current_revision(spark, data_dir), TIME_COL, "value_current", "revision"
    )
    assert [value for _, value, _ in current] == [3, 2, 0, 2, 1, None, 3]
    assert [revision for _, _, revision in current] == [
        "V2",
        "V1",
        "V2",
        "V1",
        "V0",
        None,
        "V2",
    ]

    custom_precedence = {"odchylky_v2.csv": "draft", "odchylky_v1.csv": "final"}
    current = collect_sorted_rows(
        current_revision(spark, data_dir, custom_precedence), TIME_COL, "value_current"
    )
    assert [value for _, value in current] == [2, 2, 2, 2, None, None, 3]


def test_series_ids_match_existing_czech_zone_ids(spark, tmp_path):
    inputs = Inputs()
    for revision in range(3):
        inputs.extract(revision, make_hourly_rows([None]), zone="OTE")
    assert collect_sorted_rows(
        series_catalog(spark, inputs.write(tmp_path)), "type", "id"
    ) == [
        ("V0", "dc405ded0551d79cb13664f0dbd7f81c"),
        ("V1", "92451d43827e4c63d2268edcb71b3be1"),
        ("V2", "ed6742398b8961cb0b455a19876ecb2e"),
        ("current", "6cbb88b61d4c5adab2296f616dd00bc1"),
    ]


def test_ingest_is_idempotent_and_writes_in_delivery_order(spark, tmp_path, output_dir):
    inputs = Inputs().extract(
        0, make_hourly_rows([None, None, "-1,5", "0,00001"], "30.10.2022")
    )
    data_dir = inputs.write(tmp_path)
    with stopped_before(queries, "write_series_csv", call=2):
        ingest_revisions(spark, data_dir, output_dir)
    for _ in range(2):
        series_ids = collect_sorted_rows(
            ingest_revisions(spark, data_dir, output_dir).select("id").distinct(), "id"
        )

    part_files = sorted(Path(output_dir, "market_data_ts.csv").glob("part-*"))
    lines_per_file = [part_file.read_text().splitlines() for part_file in part_files]
    assert {lines[0] for lines in lines_per_file} == {"id,delivery_start,value"}
    assert len(series_ids) == 2
    for (series_id,) in series_ids:
        assert [
            line
            for lines in lines_per_file
            for line in lines
            if line.startswith(series_id)
        ] == [
            f'{series_id},2022-10-30 02:00:00+02:00,"-1,5"',
            f'{series_id},2022-10-30 02:00:00+01:00,"0,000010"',
        ]


def test_sort_by_delivery_orders_observations_by_timestamp(spark, awkward_dir):
    timestamps = (
        sort_by_delivery(spark, awkward_dir)
        .toArrow()[TIME_COL]
        .cast("int64")
        .to_pylist()
    )
    assert timestamps == sorted(timestamps)
