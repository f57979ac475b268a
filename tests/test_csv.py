"""Test reading and writing CSV directories. All data, including malformed lines, is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtally.operators.skew import LINES_PER_BLOCK
from gridtally.plans.deliveries import queries as deliveries
from gridtally.plans.deliveries.onboarding import import_supplier_files
from gridtally.plans.settlement.whole_run import settlement_report
from gridtally.sources.csv_tables import read_csv, write_csv
from gridtally.sources.inputs import InputError
from gridtally.sources.layouts import MARKET, VOLUMES
from gridtally.vocabulary import MONTH_COL, PORTFOLIO_PNL, TIME_COL
from tests.builders import HOUR, Inputs, at, collect_sorted_rows
from tests.comparison import assert_same_rows


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@pytest.mark.parametrize("layout", [MARKET.observations, VOLUMES.observations])
def test_edge_case_values_round_trip_through_csv(spark, output_dir, layout):
    texts = [
        None,
        " a ",
        "#a",
        'a"b',
        '"',
        "a\\",
        "-1,5",
        "a;b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "ž\t",
    ]
    schema = ", ".join(f"{name} string" for name in layout.header)
    df = spark.createDataFrame([(text, "x", text) for text in texts], schema).coalesce(
        1
    )
    write_csv(df, output_dir, layout)
    assert_same_rows(read_csv(spark, output_dir, layout), df)


def test_read_csv_resolves_columns_by_name_and_rejects_mismatched_headers(
    spark, tmp_path
):
    reordered = {"a.csv": 'note,value,delivery_start,id\nx,"-1,5",noon,s\n'}
    df = read_csv(spark, write_files(tmp_path / "one", reordered), MARKET.observations)
    assert collect_sorted_rows(df, "id", TIME_COL, "value") == [("s", "noon", "-1,5")]

    files = reordered | {"b.csv": "id,delivery_start,value,note\n1,2,3,4"}
    mixed_headers_dir = write_files(tmp_path / "two", files)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, mixed_headers_dir, MARKET.observations).collect()


def test_scans_support_per_file_headers(spark, tmp_path):
    files = {
        "odchylky_v1.csv": (
            "\ufeffhodina;systemova_odchylka_mwh;den\r\n1;-1,5;2.1.2023\r\ncut\r\n3;7;\r\n"
        ),
        "market_data_ts_1.csv": 'value,id,delivery_start\n"-1,5",m,2023-01-01T00:00:00Z\n',
        "portfolio_data_ts_1.csv": "id;delivery_datetime;value\np;2023-01-01 00:00:00;2,5\n",
        "market_data_head_1.csv": ",".join(MARKET.catalog.header)
        + '\nm,"a,""b""",,,,,,,,\n',
    }
    csv_dir = write_files(tmp_path / "files", files)
    assert collect_sorted_rows(
        deliveries.scan_revision_csv(spark, "", csv_dir), "revision", TIME_COL, "value"
    ) == [
        ("V1", at("2023-01-02 00:00"), -1.5),
        ("V1", at("2023-01-02 02:00"), 7),
    ]
    series = collect_sorted_rows(
        deliveries.scan_series_csv(spark, "", csv_dir), "domain", "id", "value"
    )
    assert series == [("market", "m", -1.5), ("portfolio", "p", 2.5)]
    catalog_df = deliveries.scan_catalog_csv(spark, "", csv_dir)
    assert collect_sorted_rows(catalog_df, "id", "source_id", "name") == [
        ("m", 'a,"b"', None)
    ]


def test_multi_block_file_preserves_line_order(spark, tmp_path):
    n_lines = 2 * LINES_PER_BLOCK + 1
    lines = [
        f"{1 if line_number == n_lines else 2}.1.2023;1;{line_number}"
        for line_number in range(1, n_lines + 1)
    ]
    content = "\n\n".join(["den;hodina;systemova_odchylka_mwh", *lines])
    data_dir = Inputs().deliver("imbalance_extracts", content).write(tmp_path)
    assert collect_sorted_rows(
        deliveries.scan_revision_csv(spark, data_dir), "position", "value", TIME_COL
    ) == [
        (offset + 1, offset + 1, at("2023-01-01") + offset * HOUR)
        for offset in range(n_lines)
    ]


def test_rejected_files_and_malformed_lines_are_quarantined(
    spark, tmp_path, output_dir
):
    inputs = (
        Inputs()
        .deliver("market_data_ts", "id,delivery_start,value\na,b,c\n\na,b\n")
        .deliver("market_data_ts", "ID,delivery_start,value\na,b,c\n")
        .deliver("market_data_ts", None)
        .deliver("weather", "id\n")
    )
    deliveries.validate_inbox_files(spark, inputs.write(tmp_path), output_dir)
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantined_lines")
    assert collect_sorted_rows(
        quarantine_df, "file_id", "position", "line", "reason"
    ) == [
        (1, 2, "a,b", "malformed"),
        (2, None, None, "bad_header"),
        (3, None, None, "empty"),
        (4, None, None, "unknown_kind"),
    ]


def test_supplier_import_to_settlement_report_end_to_end(spark, tmp_path, output_dir):
    header = "den;hodina;systemova_odchylka_mwh\n"
    extracts = {
        "cz_odchylky_v0.csv": f"{header}2.1.2023;1;5,5\n2.1.2023;2;5,5\n",
        "cz_odchylky_v1.csv": f"{header}cut off\n2.1.2023;2;-5,5\n",
    }
    hours = ["2023-01-02 00:00:00+01:00", "2023-01-02 01:00:00+01:00"]
    tables = {
        "market_prices_head.csv": (
            "id,name,balance_zone,commodity\ni,imbalance,CZ,EE\nc,counter_imbalance,CZ,EE\n"
        ),
        "market_prices_ts.csv": "id,delivery_start,value\n"
        + "".join(f"i,{hour},100.0\nc,{hour},40.0\n" for hour in hours),
        "portfolio_data_head.csv": (
            "id,name,commodity,balance_zone,type\nl,kladna_odchylka_mnozstvi,EE,CZ,Aktualni\n"
        ),
        "portfolio_data_ts.csv": "id;delivery_datetime;value\n"
        + "".join(f"l;{hour};1,5\n" for hour in hours),
    }
    csv_dir = write_files(tmp_path / "out", tables)
    data_dir = str(tmp_path / "tables")
    extracts_dir = write_files(tmp_path / "in", extracts)
    counts_df = import_supplier_files(spark, csv_dir, data_dir, extracts_dir, "CZ")
    assert counts_df.agg(F.sum("n_rows")).first()[0] == 13

    report_df = settlement_report(spark, data_dir, output_dir)
    assert collect_sorted_rows(report_df, MONTH_COL, PORTFOLIO_PNL) == [
        (date(2023, 1, 31), 150 + 60)
    ]
    panel_counts_df = (
        spark.read.parquet(f"{output_dir}/hourly_panels").groupBy("preset").count()
    )
    assert collect_sorted_rows(panel_counts_df, "preset", "count") == [
        ("b2c", 10),
        ("portfolio", 10),
    ]

    missing_header_dir = write_files(
        tmp_path / "bad", {"odchylky_v0.csv": "2.1.2023;1;5,5\n"}
    )
    with pytest.raises(InputError, match="odchylky_v0.csv cannot be read: bad_header"):
        import_supplier_files(spark, csv_dir, data_dir, missing_header_dir, "CZ")
