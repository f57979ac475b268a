"""Test the pipeline end to end on synthetic supplier files, including malformed values."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from gridtally.plans.ingest.queries import ingest_revisions
from gridtally.plans.settlement.queries import settle
from gridtally.plans.settlement.whole_run import run_settlement, settlement_report
from gridtally.sources.inputs import LINE_BREAKS_SETTING, InputError, read_table
from gridtally.sources.layouts import MARKET, VOLUMES
from gridtally.vocabulary import PORTFOLIO_PNL, ZONE_COL
from tests.builders import PRAGUE, Inputs, at, snapshot_file_mtimes, collect_sorted_rows


def write_supplier_files(data_dir: Path, day: date, extra_volume_rows: str = "") -> str:
    first_hour, second_hour, third_hour = (
        f"{at(str(day)) + timedelta(hours=offset):%Y-%m-%d %H:%M:%S}"
        for offset in range(3)
    )
    date_str = f"{day:%d.%m.%Y}"
    files = {
        "imbalance_extracts/C Z+/odchylky_v0.csv": (
            f'den;hodina;systemova_odchylka_mwh;poznamka\n{date_str};1;5,5;"a;""b""\nc"\n{date_str};2;5,5;\n'
        ),
        "imbalance_extracts/C Z+/odchylky_v1.csv": (
            f"systemova_odchylka_mwh;hodina;den\r\nNA;1;{date_str}\r\n\r\n-5,5;2;\r\n"
        ),
        "imbalance_extracts/C Z+/draft[1].csv": f"den;hodina;systemova_odchylka_mwh\n{date_str};1;-1\n",
        "market_prices_head.csv": (
            "id,name,balance_zone,commodity\ni,imbalance,C Z+,EE\nc,counter_imbalance,C Z+,EE\n"
        ),
        "market_prices_ts.csv/1.csv": f"id,delivery_start,value\ni,{first_hour},100.0\ni,{second_hour},x\n",
        "market_prices_ts.csv/2.csv": (
            f'value,id,delivery_start\n40.0,c,{second_hour}\n1,"a\nb",{first_hour}\n'
        ),
        "portfolio_data_head.csv": "id,name,commodity,balance_zone,type\n"
        + "".join(
            f"{series_id},kladna_odchylka_mnozstvi,EE,C Z+,Aktualni\n"
            for series_id in "lm"
        ),
        "portfolio_data_ts.csv": "id;delivery_datetime;value\n"
        + f"l;{first_hour};1,5\nm;{first_hour};1\nl;{second_hour};1,5\nl;{third_hour};1\nl;{third_hour};2\n"
        + f"l;2001-01-01 00:00:00;1\n{extra_volume_rows}",
    }
    for name, content in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(content.encode())
    return str(data_dir)


def test_strict_run_reports_as_of_now_and_fails_on_unparseable_timestamps(
    spark, tmp_path, output_dir
):
    def read_output(name: str):
        return spark.read.parquet(f"{output_dir}/{name}")

    day = datetime.now(PRAGUE).date() - timedelta(days=2)
    monthly_df = run_settlement(
        spark, write_supplier_files(tmp_path / "in", day), output_dir, strict=True
    )
    assert collect_sorted_rows(monthly_df, ZONE_COL, "hours", PORTFOLIO_PNL) == [
        ("C Z+", 2, 150 + 60)
    ]
    assert read_output("hourly_panels").count() == 20
    assert collect_sorted_rows(
        read_output("unsettled_hours"), "portfolio_id", "unsettled_hours"
    ) == [(1, 1)]
    assert collect_sorted_rows(
        read_output("input_outcomes"), "source", "outcome", "n_rows"
    ) == [
        ("imbalance_extracts", "accepted", 2),
        ("imbalance_extracts", "missing_time", 1),
        ("imbalance_extracts", "missing_value", 1),
        ("imbalance_extracts", "other_file", 1),
        ("market_prices_head", "accepted", 2),
        ("market_prices_ts", "accepted", 2),
        ("market_prices_ts", "unreadable_value", 1),
        ("market_prices_ts", "unselected", 1),
        ("portfolio_data_head", "accepted", 2),
        ("portfolio_data_ts", "accepted", 3),
        ("portfolio_data_ts", "outside_window", 1),
        ("portfolio_data_ts", "unsettled", 2),
    ]

    mtimes_before = snapshot_file_mtimes(output_dir)
    malformed_dir = write_supplier_files(
        tmp_path / "flawed", day, "l;noon;1\nunlisted;soon;1\n"
    )
    with pytest.raises(InputError, match="2 in portfolio_data_ts"):
        run_settlement(spark, malformed_dir, output_dir, strict=True)
    changed_files = mtimes_before.items() ^ snapshot_file_mtimes(output_dir).items()
    assert all("input_outcomes" in path.parts for path, _ in changed_files)
    assert any("market_data_ts.csv" in path.parts for path in mtimes_before)
    assert collect_sorted_rows(
        read_output("input_outcomes").filter("blocking"), "n_rows"
    ) == [(2,)]


@pytest.mark.parametrize("declared", [False, True])
def test_large_file_is_split_across_tasks(spark, tmp_path, configure, declared):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    if declared:
        configure(
            {LINE_BREAKS_SETTING.format(table=VOLUMES.observations.name): "false"}
        )
    data_dir = write_supplier_files(
        tmp_path, date(2023, 1, 2), '"l";2023-01-01 23:00:00;3\n' * 4000
    )
    market_inputs = Inputs().hour("2023-01-02", zone="C Z+", system=1)
    for layout in (MARKET.catalog, MARKET.observations):
        market_inputs.write_table(layout, tmp_path / f"{layout.name}.parquet")
    partition_ids_df = read_table(spark, data_dir, VOLUMES.observations).selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.count() == 4006 and partition_ids_df.distinct().count() > 3
    assert collect_sorted_rows(
        settle(spark, data_dir, "2023-02-01"), "portfolio_id", PORTFOLIO_PNL
    ) == [(1, 300)]


def test_ingest_preserves_empty_zone_name(spark, tmp_path):
    inputs = Inputs().extract(0, [("2.1.2023", 1, "1")], zone="")
    data_dir = inputs.hour("2023-01-02", zone="", imbalance=100, long=2).write(tmp_path)
    assert collect_sorted_rows(ingest_revisions(spark, data_dir), ZONE_COL, "type") == [
        ("", "V0"),
        ("", "current"),
    ]
    assert collect_sorted_rows(
        settlement_report(spark, data_dir), ZONE_COL, PORTFOLIO_PNL
    ) == [("", 200)]
