"""Test the CLI and resolution of the shared storage directory."""

from types import SimpleNamespace

import pytest

from gridtally.cli import main, discover_queries
from gridtally.session import get_shared_root
from tests.builders import Inputs, collect_sorted_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_passes_options_to_query_and_writes_result(spark, tmp_path, output_dir):
    inputs = Inputs()
    for day in ("2020-05-01", "2020-06-02"):
        inputs.hour(day, system=1, imbalance=7, long=2)
    options = ["--as-of", "2020-06-01", "--column", "pnl_balancing_portfolio"]
    main(
        [
            "monthly_series_feed",
            inputs.write(tmp_path),
            *options,
            "--result",
            output_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "month_label", "value"
    ) == [("2020-05", 14)]


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["series_catalog", str(tmp_path)])
    assert "Table imbalance_extracts is absent" in capsys.readouterr().err


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_does_not_fall_back_to_local_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
