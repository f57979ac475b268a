"""Test that skew-aware operators match their naive single-task equivalents."""

import random
from itertools import groupby

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, rank, row_number, spark_partition_id

from gridtally.operators.components import connected_components
from gridtally.operators.readings import pack_daily_arrays, explode_daily_arrays
from gridtally.operators.runs import find_line_runs
from gridtally.operators.skew import (
    LINES_PER_BLOCK,
    HOT_KEY_THRESHOLD,
    join_lookup,
    with_group_aggregate,
    with_rank,
    with_row_number,
)
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id % 50) AS key", "id AS n")
    lookup_df = spark.range(40).selectExpr("id % 30 AS key", "id AS label")
    for how in ("inner", "left"):
        joined_df = join_lookup(df, lookup_df, ["key"], spread_by="n", how=how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert get_largest_partition_share(joined_df) < 0.25


def test_join_salts_only_hot_keys_regardless_of_lookup_key_type(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = (
        "int(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 10007 END) AS key"
    )
    df = spark.range(90_000).selectExpr(key_expr, "id AS n")
    lookup_df = spark.range(10_000).selectExpr(
        "if(id = 0, 1e12, id)::long AS key", "id AS label"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], spread_by="n", how="left")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))

    key_partitions_df = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).distinct()
    salted_keys = {
        key
        for key, num_tasks in key_partitions_df.groupBy("key").count().collect()
        if num_tasks > 1
    }
    assert {7, None} <= salted_keys
    assert len(salted_keys) <= 1 / HOT_KEY_THRESHOLD
    assert join_lookup(df.filter("n < 0"), lookup_df, ["key"], spread_by="n").isEmpty()


def test_skewed_series_is_packed_into_daily_arrays(spark):
    readings_df = spark.range(50_000).selectExpr(
        "if(id % 5 = 0, 'calm', 'flood') AS id",
        "timestamp_seconds(id % 47 * 3600 + if(id = 7, 900, 0)) AS delivery_start",
        "double(id % 1009) AS value",
    )
    daily_df = pack_daily_arrays(readings_df, ["id"])
    assert collect_sorted_rows(daily_df.groupBy("id").count(), "id", "count") == [
        ("calm", 2),
        ("flood", 3),
    ]
    expected_df = readings_df.groupBy("id", "delivery_start").agg(
        F.max("value").alias("value")
    )
    assert_same_rows(explode_daily_arrays(daily_df), expected_df)


def test_row_numbering_distributes_large_file_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000).selectExpr(
        "int(id % 100 = 0) AS file", "id * 7 - 9000 AS line"
    )
    numbered_df = with_row_number(df, ["file"], "line")
    expected_position = (
        row_number().over(Window.partitionBy("file").orderBy("line")).cast("long")
    )
    assert_same_rows(numbered_df, df.withColumn("position", expected_position))
    assert get_largest_partition_share(numbered_df.filter("position > 0")) < 0.25


def test_row_numbering_orders_equal_lines_by_tie_breakers(spark):
    df = spark.range(9000).selectExpr(
        "0 AS file", "id div 3 * 5 AS line", "-id AS arrival"
    )
    expected_position = (
        row_number()
        .over(Window.partitionBy("file").orderBy("line", "arrival"))
        .cast("long")
    )
    numbered_df = with_row_number(df, ["file"], "line", then_by=["arrival"])
    assert_same_rows(numbered_df, df.withColumn("position", expected_position))


def test_group_aggregate_matches_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 9, 3) AS key", "id AS n", "id AS total"
    )
    expected_df = df.withColumn("total", F.sum("n").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_aggregate(df, ["key"], F.sum, "total", spread_by="n"), expected_df
    )


def test_rank_handles_ties_and_extreme_scores(spark):
    rng = random.Random(1)
    scores = [
        0.0,
        1e-6,
        -1e-6,
        2e-6,
        1e15,
        -1e15,
        *(rng.gauss(5, 0.01) for _ in range(200)),
    ]
    df = spark.createDataFrame(
        [
            (n % 2, n, rng.choice(scores[: 1 if n % 3 == 0 else None]))
            for n in range(900)
        ],
        "league int, n int, score double",
    )
    window = Window.partitionBy("league")
    expected_df = df.withColumns(
        {
            "place": rank().over(window.orderBy(desc("score"))).cast("long"),
            "peers": count("*").over(window),
        }
    )
    assert_same_rows(
        with_rank(df, ["league"], "score").select(*expected_df.columns), expected_df
    )


def test_runs_span_block_boundaries_and_empty_blocks(spark):
    rng = random.Random(2)
    line = 0
    label = 0
    rows = []
    for _ in range(3000):
        line += rng.choice(
            [1, 1, 300, 900, 3 * LINES_PER_BLOCK if line % 11 == 0 else 1]
        )
        label = rng.randrange(2) if rng.random() < 0.25 else label
        rows.append(("f", line, label))
    expected_runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    df = spark.createDataFrame(rows, "file string, line long, label int")
    runs_df = find_line_runs(df, ["file"], "line", "label")
    assert collect_sorted_rows(
        runs_df, "first_line", "last_line", "n_rows", "label"
    ) == [(run[0][1], run[-1][1], len(run), run[0][2]) for run in expected_runs]


def test_connected_components_handles_long_randomly_ordered_chain(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])]
    edges += [
        ("pairs", 5, 9),
        ("pairs", 9, 7),
        ("pairs", 2, 2),
        ("pairs", 3, 1),
        ("pairs", 1, 3),
    ]
    edges_df = spark.createDataFrame(edges, "graph string, node int, other int")
    components_df = connected_components(edges_df, ["graph"], "node", "other")
    assert collect_sorted_rows(components_df, "graph", "node", "other") == [
        *[("chain", node, 0) for node in range(1, 60)],
        *[("pairs", 3, 1), ("pairs", 7, 5), ("pairs", 9, 5)],
    ]
