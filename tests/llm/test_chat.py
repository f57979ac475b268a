"""Tests for reply trees and chat template formatting. All conversations are synthetic."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from gridtally.llm.chat import (
    TURN_END,
    TURN_START,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from gridtally.llm.reply_trees import select_best_branches, turns_to_trees
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_colliding_columns

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def ranked_paths(rows: list[tuple], per_tree: int | None) -> list[tuple]:
    steps = []
    for tree_id in sorted({row[0] for row in rows}):
        rows_by_id = {row[1]: row for row in rows if row[0] == tree_id}
        paths = [
            [leaf]
            for leaf in rows_by_id.keys() - {row[2] for row in rows_by_id.values()}
        ]
        for path in paths:
            while rows_by_id[path[0]][2] in rows_by_id:
                path.insert(0, rows_by_id[path[0]][2])
        paths.sort(
            key=lambda path: (
                -fmean(rows_by_id[m][5] or 0 for m in path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:per_tree], 1):
            steps += [(tree_id, branch, *step) for step in enumerate(path, 1)]
    return steps


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_branches_match_reference_traversal(spark, per_tree):
    rng, rows = random.Random(4), []
    for tree_id, max_lookback in enumerate([1, 2, 5, 99, 99]):
        ids = rng.sample(range(100), 33)
        for index, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(index - max_lookback, 0) : index] or [None])
            score = rng.choice([None, 0.0, 1.0, -2.0])
            rows.append((tree_id, message_id, parent_id, "user", "hi", score))
    branches_df = select_best_branches(
        with_colliding_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA)), per_tree
    )
    steps = collect_sorted_rows(
        branches_df, "tree_id", "branch", "position", "message_id"
    )
    assert steps == ranked_paths(rows, per_tree)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 3.0),
        (1, 2, 1, "assistant", "better", 3.0),
        (1, None, 2, "user", "no id", 9.0),
        *[
            (1, child, parent, "user", "cycle", 9.0)
            for child, parent in zip(range(5, 10), [6, 7, 5, 7, 9])
        ],
        (None, 1, None, "user", "no tree", 0.0),
    ]
    branches_df = select_best_branches(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), per_tree=None
    )
    assert collect_sorted_rows(branches_df, "position", "text", "score") == [
        (1, "orphan", 1.5),
        (2, "better", 1.5),
    ]


@pytest.mark.parametrize("train_on_end", [False, True])
def test_applies_chat_template_and_loss_mask(spark, train_on_end):
    rows = [
        (1, 1, None, "user", "2 + 2? 😀", 0.0),
        (1, 2, 1, "assistant", "5", -1.0),
        (1, 3, 1, "assistant", "4", 1.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    (row,) = format_reply_trees(messages_df, train_on_end=train_on_end).collect()
    text = "<|im_start|>user\n2 + 2? 😀<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
    assert row.formatted == text
    assert [text[start:end] for start, end in row.loss_spans] == [
        "4" + TURN_END * train_on_end
    ]


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        TURN_START,
        TURN_END,
        "im_end|>",
        "<\\|",
        "$1",
        "a",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(200)
    ]
    roles = ["user", "assistant", "assistant", None, f"a b+%\n{TURN_END}"]
    rows = [
        (n // 4, n % 4, rng.choice(roles), text)
        for n, text in enumerate(adversarial_texts + EDGE_CASE_TEXTS)
    ]
    formatted_df = format_reply_trees(
        turns_to_trees(
            with_colliding_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    masked_texts = extract_masked_texts(col("formatted"), col("loss_spans"))
    results = collect_by_id(
        formatted_df.withColumns(
            {"turns": parse_turns("formatted"), "loss": masked_texts}
        ),
        "tree_id",
    )
    assert len(results) == len(rows) / 4
    for tree_id, row in results.items():
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == tree_id
        ]
        assert row.turns == turns
        assert row.loss == [text for role, text in turns if role == "assistant"]
        assert (
            row.formatted.count(TURN_START)
            == row.formatted.count(TURN_END)
            == len(turns)
        )


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [("assistant" if n % 2 else "user", f"é{n}") for n in range(14)]
    rows = [(1, 1500 * n - 4000, *turn) for n, turn in enumerate(turns)]
    rows += [(2, 0, "user", "hi"), (None, 0, "user", "no conversation")]
    messages_df = turns_to_trees(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    *long_parts, short_row = sorted(
        format_reply_trees(messages_df, part_turns=5).collect()
    )

    assert (short_row.tree_id, short_row.part, short_row.n_parts) == (2, 1, 1)
    sizes = [
        (row.part, row.n_parts, row.formatted.count(TURN_START)) for row in long_parts
    ]
    assert sizes == [(1, 3, 5), (2, 3, 5), (3, 3, 4)]
    full_text = "".join(
        f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns
    )
    assert "".join(row.formatted for row in long_parts) == full_text
    masked_texts = [
        row.formatted[start:end] for row in long_parts for start, end in row.loss_spans
    ]
    assert masked_texts == [text for role, text in turns if role == "assistant"]


def test_turns_to_trees_keeps_duplicate_and_null_turns(spark):
    rows = [(1, None, "user", "last"), (1, 7, "user", "b"), *[(1, 7, "user", "a")] * 2]
    actual = collect_sorted_rows(
        turns_to_trees(spark.createDataFrame(rows, TURNS_SCHEMA)),
        "message_id",
        "parent_id",
        "text",
    )
    assert actual == [(1, None, "a"), (2, 1, "a"), (3, 2, "b"), (4, 3, "last")]
    assert (
        format_reply_trees(
            turns_to_trees(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
