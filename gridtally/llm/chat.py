"""Format conversations as ChatML with a loss mask, and parse them back.

A turn is `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Texts and roles are
escaped so that they cannot inject special tokens, and both round-trip exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)

from gridtally.llm.frames import bind_once, sanitize_text
from gridtally.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PAGE_CHARS = 512


def escape(text: Column) -> Column:
    """Insert a backslash wherever `<` and `|` are separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_turns: int = 1024,
) -> DataFrame:
    """Format each branch chosen by `select_best_branches` as a ChatML conversation.

    `formatted` is the conversation text. `loss_spans` is the loss mask: the (start, end) code point
    offsets of each text from `trained_roles`, including the end token if `train_on_end` is set.
    Null roles and texts are treated as empty. Roles are percent-encoded, which leaves ordinary
    ones unchanged.

    Each row holds at most `part_turns` turns. Longer conversations are split across rows, each
    with its own mask; concatenate them in `part` order, from 1 to `n_parts`, for the full text.
    """
    header = concat(lit(TURN_START), url_encode(sanitize_text("role")), lit("\n"))
    part_keys = ["tree_id", "branch", "part"]
    running_window = Window.partitionBy(part_keys).orderBy("position")
    suffix_length = 1 if train_on_end else len(TURN_END) + 1
    span = struct(
        (col("end") - length("turn") + length(header)).alias("start"),
        (col("end") - suffix_length).alias("end"),
    )
    turns = sort_array(collect_list(struct("position", "turn")))
    spans = sort_array(collect_list(when(col("role").isin(*trained_roles), span)))
    return (
        select_best_branches(messages, per_tree)
        .withColumn("part", ceil(col("position") / part_turns))
        .withColumn("n_parts", ceil(col("n_turns") / part_turns))
        .withColumn(
            "turn", concat(header, escape(sanitize_text("text")), lit(f"{TURN_END}\n"))
        )
        .withColumn("end", F.sum(length("turn")).over(running_window))
        .groupBy(*part_keys, "n_parts", "leaf_id", "score")
        .agg(
            array_join(turns["turn"], "").alias("formatted"), spans.alias("loss_spans")
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original (role, text) of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(left(turn, length(turn) - len(TURN_END) - 1), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = array_remove(split(formatted, rf"\Q{TURN_START}\E"), "")
    return transform(turns, parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            page_indices = sequence(
                *[floor(pos / _PAGE_CHARS).cast("int") for pos in (start, end)]
            )
            page_text = array_join(
                transform(page_indices, lambda index: get(pages, index)), ""
            )
            return unescape(page_text.substr(start % _PAGE_CHARS + 1, end - start))

        return transform(loss_spans, extract_span)

    # Indexing by code point scans from the start, so split long texts into fixed-size pages first.
    return bind_once(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0),
        extract_spans,
    )
