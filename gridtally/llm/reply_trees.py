"""Rank the root-to-leaf paths of reply trees and return the messages on the best paths.

Paths are resolved by pointer jumping: each self-join doubles the distance covered, so a thread of
depth d takes about log2(d) joins. These joins carry only ids and scores, and no tree has to fit in
a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
)

from gridtally.llm.frames import materialize, sanitize_text
from gridtally.operators.skew import with_row_number

_MESSAGE_KEY = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "branch", "leaf_id", "score", "n_turns"]
_MAX_TURN = 2**63 - 1


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert `turns` (conv_id, turn, role, text) to trees where each row replies to the previous.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate messages; rows with a null conv_id do not count as messages. Other columns are
    ignored. A very long conversation is numbered across multiple tasks, one block of turns each.
    """
    normalized = turns.select(
        col("conv_id").alias("tree_id"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return with_row_number(
        normalized, ["tree_id"], "turn", then_by=["role", "text"]
    ).select(
        "tree_id",
        col("position").alias("message_id"),
        nullif(col("position") - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's best paths, one row per 1-based `branch` and `position`.

    `messages` has tree_id, message_id, parent_id, role, text and score; other columns are ignored.
    A path's `score` is the mean over its `n_turns` messages, treating null and NaN as 0. Ties go to
    the longer path, then to the smaller `leaf_id`. `per_tree=None` keeps every path.

    A message whose parent is null or missing from its tree is a root. Duplicate ids are resolved
    by keeping the highest score, then the largest parent, role and text. Rows with a null tree or
    message id are dropped, as are messages in or below a cycle.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    normalized = messages.select(
        *_MESSAGE_KEY, score.alias("score"), "parent_id", "role", "text"
    )

    def deduplicate(*columns: str) -> DataFrame:
        best = F.max(struct("score", "parent_id", *columns)).alias("best")
        return (
            normalized.dropna(subset=_MESSAGE_KEY)
            .groupBy(_MESSAGE_KEY)
            .agg(best)
            .select(*_MESSAGE_KEY, "best.*")
        )

    nodes = materialize(deduplicate(), "reply-nodes")
    paths, jump_tables = _compute_root_paths(nodes)
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("position"), "leaf_id"
    )
    ranked_leaves = (
        paths.filter(col("answered").isNull())
        .select(
            *_MESSAGE_KEY,
            col("message_id").alias("leaf_id"),
            (col("total") / col("length")).alias("score"),
            col("length").alias("n_turns"),
            col("length").alias("position"),
        )
        .withColumn("branch", row_number().over(rank_window))
    )
    if per_tree is not None:
        ranked_leaves = ranked_leaves.filter(col("branch") <= per_tree)
    contents = deduplicate("role", "text").select(*_MESSAGE_KEY, "role", "text")
    return (
        reduce(_add_ancestors, reversed(jump_tables), ranked_leaves)
        .join(contents, _MESSAGE_KEY)
        .select(*_PATH_COLUMNS, "position", "message_id", "role", "text")
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `length` and `total` score of each root-to-message path, and the jump tables.

    `answered` is null for a leaf. Jump table k maps a message to its `ancestor` 2**k levels up, if
    it has one.
    """
    parents = nodes.select(
        "tree_id",
        col("message_id").alias("parent_id"),
        col("message_id").alias("ancestor"),
    )
    answered = nodes.select(
        "tree_id", col("parent_id").alias("message_id"), lit(True).alias("answered")
    )
    initial_metrics = (lit(1).cast("long").alias("length"), col("score").alias("total"))
    frontier = (
        nodes.join(answered.distinct(), _MESSAGE_KEY, "left")
        .join(parents, ["tree_id", "parent_id"], "left")
        .select(*_MESSAGE_KEY, "answered", "ancestor", *initial_metrics)
    )
    resolved, jump_tables, n_unresolved = [], [], None
    while True:
        frontier = materialize(frontier, "reply-paths")
        resolved.append(frontier.filter(col("ancestor").isNull()))
        unresolved = frontier.filter(col("ancestor").isNotNull())
        # Each iteration resolves at least one path, until only messages in or below a cycle remain.
        n_previous = n_unresolved
        n_unresolved = unresolved.count()
        if n_unresolved in (0, n_previous):
            return reduce(DataFrame.union, resolved), jump_tables
        jump_tables.append(unresolved)
        ancestor_paths = reduce(DataFrame.union, resolved, unresolved).select(
            "tree_id",
            col("message_id").alias("ancestor"),
            struct("ancestor", "length", "total").alias("above"),
        )
        frontier = unresolved.join(ancestor_paths, ["tree_id", "ancestor"]).select(
            *_MESSAGE_KEY,
            "answered",
            "above.ancestor",
            (col("length") + col("above.length")).alias("length"),
            (col("total") + col("above.total")).alias("total"),
        )


def _add_ancestors(steps: DataFrame, jumps: DataFrame) -> DataFrame:
    """Add each row's ancestor from one jump table. Applying all tables adds every ancestor once."""
    current = struct("message_id", "position")
    ancestor_position = (col("position") - col("length")).alias("position")
    ancestor = struct(col("ancestor").alias("message_id"), ancestor_position)
    return (
        steps.join(jumps, _MESSAGE_KEY, "left")
        .select(*_PATH_COLUMNS, inline(array(current, ancestor)))
        .filter(col("message_id").isNotNull())
    )
