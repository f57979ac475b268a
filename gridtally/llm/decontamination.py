"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Both sides are normalized to templates and joined on the hashes of their token windows (n-grams).
A bounded-size Bloom filter discards nearly all document windows before they become rows; it has no
false negatives, so the same approach works for a benchmark of any size. Aligned windows are then
verified slot by slot, which distinguishes a re-parameterised question from a different one with
similar wording.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridtally.llm.frames import materialize, sanitize_text
from gridtally.llm.tasks import slice_texts
from gridtally.llm.templates import LITERAL, NAME, TemplateTokens

# Number of 64-bit Bloom filter cells per benchmark window, capped at 16 MB in total.
_CELLS_PER_WINDOW = 4
_MAX_CELLS = 1 << 21
# Offsets into a window hash for the bit indices within a cell, and for the cell index.
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18

_WINDOW_SCHEMA = (
    "window long, at long, length long, kinds array<tinyint>, values array<long>"
)

# Selects windows of one width, given their hashes and the lengths of their source texts.
_WindowSelector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document span to a benchmark item.

    Windows have `window` tokens; a shorter item is a single window. A window matches verbatim, or
    with different slot values if it lies in a matching span with `min_literals` words outside slots.
    Windows are aligned if at most `max_gap` tokens were inserted or deleted between them.
    Together they must cover `min_tokens` of the item's tokens or the fraction `min_coverage`.
    At least `min_consistency` of the slots must be substituted consistently: equal values map to
    equal values, and distinct names map to distinct names.
    """

    window: int = 8
    min_literals: int = 4
    max_gap: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.9


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair from `docs` (doc_id, text) and `benchmark` (item_id, text).

    For the best occurrence, `coverage` is the fraction of the item covered, `consistency` is the
    fraction of consistent slots, and `changed_slots` is the number of slots with a different value.

    Null and empty texts never match, nor do items with fewer than `min_literals` words. Items with
    fewer than that outside slots match only with their original values. Rows that share an id,
    including null, are searched separately and reported together. Other columns are ignored.
    """
    item_windows = materialize(
        _build_item_windows(benchmark, rules), "benchmark-windows"
    )
    non_key_columns = [name for name in item_windows.columns if name != "window"]
    window_matches = _build_document_windows(docs, item_windows, rules).join(
        item_windows.withColumnsRenamed(
            {name: f"item_{name}" for name in non_key_columns}
        ),
        "window",
    )
    occurrence = struct("coverage", "consistency", "changed_slots")
    return (
        _filter_occurrences(_group_occurrences(window_matches, rules), rules)
        .groupBy(
            col("source.id").alias("doc_id"), col("item_source.id").alias("item_id")
        )
        .agg(F.max(occurrence).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return a `contaminated` flag, matched `item_ids` and `coverage` for each row of `docs`."""
    matches_by_doc = (
        find_benchmark_items(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or(col("changed_slots") > 0).alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, col("doc_id").eqNullSafe(col("found_id")), "left")
        .select(
            "doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop all rows of `docs` whose id has a benchmark match, preserving the schema."""
    matched_ids = (
        find_benchmark_items(docs, benchmark, rules).select("doc_id").distinct()
    )
    matched_ids = materialize(matched_ids, "contaminated")
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _extract_windows(
    texts: DataFrame, widths: list[int], rules: MatchRules, selector: _WindowSelector
) -> DataFrame:
    """Extract the selected windows of `texts` (id, text). `source` disambiguates duplicate ids."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                templates = TemplateTokens(batch["text"][chunk].to_pylist())
                lengths = np.diff(templates.offsets)
                for width in widths:
                    widen = width == rules.window
                    starts, hashes = templates.windows(width, rules.min_literals, widen)
                    selected = selector(width, hashes, lengths[templates.owner[starts]])
                    starts, text_indices = (
                        starts[selected],
                        templates.owner[starts[selected]],
                    )
                    token_indices = (starts[:, None] + np.arange(width)).ravel()
                    list_offsets = np.arange(len(starts) + 1) * width
                    values = templates.values[token_indices].view(np.int64)
                    yield pa.record_batch(
                        {
                            "source": batch["source"][chunk].take(text_indices),
                            "window": hashes[selected].view(np.int64),
                            "at": starts - templates.offsets[text_indices],
                            "length": lengths[text_indices],
                            "kinds": pa.ListArray.from_arrays(
                                list_offsets, templates.kinds[token_indices]
                            ),
                            "values": pa.ListArray.from_arrays(list_offsets, values),
                        }
                    )

    keyed_texts = texts.select(
        struct("id", xxhash64("text").alias("text")).alias("source"), "text"
    )
    schema = StructType(
        [keyed_texts.schema["source"], *StructType.fromDDL(_WINDOW_SCHEMA)]
    )
    return keyed_texts.mapInArrow(extract_batches, schema)


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build item windows, including variants for lower- or uppercased copies, which hide names."""
    text = sanitize_text("text")
    case_variants = array(text, lower(text), lower(upper(text)))
    texts = benchmark.select(
        col("item_id").alias("id"), explode(case_variants).alias("text")
    )
    max_width = rules.window
    return _extract_windows(
        texts.distinct(),
        list(range(1, max_width + 1)),
        rules,
        lambda width, _, lengths: np.minimum(lengths, max_width) == width,
    )


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    n_windows, widths = item_windows.agg(count("*"), collect_set(size("kinds"))).first()
    n_cells = min(n_windows * _CELLS_PER_WINDOW + 1, _MAX_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(window >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        item_windows.groupBy(
            (shiftrightunsigned("window", _CELL_SHIFT) % n_cells).alias("cell")
        )
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(cells)

    def select_candidates(
        width: int, hashes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        cell = bloom_filter.value[((hashes >> _CELL_SHIFT) % n_cells).view(np.int64)]
        probes = [cell >> (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        return np.flatnonzero(np.bitwise_and.reduce(probes) & 1)

    texts = docs.select(col("doc_id").alias("id"), sanitize_text("text").alias("text"))
    return _extract_windows(texts, widths, rules, select_candidates)


def _group_occurrences(window_matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Group matching windows with a similar document-to-item offset into occurrences."""
    by_shift = Window.partitionBy("source", "item_source").orderBy("shift")
    exceeds_gap = col("shift") - lag("shift").over(by_shift) > rules.max_gap
    positions = sequence("item_at", col("item_at") + size("kinds") - 1)
    is_unchanged = col("values") == col("item_values")

    def build_slot(kind: Column, index: Column) -> Column:
        item_value = col("item_values")[index]
        doc_value = col("values")[index]
        substitution = struct(
            kind.alias("kind"), item_value.alias("was"), doc_value.alias("now")
        )
        return struct(
            (col("item_at") + index).alias("place"), substitution.alias("filling")
        )

    def collect_union(arrays: Column | str) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    slots = F.filter(
        transform("kinds", build_slot), lambda slot: slot["filling"]["kind"] != LITERAL
    )
    return (
        window_matches.withColumn("shift", col("at") - col("item_at"))
        .withColumn("is_apart", exceeds_gap)
        .withColumns(
            {"occurrence": count_if("is_apart").over(by_shift), "slots": slots}
        )
        .groupBy("source", "item_source", "occurrence", "item_length")
        .agg(
            size(collect_union(positions)).alias("covered"),
            size(collect_union(when(is_unchanged, positions))).alias("verbatim"),
            collect_union("slots")["filling"].alias("slots"),
        )
    )


def _filter_occurrences(occurrences: DataFrame, rules: MatchRules) -> DataFrame:
    """Keep occurrences with enough verbatim coverage, or enough coverage and consistent slots."""

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    def meets_threshold(count_col: str) -> Column:
        fraction = col(count_col) / col("item_length")
        return (col(count_col) >= rules.min_tokens) | (fraction >= rules.min_coverage)

    substitutions = array_distinct("slots")
    names = F.filter(substitutions, lambda substitution: substitution["kind"] == NAME)
    conflicts = least(
        count_duplicates(substitutions["was"]) + count_duplicates(names["now"]),
        size("slots"),
    )
    scored = occurrences.withColumns(
        {
            "coverage": col("covered") / col("item_length"),
            "consistency": 1 - conflicts / greatest(size("slots"), lit(1)),
            "changed_slots": size(
                F.filter("slots", lambda slot: slot["was"] != slot["now"])
            ),
        }
    )
    is_consistent = col("consistency") >= rules.min_consistency
    return scored.filter(
        meets_threshold("verbatim") | (meets_threshold("covered") & is_consistent)
    )
