"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from gridtally.definitions import get_definition_sql
from gridtally.llm.jaccard import JaccardJoin
from gridtally.llm.queries import near_duplicate_groups
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

GROUP_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(
    texts: list, threshold: str = "0.8", width: int = 5
) -> tuple[list, list]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    component_ids, edges = list(range(len(texts))), []
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap >= Fraction(threshold) * (
            len(set_a) + len(set_b) - overlap
        ):
            edges.append((a, b, overlap / (len(set_a) + len(set_b) - overlap)))
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    degrees = [
        sum(doc_id in edge[:2] for edge in edges) for doc_id in range(len(texts))
    ]
    return (
        list(zip(range(len(texts)), map(len, shingle_sets), component_ids, degrees)),
        edges,
    )


def generate_near_duplicates(count: int) -> list[str]:
    """Generate near-duplicate clusters by repeatedly editing copies; many share a common passage."""
    rng = random.Random(7)
    shared_passage = generate_prose(40, 0).split()
    texts = [
        generate_prose(rng.randint(1, 120), seed).split() + shared_passage * (seed % 2)
        for seed in range(14)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            index = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[index : index + rng.randint(0, 2)] = rng.choices(
                "xyzXYZ", k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n").join(words) for words in texts]


@pytest.mark.parametrize(
    "threshold, width, sizes",
    [
        ("0.8", 5, {}),
        ("0.8", 5, {"block_chars": 3000, "tile_texts": 3}),
        ("0.5", 2, {"tile_shingles": 900}),
        ("1", 1, {}),
    ],
)
def test_groups_and_pairs_match_brute_force(spark, threshold, width, sizes):
    texts = [
        *generate_near_duplicates(200),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    expected_groups, edges = brute_force_components(texts, threshold, width)
    join = JaccardJoin(documents(spark, texts), float(threshold), width, **sizes)
    assert collect_sorted_rows(join.groups(), *GROUP_COLUMNS) == expected_groups

    coalesced_texts = [text or "" for text in texts]
    representative_ids = [coalesced_texts.index(text) for text in coalesced_texts]
    assert collect_sorted_rows(
        join.representatives(), "doc_id", "representative"
    ) == list(enumerate(representative_ids))
    expected_pairs = [
        edge
        for edge in edges
        if edge[0] in representative_ids and edge[1] in representative_ids
    ]
    assert (
        collect_sorted_rows(join.pairs(), "doc_id", "other_id", "jaccard")
        == expected_pairs
        != []
    )


def test_threshold_is_inclusive_and_chain_forms_one_component(spark):
    words = [f"w{i}" for i in range(100)]
    # Each text has nine shingles. Adjacent texts have Jaccard similarity 8/10; other pairs score lower.
    chain = [" ".join(words[start : start + 13]) for start in range(40)]
    random.Random(1).shuffle(chain)
    below_threshold = [" ".join(words[start : start + 12]) for start in (70, 71)]
    actual = collect_sorted_rows(
        JaccardJoin(documents(spark, chain + below_threshold)).groups(), *GROUP_COLUMNS
    )
    assert actual == brute_force_components(chain + below_threshold)[0]
    assert [row[2] for row in actual] == [0] * 40 + [40, 41]


def test_counts_all_links_in_large_group_of_exact_and_near_duplicates(spark):
    base_text = generate_prose(100, 5)
    texts = [base_text] * 2000 + [f"{base_text} {i}" for i in range(1000)]
    grouped = (
        JaccardJoin(documents(spark, texts)).groups().groupBy("component_id", "n_links")
    )
    assert collect_sorted_rows(grouped.count(), "component_id", "n_links", "count") == [
        (0, 2999, 3000)
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(60, 1)
    other_text = generate_prose(60, 2)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} x"),
        (5, other_text),
        (None, text),
        (6, None),
        (7, None),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = JaccardJoin(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in (None, 3, 5, 6, 7)
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)


def test_sample_matches_sql_definition(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        get_definition_sql("near_duplicate_groups")
    ).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected)
