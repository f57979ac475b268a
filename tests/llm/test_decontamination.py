"""Tests for benchmark decontamination. All questions and personal names are synthetic."""

import re

import pytest

from gridtally.llm import decontamination
from gridtally.llm.decontamination import drop_contaminated, flag_contaminated
from gridtally.llm.queries import benchmark_contamination
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    read_table_rows,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} to the market with {1}, and then {2} carries {5} of apples back home while "
    "{3} rests. How far did {0} walk in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Ben", "Anna", "Ben", "3 km", "5 kg"
)
SHORT_QUESTION = "What is the capital of Peru?"
PLACEHOLDER_ONLY_TEXT = "1 km 2 kg Al 3 km 4 kg Bo 5 km 6 kg Cy 7 km"

CONTAMINATED_TEXTS = {
    "verbatim": ORIGINAL_QUESTION,
    "other values": QUESTION_TEMPLATE.format(
        "Mary Lou", "Omar", "Mary Lou", "Omar", "1,250.5 miles", "two pounds"
    ),
    "upper case": ORIGINAL_QUESTION.upper(),
    "lower case, other punctuation": ORIGINAL_QUESTION.lower().replace(",", " -\n"),
    "words added": ORIGINAL_QUESTION.replace("and then", "and very soon then"),
    "a long excerpt": ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("while")],
    "twice, differently": f"{QUESTION_TEMPLATE.format(*'Al Bo Al Bo 1m 2g'.split())} {generate_prose(20, 4)} "
    + QUESTION_TEMPLATE.format("Bo", "Cy", "Bo", "Cy", "7 m", "8 g"),
    "a short item": SHORT_QUESTION.replace("Peru", "New Zealand"),
    "only slots, verbatim": PLACEHOLDER_ONLY_TEXT,
}
CLEAN_TEXTS = {
    "names swapped half-way": QUESTION_TEMPLATE.format(
        "Kim", "Lee", "Lee", "Kim", "4 km", "6 kg"
    ),
    "one name for two": QUESTION_TEMPLATE.format(
        "Kim", "Kim", "Kim", "Kim", "4 km", "6 kg"
    ),
    "numbers where names were": QUESTION_TEMPLATE.format(1, 2, 1, 2, "Rome", "Oslo"),
    "a short excerpt": "of apples back home while Ben rests. How far did",
    "the same words in another order": " ".join(sorted(ORIGINAL_QUESTION.split())),
    "only slots, other values": "9 km 8 kg Al 7 km 6 kg Ed 5 km 4 kg Jo 3 km",
}


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (None, PLACEHOLDER_ONLY_TEXT),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_cells", [decontamination._MAX_CELLS, 1])
def test_flags_contamination_regardless_of_filter_saturation(
    spark, benchmark, monkeypatch, max_cells
):
    monkeypatch.setattr(decontamination, "_MAX_CELLS", max_cells)
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    texts = [
        f"{generate_prose(50, 1)} {case} so {generate_prose(50, 2)}"
        for case in cases.values()
    ]
    results = collect_by_id(
        flag_contaminated(documents(spark, [*texts, *EDGE_CASE_TEXTS]), benchmark)
    )
    assert len(results) == len(texts) + len(EDGE_CASE_TEXTS)
    rows_by_case = {name: results.pop(doc_id) for doc_id, name in enumerate(cases)}
    assert [name for name, row in rows_by_case.items() if row.contaminated] == list(
        CONTAMINATED_TEXTS
    )
    assert rows_by_case["verbatim"][2:] == ([1], 1.0, False)
    assert rows_by_case["other values"][2:] == ([1], 1.0, True)
    assert rows_by_case["a short item"].item_ids == [2]
    assert {tuple(row.item_ids) for row in results.values()} == {()}


def test_placeholder_heavy_items_match_with_full_coverage(spark):
    substituted_items = {
        "Anna ran 5 km on Monday, 7 km on Tuesday and 9 km on Friday. How far did she run?": (
            "Mia ran 2 m on Sunday, 4 m on Monday and 6 m on Tuesday. How far did she run?"
        ),
        "Tom has 3 kg, Ann has 5 kg and Bob has 7 kg. What is the total?": (
            "Ed has 1 g, Jo has 20 g and Cy has 4.5 g. What is the total?"
        ),
        "add up Tom 1 kg, Ann 2 kg, Bob 3 kg, Eve 4 kg, Ida 5 kg by hand": (
            "add up Ed 9 m, Jo 8 m, Cy 7 m, Bo 6 m, Li 5 m by hand"
        ),
    }
    items_with_few_literals = {
        "Tom 3 kg, Ann 5 kg, Bob 7 kg": "Ed 1 kg, Jo 2 kg, Cy 4 kg",
        "sort 5 3 8 1 9 2 7": "sort 4 6",
    }
    items = substituted_items | items_with_few_literals
    rows = list(enumerate([*items, "5 kg"]))
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    texts = [
        f"{generate_prose(50, 1)} {variant} so {generate_prose(50, 2)}"
        for variant in (*items, *items.values())
    ]
    results = collect_by_id(flag_contaminated(documents(spark, texts), benchmark_df))
    assert [results[doc_id][2:] for doc_id in sorted(results)] == [
        *[([item_id], 1.0, False) for item_id in range(len(items))],
        *[([item_id], 1.0, True) for item_id in range(len(substituted_items))],
        *[([], 0.0, False)] * len(items_with_few_literals),
    ]


def test_drop_contaminated_preserves_columns_and_duplicate_clean_rows(spark, benchmark):
    docs_df = documents(
        spark,
        [ORIGINAL_QUESTION, ORIGINAL_QUESTION, SHORT_QUESTION, "fine", "fine", None],
        [1, 1, None, 2, 2, 3],
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "source") == [
        (2, "extra"),
        (2, "extra"),
        (3, "extra"),
    ]


def test_handles_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_sample_matches_13_gram_overlap_reference(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_table_rows(medium_dir, "benchmark")
    }
    doc_ngrams = {
        doc_id: extract_ngrams(text)
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    expected = {
        doc_id: [
            item_id for item_id in sorted(item_ngrams) if item_ngrams[item_id] & ngrams
        ]
        for doc_id, ngrams in doc_ngrams.items()
    }
    results = collect_by_id(benchmark_contamination(spark, medium_dir))
    assert {doc_id: row.item_ids for doc_id, row in results.items()} == expected
    assert any(expected.values())
