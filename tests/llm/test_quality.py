"""Test quality counts against brute force, and filter decisions against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, struct

from gridtally.llm.quality import (
    COUNT_COLUMNS,
    fit_references,
    jensen_shannon,
    filter_by_quality,
    score_quality,
)
from gridtally.llm.queries import document_quality
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
    read_table_rows,
)


def plain_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words))


def get_quality_counts(row) -> tuple:
    return tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed"))


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus with many duplicates of one bad text, which must not skew the fit."""
    langs = ["en", "fr"] * 20
    texts = [generate_prose(300, seed, lang) for seed, lang in enumerate(langs)]
    bad_duplicates = [generate_prose(300, 99).upper()] * 100
    return fit_references(
        documents(spark, texts + bad_duplicates, lang=langs + ["en"] * 99 + ["rare"])
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "a\n", "# ", "\n", "é |\t"]
    random_texts = ["".join(rng.choices(tokens[: 2 + n % 5], k=n)) for n in range(80)]
    boundary_texts = [
        f"v w x y z {generate_prose(n_words, 1)} v w x y z" for n_words in (39, 40)
    ]
    texts = [
        *boundary_texts,
        generate_prose(9, 1),
        generate_prose(10, 1),
        *EDGE_CASE_TEXTS,
        *random_texts,
    ]
    results = collect_by_id(score_quality(documents(spark, texts, lang=None)))
    assert [
        get_quality_counts(results[doc_id]) for doc_id in range(len(texts))
    ] == list(map(plain_counts, texts))
    assert [results[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert all(
        row.kept != row.base_failed and row.nearest_lang is None
        for row in results.values()
    )


def test_jensen_shannon_distance_matches_definition(spark):
    observed = np.array([0.5, 0.3, 0.2, 0.0])
    reference = np.array([0.1, 0.6, 0.0, 0.3])
    mixture = (observed + reference) / 2
    kl_divergences = [
        p[p > 0] @ np.log2(p[p > 0] / mixture[p > 0]) for p in (observed, reference)
    ]
    bins = [
        struct(lit(n).alias("bin"), lit(observed[n]).alias("share")) for n in range(3)
    ]
    distributions = (reference.tolist(), observed.tolist(), [0.0, 0.0, 0.0, 1.0])
    distances_df = spark.range(1).select(
        [jensen_shannon(array(*bins), lit(q)) for q in distributions]
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (np.sqrt(sum(kl_divergences) / 2), 0, 1), abs=1e-7
    )


def test_histogram_checks_reject_corrupted_texts_and_keep_clean_or_short_texts(
    spark, references
):
    clean_text = generate_prose(200, 50)
    rare_words = [word for word in generate_prose(400, 51).split() if len(word) > 5]
    accepted_texts = [
        clean_text,
        generate_prose(200, 52, "fr"),
        generate_prose(12, 53),
        " ".join(rare_words[:49]),
    ]
    # Deliberately corrupted: all caps, symbols, digits, and a word list without function words.
    rejected_texts = [
        clean_text.upper(),
        clean_text.replace(" ", "### "),
        re.sub("[eio]", "7", clean_text),
        " ".join(rare_words),
    ]
    docs_df = documents(spark, accepted_texts + rejected_texts, lang=None)
    results = collect_by_id(score_quality(docs_df, references=references))
    assert [reference.lang for reference in references] == ["en", "fr"]
    assert [results[doc_id].kept for doc_id in sorted(results)] == [True] * 4 + [
        False
    ] * 4
    assert [results[doc_id].nearest_lang for doc_id in (0, 1)] == ["en", "fr"]
    assert not any(row.base_failed for row in results.values())


def test_word_distance_ignores_case_and_punctuation(spark, references):
    words = generate_prose(200, 50).split()
    templates = ["{}", '"{}"', "({})", "{}?!", "{};", "{}:", "«{}»", "¿{}..."]
    texts = [" ".join(map(template.format, words)) for template in templates]
    texts += [" ".join(words).upper(), "—".join(words), "/".join(words)]
    results = collect_by_id(
        score_quality(documents(spark, texts), references=references)
    )
    assert {row.word_distance for row in results.values()} == {results[0].word_distance}


def test_filter_preserves_columns_and_scores_duplicate_ids_independently(
    spark, references
):
    clean_text = generate_prose(100, 60)
    docs_df = documents(
        spark,
        [clean_text, clean_text, clean_text.upper(), clean_text, None],
        [1, 1, 1, None, None],
    )
    filtered_df = filter_by_quality(docs_df, references=references)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
    ]
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_sample_matches_reference_counts_and_quality_labels(spark, medium_dir):
    results = collect_by_id(document_quality(spark, medium_dir))
    assert {doc_id: get_quality_counts(row) for doc_id, row in results.items()} == {
        doc_id: plain_counts(text)
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    for quality in (0, 1):
        label_rows = [
            row
            for row in read_table_rows(medium_dir, "labels")
            if row["quality"] == quality
        ]
        rows = [results[row["doc_id"]] for row in label_rows]
        assert (
            np.mean([row.kept == quality for row in rows if not row.base_failed]) > 0.9
        )
