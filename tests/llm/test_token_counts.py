"""Test per-section token counts against a character-level reference implementation."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, line_token_counts
from gridtally.llm.tasks import read_model, get_tokenizer_path
from gridtally.llm.token_counts import (
    ALLOCATION_RULES,
    SpanEncoder,
    count_section_tokens,
    field_sections,
)
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
)

FRAGMENTS = st.sampled_from(
    [*"   \n\t\xa0\x1f\u0301\u180e.7é😀", "'s", "the", "<|endoftext|>"]
)


@cache
def library(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def by_word(vocabulary: str) -> SpanEncoder:
    return SpanEncoder(read_model(get_tokenizer_path(vocabulary)), by_word=True)


def spans_of(text: str, vocabulary: str = BYTE_TOKENIZER) -> list[tuple]:
    return library(vocabulary).encode(text, add_special_tokens=False).offsets


def attribute_tokens_to_parts(parts: list[str], rule: str) -> list[tuple[float, int]]:
    char_to_part = [index for index, part in enumerate(parts) for _ in part]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans_of("".join(parts)):
        overlaps = Counter(char_to_part[start:end])
        crossing_counts.update(list(overlaps) if len(overlaps) > 1 else [])
        if rule == "proportional":
            token_counts.update(
                {part: size / (end - start) for part, size in overlaps.items()}
            )
        else:
            part_by_rule = {"first": min(overlaps), "last": max(overlaps)}
            token_counts[part_by_rule.get(rule, overlaps.most_common(1)[0][0])] += 1
    return [
        (token_counts[index], crossing_counts[index]) for index in range(len(parts))
    ]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_crossing_section_boundaries_follow_allocation_rule(spark, rule):
    text = generate_prose(60, 3)
    rows = [
        ("inter", "nation", "al trade"),
        (" inter", "", "national"),
        (" th", None, "ere 😀é"),
        (None, None, None),
        *[
            (text[:offset], text[offset : offset + 2], text[offset + 2 :])
            for offset in range(0, 40, 3)
        ],
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id int, title string, lead string, body string",
    )
    sections = field_sections("title", "lead", "body", separator="")
    actual = count_section_tokens(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER), sections, rule
    )
    actual = collect_sorted_rows(
        actual, "doc_id", "section", "name", "n_tokens", "n_crossing"
    )
    expected = [
        counts
        for row in rows
        for counts in attribute_tokens_to_parts([part or "" for part in row], rule)
    ]
    assert [row[2] for row in actual] == ["title", "lead", "body"] * len(rows)
    assert [row[3:] for row in actual] == [pytest.approx(counts) for counts in expected]
    assert sum(n_crossing for _, n_crossing in expected) > 10


@pytest.mark.parametrize("vocabulary", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_line_counts_sum_to_document_total_for_edge_case_texts(spark, vocabulary):
    counts_pdf = count_section_tokens(
        documents(spark, EDGE_CASE_TEXTS), get_tokenizer_path(vocabulary)
    ).toPandas()
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        lines = counts_pdf[counts_pdf.doc_id == doc_id].sort_values("section")
        assert (
            "".join(text[start:end] for start, end in zip(lines.start, lines.end))
            == text
        )
        assert {lines.n_tokens.sum(), *lines.doc_tokens} == {
            len(spans_of(text, vocabulary))
        }
        assert len(lines) == text[:-1].count("\n") + 1


@pytest.mark.parametrize("vocabulary", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=20).map("".join), min_size=1
    )
)
def test_cached_word_spans_match_full_text_tokenization(vocabulary, texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            [start + offset, end + offset] for start, end in spans_of(text, vocabulary)
        ]
        offset += len(text)
    assert by_word(vocabulary).spans(texts).tolist() == expected


def test_handles_null_ids_duplicate_ids_empty_input_and_unknown_rule(spark):
    docs_df = documents(spark, ["a", "a", "b c"], [1, 1, None])
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    actual = collect_sorted_rows(
        count_section_tokens(docs_df, tokenizer_path), "doc_id", "n_tokens"
    )
    assert actual == [(None, 2), (1, 1), (1, 1)]
    assert count_section_tokens(documents(spark, []), tokenizer_path).collect() == []
    with pytest.raises(ValueError, match="Unknown rule"):
        count_section_tokens(docs_df, tokenizer_path, rule="nearest")


def test_counts_sample_tokens_without_shuffle(spark, small_dir):
    counts_df = line_token_counts(spark, small_dir)
    totals = counts_df.toPandas().groupby("doc_id").n_tokens.sum().to_dict()
    assert totals == {
        doc_id: len(spans_of(text))
        for doc_id, text in load_sample_texts(small_dir).items()
    }
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    )
