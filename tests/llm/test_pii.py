"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.pii import default_tagger, fit_tagger, detect_pii_spans, redact
from gridtally.llm.pii_examples import generate_synthetic_examples
from gridtally.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from gridtally.llm.queries import personal_data
from gridtally.llm.random_field import Graph, RandomField
from gridtally.llm.skip_chain import predict_spans, train_tagger
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_FRAGMENTS = [
    *"@@..+- ()a0",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111 1111",
    "11111111",
    "+1 (555) 0100",
    "٣",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()]
            luhn_sum = sum(
                d if i % 2 == 0 else d * 2 - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def extract_tagged_spans(
    text: str, field: RandomField | None = None
) -> list[tuple[str, str]]:
    (spans,) = predict_spans(
        field or default_tagger(), [text], [find_pattern_spans(text)]
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_inputs():
    text = "x" * 300_000 + " @ " + "9" * 300_000 + ".1.1 " + "0" * 9000 + "1.2.3.4"
    assert find_pattern_spans(text) == [("ip", len(text) - 9007, len(text))]


@pytest.mark.parametrize("loop, tolerance", [([], 1e-9), ([(0, 3, 1)], 0.02)])
def test_belief_propagation_is_exact_on_chain_and_approximate_on_loop(loop, tolerance):
    rng = np.random.default_rng(2)
    field = RandomField(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)) * 0.6)
    edges = [(0, 1, 0), (1, 2, 0), (2, 3, 0), *loop]
    exact_marginals = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        score = sum(
            field.edge_weights[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        exact_marginals[range(4), labels] += np.exp(
            score + field.node_weights[range(4), labels].sum()
        )
    beliefs, _ = field.beliefs(
        Graph(np.arange(4)[:, None], *np.array(edges).T, np.ones(len(edges)))
    )
    np.testing.assert_allclose(
        beliefs, exact_marginals / exact_marginals.sum(axis=1)[:, None], atol=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    filler = generate_prose(500, 1)
    text = f"Okafor left early. {filler} We asked Dr. Amara Okafor about it. {filler} The Okafors agreed."
    assert extract_tagged_spans(text) == [
        ("name", "Okafor"),
        ("name", "Amara Okafor"),
        ("name", "Okafors"),
    ]
    assert extract_tagged_spans(text.replace("Dr. ", "")) == []
    assert (
        extract_tagged_spans("We met Mr. Bell there. " + "Bell said so. " * 200)
        == [("name", "Bell")] * 201
    )
    assert extract_tagged_spans("See the user manual. " + "Printers work. " * 200) == []

    node_weights, edge_weights = default_tagger()
    linear_chain_crf = RandomField(
        node_weights, edge_weights * np.array([1, 1, 0, 0])[:, None, None]
    )
    assert ("name", "Okafors") not in extract_tagged_spans(text, linear_chain_crf)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("set password=hunter2x and keep hunter2x safe", [("secret", "hunter2x")] * 2),
        (
            'use token = "00ff00ff00ff00ff00ff" here',
            [("secret", "00ff00ff00ff00ff00ff")],
        ),
        ("my username: jo_doe77, so ask for jo_doe77", [("username", "jo_doe77")] * 2),
        ("her passport number is X1234567 now", [("account", "X1234567")]),
        ("write to ilse.brandt@example.org, as Brandt reads it", [("name", "Brandt")]),
        ("The password is required. Contact the team, and take it into account.", []),
        ("Info is at info@example.org. Dear Sir, the user manual names no author.", []),
    ],
)
def test_context_cues_detect_pii_without_false_positives(text, expected):
    assert extract_tagged_spans(text) == expected


def test_held_out_accuracy_and_batch_invariance():
    texts, true_spans = zip(*generate_synthetic_examples(300, seed=1))
    predictions = predict_spans(
        default_tagger(), list(texts), [find_pattern_spans(text) for text in texts]
    )
    predicted = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    expected = {
        (i, span)
        for i, spans in enumerate(true_spans)
        for span in spans
        if not texts[i].startswith("@", span[2])
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))
    for text, spans in zip(texts[:30], predictions):
        assert extract_tagged_spans(text) == [
            (kind, text[start:end]) for kind, start, end in spans
        ]


def test_fits_tagger_on_bounded_sample_of_labeled_rows(spark):
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    labeled_df = spark.createDataFrame(
        [*generate_synthetic_examples(200, seed=2), (None, None)], schema
    )
    assert extract_tagged_spans(
        "ask Mrs. Lindqvist now", fit_tagger(labeled_df, 150)
    ) == [("name", "Lindqvist")]
    assert (
        extract_tagged_spans("ask Mrs. Lindqvist now", fit_tagger(labeled_df.limit(0)))
        == []
    )


@pytest.mark.parametrize(
    "kind, seen, unseen",
    [
        ("name", "Varga", "Lindqvist"),
        ("name", "Will", "Al"),
        ("username", "jo_doe77", "kim_4"),
    ],
)
def test_tagger_learns_from_annotations_without_context_cues(kind, seen, unseen):
    examples = []
    for seed in range(40):
        prefix = f"{generate_prose(30, seed)} "
        span = (kind, len(prefix), len(prefix) + len(seen))
        examples.append(
            (f"{prefix}{seen} spoke. {generate_prose(30, seed + 40)}", [span])
        )
    text = f"Yesterday we met {unseen} there. The printers work. Nobody minds."
    assert extract_tagged_spans(text, train_tagger(examples)) == [(kind, unseen)]
    assert extract_tagged_spans(text) == []


def test_redacts_pii_and_leaves_edge_case_texts_unchanged(spark):
    pii_text = "😀 1.2.3.4@example.org, +1 (555) 010-0199 or 4111-1111-1111-1111; ask Mr. Varga"
    docs_df = documents(
        spark,
        [pii_text, pii_text, *EDGE_CASE_TEXTS],
        [None, None, *range(len(EDGE_CASE_TEXTS))],
    )
    rows = docs_df.withColumns(
        {"found": detect_pii_spans("text"), "clean": redact("text")}
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        if row.text == pii_text:
            assert [span.kind for span in row.found] == [
                "email",
                "ip",
                "phone",
                "card",
                "name",
            ]
            assert row.clean == "😀 [EMAIL], [PHONE] or [CARD]; ask Mr. [NAME]"
        else:
            assert (row.found, row.clean) == ([], row.text)
    assert documents(spark, []).select(detect_pii_spans("text")).collect() == []


def test_sample_report_keeps_pattern_spans_and_adds_only_secrets_and_email_names(
    spark, medium_dir
):
    report_df = personal_data(spark, medium_dir)
    results = collect_by_id(report_df)
    for doc_id, text in load_sample_texts(medium_dir).items():
        reference_spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        counts = [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERN_KINDS
        ]
        digest = sha256(",".join(serialized_spans).encode()).hexdigest()
        assert results[doc_id][1:6] == (*counts, digest)
        secret_matches = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w+', text
        )
        secret_spans = {
            f"secret:{match.start()}:{match.end()}" for match in secret_matches
        }
        spans = [span for span in results[doc_id].spans.split(",") if span]
        assert {span for span in spans if not span.startswith("name")} == {
            *serialized_spans,
            *secret_spans,
        }
        # Some email local parts reuse words from their document, so those words are tagged as names.
        email_prefixes = {
            local_part[:5] for local_part in re.findall(r"(\w+)\.\d+@", text)
        }
        for _, start, end in (
            span.split(":") for span in spans if span.startswith("name")
        ):
            assert email_prefixes & {
                word[:5] for word in text[int(start) : int(end)].lower().split()
            }
    assert get_physical_plan(report_df).count(
        "convert_texts("
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
