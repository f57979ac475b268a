"""PII detection and redaction, using regexes for fixed formats and a skip-chain CRF for the rest.

Each document is tagged in full and independently of the others, so no shuffle is needed.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from gridtally.llm.frames import sanitize_text
from gridtally.llm.pii_examples import generate_synthetic_examples
from gridtally.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from gridtally.llm.random_field import RandomField
from gridtally.llm.skip_chain import LABELS, predict_spans, train_tagger
from gridtally.llm.tasks import map_texts

PII_KINDS = (*PATTERN_KINDS, *LABELS[1:])

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@cache
def default_tagger() -> RandomField:
    """Return a tagger trained on the built-in synthetic examples. The first call takes a few seconds."""
    return train_tagger(generate_synthetic_examples())


def fit_tagger(labelled_df: DataFrame, max_rows: int = 2000) -> RandomField:
    """Train a tagger on rows of `text` and `spans` (kind, start, end), as from `detect_pii_spans`.

    Sampling is deterministic: the `max_rows` rows with the smallest hashes are used.
    Null spans are ignored.
    """
    examples_df = labelled_df.select(sanitize_text("text").alias("text"), "spans")
    sample = examples_df.orderBy(xxhash64("text", "spans")).take(max_rows)
    return train_tagger(
        [
            (text, [tuple(s) for s in spans or [] if s and None not in s])
            for text, spans in sample
        ]
    )


def detect_pii_spans(text: Column | str, tagger: RandomField | None = None) -> Column:
    """Return all PII spans (kind, start, end) in a text, sorted by start, then `PII_KINDS` order.

    Offsets are in code points and the end is exclusive. All regex matches are kept, and predicted
    spans never overlap them. Null or empty text yields an empty array.
    """
    model = tagger or default_tagger()
    return map_texts(
        text,
        lambda texts: pa.array(_find_spans(model, texts), _SPANS_TYPE),
        "array<struct<kind string, start long, end long>>",
    )


def redact(text: Column | str, tagger: RandomField | None = None) -> Column:
    """Replace each span found by `detect_pii_spans` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    model = tagger or default_tagger()

    def redact_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            list(map(_replace_spans, texts, _find_spans(model, texts))), pa.string()
        )

    return when(isnotnull(text), map_texts(text, redact_batch, "string"))


def _find_spans(model: RandomField, texts: list[str]) -> list[list[Span]]:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    return [
        sorted(
            matched + predicted, key=lambda span: (span[1], PII_KINDS.index(span[0]))
        )
        for matched, predicted in zip(
            pattern_spans, predict_spans(model, texts, pattern_spans)
        )
    ]


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
