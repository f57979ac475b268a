"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives incorrect counts, because tokens can span section boundaries.
Instead, token character spans are interval-joined to section spans. A token that overlaps several
sections is allocated by a configurable rule, so section counts always sum to the document total.
"""

from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from gridtally.llm.encoding import (
    CachedWordEncoder,
    to_string_list,
    load_tokenizer,
    unpack_int32_lists,
)
from gridtally.llm.frames import sanitize_text
from gridtally.llm.tasks import (
    WorkerCachedModel,
    expand_ranges,
    lengths_to_offsets,
    read_model,
    slice_texts,
)

ALLOCATION_RULES = ("first", "last", "majority", "proportional")

_WORDS_AT_ONCE = 256
_COUNTS_SCHEMA = "array<struct<start long, end long, n_tokens double, n_crossing long, doc_tokens long>>"


def split_sections(text: Column | str, name: str, pattern: str) -> Column:
    """Split the text into sections called `name` at each interior match of zero-width `pattern`."""
    parts = split(sanitize_text(text), rf"(?:{pattern})(?!\z)")
    return transform(
        parts, lambda part: struct(lit(name).alias("name"), part.alias("text"))
    )


def line_sections(text: Column | str) -> Column:
    """Return one section per line, including its line break."""
    return split_sections(text, "line", r"(?<=\n)")


def field_sections(*fields: str, separator: str = "\n\n") -> Column:
    """Return one section per named column. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(fields) - 1) + [""]
    texts = [
        concat(sanitize_text(name), lit(suffix))
        for name, suffix in zip(fields, suffixes)
    ]
    return array(
        *[
            struct(lit(name).alias("name"), text.alias("text"))
            for name, text in zip(fields, texts)
        ]
    )


def count_section_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sections: Column | None = None,
    rule: str = "majority",
    by_word: bool = False,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per section with its span in code points and its allocated token count.

    `sections` is an array of (name, text) whose texts concatenate to the document; it defaults to
    the lines of `text`. `rule` allocates a token that crosses a boundary to the section of its
    `first` or `last` character, to the section with the `majority` of its characters (the earlier
    on a tie), or to all of them in `proportional` fractions. `n_crossing` counts such tokens in
    every section they overlap, and `doc_tokens` is the document total. Special-token strings are
    encoded as ordinary text.

    Set `by_word` only if the tokenizer always starts a new token at the space after a word, as
    byte-level and word-level tokenizers do. Documents are then encoded from a per-word cache, which
    is several times faster and produces the same tokens regardless of section boundaries.

    Null text is treated as empty, and a document without sections gets one unnamed empty section,
    so every document appears in the output. Rows are counted independently, even if their ids are
    null or duplicated. Other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; choose from {', '.join(ALLOCATION_RULES)}"
        )
    definition = read_model(tokenizer_path)
    encoder = WorkerCachedModel(
        docs.sparkSession, SpanEncoder, definition=definition, by_word=by_word
    )

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, section_lengths in batches:
            for chunk in slice_texts(texts, CachedWordEncoder.SLICE_BYTES):
                yield _count_tokens_per_section(
                    encoder.get(),
                    texts[chunk].to_pylist(),
                    section_lengths[chunk],
                    rule,
                )

    sectioned_docs = docs.select(
        col(id_column).alias("doc_id"),
        (line_sections("text") if sections is None else sections).alias("sections"),
    )
    texts = transform("sections.text", lambda part: sanitize_text(part))
    normalized = sectioned_docs.select(
        "doc_id",
        col("sections.name").alias("names"),
        when(size("sections") > 0, texts).otherwise(array(lit(""))).alias("texts"),
    )
    counts = count_tokens(
        array_join("texts", ""), transform("texts", lambda part: length(part))
    )
    exploded = normalized.select(
        "doc_id", "names", posexplode(counts).alias("section", "counts")
    )
    section_counts = exploded.select(
        "doc_id", "section", get("names", "section").alias("name"), "counts.*"
    )
    if rule == "proportional":
        return section_counts
    return section_counts.withColumn("n_tokens", col("n_tokens").cast("long"))


class SpanEncoder:
    """Tokenize whole texts and return the character span of each token."""

    def __init__(self, definition: bytes, by_word: bool):
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.encode_special_tokens = True
        self._memo = CachedWordEncoder(self._encode_words) if by_word else None

    def spans(self, texts: list[str]) -> np.ndarray:
        """Return each token's start and end offsets within the concatenated texts."""
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        if not self._memo:
            return np.concatenate(
                [
                    self._encode(text) + offset
                    for text, offset in zip(texts, text_offsets)
                ]
            )
        words, starts = _split_after_words(texts, text_offsets)
        relative_spans = self._memo.encode_each(words)
        shifts = np.repeat(starts, relative_spans.value_lengths().to_numpy())
        return (relative_spans.values.to_numpy() + shifts).reshape(-1, 2)

    def _encode(self, text: str) -> np.ndarray:
        """Return token spans, extending any span trimmed to empty over the preceding character."""
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        spans = np.fromiter(chain.from_iterable(offsets), np.int64).reshape(-1, 2)
        np.maximum(spans[:, 1], 1, out=spans[:, 1])
        np.minimum(spans[:, 0], spans[:, 1] - 1, out=spans[:, 0])
        return spans

    def _encode_words(self, uncached_words: pa.Array) -> pa.ListArray:
        """Encode interior words in concatenated batches, and first and last words individually."""
        words = to_string_list(uncached_words)
        interior_words = [
            word for word in words if word[0] == " " and not word[-1].isspace()
        ]
        boundary_batches = [(word,) for word in set(words).difference(interior_words)]
        spans_by_word = {}
        for batch in (*batched(interior_words, _WORDS_AT_ONCE), *boundary_batches):
            spans = self._encode("".join(batch))
            starts = lengths_to_offsets(list(map(len, batch)))
            token_offsets = np.searchsorted(spans[:, 0], starts)
            relative_spans = (
                spans - np.repeat(starts[:-1], np.diff(token_offsets))[:, None]
            )
            packed = relative_spans.astype(np.int32).tobytes()
            spans_by_word.update(
                zip(
                    batch,
                    [
                        packed[start:end]
                        for start, end in pairwise((token_offsets * 8).tolist())
                    ],
                )
            )
        return unpack_int32_lists([spans_by_word[word] for word in words])


def _split_after_words(
    texts: list[str], text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word; return the pieces and their offsets."""
    encoded = [text.encode() for text in texts]
    utf8_bytes = b"".join(encoded)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    space_offsets = np.flatnonzero(code_points == ord(" "))
    follows_word = ~np.strings.isspace(code_points[space_offsets - 1].view("U1"))
    space_byte_offsets = np.flatnonzero(np.frombuffer(utf8_bytes, np.uint8) == ord(" "))

    def merge_boundaries(
        split_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        merged = np.sort(
            np.concatenate((split_points[follows_word], text_bounds)), kind="stable"
        )
        return merged[np.diff(merged, prepend=-1) > 0]

    byte_offsets = merge_boundaries(
        space_byte_offsets, lengths_to_offsets(list(map(len, encoded)))
    ).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(byte_offsets) - 1, *map(pa.py_buffer, (byte_offsets, utf8_bytes))
    )
    return pieces, merge_boundaries(space_offsets, text_offsets)[:-1]


def _count_tokens_per_section(
    encoder: SpanEncoder, texts: list[str], section_lengths: pa.Array, rule: str
) -> pa.Array:
    token_spans = encoder.spans(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    doc_tokens = np.diff(np.searchsorted(token_spans[:, 0], text_offsets))
    section_offsets = lengths_to_offsets(section_lengths.flatten().to_numpy())
    n_tokens, n_crossing = _allocate_tokens(
        token_spans[:, 0], token_spans[:, 1], section_offsets, rule
    )

    n_sections = section_lengths.value_lengths().to_numpy()
    doc_starts = np.repeat(text_offsets[:-1], n_sections)
    columns = {
        "start": section_offsets[:-1] - doc_starts,
        "end": section_offsets[1:] - doc_starts,
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
        "doc_tokens": np.repeat(doc_tokens, n_sections),
    }
    sections = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(lengths_to_offsets(n_sections), sections)


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections, and count each section's tokens and crossing tokens."""
    n_sections = len(section_offsets) - 1
    first_section = np.searchsorted(section_offsets, starts, "right") - 1
    last_section = np.searchsorted(section_offsets, ends, "left") - 1
    n_contained = np.bincount(
        first_section[first_section == last_section], minlength=n_sections
    )

    crossing = np.flatnonzero(first_section < last_section)
    n_spanned = last_section[crossing] - first_section[crossing] + 1
    token_indices = np.repeat(crossing, n_spanned)
    section_indices = expand_ranges(first_section[crossing], n_spanned)
    overlap_start = np.maximum(starts[token_indices], section_offsets[section_indices])
    overlap = (
        np.minimum(ends[token_indices], section_offsets[section_indices + 1])
        - overlap_start
    )
    if rule == "proportional":
        weights = overlap / (ends[token_indices] - starts[token_indices])
    else:
        sort_key = {
            "first": section_indices,
            "last": -section_indices,
            "majority": -overlap,
        }[rule]
        weights = np.zeros(len(token_indices))
        weights[
            np.lexsort((sort_key, token_indices))[lengths_to_offsets(n_spanned)[:-1]]
        ] = 1
    allocated = n_contained + np.bincount(section_indices, weights, n_sections).astype(
        float
    )
    return allocated, np.bincount(section_indices[overlap > 0], minlength=n_sections)
