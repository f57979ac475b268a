"""Test the wavelet matrix against a NumPy array and token stores against the tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridtally.llm.encoding import WordEncoder
from gridtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, store_tokens
from gridtally.llm.tasks import get_tokenizer_path
from gridtally.llm.token_store import TokenStore, write_token_store
from gridtally.llm.wavelet import WaveletMatrix
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
)


def reference_encode(
    texts: list, tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def build_expected_rows(doc_ids: list, sequences: list[list[int]]) -> list[tuple]:
    starts = accumulate(map(len, sequences), initial=0)
    packed_ids = [np.array(ids, "<u4").tobytes() for ids in sequences]
    return list(zip(starts, doc_ids, map(len, sequences), packed_ids))


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [0, 1, 5, 49_407, 2**32 - 1])
def test_wavelet_access_rank_and_select_match_array(length, largest):
    rng = np.random.default_rng(length)
    alphabet = np.append(rng.integers(0, largest + 1, 6), largest)
    ids = rng.choice(alphabet, length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in [*alphabet.tolist(), -1, largest + 1, 2**40]:
        positions = np.flatnonzero(ids == token_id)
        assert matrix.count(np.array([token_id])).tolist() == [len(positions)]
        assert (
            matrix.locate(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def assert_matches_tokenizer(
    encoder: WordEncoder, tokenizer: Tokenizer, words: list[str]
) -> None:
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encoder(pa.array(words, pa.string())).to_pylist() == expected


def test_word_encoder_matches_full_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    encoder = WordEncoder(tokenizer)
    letters = st.characters(max_codepoint=0x600, categories=["L"])
    stems = st.text(letters | st.sampled_from("ΣİeT's\u0301"))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.tuples(stems, st.text("'.,<|>!7", max_size=3)).map("".join)))
    def check_generated_words(words):
        assert_matches_tokenizer(encoder, tokenizer, words)

    check_generated_words()
    words = [
        "x<|endoftext|>",
        *(f"é{chr(codepoint) * 2}," for codepoint in range(0x600)),
    ]
    assert_matches_tokenizer(encoder, tokenizer, words)
    tokenizer.add_tokens(["tally"])
    assert_matches_tokenizer(
        WordEncoder(tokenizer), tokenizer, ["gridtally", "", "grid,"]
    )


def test_word_encoder_supports_model_without_end_of_word_suffix():
    vocabulary = {"?": 0, "a": 1, "##b": 2, ",": 3}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert_matches_tokenizer(
        WordEncoder(tokenizer), tokenizer, ["ab,", "", "b", "abb", "a,a"]
    )


@pytest.mark.parametrize(
    "vocabulary, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_edge_case_documents_are_stored_in_order(
    spark, output_dir, configure, vocabulary, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = ["no id", "a twin", "a twin", "b twin it's 2^8 ^", *EDGE_CASE_TEXTS]
    doc_ids = [None, -5, -5, -5, *range(0, 10 * len(EDGE_CASE_TEXTS), 10)]
    docs_df = documents(spark, texts[::-1], doc_ids[::-1])
    store = write_token_store(
        docs_df, output_dir, get_tokenizer_path(vocabulary), 2, by_word, shard_tokens=8
    )
    actual = collect_sorted_rows(
        store.documents(), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == build_expected_rows(doc_ids, reference_encode(texts, vocabulary))
    assert store.manifest.count() > 5


def test_reopened_store_supports_lookups(spark, output_dir):
    texts = [generate_prose(100, seed) for seed in range(20)]
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    write_token_store(
        documents(spark, texts), output_dir, tokenizer_path, 2, shard_tokens=1000
    )
    store = TokenStore(spark, output_dir)
    sequences = reference_encode(texts)
    stream = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(sequences)
        for offset, token in enumerate(ids)
    ]
    target_id = reference_encode(["the"])[0][0]
    occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(stream)
        if entry[0] == target_id
    ]

    assert (
        collect_sorted_rows(
            store.occurrences(target_id), "position", "doc_id", "offset"
        )
        == occurrences
    )
    counts = collect_sorted_rows(
        store.counts([2, target_id, 60_000]), "token_id", "occurrences"
    )
    assert counts == [(2, 20), (target_id, len(occurrences)), (60_000, 0)]
    positions = [0, 1500, len(stream) - 1]
    actual = collect_sorted_rows(
        store.tokens_at([-1, *positions, len(stream)]), "position", "token_id"
    )
    assert actual == [(position, stream[position][0]) for position in positions]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, texts), output_dir, tokenizer_path, 2)


def test_empty_input_creates_empty_store(spark, output_dir):
    store = write_token_store(
        documents(spark, []), output_dir, get_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert store.documents().collect() == store.tokens_at([0]).collect() == []


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, output_dir):
    with pytest.raises(Exception, match="cannot work word by word"):
        write_token_store(
            documents(spark, ["a"]),
            output_dir,
            get_tokenizer_path(BYTE_TOKENIZER),
            2,
            True,
        )


def test_sample_checksums_match_reference(spark, small_dir):
    doc_ids, texts = zip(*sorted(load_sample_texts(small_dir).items()))
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_rows(doc_ids, reference_encode(texts))
    ]
    result_df = store_tokens(spark, small_dir)
    assert (
        collect_sorted_rows(result_df, "start", "doc_id", "n_tokens", "ids_crc32")
        == expected
    )
