"""Test the backtracking encoder against reference BPE, and the codec against SentencePiece."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gridtally.llm.backtracking import BacktrackingEncoder
from gridtally.llm.encoding import CachedWordEncoder, unpack_int32_lists
from gridtally.llm.pieces import (
    PieceCodec,
    decode_pieces,
    load_codec_args,
    encode_pieces,
)
from gridtally.llm.queries import PIECE_MODEL, piece_digests
from gridtally.llm.tasks import get_tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_sample_texts,
)

FRAGMENTS = st.sampled_from(
    [" ", " " * 7, "▁", "the", "ing", "a", "=", "-", "\r", "\n", "0", "é"]
)
# IDs of the unknown and control tokens, the whitespace marker (U+2581), and its three UTF-8 bytes.
SPECIAL_IDS = st.sampled_from([0, 1, 2, 28705, 229, 153, 132])


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(**load_codec_args(get_tokenizer_path(PIECE_MODEL)))


def reference_bpe_merge(text: str, scores: dict) -> list[str]:
    tokens = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in scores
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aaabbbc", max_size=60),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(scores, text):
    assert BacktrackingEncoder(scores).split(text) == reference_bpe_merge(text, scores)


@settings(max_examples=400, deadline=None)
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join))
def test_encode_matches_sentencepiece(library, codec, text):
    assert codec.encode([text]).to_pylist() == [library.encode(text)]


def test_tied_scores_merge_left_to_right(library, codec):
    texts = [f"a{char * length}b" for char in " -=" for length in range(70)]
    assert codec.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None)
@given(st.lists(SPECIAL_IDS | st.integers(0, 31_999), max_size=8))
def test_decode_matches_sentencepiece(library, codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def make_code_point_cache(cache_misses: list[str], capacity: int) -> CachedWordEncoder:
    def encode_words(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return unpack_int32_lists(
            [word.encode("utf-32-le") for word in words.to_pylist()]
        )

    return CachedWordEncoder(encode_words, capacity)


def test_full_cache_reencodes_words_without_changing_result():
    cache_misses = []
    encoder = make_code_point_cache(cache_misses, capacity=100)
    words = ["a", "b", "c", "d", "e", "x" * 99]
    for _ in range(2):
        ids = encoder.encode([None, " ".join(words)]).to_pylist()
        assert ids == [[], list(map(ord, "".join(words)))]
    assert cache_misses == words + words[2:]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "a", "\0", "é" * 16, "x" * 31, "😀"])).map(
            "".join
        )
    ),
    st.sampled_from([0, 300, 1 << 20]),
)
def test_cache_handles_hash_collisions(texts, capacity):
    encoder = make_code_point_cache([], capacity)
    assert encoder.encode([]).to_pylist() == []
    for text in texts * 2:
        assert encoder.encode([text]).to_pylist() == [
            list(map(ord, text.replace(" ", "")))
        ]


def test_handles_edge_case_texts_and_invalid_ids(spark, library):
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "ids", encode_pieces("text", path)
    )
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", path)).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, 272],), ([-1, 32_000],)], "ids array<int>"
    )
    decoded = [
        text for (text,) in invalid_ids_df.select(decode_pieces("ids", path)).collect()
    ]
    assert decoded == ["", "the", library.decode([0, 0])]
    assert documents(spark, []).select(encode_pieces("text", path)).collect() == []


def test_sample_digests_match_sentencepiece(spark, library, small_dir):
    digests_df = piece_digests(spark, small_dir)
    results = collect_by_id(digests_df)
    for doc_id, text in load_sample_texts(small_dir).items():
        ids = library.encode(text)
        outputs = (",".join(map(str, ids)), library.decode(ids))
        expected_digests = [sha256(output.encode()).hexdigest() for output in outputs]
        assert tuple(results[doc_id]) == (doc_id, len(ids), *expected_digests)
    assert get_physical_plan(digests_df).count("convert_texts(") == 1


def test_rejects_non_bpe_model(tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        ModelProto(trainer_spec=TrainerSpec(model_type="UNIGRAM")).SerializeToString()
    )
    with pytest.raises(ValueError, match="is not of the merge type"):
        load_codec_args(str(path))
