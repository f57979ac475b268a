"""SentencePiece encoding and decoding that matches the `sentencepiece` library's token ids exactly.

The library is only used to parse the model file. Only BPE models with byte fallback are supported,
and normalization must be limited to adding a dummy prefix and escaping spaces. Any other model is
rejected at load time.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gridtally.llm.backtracking import BacktrackingEncoder
from gridtally.llm.encoding import CachedWordEncoder, to_string_list, unpack_int32_lists
from gridtally.llm.tasks import (
    WorkerCachedModel,
    map_texts,
    lengths_to_offsets,
    read_model,
    slice_by_size,
)

# Represents a space inside a piece.
SPACE_MARKER = "▁"

_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    codec = _broadcast_codec(model_path)

    def encode_batch(texts: list[str]) -> pa.Array:
        return codec.get().encode(texts)

    return map_texts(text, encode_batch, "array<int>", CachedWordEncoder.SLICE_BYTES)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text.

    A null array yields an empty string. Null elements and control ids are skipped,
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = _broadcast_codec(model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(batch.value_lengths().to_numpy()):
                yield codec.get().decode(batch[batch_slice])

    return decode(coalesce(array_compact(ids), F.array()))


def encode_and_decode(text: Column | str, model_path: str) -> Column:
    """Return a struct of token `ids` and the text `decoded` from them, using a single Python UDF."""
    codec = _broadcast_codec(model_path)

    def round_trip_batch(texts: list[str]) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text,
        round_trip_batch,
        "struct<ids array<int>, decoded string>",
        CachedWordEncoder.SLICE_BYTES,
    )


def _broadcast_codec(model_path: str) -> WorkerCachedModel["PieceCodec"]:
    return WorkerCachedModel(
        SparkSession.active(), PieceCodec, **load_codec_args(model_path)
    )


def load_codec_args(model_path: str) -> dict:
    """Load and validate a model file, and return the keyword arguments for `PieceCodec`."""
    model = ModelProto.FromString(read_model(model_path))
    type_name = ModelProto.SentencePiece.Type.Name
    pieces = [
        (entry.piece, entry.score, type_name(entry.type)) for entry in model.pieces
    ]
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "marks the ends of words": trainer.treat_whitespace_as_suffix,
        "puts no blank before the text": not normalizer.add_dummy_prefix,
        "rewrites the text": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces,
        "has pieces that span words": any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece, _, _ in pieces
        ),
        "has user-defined or unused pieces": {"USER_DEFINED", "UNUSED"}
        & {p[2] for p in pieces},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"The model {model_path} {' and '.join(reasons)}")
    return {"pieces": pieces, "unknown_text": trainer.unk_surface}


class PieceCodec:
    """Encoder and decoder for one model. `pieces` holds (text, score, type) in token id order."""

    def __init__(self, pieces: list[tuple[str, float, str]], unknown_text: str):
        self._packed_ids: dict[str | int, bytes] = {}
        scores, surfaces = {}, []
        for token_id, (piece, score, piece_type) in enumerate(pieces):
            if piece_type == "NORMAL":
                scores[piece] = score
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._packed_ids[piece] = array("i", [token_id]).tobytes()
            elif piece_type == "BYTE":
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._packed_ids[surfaces[-1][0]] = array("i", [token_id]).tobytes()
            else:
                surfaces.append(
                    unknown_text.encode() if piece_type == "UNKNOWN" else b""
                )
        piece_types = [piece_type for _, _, piece_type in pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = piece_types.index("UNKNOWN")
        self._is_control = np.array(piece_types) == "CONTROL"
        self._starts_word = [
            piece in scores and piece[0] == SPACE_MARKER for piece, _, _ in pieces
        ]
        self._encoder = BacktrackingEncoder(scores)
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: list[str]) -> pa.ListArray:
        return self._memo.encode(
            [_separate_words(text) if text else None for text in texts]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return unpack_int32_lists(
            [self._encode_word(SPACE_MARKER + word) for word in to_string_list(words)]
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode a word as packed ids, using byte fallback for out-of-vocabulary characters."""
        lookup_id = self._packed_ids.get
        pieces = self._encoder.split(word)
        return b"".join(
            [
                lookup_id(piece) or b"".join(map(lookup_id, piece.encode()))
                for piece in pieces
            ]
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        _, offsets, data = self._surfaces.take(ids).buffers()
        offsets, data = np.frombuffer(offsets, np.int64), data.to_pybytes()
        texts = []
        for start, end in pairwise(
            lengths_to_offsets(sequences.value_lengths().to_numpy()).tolist()
        ):
            # Split at control ids, since a multi-byte character cannot span one.
            control_positions = (
                np.flatnonzero(self._is_control[ids[start:end]]) + start
            ).tolist()
            segments = [
                (a + 1, b)
                for a, b in pairwise([start - 1, *control_positions, end])
                if a + 1 < b
            ]
            text = "".join(
                _decode_utf8(data[offsets[a] : offsets[b]]) for a, b in segments
            )
            has_dummy_prefix = segments and self._starts_word[ids[segments[0][0]]]
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())


def _separate_words(text: str) -> str:
    """Keep the first space of each run as a word separator and replace the rest with `SPACE_MARKER`.

    Splitting there is safe because a piece always ends before the first space of a run.
    """
    partially_escaped = f" {text}".replace(SPACE_MARKER, " ").replace(
        "  ", f" {SPACE_MARKER}"
    )
    return partially_escaped.replace(f"{SPACE_MARKER} ", SPACE_MARKER * 2)[1:]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
