"""Shared tokenization utilities for the operators that convert text to token ids."""

import os
import string
from array import array
from collections.abc import Callable
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from gridtally.llm.tasks import lengths_to_offsets
from gridtally.llm.words import mix64


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer, disabling any truncation or padding configured in its definition."""
    # Spark allocates one core per task, so disable the library's own parallelism.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    """Return the token ids of `text` as packed int32 bytes, without adding special tokens."""
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("i", encoding.ids).tobytes()


def to_string_list(words: pa.Array) -> list[str]:
    """Convert to a Python list like `to_pylist`, without creating an Arrow scalar per word."""
    return words.to_numpy(zero_copy_only=False).tolist()


def unpack_int32_lists(buffers: list[bytes]) -> pa.ListArray:
    """Convert packed int32 buffers to an Arrow list array with one list per buffer."""
    offsets = lengths_to_offsets(np.fromiter(map(len, buffers), np.int64)) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(buffers), np.int32))


class WordEncoder:
    """Encode individual words with a tokenizer that discards whitespace.

    The library spends two thirds of its time on normalization and pre-tokenization. For a word of
    ordinary letters plus trailing punctuation, those steps reduce to a per-character mapping,
    which is derived by probing the tokenizer. If the model has an end-of-word suffix, such words
    take a fast path and are sent directly to the model in batches. All other words go through the
    full pipeline.
    """

    # The Latin, Greek and Cyrillic blocks, whose letters never combine with each other.
    _ORDINARY = range(0x530)
    _WORDS_AT_ONCE = 512

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._whole = encode = partial(packed_ids, tokenizer)
        if encode(" \n") or not tokenizer.pre_tokenizer:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot work word by word"
            )
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

        self._marks = "".join(
            c for c in string.punctuation if encode(f"a{c}") == encode(f"a {c}")
        )
        self._spellings = {
            cp: mapped for cp in self._ORDINARY if (mapped := self._spell(chr(cp)))
        }
        self._letters = "".join(map(chr, self._spellings))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not all(
            token.rstrip(self._marks).strip(self._letters) for token in added_tokens
        ):
            self._letters = ""

    def __call__(self, words: pa.Array) -> pa.ListArray:
        heads = pc.utf8_rtrim(words, self._marks)
        tails = pc.utf8_ltrim(words, self._letters)
        size, head_size, tail_size = (
            pc.binary_length(a).to_numpy() for a in (words, heads, tails)
        )
        is_fast_path = (head_size > 0) & (head_size + tail_size == size)
        head_ids = self._encode_letters(to_string_list(heads.filter(is_fast_path)))
        remainders = pc.if_else(is_fast_path, tails, words).dictionary_encode()
        tail_ids = unpack_int32_lists(
            [*map(self._whole, remainders.dictionary.to_pylist()), b""]
        )

        # Each word has two parts: its fast-path letters (possibly empty), then the remainder.
        head_indices = len(tail_ids) - 1 + np.cumsum(is_fast_path) * is_fast_path
        parts = pa.concat_arrays([tail_ids, head_ids]).take(
            np.stack([head_indices, remainders.indices], 1).ravel()
        )
        return pa.ListArray.from_arrays(parts.offsets[::2], parts.values)

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        lines = (" ".join(batch) for batch in batched(words, self._WORDS_AT_ONCE))
        buffers = [
            packed_ids(self._bare, line.translate(self._spellings)) for line in lines
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return pa.ListArray.from_arrays(
            np.flatnonzero(np.append(True, self._ends_word[ids])), ids
        )

    def _spell(self, letter: str) -> str | None:
        """Return the form of `letter` that the model receives, or None if it needs the slow path.

        The letter must map to the same form at both ends of a word and must not split the word.
        """
        probe = f"{letter}a{letter}"
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(probe) if normalizer else probe
        pieces = [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        mapped = pieces[0][: len(pieces[0]) // 2]
        if not letter.isalpha() or pieces != [f"{mapped}a{mapped}"]:
            return None
        is_word_end = self._ends_word[
            np.frombuffer(packed_ids(self._bare, pieces[0]), np.int32)
        ]
        return (
            mapped
            if np.flatnonzero(is_word_end).tolist() == [len(is_word_end) - 1]
            else None
        )


class CachedWordEncoder:
    """Encode texts word by word, caching the encodings because most words repeat.

    Words and encodings are stored in Arrow arrays in insertion order. A sorted hash index gives a
    candidate row for each word, and a string comparison confirms the hit. Between calls the arrays
    hold at most `capacity` bytes. When the cache is full, the newer half is evicted, since
    frequent words tend to be seen early.
    """

    # A slice's distinct words are looked up once, so larger slices need fewer lookups.
    SLICE_BYTES = 2 << 20

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int = 48 << 20
    ):
        """`encode_words` must return the encoding of each word as a list of int32 values."""
        self._encode_words = encode_words
        self._capacity = capacity
        # Row 0 is a sentinel: it matches no word and has the max hash, so searches stay in bounds.
        self._words = pa.nulls(1, pa.string())
        self._encodings = unpack_int32_lists([b""])
        self._hashes = ~np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Return the token ids of each text, split on single spaces. None yields no tokens."""
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        ids = self.encode_each(words.flatten())
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return the encoding of each word."""
        dict_encoded = words.dictionary_encode()
        return self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hashes = _hash_prefixes(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = np.asarray(
            pc.not_equal(self._words.take(rows), words).fill_null(True)
        )
        if is_miss.any():
            new_words = words.filter(is_miss)
            insert_mask = is_miss[order]
            rows[is_miss] = len(self._words) + np.arange(len(new_words))
            self._encodings = pa.concat_arrays(
                [self._encodings, self._encode_words(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(
                self._hashes, positions[insert_mask], hashes[order[insert_mask]]
            )
            self._rows = np.insert(
                self._rows, positions[insert_mask], rows[order[insert_mask]]
            )
        encodings = self._encodings.take(rows)
        self._forget_surplus()
        return encodings

    def _forget_surplus(self) -> None:
        while (
            len(self._words) > 1
            and self._words.nbytes + self._encodings.nbytes > self._capacity
        ):
            oldest = np.arange(len(self._words) // 2)
            self._words, self._encodings = self._words.take(
                oldest
            ), self._encodings.take(oldest)
            keep_mask = self._rows < len(oldest)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


def _hash_prefixes(words: pa.Array, width: int = 32) -> np.ndarray:
    """Return a 64-bit hash of the first `width` bytes of each word."""
    prefixes = pc.binary_slice(words.view(pa.binary()), 0, width).view(pa.string())
    padded = pc.ascii_rpad(prefixes, width, "\0").buffers()[2]
    chunks = np.frombuffer(padded, np.uint64, len(words) * width // 8).reshape(
        -1, width // 8
    )
    return reduce(lambda acc, chunk: mix64(acc + chunk), chunks.T, np.uint64(0))
