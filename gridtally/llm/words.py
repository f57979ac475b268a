"""Vectorised word tokenisation into parallel NumPy arrays, avoiding a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable, Mapping

import numpy as np

from gridtally.llm.tasks import lengths_to_offsets

# Bit flags for the character classes in a word and in the separator that follows it.
UPPER, LOWER, DIGIT, UNDERSCORE = 1, 2, 4, 8
BLANK = 16
NEWLINE = 32
STOP = 64
COMMA = 128
ASSIGN = 256
AT = 512
_PUNCTUATION_FLAGS = {
    "_": UNDERSCORE,
    "\n": NEWLINE,
    ".!?": STOP,
    ",;": COMMA,
    ":=": ASSIGN,
    "@": AT,
}

# The constants of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _HASH_STEP
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the values from each start to the next, ignoring trailing zeros."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    run_offsets = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    weights = mix64(np.arange(lengths.max()) << 32) | np.uint64(1)
    return mix64(
        np.add.reduceat(values[starts[0] :] * weights[run_offsets], starts - starts[0])
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _HASH_STEP + hashes[shift : shift + count]
    return mix64(combined)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of hashes, in linear time regardless of overlap."""
    powers = np.cumprod(np.full(len(hashes), _HASH_STEP))
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(_HASH_STEP), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def fold_alphanumeric(character: str) -> str:
    """Case-fold a letter, digit, combining mark or underscore; return "" for anything else."""
    is_word_char = character == "_" or unicodedata.category(character)[0] in "LMN"
    return character.casefold()[0] if is_word_char else ""


def _character_flag(character: str) -> int:
    for punctuation, flag in _PUNCTUATION_FLAGS.items():
        if character in punctuation:
            return flag
    if not fold_alphanumeric(character):
        return BLANK if character.isspace() else 0
    return DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER


class TokenizedTexts:
    """All words of `texts`, in order.

    `normalize` maps a character to the form used for comparison, or to "" if it is a separator;
    it must treat a newline as a separator. `hashes` holds each word's hash, `owner` holds the index
    of its text, and the words of text `i` run from `offsets[i]` up to `offsets[i + 1]`.
    """

    def __init__(
        self, texts: list[str], normalize: Callable[[str], str] = fold_alphanumeric
    ):
        joined = "\n".join(["", *texts, ""])
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        self._origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        lookup = self._table(
            lambda character: (
                ord(normalized) + 1 if (normalized := normalize(character)) else 0
            )
        )
        values = np.where(lookup > 0, mix64(lookup), np.uint64(0))[self._points]
        boundaries = np.flatnonzero(np.diff(values != 0)) + 1
        self._starts = boundaries[0::2].copy()
        self._ends = boundaries[1::2]
        self.hashes = hash_runs(values, self._starts)
        self.offsets = np.searchsorted(self._starts, self._origins)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self._values = values

    def __len__(self) -> int:
        return len(self.hashes)

    def _table(self, map_fn: Callable[[str], int]) -> np.ndarray:
        table = np.zeros(self._alphabet[-1] + 1, np.uint32)
        table[self._alphabet] = [
            map_fn(chr(code_point)) for code_point in self._alphabet.tolist()
        ]
        return table

    def lengths(self) -> np.ndarray:
        return self._ends - self._starts

    def spans(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's start and end offsets within its text, in code points."""
        text_starts = self._origins[self.owner[word_indices]]
        return (
            self._starts[word_indices] - text_starts,
            self._ends[word_indices] - text_starts,
        )

    def touching(self, text_index: int, start: int, end: int) -> slice:
        """Return the slice of words that overlap a span of one text."""
        text_start = self._origins[text_index]
        first = np.searchsorted(self._starts, text_start + start)
        if first and self._ends[first - 1] > text_start + start:
            first -= 1
        return slice(first, np.searchsorted(self._starts, text_start + end))

    def traits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flags of each word's first character, and of the word plus its separator."""
        flags = self._table(_character_flag).astype(np.uint16)[self._points]
        return flags[self._starts], np.bitwise_or.reduceat(flags, self._starts)

    def stems(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first `length` characters of each given word."""
        positions = np.minimum(
            self._starts[word_indices, None] + np.arange(length),
            self._ends[word_indices, None],
        )
        return hash_runs(
            self._values[positions].ravel(), np.arange(len(word_indices)) * length
        )


class Lexicon:
    """Maps words to class ids. Words listed twice take the later class; unknown words map to 0."""

    def __init__(self, classes: Mapping[int, Iterable[str]]):
        class_by_hash = {
            word_hash: class_id
            for class_id, words in classes.items()
            for word_hash in TokenizedTexts(list(words)).hashes.tolist()
        }
        self._hashes = np.array(sorted(class_by_hash), np.uint64)
        self._classes = np.array(
            [class_by_hash[word_hash] for word_hash in sorted(class_by_hash)], np.uint8
        )

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return self._classes[indices] * (self._hashes[indices] == hashes)
