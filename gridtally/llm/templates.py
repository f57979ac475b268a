"""Convert texts to templates by replacing each number, name and unit with a typed placeholder."""

import numpy as np

from gridtally.llm.languages import COMMON_WORDS
from gridtally.llm.tasks import lengths_to_offsets
from gridtally.llm.words import (
    DIGIT,
    LOWER,
    UPPER,
    Lexicon,
    TokenizedTexts,
    hash_runs,
    hash_spans,
    hash_windows,
    mix64,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""

# Units of length, mass, volume, time, money and energy. Treated as units only after a number.
_UNIT_WORDS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    s second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees watt watts kw kwh mwh volt volts joule joules calorie calories"""

_COMMON = UNIT + 1
_LEXICON = Lexicon(
    {_COMMON: COMMON_WORDS, NUMBER: _NUMBER_WORDS.split(), UNIT: _UNIT_WORDS.split()}
)


class TemplateTokens:
    """Template tokens for a batch of texts, ignoring case and punctuation.

    A name is a capitalised word that is not a stop word. Adjacent words of the same kind merge into
    one placeholder, so "Mary Ann" and "1,250.50" match the same placeholders as "Bo" and "7".
    `kinds` holds each token's type, and `values` holds a hash of its original words.
    """

    def __init__(self, texts: list[str]):
        words = TokenizedTexts(texts)
        first_char, traits = words.traits()
        classes = _LEXICON.classify(words.hashes)
        has_previous = np.diff(words.owner, prepend=-1) == 0

        def preceded_by(mask: np.ndarray) -> np.ndarray:
            return np.roll(mask, 1) & has_previous

        is_number = (first_char == DIGIT) | (classes == NUMBER)
        is_unit = (classes == UNIT) & preceded_by(is_number)
        is_unit |= (classes == UNIT) & preceded_by(is_unit)
        is_name = (first_char == UPPER) & (traits & LOWER > 0) & (classes != _COMMON)
        kinds = np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME]).astype(
            np.int8
        )

        starts = np.flatnonzero(
            (kinds == LITERAL) | (kinds != np.roll(kinds, 1)) | ~has_previous
        )
        self.kinds = kinds[starts]
        self.values = hash_runs(words.hashes, starts)
        self.owner = words.owner[starts]
        self.offsets = np.searchsorted(starts, words.offsets)
        self._first_words = np.append(starts, len(words))

    def windows(
        self, width: int, min_literals: int, widen: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of each sliding window, one entry per hash.

        A window with at least `min_literals` literals is hashed as a template. Any other window
        would match too many texts that way, so it is hashed by its exact values, provided it has
        at least that many words in total. With `widen`, it is also hashed as part of the longer
        templates that contain it.
        """
        is_literal = self.kinds == LITERAL
        tokens = np.where(is_literal, self.values, mix64(self.kinds))
        hashes = hash_windows(tokens, width)
        cumulative_literals = lengths_to_offsets(is_literal)
        is_specific = (
            cumulative_literals[width:] - cumulative_literals[: len(hashes)]
            >= min_literals
        )
        in_one_text = self.owner[: len(hashes)] == self.owner[width - 1 :]
        specific_starts = np.flatnonzero(in_one_text & is_specific)
        generic_starts = np.flatnonzero(in_one_text & ~is_specific)
        results = [(specific_starts, hashes[specific_starts])]
        if len(generic_starts):
            n_words = (
                self._first_words[generic_starts + width]
                - self._first_words[generic_starts]
            )
            exact_starts = generic_starts[n_words >= min_literals]
            results.append(
                (exact_starts, hash_windows(self.values, width)[exact_starts])
            )
            if widen:
                results.append(
                    self._widened(tokens, generic_starts, width, min_literals)
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _widened(
        self, tokens: np.ndarray, starts: np.ndarray, width: int, min_literals: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each window with every minimal enclosing span that has `min_literals` literals.

        The extra literals may be on either side, since a copied passage can start and end anywhere.
        """
        literal_positions = np.flatnonzero(self.kinds == LITERAL)
        literal_start, literal_end = np.searchsorted(
            literal_positions, (starts, starts + width)
        )
        first_literal = literal_start[:, None] - np.arange(min_literals + 1)
        last_literal = first_literal + min_literals - 1
        is_valid = (
            (first_literal >= 0)
            & (last_literal >= literal_end[:, None] - 1)
            & (last_literal < len(literal_positions))
        )
        starts = np.repeat(starts, is_valid.sum(axis=1))
        span_starts = np.minimum(starts, literal_positions[first_literal[is_valid]])
        span_ends = np.maximum(
            starts + width, literal_positions[last_literal[is_valid]] + 1
        )
        hashes = hash_spans(tokens, span_starts, span_ends) ^ mix64(
            starts - span_starts
        )
        in_one_text = self.owner[span_starts] == self.owner[span_ends - 1]
        return starts[in_one_text], hashes[in_one_text]
