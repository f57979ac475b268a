"""Exact byte-pair encoding (BPE) by backtracking, without applying the merges to the whole text.

A sequence of pieces is the BPE encoding if and only if every adjacent pair, re-encoded on its own,
yields the same two pieces. The encoder therefore greedily takes the longest piece that is
compatible with the previous one, and backtracks when there is none. Each prefix of a text has only
one such sequence, so a dead-end position never needs to be revisited, which makes the search
linear in the length of the text.
"""

from collections.abc import Mapping
from functools import lru_cache
from operator import add

import ahocorasick

_NO_MERGE = float("-inf")


class BacktrackingEncoder:
    """Tokenizes text into the pieces in `scores`. Higher scores merge first; ties go leftmost."""

    def __init__(self, scores: Mapping[str, float], cache_size: int = 1 << 17):
        self._scores = scores
        self._compatible = lru_cache(cache_size)(self._survive_merging)
        # Aho-Corasick reports matches by end index, so match in reverse to get start positions.
        self._automaton = ahocorasick.Automaton()
        pieces = {piece: piece for piece in (*scores, *"".join(scores))}
        for piece in pieces:
            prefixes = (
                pieces.get(piece[:length]) for length in range(len(piece), 0, -1)
            )
            self._automaton.add_word(piece[::-1], tuple(filter(None, prefixes)))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split `text` into pieces. Unmerged out-of-vocabulary characters are emitted as is."""
        last_pos = len(text) - 1
        # Candidate pieces by start position. The automaton reports the longest match first.
        pieces_by_start: list[tuple[str, ...] | None] = [None] * len(text)
        for reverse_pos, prefixes in self._automaton.iter(text[::-1]):
            if not pieces_by_start[last_pos - reverse_pos]:
                pieces_by_start[last_pos - reverse_pos] = prefixes
        dead_ends = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        tokens = [""]
        backtrack_stack = []
        pos = 0
        candidates = None
        while pos <= last_pos:
            candidates = candidates or iter(pieces_by_start[pos] or text[pos])
            for piece in candidates:
                end = pos + len(piece)
                if not dead_ends[end >> 3] >> (end & 7) & 1 and is_compatible(
                    tokens[-1], piece
                ):
                    tokens.append(piece)
                    backtrack_stack.append(candidates)
                    pos, candidates = end, None
                    break
            else:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                pos -= len(tokens.pop())
                candidates = backtrack_stack.pop()
        return tokens[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` yields the same pieces; `left` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._scores.get(pair, _NO_MERGE) for pair in map(add, parts, parts[1:])
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])
