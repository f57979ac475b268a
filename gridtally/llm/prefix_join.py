"""Set similarity join within one tile or between two tiles, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each is an upper bound on the overlap of two sets, so none causes false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gridtally.llm.tasks import expand_ranges, lengths_to_offsets

# Number of segments the suffix filter splits a set into, equivalent to three levels of bisection.
_SUFFIX_PARTS = 8


class TilePair:
    """Jaccard similarity join over the sets (tile, size, keys) of one or two tiles.

    `keys` holds the trailing keys of each set, ordered rarest first.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction):
        keys = sets["keys"].combine_chunks()
        self._threshold = threshold
        self._tiles = sets["tile"].to_numpy()
        self._sizes = sets["size"].to_numpy()
        self._counts = keys.value_lengths().to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self._counts)
        distinct_keys, self._ranks = np.unique(
            keys.flatten().to_numpy(), return_inverse=True
        )
        self._n_ranks = len(distinct_keys)
        self._owners = np.repeat(np.arange(len(sets)), self._counts)
        self._ascending = self._owners * self._n_ranks + self._ranks

        min_overlap = -(-self._sizes * threshold.numerator // threshold.denominator)
        self._prefixes = self._counts - min_overlap + 1
        postings = expand_ranges(self._offsets[:-1], self._prefixes)
        self._index = postings[np.argsort(self._ranks[postings])]
        self._index_ranks = self._ranks[self._index]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row, similar rows, overlap sizes), emitting each pair once."""
        rows = np.arange(len(self._tiles))
        in_first_tile = self._tiles == self._tiles[0]
        for row in rows[in_first_tile]:
            eligible = rows > row if in_first_tile.all() else ~in_first_tile
            if eligible.any() and len(candidates := self._candidates(row, eligible)):
                overlaps = self._overlaps(row, candidates)
                is_similar = self._suffices(overlaps, row, candidates)
                yield row, candidates[is_similar], overlaps[is_similar]

    def _own(self, row: int) -> np.ndarray:
        return self._ranks[self._offsets[row] : self._offsets[row + 1]]

    def _suffices(
        self, overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _candidates(self, row: int, eligible: np.ndarray) -> np.ndarray:
        candidates, probe_pos, candidate_pos = self._first_matches(row)
        length_bound = np.minimum(self._sizes[row], self._sizes[candidates])
        position_bound = np.minimum(
            self._counts[row] - probe_pos, self._offsets[candidates + 1] - candidate_pos
        )
        mask = eligible[candidates] & self._suffices(length_bound, row, candidates)
        mask &= self._suffices(position_bound, row, candidates)
        suffix_bound = self._suffix_bound(
            row, candidates[mask], probe_pos[mask], candidate_pos[mask]
        )
        return candidates[mask][self._suffices(suffix_bound, row, candidates[mask])]

    def _first_matches(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe the inverted index for rows that share a prefix key with `row`.

        Return those rows, the position of the first shared key within `row`, and each candidate's
        position for that key in the flattened key array.
        """
        prefix = self._own(row)[: self._prefixes[row]]
        starts = np.searchsorted(self._index_ranks, prefix)
        lengths = np.searchsorted(self._index_ranks, prefix, "right") - starts
        postings = self._index[expand_ranges(starts, lengths)]
        candidates, first_match = np.unique(self._owners[postings], return_index=True)
        return (
            candidates,
            np.searchsorted(prefix, self._ranks[postings[first_match]]),
            postings[first_match],
        )

    def _suffix_bound(
        self,
        row: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Compute an upper bound on the overlap by splitting both suffixes at the same pivot keys.

        The overlap of two corresponding segments is at most the size of the smaller one.
        """
        probe_ranks = np.append(self._own(row), self._n_ranks)
        probe_splits = np.arange(_SUFFIX_PARTS + 1) * self._counts[row] // _SUFFIX_PARTS
        candidate_splits = np.searchsorted(
            self._ascending,
            candidates[:, None] * self._n_ranks + probe_ranks[probe_splits],
        )
        probe_segment_sizes = np.diff(np.maximum(probe_splits, probe_pos[:, None]))
        candidate_segment_sizes = np.diff(
            np.maximum(candidate_splits, candidate_pos[:, None])
        )
        return np.minimum(probe_segment_sizes, candidate_segment_sizes).sum(axis=1)

    def _overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self._n_ranks, bool)
        in_probe[self._own(row)] = True
        counts = self._counts[candidates]
        is_shared = in_probe[
            self._ranks[expand_ranges(self._offsets[candidates], counts)]
        ]
        return np.add.reduceat(
            is_shared, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
