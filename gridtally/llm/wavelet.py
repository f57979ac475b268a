"""A wavelet matrix: a sequence of ids stored as bit-planes that can be queried without decoding.

The structure is described in "The Wavelet Matrix" (Information Systems 47, 2015). Plane 0 holds
every id's most significant bit. The ids are then stably partitioned, zeros first, and the next
plane holds their next bit. Rank maps a position down through the planes; select maps it back up.
"""

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block (12.5% space overhead)."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self._length = length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(ones) - ones
        self.zeros = length - int(ones.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little").tobytes()
        n_blocks = len(bits) // _BLOCK_BITS + 1
        return cls(packed.ljust(n_blocks * _BLOCK_BITS // 8, b"\0"), len(bits))

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_bits = self._blocks[block] << (64 - prefix_lengths)
        ones = self._ones_before[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` with each zero-based rank."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane along the `bit` branch."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of non-negative ids; a lookup costs one rank or select per bit of an id."""

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
        return cls(planes, len(ids))

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, restored = plane.bits(), np.empty_like(ids)
            restored[np.flatnonzero(~bits)] = ids[: plane.zeros]
            restored[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bit = plane.at(positions)
            ids = ids << 1 | bit
            positions = plane.descend(bit, positions)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        starts, ends = self._runs(ids)
        return ends - starts

    def locate(self, token_id: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of `token_id`."""
        positions = self._runs(np.array([token_id]))[0] + occurrences
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's start and end in the final ordering, where equal ids are contiguous."""
        starts = np.zeros(len(ids), np.int64)
        ends = np.full(len(ids), self.length)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = ids >> shift & 1
            starts = plane.descend(bit, starts)
            ends = plane.descend(bit, ends)
        return starts, np.where(ids >> len(self.planes) == 0, ends, starts)
