"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a symbol sequence stored as bit planes.

Each plane stores one bit of every symbol, after a stable sort of the symbols by the previous bit.
Rank maps a position to the next plane and select maps it back, so the planes alone support random
access, counting a symbol within a range, and locating its occurrences.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from fleettrail.llm.arrays import lengths_to_offsets, parent_indices_at

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_SELECT_BATCH_SIZE = 1 << 14
# Small enough for a batch's 64-bit indices to fit in the CPU cache.
_SORT_BATCH_SIZE = 1 << 15


class BitPlane:
    """A packed bit vector with a cumulative popcount every 512 bits, for select and constant-time rank."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = np.clip(
            64 * np.arange(1, _BLOCK_WORDS + 1) - bit_offsets[:, None], 0, 64
        ).astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] << excess_bits
        ).sum(1, np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = np.empty_like(ranks)
        for start in range(0, len(ranks), _SELECT_BATCH_SIZE):
            batch = slice(start, start + _SELECT_BATCH_SIZE)
            blocks, inverse = np.unique(
                parent_indices_at(block_ranks, ranks[batch]), return_inverse=True
            )
            matches = np.flatnonzero(
                np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little")
                == bit
            )
            rank_offsets = (
                lengths_to_offsets(block_ranks[blocks + 1] - block_ranks[blocks])[:-1]
                - block_ranks[blocks]
            )
            bit_offsets = matches[ranks[batch] + rank_offsets[inverse]] % _BLOCK_BITS
            positions[batch] = blocks[inverse] * _BLOCK_BITS + bit_offsets
        return positions

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = np.pad(
            self.packed, (0, _BLOCK_BITS // 8 - len(self.packed) % (_BLOCK_BITS // 8))
        )
        return padded.view("<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(1, np.int64))


class WaveletMatrix:
    """The bit planes of a symbol sequence, ordered from most to least significant bit."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def build(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest symbol, and at least one plane."""
        planes = []
        for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane(np.packbits(bits, bitorder="little"), len(symbols)))
            unsorted = symbols
            symbols = np.empty_like(symbols)
            for offset, indices, target in _stable_sort(bits):
                unsorted[offset:].take(indices, out=symbols[target], mode="clip")
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def symbols(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the sorts from the last plane to the first."""
        symbols = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            symbols[plane.zeros :] |= 1 << shift
            unsorted = np.empty_like(symbols)
            for offset, indices, target in _stable_sort(plane.bits()):
                unsorted[offset:][indices] = symbols[target]
            symbols = unsorted
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            symbols = symbols << 1 | bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return symbols

    def count(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Count the occurrences of each symbol in the range ``[start, end)``."""
        starts, ends = self._descend(symbols, start, end)
        return ends - starts

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return all positions of a symbol in ascending order."""
        (start,), (end,) = self._descend(np.array([symbol]), 0, len(self))
        positions = np.arange(start, end)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Map each symbol's occurrences in ``[start, end)`` to their bounds after the final sort."""
        bounds = np.repeat([[start], [end]], len(symbols), axis=1)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ranks = plane.rank(bounds.ravel()).reshape(bounds.shape)
            bounds = np.where(symbols >> shift & 1, plane.zeros + ranks, bounds - ranks)
        return bounds


def _stable_sort(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield (source offset, relative indices, target slice) batches that stably sort zeros before ones."""
    num_sorted = 0
    for mask in (~bits, bits):
        for offset in range(0, len(bits), _SORT_BATCH_SIZE):
            (indices,) = mask[offset : offset + _SORT_BATCH_SIZE].nonzero()
            yield offset, indices, slice(num_sorted, num_sorted + len(indices))
            num_sorted += len(indices)
