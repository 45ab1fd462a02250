"""Multi-pattern matching over bytes (Wu and Manber, 1994).

A window slides over the text. Its last few bytes, the block, index a shift table that gives how far
the window can advance without missing a match. When the shift is zero, the block's hash selects
candidate patterns for direct comparison. The scan is vectorized with one cursor per chunk of text,
so each step takes only a few NumPy calls.
"""

import numpy as np

from fleettrail.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    octets,
    chunk_by_size,
    concat_ranges,
    bytes_equal,
)

# The shortest pattern limits the window size, so short patterns get separate tables.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_WINDOW = 64
_MAX_TABLE_BITS = 25
_CHUNK_BYTES = 512
_COMPARISON_BATCH_SIZE = 1 << 18


class PatternSet:
    """Patterns stored as slices of a shared buffer. Slices may overlap but must not be empty."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        length_class = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
        ids_by_class = (
            np.flatnonzero(length_class == class_id)
            for class_id in np.unique(length_class)
        )
        self._tables = [
            _LookupTables(octets(data), starts[ids], int(lengths[ids].min()), ids)
            for ids in ids_by_class
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern ID of every match, including overlapping matches."""
        text, patterns = octets(data), octets(self._data)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            candidates = tables.stops(text, len(data))
            bucket_starts, bucket_sizes = tables.buckets(text, candidates)
            for batch in chunk_by_size(bucket_sizes, _COMPARISON_BATCH_SIZE):
                positions = np.repeat(candidates[batch], bucket_sizes[batch])
                pattern_ids = tables.pattern_ids[
                    concat_ranges(bucket_starts[batch], bucket_sizes[batch])
                ]
                in_bounds = positions + self._lengths[pattern_ids] <= len(data)
                positions = positions[in_bounds]
                pattern_ids = pattern_ids[in_bounds]
                is_match = bytes_equal(
                    text,
                    positions,
                    patterns,
                    self._starts[pattern_ids],
                    self._lengths[pattern_ids],
                )
                matches.append(np.stack([positions[is_match], pattern_ids[is_match]]))
        return tuple(np.hstack(matches))


class _LookupTables:
    """The shift table and hash buckets for patterns of at least ``min_length`` bytes."""

    def __init__(
        self, patterns: np.ndarray, starts: np.ndarray, min_length: int, ids: np.ndarray
    ):
        self._window = min(min_length, _MAX_WINDOW)
        self._block = min(8, (self._window + 1) // 2)
        self._last_block = self._window - self._block
        self._bits = min(
            _MAX_TABLE_BITS, (16 * len(starts) * (self._last_block + 1)).bit_length()
        )
        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(patterns, starts + offset)] = (
                self._last_block - offset
            )
        keys = self._bucket_keys(patterns, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self.pattern_ids = ids[order]

    def stops(self, text: np.ndarray, size: int) -> np.ndarray:
        """Return the candidate match positions that the shift table cannot rule out."""
        cursors = np.arange(0, size - self._window + 1, _CHUNK_BYTES)
        limits = np.minimum(cursors + _CHUNK_BYTES, size - self._window + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def buckets(
        self, text: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index in ``pattern_ids`` and the size of each position's hash bucket."""
        keys = self._bucket_keys(text, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        return bucket_starts, np.searchsorted(self._keys, keys, "right") - bucket_starts

    def _bucket_keys(self, source: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Key each window by its suffix hash, with its prefix hash in the low bits to keep buckets small."""
        return self._hash(source, positions + self._last_block) << 32 | self._hash(
            source, positions
        )

    def _hash(self, source: np.ndarray, positions: np.ndarray) -> np.ndarray:
        block = source[positions] & LOW_BYTE_MASKS[self._block]
        return (block * np.uint64(GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)
