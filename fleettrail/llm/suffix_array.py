"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The cover sample, the suffixes starting at selected residues modulo ``PERIOD``, is ranked first. For any
two positions, a common shift below ``PERIOD`` maps both to sampled positions. Two suffixes that share
their first ``PERIOD`` bytes can therefore be ordered by one rank comparison, however long their common prefix.
This allows each bucket to be sorted independently, so the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from fleettrail.llm.arrays import is_in_duplicate_run, octets, is_run_start, run_offsets

PERIOD = 64
# Every residue modulo 64 is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 16

_SPLITTER_SAMPLES_PER_BUCKET = 64
_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SAMPLES_BEFORE = np.cumsum(_IS_SAMPLED) - _IS_SAMPLED
_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COMMON_SHIFT = (_SAMPLED_AFTER_SHIFT[:, None] & _SAMPLED_AFTER_SHIFT[None, :]).argmax(
    axis=2
)


class SuffixSorter:
    """Sorts the suffixes of a byte string, storing only the string and ranks for 9 of every 64 positions."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self.octets = octets(data, beyond=PERIOD)
        self._sample_ranks = self._rank_sample()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        step = max(1, bucket_size // _SPLITTER_SAMPLES_PER_BUCKET)
        prefixes = self._eight_bytes(positions)
        splitters = np.unique(np.sort(prefixes[::step])[:: bucket_size // step])
        bucket_ids = np.searchsorted(splitters[1:], prefixes, "right").astype(
            np.min_scalar_type(len(splitters))
        )
        del prefixes
        for bucket_id in range(len(splitters)):
            order = self._sort_by_prefix(positions[bucket_ids == bucket_id])
            self._settle_long_ties(order)
            yield order.items

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self.octets[positions].byteswap()

    def _sort_by_prefix(self, positions: np.ndarray) -> "_PartialOrder":
        """Radix sort by the first ``PERIOD`` bytes. Suffixes that end within that prefix are never left tied."""
        order = _PartialOrder(positions)
        for depth in range(0, PERIOD, 8):
            order.refine(self._eight_bytes(order.tied_items() + depth))
        order.refine(np.minimum(self._size - order.tied_items(), PERIOD + 1))
        return order

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample by prefix doubling; a sampled position plus a multiple of ``PERIOD`` is also sampled."""
        positions = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._sort_by_prefix(positions[positions < self._size])
        n_samples = len(order.items)
        ranks = np.zeros(n_samples + 1, np.int32)
        changed = np.arange(n_samples)
        offset = len(DIFFERENCE_COVER)
        while len(changed):
            group_start = np.maximum.accumulate(
                np.where(order.heads[changed], changed, 0)
            )
            ranks[_sample_index(order.items[changed])] = group_start + 1
            changed = order.tied
            order.refine(
                ranks[np.minimum(_sample_index(order.tied_items()) + offset, n_samples)]
            )
            offset *= 2
        return ranks

    def _settle_long_ties(self, order: "_PartialOrder") -> None:
        """Quicksort all tied groups at once, comparing each suffix with its pivot by sample rank."""
        rng = np.random.default_rng(0)
        while len(order.tied):
            suffixes = order.tied_items()
            group_offsets = run_offsets(order.heads[order.tied])
            pivots = np.repeat(
                suffixes[rng.integers(group_offsets[:-1], group_offsets[1:])],
                np.diff(group_offsets),
            )
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self._sample_ranks[_sample_index(pos + shift)]
                for pos in (suffixes, pivots)
            )
            order.refine(np.sign(suffix_ranks - pivot_ranks))


class _PartialOrder:
    """Partially sorted items. ``heads`` marks the start of each equal group; ``tied`` holds indices of tied items."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.heads = np.arange(len(items)) == 0
        self.tied = np.flatnonzero(is_in_duplicate_run(self.heads))

    def tied_items(self) -> np.ndarray:
        """Return the items whose order is still unresolved."""
        return self.items[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied items within each group by an additional key."""
        is_group_start = self.heads[self.tied]
        if not (is_run_start(keys) & ~is_group_start).any():
            return
        order = np.argsort(keys)
        if is_group_start[1:].any():
            by_group = np.sort(
                np.cumsum(is_group_start)[order] << 32 | np.arange(len(order))
            )
            order = order[by_group & 0xFFFFFFFF]
        is_group_start |= is_run_start(keys[order])
        self.items[self.tied] = self.items[self.tied[order]]
        self.heads[self.tied] = is_group_start
        self.tied = self.tied[is_in_duplicate_run(is_group_start)]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _SAMPLES_BEFORE[positions % PERIOD]
    )
