"""NumPy utilities for ragged arrays stored as flat values and offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each of ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    run_start_mask = np.zeros(len(columns[0]), bool)
    run_start_mask[:1] = True
    for column in columns:
        run_start_mask[1:] |= column[1:] != column[:-1]
    return run_start_mask


def run_offsets(run_start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(run_start_mask), len(run_start_mask))


def is_in_duplicate_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one row."""
    is_duplicate = ~run_start_mask
    is_duplicate[:-1] |= ~run_start_mask[1:]
    return is_duplicate


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = is_in_duplicate_run(is_run_start(values[order]))
    return is_duplicate


def is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask of the first occurrence of each distinct value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return is_run_start(np.maximum.accumulate(codes))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(parent_indices_at(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def merge_spans_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`merge_spans` within each group. All values must fit in 31 bits."""
    group_prefix = group_ids.astype(np.int64) << 32
    starts, ends = merge_spans(group_prefix + starts, group_prefix + ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def build_span_lists(
    num_groups: int, group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build one list of ``(start, end)`` structs per group. Spans must be sorted by group ID."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(group_ids, np.arange(num_groups + 1)))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window in O(log ``window_size``) passes."""
    if window_size == 1:
        return hashes
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    combined = (
        half_hashes[:-half_size] * np.uint64(pow(GOLDEN_RATIO_64, half_size, 1 << 64))
        + half_hashes[half_size:]
    )
    return (
        combined[:-1] * np.uint64(GOLDEN_RATIO_64) + hashes[window_size - 1 :]
        if window_size % 2
        else combined
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def octets(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end.

    Offsets up to ``beyond`` bytes past the end are safe to read.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond + 1, "<u8", padded, strides=(1,))


def bytes_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compare pairs of byte strings for equality, given their offsets into two :func:`octets` arrays."""
    is_equal = np.ones(len(lengths), bool)
    pending, offset = np.arange(len(lengths)), 0
    while len(pending):
        remaining = lengths[pending] - offset
        difference = (
            left[left_starts[pending] + offset] ^ right[right_starts[pending] + offset]
        )
        matches = difference & LOW_BYTE_MASKS[np.minimum(remaining, 8)] == 0
        is_equal[pending[~matches]] = False
        pending = pending[matches & (remaining > 8)]
        offset = offset + 8
    return is_equal
