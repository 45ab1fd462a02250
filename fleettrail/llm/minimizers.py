"""Minimizer-based partition keys that co-locate identical byte strings, regardless of their offsets.

A window's key is the minimum hash of its 32-byte substrings (Roberts et al., 2004). Identical windows
have the same key, and adjacent windows usually share one, so they are shuffled together as a segment.
"""

import numpy as np

from fleettrail.llm.arrays import (
    GOLDEN_RATIO_64,
    octets,
    parent_indices_at,
    is_run_start,
    sliding_minimum,
)
from fleettrail.llm.text import Texts

# ``content`` is a hash of the segment's bytes. ``periodic`` flags segments that may contain duplicate windows.
SEGMENT_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("windows", "i8"),
        ("key", "u8"),
        ("content", "u8"),
        ("periodic", "?"),
    ],
    align=True,
)
MIN_WINDOW_BYTES = 8

_MAX_GRAM_BYTES = 32
_MAX_SEGMENT_WINDOWS = 1024
_WINDOW_BATCH_SIZE = 1 << 15


def find_segments(texts: Texts, window_bytes: int) -> np.ndarray:
    """Group consecutive windows that share a key into segments. Each window in a text belongs to exactly one."""
    starts = range(0, len(texts.data) - window_bytes + 1, _WINDOW_BATCH_SIZE)
    chunks = [_find_chunk_segments(texts, start, window_bytes) for start in starts]
    return np.concatenate([np.empty(0, SEGMENT_DTYPE), *chunks])


def _find_chunk_segments(
    texts: Texts, chunk_start: int, window_bytes: int
) -> np.ndarray:
    data = texts.data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window_bytes - 1]
    hashes, gram_bytes = _hash_ngrams(data, min(_MAX_GRAM_BYTES, window_bytes // 2))
    last_gram = window_bytes - gram_bytes
    keys = sliding_minimum(hashes, last_gram + 1)

    is_segment_start = is_run_start(keys)
    # A run with the same key can only contain duplicate windows if its minimizer occurs again.
    minimizer_repeats = np.flatnonzero((hashes[last_gram:] == keys) & ~is_segment_start)
    is_segment_start[
        minimizer_repeats[is_run_start(minimizer_repeats // _MAX_SEGMENT_WINDOWS)]
    ] = True
    first_text, end_text = np.searchsorted(
        texts.offsets, [chunk_start, chunk_start + len(data)]
    )
    boundaries = texts.offsets[first_text:end_text] - chunk_start
    boundaries = np.append(boundaries, boundaries - window_bytes + 1)
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < len(keys))]] = True

    starts = np.flatnonzero(is_segment_start)
    segments = np.zeros(len(starts), SEGMENT_DTYPE)
    segments["start"], segments["key"] = chunk_start + starts, keys[starts]
    segments["windows"] = np.diff(starts, append=len(keys))
    segments["periodic"][parent_indices_at(starts, minimizer_repeats)] = True
    segments["content"] = np.add.reduceat(hashes[last_gram:], starts)
    for offset in range(0, last_gram, gram_bytes):
        segments["content"] += hashes[starts + offset]
    text_ends = texts.offsets[parent_indices_at(texts.offsets, segments["start"]) + 1]
    return segments[segments["start"] + window_bytes <= text_ends]


def _hash_ngrams(data: np.ndarray, max_gram_bytes: int) -> tuple[np.ndarray, int]:
    """Return the n-gram hash at each position and the n-gram length used (8, 16 or 32 bytes)."""
    hashes = (octets(data)[: len(data) - 7] + np.uint64(1)) * np.uint64(GOLDEN_RATIO_64)
    gram_bytes = 8
    while 2 * gram_bytes <= max_gram_bytes:
        left = hashes[:-gram_bytes]
        hashes = ((left ^ (left >> 29)) + (hashes[gram_bytes:] >> 1)) * np.uint64(
            GOLDEN_RATIO_64
        )
        gram_bytes *= 2
    return hashes, gram_bytes
