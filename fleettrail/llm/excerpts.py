"""Select the excerpts used to detect repeated passages and locate their exact boundaries.

Texts are split into overlapping excerpts at content-defined positions (winnowing; Schleimer et al.,
SIGMOD 2003), so every occurrence of a passage contains the same excerpts. These can miss a few words
at either end, so each excerpt key also carries short hashes of its left and right context. A context
mismatch between occurrences indicates a nearby passage boundary; only there is every position compared.
"""

import numpy as np

from fleettrail.llm import arrays
from fleettrail.llm.text import Words

KEY_DTYPE = np.dtype([("key", "u8"), ("before", "u2"), ("after", "u2")])
# Sentinel hash for context that is cut off by a text boundary or differs between occurrences of a key.
_MIXED_CONTEXT = 0


class Excerpts:
    """Winnowed excerpts and ``keys`` for a block of texts, at least one per ``passage_words`` window."""

    def __init__(self, words: Words, excerpt_words: int, passage_words: int):
        self._slack = passage_words - excerpt_words
        window_size = self._slack + 1
        hashes = arrays.mix64(arrays.rolling_hashes(words.hashes, excerpt_words))
        min_hashes = arrays.sliding_minimum(hashes, window_size)
        within_text = words.owner[: len(min_hashes)] == words.owner[passage_words - 1 :]
        is_selected = np.zeros(len(hashes), bool)
        for offset in range(window_size):
            candidates = slice(offset, offset + len(min_hashes))
            is_selected[candidates] |= within_text & (hashes[candidates] == min_hashes)

        first_word = self._first = np.flatnonzero(is_selected)
        self._words_before = first_word - words.offsets[words.owner[first_word]]
        self._words_after = (
            words.offsets[words.owner[first_word] + 1] - first_word - excerpt_words
        )
        self.keys = keys_without_context(hashes[first_word])
        context_hashes = arrays.rolling_hashes(words.hashes, window_size)
        for side, available_words, shift in (
            ("before", self._words_before, -window_size),
            ("after", self._words_after, excerpt_words),
        ):
            has_context = available_words >= window_size
            self.keys[side][has_context] = (
                arrays.mix64(context_hashes[first_word[has_context] + shift]) >> 48
            )

    def to_compare(
        self, has_collision: np.ndarray, merged_keys: np.ndarray
    ) -> np.ndarray:
        """Return the start word indices of colliding excerpts and any that could reach a passage boundary."""
        first_word = self._first[has_collision]
        merged_keys = merged_keys[has_collision]
        lookback = np.minimum(self._words_before[has_collision], self._slack) * (
            merged_keys["before"] == _MIXED_CONTEXT
        )
        lookahead = np.minimum(self._words_after[has_collision], self._slack) * (
            merged_keys["after"] == _MIXED_CONTEXT
        )
        starts, ends = arrays.merge_spans(
            first_word - lookback, first_word + lookahead + 1
        )
        return arrays.concat_ranges(starts, ends - starts)


def keys_without_context(values: np.ndarray) -> np.ndarray:
    """Build ``KEY_DTYPE`` records with no context hashes set."""
    keys = np.zeros(len(values), KEY_DTYPE)
    keys["key"] = values
    return keys


def pool_sides(keys: np.ndarray) -> np.ndarray:
    """Return a copy with conflicting context hashes for a key marked as mixed. Input must be sorted by key."""
    is_group_start = arrays.is_run_start(keys["key"])
    group_idx = np.cumsum(is_group_start) - 1
    merged_keys = keys.copy()
    for side in ("before", "after"):
        has_conflict = np.zeros(len(keys), bool)
        has_conflict[group_idx[arrays.is_run_start(keys[side]) & ~is_group_start]] = (
            True
        )
        merged_keys[side][has_conflict[group_idx]] = _MIXED_CONTEXT
    return merged_keys
