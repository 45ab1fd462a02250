"""Vectorised byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

An inverted index maps each merge to the positions of its token pair. A merge processes only those
positions, across all words at once, and indexes only the new pairs it forms with adjacent tokens.
The result is equivalent to repeatedly merging the lowest-ranked, leftmost pair in each word.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa

from fleettrail.llm.arrays import (
    lengths_to_offsets,
    parent_indices_at,
    is_run_start,
    run_offsets,
)
from fleettrail.llm.text import Texts
from fleettrail.llm.word_codes import Ids

# Sentinel token for a word boundary or a byte merged into an earlier token. As a rank, it means no merge.
_NONE = -1


class Merges:
    """BPE vocabulary where token ids are ranks. Two tokens merge if their concatenation is also a token."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self.sizes = Texts.of(self.tokens).lengths.astype(np.int32)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, merged_ids = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        self._merged = merged_ids.astype(np.int32)
        self.of_bytes = self.rank(self.byte_ids[:, None], self.byte_ids[None, :])

    @classmethod
    def parse(cls, content: bytes) -> "Merges":
        """Parse a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        fields = content.split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NONE)


def replay_merges(merges: Merges, words: Texts) -> Ids:
    """Encode each word as BPE token ids."""
    return _MergeState(merges, words).run()


class _MergeState:
    """Flat buffer of all words, with one slot per byte and word boundary. Tokens are stored in their first slot."""

    def __init__(self, merges: Merges, words: Texts):
        self._merges = merges
        self._borders = words.offsets + np.arange(len(words.offsets))
        data = np.insert(words.data, words.offsets, 0)
        self._token = merges.byte_ids[data]
        self._token[self._borders] = _NONE
        self._previous = np.arange(-1, len(data) - 1, dtype=np.int32)
        self._rank = np.append(merges.of_bytes[data[:-1], data[1:]], np.int32(_NONE))
        self._rank[self._borders] = self._rank[self._borders - 1] = _NONE
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._enter(np.arange(len(data)))

    def run(self) -> Ids:
        while self._due:
            rank = heapq.heappop(self._due)
            slots = np.concatenate(self._index.pop(rank))
            # Skip stale entries: pairs invalidated by an adjacent merge are not removed from the index.
            slots = np.sort(slots[self._rank[slots] == rank]).astype(np.intp)
            if len(slots):
                self._merge(rank, slots[is_run_start(slots)])
        has_token = self._token != _NONE
        return self._token[has_token], lengths_to_offsets(has_token)[self._borders]

    def _merge(self, rank: int, slots: np.ndarray) -> None:
        tokens, sizes = self._token, self._merges.sizes
        left_slots = self._until_overtaken(rank, self._leftmost_first(slots))
        right_slots = left_slots + sizes[tokens[left_slots]]
        tokens[right_slots] = self._rank[right_slots] = _NONE
        tokens[left_slots] = rank
        self._previous[left_slots + sizes[rank]] = left_slots
        prev_slots = self._previous[left_slots]
        dirty_slots = np.append(prev_slots[tokens[prev_slots] != _NONE], left_slots)
        self._rank[dirty_slots] = self._merges.rank(
            tokens[dirty_slots], tokens[dirty_slots + sizes[tokens[dirty_slots]]]
        )
        self._enter(np.append(dirty_slots, slots[self._rank[slots] == rank]))

    def _leftmost_first(self, slots: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs (e.g. a repeated letter) by keeping every other one from the left."""
        overlaps = np.append(
            False, slots[1:] == slots[:-1] + self._merges.sizes[self._token[slots[:-1]]]
        )
        if not overlaps.any():
            return slots
        idx = np.arange(len(slots))
        return slots[(idx - np.maximum.accumulate(np.where(overlaps, 0, idx))) % 2 == 0]

    def _until_overtaken(self, rank: int, slots: np.ndarray) -> np.ndarray:
        """Truncate each word's merges after the first that creates a lower-ranked pair, which takes priority."""
        size = self._merges.sizes[rank]
        merged_id = np.int32(rank)
        left = np.where(
            np.append(False, np.diff(slots) == size),
            merged_id,
            self._token[self._previous[slots]],
        )
        new_ranks = np.stack(
            [
                self._merges.rank(left, merged_id),
                self._merges.rank(merged_id, self._token[slots + size]),
            ]
        )
        preempts = ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        if not preempts.any():
            return slots
        prior_preemptions = np.cumsum(preempts) - preempts
        word_offsets = run_offsets(
            is_run_start(parent_indices_at(self._borders, slots))
        )
        return slots[
            prior_preemptions
            == np.repeat(prior_preemptions[word_offsets[:-1]], np.diff(word_offsets))
        ]

    def _enter(self, slots: np.ndarray) -> None:
        slots = slots[self._rank[slots] != _NONE]
        entries = np.sort(self._rank[slots].astype(np.int64) << 32 | slots)
        ranks = entries >> 32
        slots = entries.astype(np.int32)
        offsets = run_offsets(is_run_start(ranks))
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._due, rank)
            self._index[rank].append(slots[start:end])
