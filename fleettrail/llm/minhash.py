"""MinHash LSH band keys (Broder, 1997) and exact Jaccard similarity for paragraphs."""

import math
from dataclasses import dataclass

import numpy as np

from fleettrail.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            miss_prob = 1 - similarity**rows
            if miss_prob ** (max_hashes // rows) <= 1 - recall:
                return cls(
                    math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        shingle_words: int,
    ) -> np.ndarray:
        """Compute one row of band keys per word span. Each span must be at least one shingle long."""
        counts = ends - starts - shingle_words + 1
        hashes = rolling_hashes(word_hashes, shingle_words)[
            concat_ranges(starts, counts)
        ]
        shingles = mix64(hashes).astype(np.uint32)
        offsets = lengths_to_offsets(counts)[:-1]
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.empty((len(starts), self.bands), np.uint64)
        for band, band_seeds in enumerate(seeds.reshape(self.bands, self.rows)):
            key = np.full(len(starts), band_seeds[0])
            for factor, addend in band_seeds.view(np.uint32).reshape(-1, 2):
                min_hashes = np.minimum.reduceat(
                    shingles * (factor | 1) + addend, offsets
                )
                key = mix64(key * np.uint64(GOLDEN_RATIO_64) + min_hashes)
            keys[:, band] = key
        return keys


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles (word n-grams) in a text."""
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(shingle_words))))


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets. At least one must be non-empty."""
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)
