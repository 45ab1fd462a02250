"""Per-text repetition metrics, computed with rolling hashes of word n-grams."""

import numpy as np

from fleettrail.llm.arrays import (
    GOLDEN_RATIO_64,
    is_in_duplicate_run,
    lengths_to_offsets,
    parent_indices_at,
    is_run_start,
    run_offsets,
    mix64,
)
from fleettrail.llm.text import NEWLINE, Texts, Words, is_continuation

SYMBOLS = b"#*$%&|<>"
TOP_GRAM_LENGTHS = (2, 3, 4)
COVERED_GRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SHARES = (
    "symbols_per_word",
    "dup_line_share",
    "dup_line_char_share",
    *(f"top_{length}gram_char_share" for length in TOP_GRAM_LENGTHS),
    *(f"dup_{length}gram_char_share" for length in COVERED_GRAM_LENGTHS),
)

_SYMBOL_LOOKUP = bytes(byte in SYMBOLS for byte in range(256))


def measure_repetition(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` and ``SHARES`` metrics per text. Only code points within words count as characters."""
    char_counts = _count_code_points(words)
    char_offsets = lengths_to_offsets(char_counts)
    word_chars = np.diff(char_offsets[words.offsets])
    n_symbols = words.texts.count(
        words.texts.translated(_SYMBOL_LOOKUP).data.view(bool)
    )
    n_lines, n_dup_lines, dup_line_chars = _count_duplicate_lines(words, char_offsets)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "symbols_per_word": share(n_symbols, words.counts),
        "dup_line_share": share(n_dup_lines, n_lines),
        "dup_line_char_share": share(dup_line_chars, word_chars),
    }

    # An n-gram can only repeat if its (n-1)-gram prefix does, so each iteration narrows the candidates.
    starts = np.arange(len(words))
    hashes = words.hashes ^ mix64(words.owner.astype(np.uint64))
    for length in range(2, max(COVERED_GRAM_LENGTHS) + 1):
        starts, hashes = _find_repeated_ngrams(words, starts, hashes, length)
        if length in TOP_GRAM_LENGTHS:
            covered = _find_covered_words(
                words,
                _find_top_ngram_positions(words, starts, hashes, char_offsets, length),
                length,
            )
            metrics[f"top_{length}gram_char_share"] = share(
                _sum_per_text(words, covered, char_counts[covered]), word_chars
            )
        if length in COVERED_GRAM_LENGTHS:
            covered = _find_covered_words(words, starts, length)
            metrics[f"dup_{length}gram_char_share"] = share(
                _sum_per_text(words, covered, char_counts[covered]), word_chars
            )
        if length == REPEAT_WINDOW:
            metrics["n_repeat_words"] = _sum_per_text(
                words, _find_covered_words(words, starts, length)
            )
    return metrics


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return the ratio of two counts, or 0 where both are 0."""
    return numerator / np.maximum(denominator, 1)


def _count_code_points(words: Words) -> np.ndarray:
    continuations = np.flatnonzero(is_continuation(words.texts.data))
    return (
        words.ends
        - words.starts
        - np.bincount(
            parent_indices_at(words.starts, continuations), minlength=len(words)
        )
    )


def _sum_per_text(
    words: Words, word_indices: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(words.owner[word_indices], weights, len(words.texts)).astype(
        np.int64
    )


def _count_duplicate_lines(
    words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines, duplicates of earlier lines and characters in the duplicates."""
    data = words.texts.data
    lines = Texts(data, np.append(0, np.flatnonzero(data == NEWLINE) + 1))
    bounds = np.searchsorted(words.starts, lines.offsets)
    non_blank = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_blank]
    ends = bounds[non_blank + 1]
    line_codes = lines.to_arrow().dictionary_encode().indices.to_numpy()[non_blank]
    is_dup = np.ones(len(non_blank), bool)
    is_dup[np.unique(words.owner[starts] << 32 | line_codes, return_index=True)[1]] = (
        False
    )
    char_counts = char_offsets[ends[is_dup]] - char_offsets[starts[is_dup]]
    return (
        _sum_per_text(words, starts),
        _sum_per_text(words, starts[is_dup]),
        _sum_per_text(words, starts[is_dup], char_counts),
    )


def _find_repeated_ngrams(
    words: Words, starts: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend n-grams to ``length`` words and return those that repeat within a text, sorted by hash."""
    in_bounds = starts + length <= words.offsets[1:][words.owner[starts]]
    starts = starts[in_bounds]
    hashes = (
        hashes[in_bounds] * np.uint64(GOLDEN_RATIO_64)
        + words.hashes[starts + length - 1]
    )
    order = np.argsort(hashes)
    repeated = order[is_in_duplicate_run(is_run_start(hashes[order]))]
    return starts[repeated], hashes[repeated]


def _find_top_ngram_positions(
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
    char_offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the positions of each text's most frequent n-gram, breaking ties by longest, then earliest."""
    group_offsets = run_offsets(is_run_start(hashes))
    counts = np.diff(group_offsets)
    earliest = np.minimum.reduceat(starts, group_offsets[:-1])
    char_counts = char_offsets[earliest + length] - char_offsets[earliest]
    order = np.lexsort((earliest, -char_counts, -counts, words.owner[earliest]))
    is_top = np.zeros(len(counts), bool)
    is_top[order[is_run_start(words.owner[earliest[order]])]] = True
    return starts[np.repeat(is_top, counts)]


def _find_covered_words(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    is_covered = np.zeros(len(words), bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)
