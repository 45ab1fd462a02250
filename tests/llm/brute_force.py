"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

from tests.llm.support import lowercase_ascii, split_words


def windows(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def runs(positions: set[int]) -> list[dict]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    spans = ([value for _, value in group] for _, group in groups)
    return [{"start": span[0], "end": span[-1] + 1} for span in spans]


def find_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Return the smallest index in each item's connected component."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def measure_contamination(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> dict:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(tokenize(item_text)))
        item_ngrams = set(windows(tokenize(item_text), size))
        for start, ngram in enumerate(windows(words, size)):
            if size and ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return {
        "n_words": len(words),
        "hit_spans": runs(hit_positions),
        "n_hit": len(hit_positions),
        "item_ids": item_ids,
    }


def without_repeated_bytes(sorted_docs: list[tuple], min_length: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in sorted_docs:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed.update(range(start, start + min_length))
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed_spans": runs(removed),
                "kept": deduplicated,
            }
        )
    return results


def repetition(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = [line for index, line in enumerate(lines) if line in lines[:index]]
    word_chars = sum(map(len, words))

    def get_covered_positions(n: int, predicate: Callable) -> set[int]:
        starts = (
            start for start, ngram in enumerate(windows(words, n)) if predicate(ngram)
        )
        return {start + offset for start in starts for offset in range(n)}

    def compute_char_fraction(positions: set[int]) -> float:
        return sum(len(words[position]) for position in positions) / max(word_chars, 1)

    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(dup_lines),
        "dup_line_char_share": sum(
            len(word) for line in dup_lines for word in split_words(line)
        )
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        counts = Counter(windows(words, n))
        repeated = [ngram for ngram in counts if counts[ngram] > 1]
        top_ngram = max(
            repeated,
            key=lambda ngram: (counts[ngram], len("".join(ngram))),
            default=None,
        )
        if n <= 4:
            metrics[f"top_{n}gram_char_share"] = compute_char_fraction(
                get_covered_positions(n, lambda ngram: ngram == top_ngram)
            )
        else:
            metrics[f"dup_{n}gram_char_share"] = compute_char_fraction(
                get_covered_positions(n, lambda ngram: counts[ngram] > 1)
            )
        if n == 3:
            metrics["n_repeat_words"] = len(
                get_covered_positions(n, lambda ngram: counts[ngram] > 1)
            )
    return metrics
