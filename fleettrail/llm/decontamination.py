"""Detect evaluation benchmark contamination in training documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)

from fleettrail.llm.arrays import (
    list_array,
    merge_spans_by_group,
    lengths_to_offsets,
    concat_ranges,
    build_span_lists,
)
from fleettrail.llm.tasks import (
    Columns,
    unique_column_name,
    utf8_bytes,
    with_text_columns,
)
from fleettrail.llm.text import SPACE, Texts, Words
from fleettrail.llm.wu_manber import PatternSet
from fleettrail.runtime.scratch import materialize

WINDOW_WORDS = 10
# The search index uses about 30 bytes per byte of benchmark text.
MAX_BENCHMARK_BYTES = 4 << 20

# Digits, letters and all non-ASCII characters are word characters. Everything else maps to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Match each row's full ``text`` against a ``benchmark`` with ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds the columns ``n_words``, ``hit_spans`` (merged,
    zero-based, end-exclusive word ranges covered by matching windows), ``n_hit`` (the number of words
    in those spans), ``item_ids`` (sorted strings) and ``contaminated``.

    Documents are not shuffled. The benchmark is broadcast in blocks of up to ``max_benchmark_bytes``
    without splitting items, and each additional block costs another pass over the documents.

    Null or empty text has no words in either input. Rows are searched independently, so duplicates get
    identical results and other columns may be null. Item ids are deduplicated; an item with a null id
    still matches but is omitted from ``item_ids``. Existing columns with the output names are
    overwritten. An empty benchmark matches nothing, and empty ``docs`` produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = _blocks(benchmark, max_benchmark_bytes)
    result = _add_contamination_columns(
        docs, _BenchmarkIndex(next(blocks), window_words)
    )
    prev_col = unique_column_name(result, "earlier")
    for items in blocks:
        result = materialize(
            result.withColumn(prev_col, struct("hit_spans", "item_ids"))
        )
        merged_cols = {
            "hit_spans": _merged(concat("hit_spans", f"{prev_col}.hit_spans")),
            "item_ids": array_union("item_ids", f"{prev_col}.item_ids"),
        }
        result = (
            _add_contamination_columns(result, _BenchmarkIndex(items, window_words))
            .withColumns(merged_cols)
            .drop(prev_col)
        )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return result.withColumns(
        {
            "item_ids": sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": F.size("hit_spans") > 0,
        }
    )


class _BenchmarkIndex:
    """Search index that maps each distinct benchmark window to the items containing it."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        words = Words(
            Texts.of(pa.array([text for _, text in items], pa.binary())).translated(
                _NORMALISATION_TABLE
            )
        )
        item_idx, first_word, end_word = words.windows(window_words)
        data, word_offsets = _pad_words(words)
        starts = word_offsets[first_word]
        ends = word_offsets[end_word] + 1

        content = data.tobytes()
        windows = pa.array(
            (content[a:b] for a, b in zip(starts, ends)), pa.large_binary()
        )
        pattern_idx = windows.dictionary_encode().indices.to_numpy().astype(np.int64)
        unique_idx = np.unique(pattern_idx, return_index=True)[1]
        self._patterns = PatternSet(
            data, starts[unique_idx], (ends - starts)[unique_idx]
        )
        self._pattern_words = (end_word - first_word)[unique_idx]

        id_codes = pc.fill_null(ids.indices, -1).to_numpy()[item_idx]
        pattern_idx, self._id_numbers = _distinct_pairs(
            pattern_idx[id_codes >= 0], id_codes[id_codes >= 0]
        )
        self._id_offsets = lengths_to_offsets(
            np.bincount(pattern_idx, minlength=len(unique_idx))
        )
        self._ids = ids.dictionary

    def search(self, texts: Texts) -> Columns:
        """Return the word count, matched spans and matched item ids for each text."""
        words = Words(texts.translated(_NORMALISATION_TABLE))
        data, word_offsets = _pad_words(words)
        positions, pattern_idx = self._patterns.find(data)
        first_word = np.searchsorted(word_offsets, positions)
        within_text = (
            words.owner[first_word]
            == words.owner[first_word + self._pattern_words[pattern_idx] - 1]
        )
        first_word = first_word[within_text]
        pattern_idx = pattern_idx[within_text]
        text_idx = words.owner[first_word]
        starts = first_word - words.offsets[text_idx]
        spans = merge_spans_by_group(
            text_idx, starts, starts + self._pattern_words[pattern_idx]
        )
        return {
            "n_words": words.counts,
            "hit_spans": build_span_lists(len(texts), *spans),
            "item_ids": self._id_lists(
                len(texts), *_distinct_pairs(text_idx, pattern_idx)
            ),
        }

    def _id_lists(
        self, n_texts: int, text_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> pa.ListArray:
        item_counts = self._id_offsets[pattern_idx + 1] - self._id_offsets[pattern_idx]
        id_codes = self._id_numbers[
            concat_ranges(self._id_offsets[pattern_idx], item_counts)
        ]
        text_idx, id_codes = _distinct_pairs(np.repeat(text_idx, item_counts), id_codes)
        return list_array(
            self._ids.take(id_codes), np.searchsorted(text_idx, np.arange(n_texts + 1))
        )


def _add_contamination_columns(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return with_text_columns(
        docs,
        lambda texts: broadcast_index.value.search(texts),
        _CONTAMINATION_SCHEMA,
        block_bytes=2 << 20,
    )


def _blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield one or more size-bounded blocks of items, fetching one small partition at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    items = items.withColumn(
        "size", length("text") + coalesce(octet_length("item_id"), lit(1))
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    block, block_bytes = [], 0
    for item_id, text, size in items.repartition(
        total_bytes // max_bytes + 1
    ).toLocalIterator():
        if block and block_bytes + size > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append((item_id, bytes(text)))
        block_bytes += size
    yield block


def _pad_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the words with one space on each side, and the offset of each word's leading space."""
    spaced = words.spaced()
    return np.append(np.uint8(SPACE), spaced.data), spaced.offsets


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _merged(spans: Column) -> Column:
    @arrow_udf(_SPANS_TYPE)
    def merge_spans(span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        return build_span_lists(
            len(span_lists),
            *merge_spans_by_group(
                span_lists.value_parent_indices().to_numpy(), starts, ends
            ),
        )

    return merge_spans(spans)
