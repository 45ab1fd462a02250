"""Remove paragraphs and passages that are exact or near duplicates of earlier text.

Two kinds of passages are compared. *Paragraphs* are lines; candidates are found by MinHash banding,
verified by exact Jaccard similarity and clustered by connected components. A passage pasted into the
middle of a line barely affects that line's similarity to others, so texts are also split into
overlapping *excerpts*. An excerpt has a single key and only matches exact duplicates. The earliest
passage in each cluster is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from fleettrail.llm import arrays
from fleettrail.llm.excerpts import (
    KEY_DTYPE,
    Excerpts,
    keys_without_context,
    pool_sides,
)
from fleettrail.llm.minhash import Banding
from fleettrail.llm.paragraph_clusters import cluster_paragraphs
from fleettrail.llm.shards import Shards, merge_row_spans, unpack_records
from fleettrail.llm.tables import materialise, with_row_key
from fleettrail.llm.tasks import BLOCK_BYTES, unique_column_name, utf8_bytes
from fleettrail.llm.text import NEWLINE, Texts, Words, is_space

# A null digest marks a known duplicate. Only paragraphs have words and bands.
_PASSAGE_SCHEMA = (
    "row bigint, start int, end int, digest binary, words binary, bands array<bigint>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPAN_COLUMNS = ["row", "start", "end"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Thresholds for detecting duplicate passages.

    Paragraphs of at least ``min_paragraph_words`` match at or above ``similarity``, and the bands are tuned
    to find such pairs with at least ``recall``. A repeated run of ``passage_words`` or more is removed in
    full, and one of ``excerpt_words`` may be removed. Boundaries are detected with 16-bit hashes, so about
    one boundary in 65,000 retains a few words, at most ``passage_words - excerpt_words``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    min_paragraph_words: int = 25
    passage_words: int = 50
    excerpt_words: int = 40

    def __post_init__(self):
        lengths_valid = 1 <= self.shingle_words <= self.min_paragraph_words
        lengths_valid &= (
            self.excerpt_words <= self.passage_words < 2 * self.excerpt_words
        )
        if not (lengths_valid and 0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(f"impossible settings: {self}")


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``n_removed_words``.

    Words are split on ASCII whitespace and ASCII-lowercased for comparison. The first occurrence is kept,
    ordered by ``doc_id`` and then by position in the document. Spans are maximal half-open ranges of
    zero-based word indices in the original text. A text without duplicates is unchanged.

    Every input row produces one output row, even if all its text is removed. Null text stays null. Null ids
    sort last and ties are ordered by the text's MD5, so a repeated row counts as a later duplicate. Other
    columns pass through, those named like the added columns are replaced, and empty input produces empty output.
    """
    keyed, row_key = with_row_key(docs, "doc_id", "text")
    spans_col = unique_column_name(keyed, "spans")
    result_col = unique_column_name(keyed, "cut")
    duplicates = _find_duplicate_spans(Shards.deal(keyed, row_key), settings).groupBy(
        col("row").alias(row_key)
    )
    joined = keyed.join(
        duplicates.agg(collect_list(struct("start", "end")).alias(spans_col)),
        row_key,
        "left",
    )
    has_duplicates = col(spans_col).isNotNull()
    removed_spans = col(result_col)["spans"]
    output_columns = {
        "text": when(has_duplicates, col(result_col)["text"].cast("string")).otherwise(
            col("text")
        ),
        "removed_spans": removed_spans,
        "n_removed_words": aggregate(
            removed_spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
    }
    deduplicated = joined.withColumn(
        result_col,
        _remove_spans(when(has_duplicates, utf8_bytes("text")), col(spans_col)),
    )
    return deduplicated.withColumns(output_columns).drop(row_key, spans_col, result_col)


def _find_duplicate_spans(shards: Shards, settings: SubstringDedupConfig) -> DataFrame:
    """Return the span of every passage except the earliest in each cluster."""
    common_keys = shards.common_keys(partial(_build_key_records, settings), pool_sides)
    candidates = materialise(
        shards.visit(
            common_keys, partial(_find_candidate_passages, settings), _PASSAGE_SCHEMA
        )
    )
    # Shards are already deduplicated locally, so a digest has at most one row per shard.
    digest_window = Window.partitionBy(
        coalesce("digest", col("row").cast("string").cast("binary"))
    )
    ordered_window = digest_window.orderBy("row", "start")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates.withColumns(
        {
            "is_copy": isnull("digest") | (row_number().over(ordered_window) > 1),
            "copies": count("*").over(unbounded_window),
        }
    )
    filtered = ranked.filter("is_copy OR words IS NOT NULL").select(
        *_SPAN_COLUMNS,
        "is_copy",
        "copies",
        monotonically_increasing_id().alias("node"),
        *(when(~col("is_copy"), col(name)).alias(name) for name in ("words", "bands")),
    )
    passages = materialise(filtered)

    paragraphs = passages.filter("NOT is_copy")
    clusters = cluster_paragraphs(
        paragraphs, settings.similarity, settings.shingle_words
    )
    clustered = paragraphs.join(clusters, "node")
    earliest = clustered.groupBy("cluster").agg(
        F.min(struct(*_SPAN_COLUMNS)).alias("earliest")
    )
    near_duplicates = clustered.join(materialise(earliest), "cluster").filter(
        struct(*_SPAN_COLUMNS) != col("earliest")
    )
    return (
        passages.filter("is_copy")
        .select(_SPAN_COLUMNS)
        .union(near_duplicates.select(_SPAN_COLUMNS))
    )


class _Passages:
    """The paragraphs and excerpts in a block of texts, stored as word indices with their keys."""

    def __init__(self, settings: SubstringDedupConfig, texts: Texts):
        words = Words(texts.lowered())
        self.texts = texts
        bounds = np.searchsorted(
            words.starts, np.append(0, np.flatnonzero(words.texts.data == NEWLINE))
        )
        lines = np.flatnonzero(np.diff(bounds) >= settings.min_paragraph_words)
        self.first = bounds[lines]
        self.end = bounds[lines + 1]
        banding = Banding.tuned(settings.similarity, settings.recall)
        self.bands = banding.keys(
            words.hashes, self.first, self.end, settings.shingle_words
        )
        self.excerpts = Excerpts(words, settings.excerpt_words, settings.passage_words)

    def keys(self) -> np.ndarray:
        """Return the band keys of all paragraphs, followed by the key of each excerpt."""
        return np.append(keys_without_context(self.bands.ravel()), self.excerpts.keys)


def _build_key_records(settings: SubstringDedupConfig, texts: Texts) -> np.ndarray:
    keys = [_Passages(settings, block).keys() for _, block in texts.blocks(BLOCK_BYTES)]
    keys = np.concatenate([np.empty(0, KEY_DTYPE), *keys])
    keys = pool_sides(keys.take(np.argsort(keys["key"])))
    return keys.compress(arrays.is_run_start(keys["key"]))


def _find_candidate_passages(
    settings: SubstringDedupConfig, shard: pa.Table, mail: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield passages that share a key with another. Duplicates within the shard are emitted as spans only."""
    blocks = [
        (rows, _Passages(settings, block))
        for rows, block in Texts.of(shard["text"]).blocks(BLOCK_BYTES)
    ]
    keys_by_block = [passages.keys() for _, passages in blocks]
    all_keys = np.concatenate([*keys_by_block, unpack_records(mail, KEY_DTYPE)])
    order = np.argsort(all_keys["key"])
    sorted_keys = all_keys.take(order)
    is_repeated = np.empty(len(all_keys), bool)
    is_repeated[order] = arrays.is_in_duplicate_run(
        arrays.is_run_start(sorted_keys["key"])
    )
    all_keys.put(order, pool_sides(sorted_keys))
    ends = np.cumsum([len(keys) for keys in keys_by_block])
    candidates = pa.concat_batches(
        _build_passage_batch(
            settings, shard["row"].to_numpy()[rows], passages, has_match, keys
        )
        for (rows, passages), has_match, keys in zip(
            blocks, np.split(is_repeated, ends), np.split(all_keys, ends)
        )
    )
    is_first = arrays.is_first_occurrence(candidates["digest"])
    yield candidates.filter(is_first)
    duplicates = merge_row_spans(
        *(candidates[name].to_numpy()[~is_first] for name in _SPAN_COLUMNS)
    )
    yield pa.record_batch(
        [*duplicates.columns, *[pa.nulls(len(duplicates))] * 3], candidates.schema.names
    )


def _build_passage_batch(
    settings: SubstringDedupConfig,
    row_keys: np.ndarray,
    passages: _Passages,
    has_match: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    band_matches = has_match[: passages.bands.size].reshape(passages.bands.shape)
    paragraphs = np.flatnonzero(band_matches.any(axis=1))
    excerpt_starts = passages.excerpts.to_compare(
        has_match[band_matches.size :], keys[band_matches.size :]
    )
    starts = np.append(passages.first[paragraphs], excerpt_starts)
    ends = np.append(passages.end[paragraphs], excerpt_starts + settings.excerpt_words)
    is_paragraph = np.arange(len(starts)) < len(paragraphs)

    words = Words(passages.texts.lowered())
    spaced = words.spaced()
    content = memoryview(spaced.data)
    bounds = list(
        zip(
            spaced.offsets[starts].tolist(),
            spaced.offsets[ends].tolist(),
            is_paragraph.tolist(),
        )
    )
    text_indices = arrays.parent_indices_at(words.offsets, starts)
    band_counts = np.append(
        band_matches[paragraphs].sum(axis=1), np.zeros(len(excerpt_starts), int)
    )
    return pa.record_batch(
        {
            "row": row_keys[text_indices],
            "start": starts - words.offsets[text_indices],
            "end": ends - words.offsets[text_indices],
            "digest": pa.array(
                [xxh3_128_digest(content[a:b], kind) for a, b, kind in bounds],
                pa.binary(),
            ),
            "words": pa.array(
                [bytes(content[a:b]) if kind else None for a, b, kind in bounds],
                pa.binary(),
            ),
            "bands": arrays.list_array(
                passages.bands[band_matches].view(np.int64),
                arrays.lengths_to_offsets(band_counts),
            ),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans and return a struct of the remaining ``text`` and the merged ``spans``."""

    @arrow_udf(f"text binary, spans {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        text_indices, starts, ends = arrays.merge_spans_by_group(
            span_lists.value_parent_indices().to_numpy(), starts, ends
        )
        group_offsets = arrays.run_offsets(arrays.is_run_start(text_indices))
        cleaned_texts = [None] * len(texts)
        for low, high in zip(group_offsets, group_offsets[1:]):
            cleaned_texts[text_indices[low]] = _remove_word_ranges(
                texts[text_indices[low]].as_py(), starts[low:high], ends[low:high]
            )
        fields = [
            pa.array(cleaned_texts, pa.binary()),
            arrays.build_span_lists(len(texts), text_indices, starts, ends),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "spans"])

    return remove_spans_udf.asNondeterministic()(text, spans)


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove each span with its trailing whitespace, or its leading whitespace at the end of a line or the text."""
    word_bounds = np.flatnonzero(
        np.diff(~is_space(np.frombuffer(text, np.uint8)), prepend=False, append=False)
    )
    word_bounds = np.concatenate([[0], word_bounds, [len(text)]])
    segments, position = [], 0
    for start, end in zip(starts, ends):
        prev_word_end, start_byte = word_bounds[2 * start : 2 * start + 2]
        end_byte, next_word_start = word_bounds[2 * end : 2 * end + 2]
        at_line_end = next_word_start == len(text) or (
            start > 0 and b"\n" in text[end_byte:next_word_start]
        )
        segments.append(text[position : prev_word_end if at_line_end else start_byte])
        position = end_byte if at_line_end else next_word_start
    return b"".join([*segments, text[position:]])
