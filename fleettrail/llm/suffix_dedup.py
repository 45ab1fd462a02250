"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each long byte string.

No global suffix array is needed: only suffixes that start with the same window have to be co-located.
The job runs as a single query with four steps.

1. Compare the windows' minimizer keys across shards. A window with a unique key cannot be a duplicate.
2. Shuffle the remaining windows by key, as segments. Identical segments are deduplicated before and
   after the shuffle. A hot key with too many distinct segments is split by window content.
3. Each task sorts the suffixes of a bounded block of segments, one bucket at a time. Among adjacent
   suffixes that start with the same window, all but the earliest are duplicates.
4. Send the duplicate spans back to their shards and remove them from the text.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, when, xxhash64

from fleettrail.llm import arrays
from fleettrail.llm.minimizers import MIN_WINDOW_BYTES, find_segments
from fleettrail.llm.shards import Shards, merge_row_spans, unpack_records
from fleettrail.llm.suffix_array import SuffixSorter
from fleettrail.llm.tables import with_row_key
from fleettrail.llm.text import Texts

# One record per key and shard: the distinct segment count and a hash of that set of segments.
_KEY_DTYPE = np.dtype([("key", "u8"), ("variety", "u4"), ("signature", "u4")])
# Null content marks a known duplicate. Other segments with a null key are partitioned by content.
_SEGMENT_SCHEMA = "row bigint, start int, end int, key bigint, content binary"
_SPAN_SCHEMA = "row bigint, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed_spans array<struct<start: int, end: int>>, kept binary"


@dataclass(frozen=True)
class SuffixDedupConfig:
    """``min_bytes`` is the minimum duplicate length. The other settings only control how work is split."""

    min_bytes: int = 100
    block_bytes: int = 2 << 20
    max_key_segments: int = 10_000

    def __post_init__(self):
        if self.min_bytes < MIN_WINDOW_BYTES:
            raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed_spans`` and the ``kept`` bytes of its UTF-8 ``text``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also starts earlier: in a
    document with a smaller id, or at a smaller offset in the same document. Substrings are matched
    against the original input, may overlap, and never cross document boundaries. Spans are maximal and
    end-exclusive. They may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are never truncated. Each input row produces one output
    row. Null ids sort last and rows with the same id are ordered by the MD5 of their text, so a duplicate
    row counts as a later occurrence. Other columns are ignored, and empty input returns no rows.
    """
    shards = Shards.deal(*with_row_key(docs, "doc_id", "text"))
    common_keys = shards.common_keys(
        partial(_build_key_records, settings), _bound_distinct_segments
    )
    segments = shards.visit(
        common_keys, partial(_find_candidate_segments, settings), _SEGMENT_SCHEMA
    )
    shuffle_key = when(isnull("content"), xxhash64("row")).otherwise(
        coalesce("key", xxhash64("content"))
    )
    spans = (
        segments.withColumn("key", shuffle_key)
        .repartition(shards.tasks, "key")
        .sortWithinPartitions("key", "row", "start")
        .mapInArrow(partial(_find_duplicate_spans, settings), _SPAN_SCHEMA)
    )
    return shards.visit(shards.address(spans), _remove_spans, _RESULT_SCHEMA)


def _build_key_records(settings: SuffixDedupConfig, texts: Texts) -> np.ndarray:
    segments = find_segments(texts, settings.min_bytes)
    hashes, distinct_idx = np.unique(
        segments["content"] ^ arrays.mix64(segments["key"]), return_index=True
    )
    order = np.argsort(segments["key"][distinct_idx])
    keys = segments["key"][distinct_idx[order]]
    group_offsets = arrays.run_offsets(arrays.is_run_start(keys))
    records = np.empty(len(group_offsets) - 1, _KEY_DTYPE)
    records["key"], records["variety"] = keys[group_offsets[:-1]], np.diff(
        group_offsets
    )
    records["signature"] = np.add.reduceat(hashes[order], group_offsets[:-1]) >> 32
    return records


def _bound_distinct_segments(records: np.ndarray) -> np.ndarray:
    """Bound each key's distinct segment count across the corpus. Shards with the same set count once."""
    key_idx = np.cumsum(arrays.is_run_start(records["key"])) - 1
    distinct_idx = np.unique(key_idx << 32 | records["signature"], return_index=True)[1]
    segment_counts = np.bincount(
        key_idx[distinct_idx], records["variety"][distinct_idx]
    )
    records["variety"], records["signature"] = (
        np.minimum(segment_counts, np.iinfo(np.uint32).max)[key_idx],
        0,
    )
    return records


def _find_candidate_segments(
    settings: SuffixDedupConfig, shard: pa.Table, mail: pa.Table
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(shard["text"])
    common_keys = unpack_records(mail, _KEY_DTYPE)
    segments = find_segments(texts, settings.min_bytes)
    has_duplicate_key = arrays.is_repeated(
        np.append(segments["key"], common_keys["key"])
    )[: len(segments)]
    segments = segments[has_duplicate_key | segments["periodic"]]
    # Sort by key to group identical segments, so each chunk deduplicates as many as possible.
    segments = segments[np.argsort(segments["key"], kind="stable")]
    is_hot_key = np.isin(
        segments["key"],
        common_keys["key"][common_keys["variety"] > settings.max_key_segments],
    )
    num_splits = np.where(is_hot_key, segments["windows"], 1)
    split_bytes = segments["windows"] // num_splits + settings.min_bytes - 1

    for chunk in arrays.chunk_by_size(num_splits * split_bytes, settings.block_bytes):
        segment_idx = np.repeat(np.arange(chunk.start, chunk.stop), num_splits[chunk])
        positions = arrays.concat_ranges(segments["start"][chunk], num_splits[chunk])
        text_idx = arrays.parent_indices_at(texts.offsets, positions)
        candidates = {
            "row": shard["row"].to_numpy()[text_idx],
            "start": positions - texts.offsets[text_idx],
            "end": positions - texts.offsets[text_idx] + split_bytes[segment_idx],
            "key": pa.array(
                segments["key"][segment_idx].view(np.int64),
                mask=is_hot_key[segment_idx],
            ),
            "content": texts.excerpts(positions, split_bytes[segment_idx]).to_arrow(),
        }
        distinct_segments, duplicate_spans = _deduplicate_segments(
            pa.record_batch(candidates)
        )
        yield distinct_segments
        yield duplicate_spans.append_column(
            "key", pa.nulls(len(duplicate_spans))
        ).append_column("content", pa.nulls(len(duplicate_spans)))


def _find_duplicate_spans(
    settings: SuffixDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from key-sorted segments, buffering one batch and one key's distinct segments."""
    carryover = []
    for batch in batches:
        yield batch.select(["row", "start", "end"]).filter(batch["content"].is_null())
        pending, duplicate_spans = _deduplicate_segments(
            pa.concat_batches([*carryover, batch.drop_null()])
        )
        yield duplicate_spans
        keys = pending["key"].to_numpy()
        last_key_start = np.count_nonzero(keys != keys[-1:])
        yield from _search_blocks(settings, pending[:last_key_start])
        carryover = [pending[last_key_start:]]
    for remaining in carryover:
        yield from _search_blocks(settings, remaining)


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct segment and the spans of the duplicates."""
    is_first = arrays.is_first_occurrence(segments["content"])
    duplicate_columns = (
        segments[name].to_numpy()[~is_first] for name in ("row", "start", "end")
    )
    return segments.filter(is_first), merge_row_spans(*duplicate_columns)


def _search_blocks(
    settings: SuffixDedupConfig, segments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    group_offsets = arrays.run_offsets(arrays.is_run_start(segments["key"].to_numpy()))
    group_bytes = np.diff(Texts.of(segments["content"]).offsets[group_offsets])
    for chunk in arrays.chunk_by_size(group_bytes, settings.block_bytes):
        block = segments[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        # Sort into corpus order so that earlier windows have smaller offsets in the block.
        block = block.sort_by([("row", "ascending"), ("start", "ascending")])
        content = Texts.of(block["content"])
        positions = _find_duplicate_windows(content, settings.min_bytes)
        segment_idx = arrays.parent_indices_at(content.offsets, positions)
        starts = (
            block["start"].to_numpy()[segment_idx]
            + positions
            - content.offsets[segment_idx]
        )
        yield merge_row_spans(
            block["row"].to_numpy()[segment_idx], starts, starts + settings.min_bytes
        )


def _find_duplicate_windows(segments: Texts, window_bytes: int) -> np.ndarray:
    """Return the sorted start positions of windows that also occur at an earlier position."""
    sorter = SuffixSorter(segments.data)
    is_duplicate = np.zeros(len(segments.data), bool)
    for suffixes in sorter.buckets(
        arrays.concat_ranges(segments.offsets[:-1], segments.lengths - window_bytes + 1)
    ):
        lengths = np.full(len(suffixes) - 1, window_bytes)
        matches_previous = arrays.bytes_equal(
            sorter.octets, suffixes[1:], sorter.octets, suffixes[:-1], lengths
        )
        group_offsets = arrays.run_offsets(np.append(True, ~matches_previous))
        earliest = np.repeat(
            np.minimum.reduceat(suffixes, group_offsets[:-1]), np.diff(group_offsets)
        )
        is_duplicate[suffixes[suffixes != earliest]] = True
    return np.flatnonzero(is_duplicate)


def _remove_spans(shard: pa.Table, spans: pa.Table) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(shard["text"])
    text_idx = np.searchsorted(shard["row"].to_numpy(), spans["row"].to_numpy())
    text_idx, starts, ends = arrays.merge_spans_by_group(
        text_idx, spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    bounds = (np.stack([starts, ends], axis=1) + texts.offsets[text_idx, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(texts.data)),
    )
    removed_bytes = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    yield pa.record_batch(
        {
            "doc_id": shard["doc_id"].combine_chunks(),
            "n_bytes": texts.lengths,
            "removed_spans": arrays.build_span_lists(
                len(texts), text_idx, starts, ends
            ),
            "kept": Texts(
                texts.data[keep_mask],
                arrays.lengths_to_offsets(texts.lengths - removed_bytes),
            ).to_arrow(),
        }
    )
