"""Store a tokenized corpus as wavelet-matrix files that can be read, counted and searched in place.

A token folder contains ``shards/*.tokens`` (see :mod:`fleettrail.llm.token_file`) and the Parquet table
``manifest``, which records each file's start position in the global token sequence.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, make_valid_utf8, sequence

from fleettrail.llm import files
from fleettrail.llm.arrays import parent_indices_at
from fleettrail.llm.tables import materialise, with_row_key
from fleettrail.llm.tasks import BLOCK_BYTES, Columns
from fleettrail.llm.text import Texts
from fleettrail.llm.token_file import TokenShard
from fleettrail.llm.tokenizer import LibraryEncoder
from fleettrail.llm.word_codes import ENCODING_BLOCK_BYTES, Vocabulary
from fleettrail.runtime import task_files
from fleettrail.runtime.files import Folder
from fleettrail.runtime.library import distribute_library

SHARD_TOKENS = 2 << 20

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
_FILES_PER_TASK = 4
_POSITIONS_PER_RANGE = 1 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Documents are never split across files. A file is closed after the block of texts that brings it to
    at least ``shard_tokens`` tokens.

    Null or empty text produces only the end id, and invalid UTF-8 becomes replacement characters. Every
    row is a document, including duplicates. Null ids sort last, and rows with the same id are ordered by
    the MD5 of their text. Other columns are ignored, and empty input produces no shard files.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path, LibraryEncoder)
    folder = task_files.create_output_folder(spark, path, "shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for shard in _build_shards(batches, vocabulary, end_id, shard_tokens):
            name = files.new_file_name("shards", ".tokens")
            with task_files.create(f"{folder}/{name}") as stream:
                stream.write(shard.serialize())
            entry = [
                name,
                TaskContext.get().partitionId(),
                tokens_written,
                len(shard.matrix),
                len(shard.doc_ids),
            ]
            yield pa.record_batch(
                [[value] for value in entry],
                ["file", "part", "before", "n_tokens", "n_documents"],
            )
            tokens_written += len(shard.matrix)

    keyed_df, key_column = with_row_key(docs.select("doc_id", "text"), "doc_id", "text")
    sorted_df = keyed_df.orderBy(key_column).select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    schema = (
        "file string, part bigint, before bigint, n_tokens bigint, n_documents bigint"
    )
    shard_stats = materialise(sorted_df.mapInArrow(write_partition, schema))

    # Only one total per partition is collected to the driver.
    totals = dict(sorted(shard_stats.groupBy("part").agg(F.sum("n_tokens")).collect()))
    partition_offsets = pa.table(
        [list(totals), list(accumulate(totals.values(), initial=0))[:-1]],
        ["part", "origin"],
    )
    joined_df = shard_stats.join(
        spark.createDataFrame(partition_offsets, "part bigint, origin bigint"), "part"
    )
    manifest = joined_df.selectExpr(
        "file", "origin + before AS start", "n_tokens", "n_documents"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's ``file``, ``start`` (its first position), ``n_tokens`` and ``n_documents``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

    def read_documents(shard: TokenShard, shard_start: int) -> Iterator[Columns]:
        for rows, ids in Texts(shard.ids().view(np.uint8), 4 * shard.offsets).blocks(
            BLOCK_BYTES
        ):
            yield {
                "doc_id": shard.doc_ids[rows],
                "start": shard_start + shard.offsets[rows],
                "n_tokens": ids.lengths // 4,
                "ids": ids.to_arrow().cast(pa.binary()),
            }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _map_shards(read_manifest(spark, path), path, read_documents, schema)


def count_tokens(
    spark: SparkSession, path: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Return the ``count`` of each ``token_id`` in positions ``[start, end)``, using only rank queries."""

    def count_in_shard(shard: TokenShard, shard_start: int) -> Iterator[Columns]:
        counts = shard.counts(
            max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
        )
        yield {
            "token_id": shard.alphabet[counts > 0].astype(np.int32),
            "count": counts[counts > 0],
        }

    overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
    shard_counts = _map_shards(
        read_manifest(spark, path).filter(overlaps),
        path,
        count_in_shard,
        "token_id int, count bigint",
    )
    return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))


def locate_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Return the corpus ``position``, ``doc_id`` and in-document ``offset`` of each occurrence of a token."""

    def find_occurrences(shard: TokenShard, shard_start: int) -> Iterator[Columns]:
        positions = shard.occurrences(token_id)
        doc_idx = parent_indices_at(shard.offsets, positions)
        offset = positions - shard.offsets[doc_idx]
        yield {
            "position": shard_start + positions,
            "doc_id": shard.doc_ids.take(doc_idx),
            "offset": offset,
        }

    schema = "position bigint, doc_id bigint, offset bigint"
    return _map_shards(read_manifest(spark, path), path, find_occurrences, schema)


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    distribute_library(spark)
    folder = str(Folder(spark, path))

    def lookup_in_shard(group: pa.Table) -> pa.Table:
        shard = _load_shard(folder, group["file"][0].as_py())
        ids = shard.at(group["position"].to_numpy() - group["start"].to_numpy())
        return pa.table(
            {"position": group["position"], "token_id": ids.astype(np.int32)}
        )

    first, last = (
        expr(f"({bound}) div {_POSITIONS_PER_RANGE}")
        for bound in ("start", "start + n_tokens - 1")
    )
    ranges = read_manifest(spark, path).withColumn(
        "range", explode(sequence(first, last))
    )
    distinct_df = positions.select(col("position").cast("bigint")).distinct()
    joined_df = distinct_df.withColumn(
        "range", expr(f"position div {_POSITIONS_PER_RANGE}")
    ).join(ranges, "range")
    matched_df = joined_df.filter("position >= start AND position < start + n_tokens")
    return matched_df.groupBy("file").applyInArrow(
        lookup_in_shard, "position bigint, token_id int"
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary[LibraryEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[TokenShard]:
    doc_ids, lengths, tokens = [], [], []
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks(
            min(ENCODING_BLOCK_BYTES, 4 * shard_tokens)
        ):
            ids, offsets = vocabulary.load().encode(texts)
            doc_ids.append(batch["doc_id"].take(np.arange(rows.start, rows.stop)))
            lengths.append(np.diff(offsets) + 1)
            tokens.append(np.insert(ids, offsets[1:], end_id))
            if sum(map(len, tokens)) >= shard_tokens:
                yield TokenShard.build(
                    pa.concat_arrays(doc_ids),
                    np.concatenate(lengths),
                    np.concatenate(tokens),
                )
                doc_ids, lengths, tokens = [], [], []
    if tokens:
        yield TokenShard.build(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )


def _map_shards(
    manifest: DataFrame,
    path: str,
    func: Callable[[TokenShard, int], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard in the manifest, passing the shard and its start position."""
    spark = manifest.sparkSession
    distribute_library(spark)
    folder = str(Folder(spark, path))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from map(
                    pa.record_batch,
                    func(_load_shard(folder, entry["file"]), entry["start"]),
                )

    return manifest.repartition(manifest.count() // _FILES_PER_TASK + 1).mapInArrow(
        read_partition, schema
    )


def _load_shard(folder: str, name: str) -> TokenShard:
    with files.open_random_access(f"{folder}/{name}") as stream:
        return TokenShard.parse(stream.read())
