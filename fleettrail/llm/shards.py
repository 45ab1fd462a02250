"""Partition a corpus into shards of bounded size and find keys that occur in multiple shards.

Most of a corpus is unique, so shards first exchange 64-bit keys, and only text with a duplicate key
is shuffled further. Each shard deduplicates its keys before sending them, which limits skew: even
a passage found in a third of all documents produces at most one entry per shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.llm.arrays import (
    is_in_duplicate_run,
    merge_spans_by_group,
    is_run_start,
    run_offsets,
    mix64,
)
from fleettrail.llm.tasks import utf8_bytes
from fleettrail.llm.text import Texts
from fleettrail.operators.frames import get_shuffle_partitions
from fleettrail.runtime.library import distribute_library

SHARD_BYTES = 8 << 20

_SHARDS_PER_TASK = 4
_MESSAGE_SCHEMA = "sender int, receiver int, records binary"


@dataclass(frozen=True)
class Shards:
    """Rows of ``shard``, ``row``, ``doc_id`` and binary ``text``, shuffled once for all passes of a query."""

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def deal(cls, docs: DataFrame, row_key: str) -> "Shards":
        """Hash-partition documents by a unique key, which also spreads duplicates across shards."""
        rows = docs.select(
            col(row_key).alias("row"), "doc_id", utf8_bytes("text").alias("text")
        )
        total_bytes = rows.agg(F.sum(length("text") + 16)).first()[0] or 0
        shuffle_partitions = get_shuffle_partitions(docs.sparkSession)
        n_shards = max(
            _SHARDS_PER_TASK * shuffle_partitions, total_bytes // SHARD_BYTES
        )
        n_tasks = n_shards // _SHARDS_PER_TASK
        distribute_library(docs.sparkSession)
        return cls(
            rows.withColumn("shard", _assign_shard("row", n_shards)).repartition(
                n_tasks, "shard"
            ),
            n_shards,
            n_tasks,
        )

    def address(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column identifying the shard that holds each ``row``."""
        return df.withColumn("shard", _assign_shard("row", self.count))

    def common_keys(
        self,
        build_records: Callable[[Texts], np.ndarray],
        transform_matches: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Return packed records per ``shard`` whose key also occurs in another shard; see :func:`unpack_records`.

        ``build_records`` returns a shard's records as a structured array with distinct values of ``key``.
        ``transform_matches`` may modify records before they are returned. It receives all records of a key together.
        """
        record_dtype = build_records(Texts.of(pa.array([], pa.binary()))).dtype
        n_buckets = self.tasks

        def partition_keys(shard: pa.Table) -> pa.Table:
            records = build_records(Texts.of(shard.sort_by("row")["text"]))
            return _pack_messages(
                shard["shard"][0].as_py(), mix64(records["key"]) % n_buckets, records
            )

        def match_keys(messages: pa.Table) -> pa.Table:
            payloads = Texts.of(messages["records"])
            records = payloads.data.view(record_dtype)
            senders = np.repeat(
                messages["sender"].to_numpy(), payloads.lengths // record_dtype.itemsize
            )
            order = np.argsort(records["key"])
            matches = order[is_in_duplicate_run(is_run_start(records["key"][order]))]
            return _pack_messages(
                messages["receiver"][0].as_py(),
                senders[matches],
                transform_matches(records[matches]),
            )

        requests = self.rows.groupBy("shard").applyInArrow(
            partition_keys, _MESSAGE_SCHEMA
        )
        responses = requests.groupBy("receiver").applyInArrow(
            match_keys, _MESSAGE_SCHEMA
        )
        return responses.select(col("receiver").alias("shard"), "records")

    def visit(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard's rows, sorted by ``row``, with its ``messages`` and apply ``func``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_shard(shard: pa.Table, shard_messages: pa.Table) -> pa.Table:
            batches = [
                batch.cast(arrow_schema)
                for batch in func(shard.sort_by("row"), shard_messages)
            ]
            return pa.Table.from_batches(batches, arrow_schema)

        # Assign new column ids to avoid ambiguous references, since the messages derive from the same rows.
        shards = self.rows.toDF(*self.rows.columns).groupBy("shard")
        return shards.cogroup(messages.groupBy("shard")).applyInArrow(
            process_shard, schema
        )


def unpack_records(messages: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in the messages received by one shard."""
    return Texts.of(messages["records"]).data.view(record_dtype)


def merge_row_spans(
    row_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans per row and return them as ``row``, ``start`` and ``end``."""
    unique_keys, group_ids = np.unique(row_keys, return_inverse=True)
    group_ids, starts, ends = merge_spans_by_group(group_ids, starts, ends)
    return pa.record_batch(
        {"row": unique_keys[group_ids], "start": starts, "end": ends}
    )


def _assign_shard(row_key: str, n_shards: int) -> Column:
    return pmod(xxhash64(row_key), lit(n_shards)).cast("int")


def _pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack records into one binary message per receiver, avoiding the overhead of a row per record."""
    order = np.argsort(receivers)
    offsets = run_offsets(is_run_start(receivers[order]))
    payloads = Texts(records[order].view(np.uint8), offsets * records.itemsize)
    return pa.table(
        {
            "sender": np.full(len(payloads), sender, np.int32),
            "receiver": receivers[order[offsets[:-1]]].astype(np.int32),
            "records": payloads.to_arrow().cast(pa.binary()),
        }
    )
