"""A two-level index from URL keys to record locations in an archive.

Entries are sorted by key and range-partitioned into parts. Each part has a data file of gzip blocks of
``key file offset length`` lines, and a sparse index with the first key and byte range of each block.
A lookup binary-searches the sparse index and reads only the matching blocks. The Parquet table
``parts`` lists the parts with their first and last keys.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode

from fleettrail.llm import files
from fleettrail.llm.tasks import iter_rows
from fleettrail.runtime import task_files
from fleettrail.runtime.files import Folder
from fleettrail.runtime.library import distribute_library

BLOCK_ENTRIES = 1000

_PARTS_SCHEMA = "name string, first_key binary, last_key binary"
_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_LOCATIONS_PER_BATCH = 10_000
# The parts table is sent to every task, so its keys are truncated to this length.
_PART_KEY_BYTES = 200


def write_index(
    entries: DataFrame, index_dir: str, block_entries: int = BLOCK_ENTRIES
) -> None:
    """Index stored rows of ``key``, ``file``, ``offset`` and ``length``. Keys must not contain whitespace.

    Also sorting by location avoids skew by spreading the captures of a hot URL across several parts.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            " ".join(map(str, entry.values())).encode() for entry in iter_rows(batches)
        )
        blocks = batched(lines, block_entries)
        if not (first_block := next(blocks, None)):
            return
        part_name = files.new_file_name("index", "")
        offset = 0
        part_path = f"{index_dir}/{part_name}"
        with task_files.create(f"{part_path}.cdx.gz") as data_file, task_files.create(
            f"{part_path}.idx"
        ) as index_file:
            for block in chain([first_block], blocks):
                length = data_file.write(
                    gzip.compress(b"\n".join([*block, b""]), 6, mtime=0)
                )
                index_file.write(b"%s %d %d\n" % (_parse_key(block[0]), offset, length))
                offset += length
        first_key = _parse_key(first_block[0])
        last_key = _parse_key(block[-1])
        if len(last_key) > _PART_KEY_BYTES:
            last_key = last_key[:_PART_KEY_BYTES] + b"\xff"
        yield pa.record_batch(
            {
                "name": [part_name],
                "first_key": [first_key[:_PART_KEY_BYTES]],
                "last_key": [last_key],
            }
        )

    distribute_library(entries.sparkSession)
    sorted_entries = entries.select("key", "file", "offset", "length").orderBy(
        "key", "file", "offset"
    )
    sorted_entries.mapInArrow(write_part, _PARTS_SCHEMA).write.parquet(
        f"{index_dir}/parts"
    )


def find_record_locations(key_ranges: DataFrame, path: str) -> DataFrame:
    """Return ``file``, ``offset`` and ``length`` of the entries in each range ``low <= key < high``."""
    spark = key_ranges.sparkSession
    distribute_library(spark)
    index_dir = str(Folder(spark, path))
    # Safe to collect: one small row per partition of the indexing job. Part names sort in key order.
    parts = sorted(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{index_dir}/parts").collect()
    )
    part_names, first_keys, last_keys = zip(*parts) if parts else ((), (), ())

    @arrow_udf("array<string>")
    def find_overlapping_parts(
        lower_bounds: pa.Array, upper_bounds: pa.Array
    ) -> pa.Array:
        bounds = zip(lower_bounds.to_pylist(), upper_bounds.to_pylist())
        matches = [
            part_names[bisect_left(last_keys, low) : bisect_left(first_keys, high)]
            for low, high in bounds
        ]
        return pa.array(matches, pa.list_(pa.string()))

    def search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_name, lookups in groupby(
            iter_rows(batches), lambda lookup: lookup["part"]
        ):
            for locations in batched(
                _search_part(f"{index_dir}/{part_name}", lookups), _LOCATIONS_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*locations)), schema=_LOCATION_SCHEMA)

    lookups = key_ranges.select(
        col("low").cast("binary"), col("high").cast("binary")
    ).distinct()
    part_lookups = lookups.withColumn(
        "part", explode(find_overlapping_parts.asNondeterministic()("low", "high"))
    )
    sorted_lookups = part_lookups.repartition("part").sortWithinPartitions(
        "part", "low"
    )
    return sorted_lookups.mapInArrow(
        search_parts, "file string, offset bigint, length bigint"
    )


def _search_part(
    part_path: str, lookups: Iterator[dict]
) -> Iterator[tuple[str, int, int]]:
    with files.open_random_access(f"{part_path}.idx") as index_file:
        first_keys, offsets, lengths = zip(
            *(line.split(b" ") for line in index_file.read().splitlines())
        )
    with files.open_random_access(f"{part_path}.cdx.gz") as data_file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[bytes]:
            return gzip.decompress(
                data_file.read_at(int(lengths[block_id]), int(offsets[block_id]))
            ).splitlines()

        for lookup in lookups:
            low, high = lookup["low"], lookup["high"]
            for block_id in range(
                max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
            ):
                lines = read_block(block_id)
                for line in lines[
                    bisect_left(lines, low, key=_parse_key) : bisect_left(
                        lines, high, key=_parse_key
                    )
                ]:
                    _, file, offset, length = line.split(b" ")
                    yield file.decode(), int(offset), int(length)


def _parse_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]
