"""Write web pages to WARC archives, deduplicating large payloads, and look them up by URL.

An archive folder contains ``records/*.warc.gz`` and an index (see :mod:`fleettrail.llm.capture_index`).
All reads use the index to fetch only the byte ranges of matching records.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.llm import files
from fleettrail.llm.arrays import chunk_by_size
from fleettrail.llm.capture_index import (
    BLOCK_ENTRIES,
    find_record_locations,
    write_index,
)
from fleettrail.llm.tables import materialise, with_row_key
from fleettrail.llm.tasks import BLOCK_BYTES, iter_rows, utf8_bytes
from fleettrail.llm.urls import host_labels, url_key, normalize_whitespace
from fleettrail.llm.warc_records import (
    PLACEHOLDER_URI,
    build_capture_record,
    build_warcinfo_record,
    parse_capture,
    record_id,
)
from fleettrail.operators.frames import get_shuffle_partitions
from fleettrail.runtime import task_files
from fleettrail.runtime.files import Folder
from fleettrail.runtime.library import distribute_library

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# A revisit has a null ``payload``; ``refers_to`` is the page ID of the response that stores it.
CAPTURES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp, record_type string, record_id string,"
    " payload_bytes bigint, payload_digest string, payload binary,"
    " refers_to bigint, refers_to_url string, refers_to_record string"
)

_ENTRIES_PER_BATCH = 10_000
_READ_RANGE_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_entries: int = BLOCK_ENTRIES,
) -> None:
    """Write an indexed archive to a new folder, one record per (``page_id``, ``url``, ``html``) row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as the response and its duplicates as revisits. Smaller payloads are always written as responses.

    A null ``html`` becomes an empty payload, and a null or blank URL is read back as null. The record
    date comes from the ``fetched_at`` timestamp column, falling back to the write time. Every row
    produces a record, including duplicate rows. During deduplication, null IDs rank highest, and only
    one of the rows sharing an ID and payload becomes the response. Other columns are ignored. Empty
    input produces an archive with no files.
    """
    spark = pages.sparkSession
    distribute_library(spark)
    folder = task_files.create_output_folder(spark, path, "records", "index")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_rows(batches)
        for first_record in records:
            for entries in batched(
                _write_file(folder, first_record, records, file_bytes),
                _ENTRIES_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(list(entries))

    planned_records = _plan_records(pages, min_revisit_bytes)
    index_entries = planned_records.mapInArrow(
        write_files, "key string, file string, offset bigint, length bigint"
    )
    write_index(materialise(index_entries), folder, block_entries)


def fetch_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return the captures whose URL key matches any input ``url``, once each. See ``CAPTURES_SCHEMA``."""
    key = url_key(col("url"))
    return _read(
        urls.select(key.alias("low"), concat(key, lit("\0")).alias("high")), path
    )


def fetch_domain(spark: SparkSession, path: str, domain: str) -> DataFrame:
    """Return all captures for a host and its subdomains, on any port."""
    host = array_join(host_labels(lit(domain)), ",")
    key_ranges = [
        struct(
            concat(host, lit(sep)).alias("low"),
            concat(host, lit(chr(ord(sep) + 1))).alias("high"),
        )
        for sep in "),:"
    ]
    return _read(spark.range(1).select(inline(array(*key_ranges))), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return all captures in the archive."""
    return _read(
        spark.range(1).select(lit(b"").alias("low"), lit(b"\xff").alias("high")), path
    )


def resolve_revisit_payloads(captures: DataFrame, path: str) -> DataFrame:
    """Fill each revisit's ``payload`` from its referenced response, which need not be in ``captures``."""
    referenced_urls = captures.where("record_type = 'revisit'").select(
        col("refers_to_url").alias("url")
    )
    responses = fetch_captures(referenced_urls, path).selectExpr(
        "record_id AS refers_to_record", "payload AS original"
    )
    revisits = captures.where("record_type = 'revisit'").join(
        responses, "refers_to_record"
    )
    resolved_revisits = revisits.withColumn("payload", col("original")).drop("original")
    return captures.where("record_type != 'revisit'").unionByName(resolved_revisits)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per WARC record. Revisits have ``original`` set and a null ``payload``."""
    has_fetched_at = dict(pages.dtypes).get("fetched_at") == "timestamp"
    fetched_at = coalesce(
        col("fetched_at") if has_fetched_at else lit(None), lit(datetime.now(UTC))
    )
    keyed_pages, row_key = with_row_key(
        pages.select("page_id", "url", "html", fetched_at.alias("date")),
        "page_id",
        "html",
    )
    target_uri = coalesce(
        nullif(normalize_whitespace(col("url")), lit("")), lit(PLACEHOLDER_URI)
    )
    page_metadata = struct(
        col(row_key).alias("row"),
        "page_id",
        target_uri.alias("url"),
        unix_seconds("date").alias("date"),
    )
    records = keyed_pages.select(
        page_metadata.alias("page"),
        url_key(col("url")).alias("key"),
        utf8_bytes("html").alias("payload"),
    )
    records = records.withColumns(
        {"payload_bytes": F.length("payload"), "content": sha2("payload", 256)}
    )

    large_records = records.where(col("payload_bytes") >= min_revisit_bytes)
    groups = large_records.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    # Materialize so Spark knows the table size and only shuffles the pages if many payloads are duplicated.
    originals = materialise(groups.where("copies > 1").drop("copies"))
    is_revisit = col("original.row") != col("page.row")
    return records.join(originals, "content", "left").select(
        "key",
        "page",
        "payload_bytes",
        F.sha1("payload").alias("sha1"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )


def _write_file(
    folder: str, first_record: dict, records: Iterator[dict], file_bytes: int
) -> Iterator[dict]:
    """Write records until the file reaches ``file_bytes``, yielding an index entry for each."""
    file_name = files.new_file_name("records", ".warc.gz")
    with task_files.create(f"{folder}/{file_name}") as stream:
        offset = stream.write(
            build_warcinfo_record(
                record_id(folder, file_name),
                _format_warc_date(first_record["page"]),
                file_name.partition("/")[2],
            )
        )
        for record in chain([first_record], records):
            payload_args = (
                record[field] for field in ("payload_bytes", "sha1", "payload")
            )
            length = stream.write(
                build_capture_record(_header_fields(folder, record), *payload_args)
            )
            yield {
                "key": record["key"],
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= file_bytes:
                break


def _header_fields(folder: str, record: dict) -> dict[str, object]:
    page = record["page"]
    original = record["original"]
    fields = {
        "WARC-Record-ID": record_id(folder, page["row"]),
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": page["url"],
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Refers-To": record_id(folder, original["row"]),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return fields


def _format_warc_date(page: dict) -> str:
    return datetime.fromtimestamp(page["date"], UTC).isoformat().replace("+00:00", "Z")


def _read(key_ranges: DataFrame, path: str) -> DataFrame:
    folder = str(Folder(key_ranges.sparkSession, path))
    schema = to_arrow_schema(StructType.fromDDL(CAPTURES_SCHEMA))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(batch["length"].to_numpy(), BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(_read_captures_at_offsets(folder, batch[chunk].to_pylist())),
                    schema,
                )

    # Partition by byte range so adjacent records share a task and large files are split across tasks.
    offset_bucket = expr(f"offset div {_READ_RANGE_BYTES}")
    locations = find_record_locations(key_ranges, path).repartition(
        get_shuffle_partitions(key_ranges.sparkSession), "file", offset_bucket
    )
    return locations.sortWithinPartitions("file", "offset").mapInArrow(
        read_ranges, CAPTURES_SCHEMA
    )


def _read_captures_at_offsets(folder: str, locations: list[dict]) -> Iterator[dict]:
    for file_name, file_locations in groupby(
        locations, lambda location: location["file"]
    ):
        with files.open_random_access(f"{folder}/{file_name}") as stream:
            for location in file_locations:
                yield _parse_capture_row(
                    stream.read_at(location["length"], location["offset"])
                )


def _parse_capture_row(gzip_member: bytes) -> dict:
    fields, payload_bytes, sha1, payload = parse_capture(gzip_member)
    headers = {
        name: value for name, value in fields.items() if value != PLACEHOLDER_URI
    }
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers.get("WARC-Target-URI"),
        "fetched_at": datetime.fromisoformat(headers["WARC-Date"]),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "payload_bytes": payload_bytes,
        "payload_digest": sha1,
        "payload": payload,
        "refers_to": refers_to,
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
        "refers_to_record": headers.get("WARC-Refers-To"),
    }
