"""Snapshots: saved vehicle service responses, one JSON document per vehicle and fetch.

A snapshot's path is ``breadcrumb_data_<day>/vehicle_<id>_<day>_<time>.json``. A large fleet would
produce millions of small files, so :func:`write_snapshots` stores path and content as Parquet rows,
partitioned by fetch day. Standalone files at those paths can also be read, and
:func:`write_snapshot_files` writes them for tools that expect plain JSON.
"""

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from fleettrail.functions.clock import SERVICE_ZONE, day_key, second_key
from fleettrail.functions.json_text import utf8_text
from fleettrail.operators.frames import union_all
from fleettrail.runtime import task_files
from fleettrail.runtime.files import Folder
from fleettrail.runtime.library import distribute_library
from fleettrail.schemas import SNAPSHOT_FILES_SCHEMA
from fleettrail.sources.archive import Days
from fleettrail.sources.dataset import is_parquet_table

SNAPSHOTS_SCHEMA = f"{SNAPSHOT_FILES_SCHEMA}, requested_id string, response_id bigint, fetch_day string"

# Rewriting a path retains its older versions. Newer versions are flagged with is_replacement.
_STORE_SCHEMA = f"fetched_at timestamp, is_replacement boolean, {SNAPSHOTS_SCHEMA}"
_DAY_FOLDER_PATTERN = r"breadcrumb_data_(\d{8})"
_SNAPSHOT_PATH_PATTERN = rf"\A{_DAY_FOLDER_PATTERN}/vehicle[^/]*\.json\z"


def snapshot_path(
    requested_id: Column, fetched_at: Column, zone: str = SERVICE_ZONE
) -> Column:
    """Build a snapshot path from the vehicle ID and the local fetch time."""
    day = day_key(fetched_at, zone)
    timestamp = second_key(fetched_at, zone)
    return format_string(
        "breadcrumb_data_%s/vehicle_%s_%s.json", day, requested_id, timestamp
    )


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Upsert ``SNAPSHOTS_SCHEMA`` rows and their ``fetched_at`` into the store. Expects one row per path.

    An existing snapshot is superseded by a later fetch, with ties broken by the higher ``response_id``.
    """
    spark = snapshots.sparkSession
    updates = snapshots.withColumn("is_replacement", lit(False))
    if Folder(spark, path).exists():
        days = Days(*snapshots.agg(F.min("fetch_day"), F.max("fetch_day")).first())
        updates = snapshots.join(
            _newest(_read_stored_versions(spark, path, days)), "path", "left"
        )
        updates = updates.filter(isnull("newest") | (_version() > col("newest")))
        updates = updates.withColumn("is_replacement", isnotnull("newest"))
    writer = (
        updates.select(*StructType.fromDDL(_STORE_SCHEMA).names)
        .hint("rebalance", "fetch_day")
        .write
    )
    writer.mode("append").partitionBy("fetch_day").parquet(str(path))


def read_snapshot_store(
    spark: SparkSession, path: str, days: Days = Days()
) -> DataFrame:
    """Return the latest version of each path written by :func:`write_snapshots`."""
    versions = _read_stored_versions(spark, path, days)
    if not (replacements := versions.filter("is_replacement")).isEmpty():
        versions = versions.join(_newest(replacements), "path", "left")
        versions = versions.filter(isnull("newest") | (_version() == col("newest")))
    return versions.select(*StructType.fromDDL(SNAPSHOTS_SCHEMA).names)


def read_snapshots(spark: SparkSession, path: str, days: Days = Days()) -> DataFrame:
    """Read snapshots from a directory or Parquet capture as ``path``, ``content`` and ``fetch_day``.

    Backups, nested directories and unrelated files are ignored. A missing directory yields no rows.
    """
    folder = Folder(spark, path)
    source_dfs = [spark.sql("SELECT '' AS path, '' AS content LIMIT 0")]
    names = folder.names()
    if any(name.startswith("fetch_day=") for name in names):
        source_dfs.append(
            read_snapshot_store(spark, path, days).select("path", "content")
        )
    elif names and is_parquet_table(path):
        source_dfs.append(spark.read.schema(SNAPSHOT_FILES_SCHEMA).parquet(str(path)))
    matches = (re.fullmatch(_DAY_FOLDER_PATTERN, name) for name in names)
    if day_dirs := [
        f"{folder}/{match.string}" for match in matches if match and match[1] in days
    ]:
        source_dfs.append(_read_snapshot_files(spark, day_dirs))
    files = union_all(source_dfs).withColumn(
        "fetch_day", regexp_extract("path", _SNAPSHOT_PATH_PATTERN, 1)
    )
    return files.filter((col("fetch_day") != "") & days.include(col("fetch_day")))


def write_snapshot_files(snapshots: DataFrame, path: str) -> None:
    """Write each snapshot's ``content`` as a UTF-8 file at its ``path``, in a new or empty directory.

    Tasks write the files without a shuffle, and task retries are idempotent. Rows without a valid
    snapshot path are skipped, which prevents path traversal. Null content produces an empty file.
    If several rows share a path, an arbitrary one is kept.
    """
    spark = snapshots.sparkSession
    files = snapshots.select("path", "content").filter(
        col("path").rlike(_SNAPSHOT_PATH_PATTERN)
    )
    # Safe to collect: there is only one directory name per fetch day.
    day_dirs = files.select(substring_index("path", "/", 1)).distinct().collect()
    output_dir = task_files.create_output_folder(
        spark, path, *(name for (name,) in day_dirs)
    )

    def write_file(snapshot: Row) -> None:
        with task_files.create(f"{output_dir}/{snapshot.path}") as stream:
            stream.write((snapshot.content or "").encode())

    distribute_library(spark)
    files.foreach(write_file)


def _read_stored_versions(spark: SparkSession, path: str, days: Days) -> DataFrame:
    versions = (
        spark.read.schema(_STORE_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(str(path))
    )
    return versions.filter(days.include(col("fetch_day")))


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("path").agg(F.max(_version()).alias("newest"))


def _version() -> Column:
    return struct("fetched_at", "response_id")


def _read_snapshot_files(spark: SparkSession, day_dirs: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "vehicle*.json")
    return reader.load(day_dirs).select(
        substring_index("path", "/", -2).alias("path"),
        utf8_text(col("content")).alias("content"),
    )
