"""Readers for a data directory of fleet captures and the fact table, each stored as ``<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleettrail import schemas
from fleettrail.runtime.files import Folder

log = logging.getLogger(__name__)

TABLES = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINES_SCHEMA,
    "breadcrumb_history": schemas.FACTS_SCHEMA,
    "readings": schemas.RAW_READINGS_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILES_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "vehicle_roster": schemas.ROSTER_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def is_parquet_table(path: str) -> bool:
    """Return whether a path refers to a Parquet capture rather than the raw source files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_portion: int | None = None
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream, oldest files first."""
    if not Folder(spark, path).exists():
        log.warning("there is nothing to read at %s yet", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_portion:
        reader = reader.option("maxFilesPerTrigger", files_per_portion)
    # Use a glob so the path can also be a single file or a directory that does not exist yet.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
