"""The raw archive: one JSON line per message, partitioned by local arrival day.

The archiver writes ``arrival_day=YYYYMMDD/`` partitions with lines like ``{"seq":7,"record":{...}}``.
The envelope preserves arrival order when multiple tasks write the same day. A message that is not
a JSON object is stored losslessly as the JSON string ``"base64:..."``.

The reader also supports legacy archives (one ``<name>_YYYYMMDD.json`` file per day, with one
unwrapped record per line), Parquet captures of those files, and quarantine tables.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from fleettrail.functions.clock import SERVICE_ZONE, day_key
from fleettrail.functions.json_text import object_fields, utf8_text
from fleettrail.operators.readings import has_payload
from fleettrail.runtime.files import Folder
from fleettrail.schemas import ARCHIVE_LINES_SCHEMA
from fleettrail.sources.dataset import is_parquet_table
from fleettrail.sources.lines import read_lines

_DAILY_FILE_PATTERN = r"(\d{8})\.json(?:\.gz|\.bz2)?$"
_SEQ_FIELD = '{"seq":'
_RECORD_FIELD = ',"record":'


@dataclass(frozen=True)
class Days:
    """An inclusive range of ``YYYYMMDD`` days. An omitted bound leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        for day in (self.first, self.last):
            if day is not None and not re.fullmatch(r"\d{8}", day):
                raise ValueError(f"a day is written as YYYYMMDD: {day!r}")

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def include(self, day: Column) -> Column:
        """Return a predicate that tests whether ``day`` is in range and allows partition pruning."""
        on_or_after_first = day >= self.first if self.first else lit(True)
        on_or_before_last = day <= self.last if self.last else lit(True)
        return on_or_after_first & on_or_before_last


def build_archive_entries(messages: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Return ``arrival_day`` and the serialized archive line for each non-empty message."""
    payload_text = utf8_text(col("payload"))
    base64_payload = concat(lit('"base64:'), base64("payload"), lit('"'))
    record = when(object_fields(payload_text, ()).isNotNull(), payload_text).otherwise(
        base64_payload
    )
    # Line breaks are insignificant whitespace in valid JSON and base64, so they are safe to strip.
    single_line = replace(replace(record, lit("\n")), lit("\r"))
    seq = col("seq").cast("string")
    return messages.filter(has_payload()).select(
        day_key(col("arrived_at"), zone).alias("arrival_day"),
        concat(lit(_SEQ_FIELD), seq, lit(_RECORD_FIELD), single_line, lit("}")).alias(
            "value"
        ),
    )


def read_archive(spark: SparkSession, path: str, days: Days = Days()) -> DataFrame:
    """Read any supported archive layout as ``seq``, ``file_name``, ``line`` and ``arrival_day``.

    ``file_name`` identifies the daily file, and ``seq`` orders the lines within it.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"archive not found: {path}")
    partition_columns = {name.partition("=")[0] for name in folder.names()}
    if "arrival_day" in partition_columns:
        lines = _read_day_folders(spark, folder)
    elif "commit" in partition_columns:
        quarantined_lines = spark.read.schema(
            f"{ARCHIVE_LINES_SCHEMA}, arrival_day string"
        ).parquet(str(path))
        lines = quarantined_lines.drop("commit")
    elif is_parquet_table(path):
        lines = _with_arrival_day(
            spark.read.schema(ARCHIVE_LINES_SCHEMA).parquet(str(path))
        )
    else:
        lines = _with_arrival_day(_read_daily_files(spark, folder, days))
    return lines.filter(days.include(col("arrival_day")))


def _read_day_folders(spark: SparkSession, folder: Folder) -> DataFrame:
    seq_prefix = substring_index("value", ",", 1)
    record_start = length(seq_prefix) + len(_RECORD_FIELD) + 1
    return (
        spark.read.schema("value string, arrival_day string")
        .text(str(folder))
        .select(
            substring_index(seq_prefix, ":", -1).cast("bigint").alias("seq"),
            concat(lit("arrival_day="), "arrival_day").alias("file_name"),
            col("value")
            .substr(record_start, length("value") - record_start)
            .alias("line"),
            "arrival_day",
        )
    )


def _read_daily_files(spark: SparkSession, folder: Folder, days: Days) -> DataFrame:
    matches = (re.search(_DAILY_FILE_PATTERN, path) for path in folder.paths())
    lines = read_lines(
        spark, [match.string for match in matches if match and match[1] in days]
    )
    return lines.select(col("line_no").alias("seq"), "file_name", "line")


def _with_arrival_day(lines: DataFrame) -> DataFrame:
    day = regexp_extract("file_name", _DAILY_FILE_PATTERN, 1)
    return lines.withColumn("arrival_day", nullif(day, lit("")))
