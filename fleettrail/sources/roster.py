"""The roster: a headerless CSV file whose first field is the ID of a vehicle to fetch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
)

from fleettrail.runtime.files import Folder
from fleettrail.schemas import ROSTER_LINES_SCHEMA
from fleettrail.sources.dataset import is_parquet_table
from fleettrail.sources.lines import read_lines

log = logging.getLogger(__name__)

# Group 1 captures the quoted part of the first field; group 2 captures the rest, up to the comma.
_FIRST_FIELD_PATTERN = r'\A(?:"((?:[^"]++|"")*+)"?)?([^,]*)'
_PADDING_PATTERN = r"(?U)\A\s+|\s+\z"


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read vehicle IDs from a roster file or its Parquet capture. A missing path yields no rows."""
    exists = Folder(spark, path).exists()
    if not exists:
        log.error("roster not found: %s", path)
    if exists and is_parquet_table(path):
        return parse_roster_ids(
            spark.read.schema(ROSTER_LINES_SCHEMA).parquet(str(path))
        )
    return parse_roster_ids(read_lines(spark, [str(path)] if exists else []))


def parse_roster_ids(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``requested_id`` for each line with a non-empty vehicle ID.

    IDs are kept as strings to preserve leading zeros, and are not deduplicated.
    """
    quoted_part = replace(
        regexp_extract("line", _FIRST_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    first_field = concat(quoted_part, regexp_extract("line", _FIRST_FIELD_PATTERN, 2))
    requested_id = regexp_replace(first_field, _PADDING_PATTERN, "").alias(
        "requested_id"
    )
    return lines.select("line_no", requested_id).filter(col("requested_id") != "")
