"""Jobs that merge daily archive files into keyed tables.

Both merges are idempotent and independent of file order.
An interrupted job can safely be rerun.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    some,
    sort_array,
    struct,
    when,
)

from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.plans.load import validate_archive
from fleettrail.runtime.scratch import materialize, materialize_table, scratch_scope
from fleettrail.schemas import FACT_COLUMNS, FACTS_SCHEMA
from fleettrail.sinks.tables import DailyTable, KeyedTable, TripTable

log = logging.getLogger(__name__)

_FACT_KEY = ("trip_id", "tstamp")
_TRIP_KEY = ("trip_id", "vehicle_id")
_TRIP_STATS_SCHEMA = (
    "readings bigint, first_tstamp timestamp_ntz, last_tstamp timestamp_ntz"
)
# Default home_day partition for a trip that has no timestamps when it is first inserted.
_UNDATED = date(1970, 1, 1)


@dataclass(frozen=True)
class MergeReport:
    """Counts of valid rows merged, and of those stored separately because their timestamp key is null."""

    merged: int
    set_aside: int


def keyed_fact_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the fact table keyed by trip and timestamp, with archive lineage for position and speed."""
    lineage_schema = "file_name string, seq bigint, speed_origin struct<file_name: string, seq: bigint>"
    return DailyTable(
        spark, path, f"{FACTS_SCHEMA}, {lineage_schema}", _FACT_KEY, dated_by="tstamp"
    )


def untimed_fact_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of valid rows without a timestamp, keyed by archive file and line."""
    return KeyedTable(
        spark,
        path,
        f"file_name string, seq bigint, {FACTS_SCHEMA}",
        ("file_name", "seq"),
    )


def trip_table(spark: SparkSession, path: str) -> TripTable:
    """Return the table keyed by trip and vehicle, partitioned by a ``home_day`` fixed at first insert.

    ``shares`` holds the partial aggregates from each archive file.
    """
    schema = (
        f"trip_id bigint, vehicle_id bigint, {_TRIP_STATS_SCHEMA}, first_file string, last_file string, "
        f"home_day date, shares array<struct<file_name string, {_TRIP_STATS_SCHEMA}>>"
    )
    return TripTable(spark, path, schema, _TRIP_KEY, dated_by="home_day")


def merge_facts(
    lines: DataFrame,
    target: DailyTable,
    untimed_target: KeyedTable,
    rules: RuleSet = STANDARD_RULES,
) -> MergeReport:
    """Upsert each file's valid readings by trip and timestamp, keeping the latest position and non-null speed."""
    valid_rows = (
        validate_archive(lines, rules)
        .filter("kept")
        .select("file_name", "seq", *FACT_COLUMNS)
    )
    valid_rows = materialize_table(valid_rows, "file_name")
    untimed_target.upsert(valid_rows.filter("tstamp IS NULL"))
    lineage = struct("file_name", "seq")
    candidates = valid_rows.filter("tstamp IS NOT NULL").withColumn(
        "speed_origin", when(col("speed").isNotNull(), lineage)
    )
    for incoming in _split_by_file(candidates):
        existing = target.beside(incoming).withColumn("is_new", lit(False))
        versions = incoming.withColumn("is_new", lit(True)).unionByName(existing)
        merged = versions.groupBy(*_FACT_KEY).agg(
            F.max(struct("file_name", "seq", "latitude", "longitude")).alias(
                "position"
            ),
            F.max(struct("speed_origin", "speed")).alias("motion"),
            some("is_new").alias("touched"),
        )
        target.upsert(
            merged.filter("touched").select(*_FACT_KEY, "position.*", "motion.*")
        )
    report = MergeReport(
        *valid_rows.agg(count("tstamp"), count_if(isnull("tstamp"))).first()
    )
    log.info("%s", report)
    return report


def merge_trips(
    lines: DataFrame, target: TripTable, rules: RuleSet = STANDARD_RULES
) -> None:
    """Upsert trip statistics file by file. Reprocessing a file replaces its partial aggregates."""
    stats_by_file = (
        validate_archive(lines, rules)
        .filter("kept")
        .groupBy(*_TRIP_KEY, "file_name")
        .agg(
            count("*").alias("readings"),
            F.min("tstamp").alias("first_tstamp"),
            F.max("tstamp").alias("last_tstamp"),
        )
    )
    partial_agg = struct("file_name", "readings", "first_tstamp", "last_tstamp")
    home_day = coalesce(
        F.max("home_day"), F.min("first_tstamp").cast("date"), lit(_UNDATED)
    )
    for incoming in _split_by_file(materialize_table(stats_by_file, "file_name")):
        existing = target.beside(incoming).select(*_TRIP_KEY, "home_day", "shares")
        other_partials = F.filter(
            "shares", lambda x: x["file_name"] != col("file_name")
        )
        all_partials = array_append(coalesce(other_partials, array()), partial_agg)
        rows = incoming.join(existing, list(_TRIP_KEY), "left").select(
            *_TRIP_KEY, "home_day", inline(all_partials)
        )
        trips = rows.groupBy(*_TRIP_KEY).agg(
            F.sum("readings").alias("readings"),
            F.min("first_tstamp").alias("first_tstamp"),
            F.max("last_tstamp").alias("last_tstamp"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            home_day.alias("home_day"),
            sort_array(collect_list(partial_agg)).alias("shares"),
        )
        with scratch_scope():
            target.upsert(materialize(trips))


def _split_by_file(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per archive file. Only one file name per day is collected to the driver."""
    for (file_name,) in sorted(df.select("file_name").distinct().collect()):
        yield df.filter(col("file_name") == file_name)
