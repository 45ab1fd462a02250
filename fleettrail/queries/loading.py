"""Queries that load readings and archived records into tables."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators.frames import spread
from fleettrail.operators.readings import decode_lines
from fleettrail.plans import maintenance, merge
from fleettrail.plans.incremental import CleanedTable, change_log, refresh_by_day
from fleettrail.plans.load import backfill, load_readings, quarantine_table
from fleettrail.queries import inputs
from fleettrail.runtime.scratch import create_scratch_folder
from fleettrail.schemas import FACTS_SCHEMA, TYPED_FIELDS
from fleettrail.sinks.exports import read_bulk_files, write_bulk_files
from fleettrail.sinks.tables import AppendTable

_ARCHIVED_FACTS_SCHEMA = f"seq bigint, file_name string, {FACTS_SCHEMA}"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings into a new fact table and read it back."""
    target = AppendTable(
        spark, create_scratch_folder(spark, "load") / "facts", FACTS_SCHEMA
    )
    load_readings(inputs.readings(spark, data_dir), target)
    return target.read()


def load_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid readings to a copy of the fact table and return the full table."""
    target = AppendTable(
        spark, create_scratch_folder(spark, "load") / "facts", FACTS_SCHEMA
    )
    target.append(inputs.history(spark, data_dir), "history")
    load_readings(inputs.readings(spark, data_dir), target)
    return target.read()


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive records into typed readings, flagging corrupt lines."""
    decoded = decode_lines(spread(inputs.archive(spark, data_dir), "seq"))
    return decoded.select("seq", "file_name", "corrupt", *TYPED_FIELDS)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table with the valid readings from all daily archives and read it back."""
    target = AppendTable(
        spark,
        create_scratch_folder(spark, "backfill") / "facts",
        _ARCHIVED_FACTS_SCHEMA,
    )
    backfill(inputs.archive(spark, data_dir), target)
    return target.read()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return the quarantined records with their rejection reasons."""
    work_dir = create_scratch_folder(spark, "backfill")
    target = AppendTable(spark, work_dir / "facts", _ARCHIVED_FACTS_SCHEMA)
    quarantine = quarantine_table(spark, work_dir / "quarantine")
    backfill(inputs.archive(spark, data_dir), target, quarantine=quarantine)
    return quarantine.read().drop("arrival_day")


def archive_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive to a typed table partitioned by service day and read it back."""
    path = create_scratch_folder(spark, "convert") / "readings"
    return maintenance.convert_archive(inputs.archive(spark, data_dir), path)


def backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily archives into a fact table keyed by trip and timestamp and read it back."""
    work_dir = create_scratch_folder(spark, "merge")
    target = merge.keyed_fact_table(spark, work_dir / "facts")
    null_timestamp_table = merge.untimed_fact_table(spark, work_dir / "untimed")
    merge.merge_facts(inputs.archive(spark, data_dir), target, null_timestamp_table)
    return target.read().select(
        "trip_id", "tstamp", "latitude", "longitude", "speed", "file_name"
    )


def trip_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily archives into a table of trips and their vehicles and read it back."""
    target = merge.trip_table(spark, create_scratch_folder(spark, "merge") / "trips")
    merge.merge_trips(inputs.archive(spark, data_dir), target)
    return target.read().drop("home_day", "shares")


def incremental_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a cleaned table by arrival day and return its change log."""
    work_dir = create_scratch_folder(spark, "refresh")
    table = CleanedTable(spark, work_dir / "cleaned", work_dir / "state")
    changes = change_log(spark, work_dir / "changes")
    refresh_by_day(inputs.readings(spark, data_dir), table, changes)
    return changes.read()


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table, write it partitioned by day and read it back."""
    work_dir = create_scratch_folder(spark, "compact")
    history = inputs.history(spark, data_dir)
    return maintenance.compact_history(
        history, work_dir / "points", work_dir / "untimed"
    ).drop("event_day")


def bulk_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as CSV for a bulk load and read the lines back."""
    path = create_scratch_folder(spark, "export") / "csv"
    write_bulk_files(inputs.history(spark, data_dir), path)
    return read_bulk_files(spark, path)
