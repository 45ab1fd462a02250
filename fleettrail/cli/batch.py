"""Batch subcommands that ingest, load, rewrite or export data."""

from argparse import Namespace
from dataclasses import asdict
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Observation, SparkSession

from fleettrail.cli import options as o
from fleettrail.cli.options import Command, Option, required
from fleettrail.operators import validate
from fleettrail.plans import incremental, maintenance, merge, producer
from fleettrail.plans import load as loading
from fleettrail.plans.chain import run_pipeline
from fleettrail.schemas import CLEAN_COLUMNS, RAW_READINGS_SCHEMA
from fleettrail.sinks.exports import write_jsonl_records, write_bulk_files
from fleettrail.sources.archive import read_archive
from fleettrail.sources.roster import read_roster
from fleettrail.sources.snapshots import read_snapshots, write_snapshot_files
from fleettrail.sources.topic import FolderTopic


def publish(spark: SparkSession, args: Namespace) -> dict:
    """Fetch records for every vehicle in the roster and publish each record as a message."""
    report_writer = o.ReportWriter(spark, args)
    fetch = producer.Fetch.run(
        read_roster(spark, args.roster), o.service(spark, args), split=True
    )
    published = fetch.publish(o.topic(spark, args))
    report_writer.deliver(failures=fetch.failures(), vehicles=fetch.vehicle_counts())
    return {"responses": fetch.totals, "published": published}


def snapshot(spark: SparkSession, args: Namespace) -> dict:
    """Fetch records for every vehicle in the roster and save each response as a snapshot."""
    report_writer = o.ReportWriter(spark, args)
    fetch = producer.Fetch.run(read_roster(spark, args.roster), o.service(spark, args))
    fetch.save_snapshots(args.snapshots, args.zone)
    report_writer.deliver(failures=fetch.failures())
    return {"responses": fetch.totals}


def replay(spark: SparkSession, args: Namespace) -> dict:
    """Publish records from saved snapshots."""
    report_writer = o.ReportWriter(spark, args)
    snapshots = read_snapshots(spark, args.snapshots, o.days(args))
    report = producer.replay_snapshots(snapshots, o.topic(spark, args))
    report_writer.deliver(malformed=report.malformed)
    return {"published": report.published}


def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish each row of a raw readings table as a message."""
    raw_readings = o.parquet(spark, args.readings, RAW_READINGS_SCHEMA)
    producer.republish_readings(raw_readings, o.topic(spark, args))


def clean(spark: SparkSession, args: Namespace) -> dict:
    """Validate raw readings as one batch and write the valid rows with their speeds."""
    readings = o.readings(spark, args)
    observation = Observation()
    validate.clean(readings, args.rules, observation).select(
        *CLEAN_COLUMNS
    ).write.parquet(args.output)
    return asdict(loading.LoadReport(**observation.get))


def load(spark: SparkSession, args: Namespace) -> dict:
    """Validate raw readings as one batch and append the valid rows to the fact table."""
    readings = o.readings(spark, args)
    return asdict(
        loading.load_readings(readings, o.target(spark, args), args.rules, args.label)
    )


def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Validate each daily archive partition and append its valid readings to the fact table."""
    report = loading.backfill(
        read_archive(spark, args.archive, o.days(args)),
        o.target(spark, args),
        args.rules,
        quarantine=args.quarantine and loading.quarantine_table(spark, args.quarantine),
        fail_on_corrupt=args.fail_on_corrupt,
        label=args.label,
    )
    return asdict(report)


def chain(spark: SparkSession, args: Namespace) -> dict:
    """Run the end-to-end pipeline: fetch, publish, archive and load into the fact table."""
    report_writer = o.ReportWriter(spark, args)
    fetch = producer.Fetch.run(
        read_roster(spark, args.roster), o.service(spark, args), split=True
    )
    report_writer.deliver(failures=fetch.failures(), vehicles=fetch.vehicle_counts())
    topic = FolderTopic(spark, args.topic)
    target = o.target(spark, args)
    return asdict(
        run_pipeline(
            fetch, topic, args.archive, target, args.state, args.rules, args.zone
        )
    )


def merge_facts(spark: SparkSession, args: Namespace) -> dict:
    """Merge archived readings into a fact table keyed by trip and timestamp."""
    report = merge.merge_facts(
        read_archive(spark, args.archive, o.days(args)),
        merge.keyed_fact_table(spark, args.target),
        merge.untimed_fact_table(spark, args.untimed),
        args.rules,
    )
    return asdict(report)


def merge_trips(spark: SparkSession, args: Namespace) -> None:
    """Merge trips and their vehicles from the archive into the trip table."""
    lines = read_archive(spark, args.archive, o.days(args))
    merge.merge_trips(lines, merge.trip_table(spark, args.target), args.rules)


def refresh(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally refresh a cleaned table for each new arrival day and log the changes."""
    applied_days = incremental.refresh_by_day(
        o.readings(spark, args),
        incremental.CleanedTable(spark, args.target, args.state, args.rules),
        incremental.change_log(spark, args.changes),
        args.through or datetime.now(ZoneInfo(args.zone)).date() - timedelta(days=1),
        zone=args.zone,
    )
    return {"days": applied_days}


def convert_archive(spark: SparkSession, args: Namespace) -> None:
    """Convert archived records to a typed table partitioned by service day."""
    maintenance.convert_archive(
        read_archive(spark, args.archive, o.days(args)), args.output
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate fact rows from repeated loads and write them partitioned by day."""
    maintenance.compact_history(o.history(spark, args), args.output, args.untimed)


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the fact table as headerless CSV for bulk loading into a database."""
    write_bulk_files(o.history(spark, args), args.output)


def export_records(spark: SparkSession, args: Namespace) -> None:
    """Export archived records as plain JSON Lines, one record per line."""
    write_jsonl_records(read_archive(spark, args.archive, o.days(args)), args.output)


def export_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Export snapshots to daily folders, with one JSON file per vehicle and fetch."""
    write_snapshot_files(
        read_snapshots(spark, args.snapshots, o.days(args)), args.output
    )


def export_tracks(spark: SparkSession, args: Namespace) -> None:
    """Export each trip in the fact table as a line of GeoJSON."""
    maintenance.export_tracks(o.history(spark, args), args.output)


_UNTIMED_OPTION = required("--untimed", "folder for the rows that have no timestamp")
_BACKFILL_OPTIONS = (
    Option("--quarantine", "folder of a table for the rejected records"),
    Option(
        "--fail-on-corrupt",
        "load nothing if a line is no JSON object",
        action="store_true",
    ),
)
_PIPELINE_OPTIONS = (
    o.ROSTER,
    *o.SERVICE,
    required("--topic", "folder of the topic"),
    o.ARCHIVE,
    *o.TARGET,
)
_REFRESH_OPTIONS = (
    required("--changes", "folder of the change log"),
    Option(
        "--through",
        "last day to apply, as YYYYMMDD (yesterday)",
        type=date.fromisoformat,
    ),
)

COMMANDS = (
    Command(publish, (o.ROSTER, *o.SERVICE, *o.TOPIC, o.REPORTS)),
    Command(snapshot, (o.ROSTER, *o.SERVICE, o.SNAPSHOTS, o.ZONE, o.REPORTS)),
    Command(replay, (o.SNAPSHOTS, *o.DAYS, *o.TOPIC, o.REPORTS)),
    Command(republish, (o.READINGS, *o.TOPIC)),
    Command(clean, (o.READINGS, o.OUTPUT, o.RULES)),
    Command(load, (o.READINGS, *o.TARGET, o.RULES, o.LABEL)),
    Command(
        backfill, (o.ARCHIVE, *o.DAYS, *o.TARGET, o.RULES, o.LABEL, *_BACKFILL_OPTIONS)
    ),
    Command(chain, (*_PIPELINE_OPTIONS, o.STATE, o.RULES, o.ZONE, o.REPORTS)),
    Command(merge_facts, (o.ARCHIVE, *o.DAYS, o.TABLE, _UNTIMED_OPTION, o.RULES)),
    Command(merge_trips, (o.ARCHIVE, *o.DAYS, o.TABLE, o.RULES)),
    Command(
        refresh, (o.READINGS, o.TABLE, o.STATE, *_REFRESH_OPTIONS, o.RULES, o.ZONE)
    ),
    Command(convert_archive, (o.ARCHIVE, *o.DAYS, o.OUTPUT)),
    Command(compact, (o.HISTORY, o.OUTPUT, _UNTIMED_OPTION)),
    Command(export_csv, (o.HISTORY, o.OUTPUT)),
    Command(export_records, (o.ARCHIVE, *o.DAYS, o.OUTPUT)),
    Command(export_snapshots, (o.SNAPSHOTS, *o.DAYS, o.OUTPUT)),
    Command(export_tracks, (o.HISTORY, o.OUTPUT)),
)
