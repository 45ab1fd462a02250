"""Readers that load query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators.points import Tracks, compact
from fleettrail.operators.readings import cast_readings
from fleettrail.sources.archive import read_archive
from fleettrail.sources.dataset import read_table, table_path
from fleettrail.sources.roster import read_roster
from fleettrail.sources.service import RecordedService
from fleettrail.sources.snapshots import read_snapshots


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings, with measurements as strings."""
    return read_table(spark, data_dir, "readings")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings and cast them to the typed schema."""
    return cast_readings(raw_readings(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages delivered by the topic."""
    return read_table(spark, data_dir, "topic_messages")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of all daily archives."""
    return read_archive(spark, table_path(data_dir, "archive_lines"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots for all fetch days."""
    return read_snapshots(spark, table_path(data_dir, "snapshot_files"))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle IDs from the roster."""
    return read_roster(spark, table_path(data_dir, "vehicle_roster"))


def service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Return a vehicle service that replays recorded API responses."""
    return RecordedService(read_table(spark, data_dir, "api_responses"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table as stored, without deduplication."""
    return read_table(spark, data_dir, "breadcrumb_history")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, deduplicated by trip and timestamp."""
    return compact(history(spark, data_dir))


def tracks(spark: SparkSession, data_dir: str) -> Tracks:
    """Load the fact table as tracks, with points ordered within each trip."""
    return Tracks.of(history(spark, data_dir))
