"""Queries that run each streaming job over a table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fleettrail.functions.json_text import key_count
from fleettrail.operators.readings import cast_readings
from fleettrail.plans.incremental import CleanedTable
from fleettrail.runtime.files import Folder
from fleettrail.runtime.scratch import create_scratch_folder
from fleettrail.schemas import MESSAGES_SCHEMA
from fleettrail.sinks.tables import AppendTable
from fleettrail.sources.archive import read_archive
from fleettrail.sources.dataset import stream_table, table_path
from fleettrail.sources.topic import FolderTopic
from fleettrail.streaming import activity, arrivals, live_views
from fleettrail.streaming.archiver import archive_messages
from fleettrail.streaming.state import StreamState
from fleettrail.streaming.subscriber import TRACED_FACTS_SCHEMA, Subscriber


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every topic delivery in a table, as a subscriber receives it."""
    work_dir, state = _create_job_workspace(spark, "capture")
    target = AppendTable(spark, work_dir / "messages", MESSAGES_SCHEMA)
    state.for_each_portion(
        _open_topic(spark, data_dir).stream(), target.append
    ).awaitTermination()
    return target.read()


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by local arrival date and read the lines back."""
    work_dir, state = _create_job_workspace(spark, "archive")
    archive_messages(
        _open_topic(spark, data_dir).stream(), work_dir / "archive", state
    ).awaitTermination()
    return read_archive(spark, work_dir / "archive").select(
        "seq", "arrival_day", "line"
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and return each line with a corrupt-record flag and its JSON key count."""
    lines_df = archive_write(spark, data_dir).withColumn(
        "key_count", key_count(col("line"))
    )
    is_corrupt = isnull("key_count").alias("corrupt")
    return lines_df.select("seq", "arrival_day", is_corrupt, "line", "key_count")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscriber over the topic and return the loaded rows with their batch keys."""
    work_dir = create_scratch_folder(spark, "ingest")
    target = AppendTable(spark, work_dir / "facts", TRACED_FACTS_SCHEMA)
    Subscriber(
        spark,
        _open_topic(spark, data_dir),
        work_dir / "archive",
        target,
        work_dir / "state",
    ).drain()
    return target.read().drop("run_no")


def stream_continuous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's valid readings, maintaining trip state across batches."""
    work_dir, state = _create_job_workspace(spark, "continuous")
    target = CleanedTable(spark, work_dir / "cleaned", state.path("readings"))
    arrivals.clean_continuously(
        _open_topic(spark, data_dir).stream(), target, state
    ).awaitTermination()
    return target.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate broker messages, keeping the first delivery of each."""
    work_dir, state = _create_job_workspace(spark, "redeliveries")
    target = arrivals.first_delivery_table(spark, work_dir / "messages")
    arrivals.drop_redeliveries(
        _open_topic(spark, data_dir).stream(), target, state
    ).awaitTermination()
    return target.read().select("message_id", "seq", "arrived_at", "payload")


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per 20-minute arrival window, alerting if over 10% of messages are invalid."""
    work_dir, state = _create_job_workspace(spark, "monitor")
    target = live_views.rule_monitor_table(spark, work_dir / "windows")
    live_views.monitor_rules(
        _open_topic(spark, data_dir).stream(), target, state
    ).awaitTermination()
    return target.read()


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position that passes the row-level rules."""
    work_dir, state = _create_job_workspace(spark, "positions")
    target = live_views.latest_position_table(spark, work_dir / "positions")
    messages_df = _open_topic(spark, data_dir).stream()
    live_views.track_latest_positions(messages_df, target, state).awaitTermination()
    return target.read()


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings, splitting on inactivity gaps longer than 20 minutes."""
    work_dir, state = _create_job_workspace(spark, "sessions")
    target = activity.SessionTable(spark, work_dir / "sessions")
    activity.track_sessions(
        _stream_typed_readings(spark, data_dir), target, state
    ).awaitTermination()
    return target.read()


def stream_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrive out of order within their trip, with their event-time lag."""
    work_dir, state = _create_job_workspace(spark, "stragglers")
    target = arrivals.straggler_table(spark, work_dir / "stragglers")
    arrivals.flag_stragglers(
        _stream_typed_readings(spark, data_dir), target, state
    ).awaitTermination()
    return target.read()


def stream_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and vehicles per grid cell over a 15-minute sliding window."""
    work_dir, state = _create_job_workspace(spark, "activity")
    target = activity.area_activity_table(spark, work_dir / "activity")
    activity.count_area_activity(
        _stream_typed_readings(spark, data_dir), target, state
    ).awaitTermination()
    return target.read()


def _create_job_workspace(
    spark: SparkSession, purpose: str
) -> tuple[Folder, StreamState]:
    work_dir = create_scratch_folder(spark, purpose)
    return work_dir, StreamState(spark, work_dir / "state")


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _stream_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_readings(stream_table(spark, data_dir, "readings"))
