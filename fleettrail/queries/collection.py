"""Ingestion queries: API fetches, snapshots, and message publishing and decoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    isnull,
    zeroifnull,
)

from fleettrail.functions.clock import day_key, second_key
from fleettrail.functions.json_text import array_length, object_entries
from fleettrail.operators.frames import spread
from fleettrail.operators.readings import decode_messages, decode_records
from fleettrail.operators.responses import classify_responses, explode_records
from fleettrail.plans.chain import run_pipeline
from fleettrail.plans.producer import (
    FETCH_LINEAGE_SCHEMA,
    SNAPSHOT_LINEAGE_SCHEMA,
    Fetch,
    replay_snapshots,
    republish_readings,
)
from fleettrail.queries import inputs
from fleettrail.runtime.scratch import create_scratch_folder
from fleettrail.schemas import FACT_COLUMNS, FACTS_SCHEMA, TYPED_FIELDS
from fleettrail.sinks.tables import AppendTable
from fleettrail.sources.snapshots import read_snapshot_store
from fleettrail.sources.topic import FolderTopic

_LINEAGE_COLUMNS = ("line_no", "response_id", "element_no")
_CONTENT_COLUMNS = ("payload", "key_count", "trip_id", "tstamp")


def roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle ID on each line of the roster."""
    return inputs.roster(spark, data_dir)


def vehicle_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API responses for each roster vehicle, with bodies decoded as text."""
    outcomes = _fetch(spark, data_dir).outcomes
    return outcomes.select(
        "response_id", "requested_id", "http_status", "reason", "outcome", "content"
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded response as successful, empty, or one of three error types."""
    outcomes = classify_responses(
        spread(inputs.service(spark, data_dir).responses, "response_id")
    )
    return outcomes.select(
        "response_id", "requested_id", "http_status", "outcome", "records"
    )


def response_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the responses for roster vehicles into one JSON line per record."""
    outcomes = _fetch(spark, data_dir).outcomes
    return explode_records(outcomes.select("response_id", "requested_id", "content"))


def vehicle_publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and messages to publish for each roster vehicle."""
    return _fetch(spark, data_dir).vehicle_counts()


def vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and count the published messages per vehicle."""
    return (
        _publish(spark, data_dir)
        .groupBy("requested_id")
        .agg(count("*").alias("published"))
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and return each record's topic offset and lineage."""
    return _publish(spark, data_dir).select("seq", *_LINEAGE_COLUMNS)


def fetch_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records for each roster vehicle and return the decoded messages."""
    return _decode_published_messages(_publish(spark, data_dir)).select(
        *_LINEAGE_COLUMNS, "requested_id", *_CONTENT_COLUMNS
    )


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each roster vehicle's responses as snapshots and read them back."""
    snapshot_dir = create_scratch_folder(spark, "fetch") / "snapshots"
    _fetch(spark, data_dir).save_snapshots(snapshot_dir)
    return read_snapshot_store(spark, snapshot_dir)


def fetch_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each roster vehicle's responses as snapshots and count the records per snapshot."""
    record_count = (
        zeroifnull(array_length(col("content"))).cast("bigint").alias("records")
    )
    snapshots = snapshot_write(spark, data_dir)
    return snapshots.select(
        "path", "fetch_day", "requested_id", "response_id", record_count
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved snapshots into typed readings."""
    records = explode_records(spread(inputs.snapshots(spark, data_dir), "path"))
    return decode_records(records, col("payload")).select(
        "path", "element_no", *TYPED_FIELDS
    )


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshot records to a topic and return the decoded messages."""
    topic = FolderTopic(
        spark, create_scratch_folder(spark, "replay") / "topic", SNAPSHOT_LINEAGE_SCHEMA
    )
    replay_snapshots(inputs.snapshots(spark, data_dir), topic)
    return _decode_published_messages(topic.read()).select(
        "path", "element_no", "fetch_day", *_CONTENT_COLUMNS
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each raw reading as JSON and return the decoded messages."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "republish") / "topic")
    republish_readings(inputs.raw_readings(spark, data_dir), topic)
    null_count = array_size(F.filter("entries.value", isnull))
    return _decode_published_messages(topic.read()).select(
        "seq",
        "payload",
        "key_count",
        null_count.alias("null_count"),
        "vehicle_id",
        "trip_id",
        "tstamp",
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode non-empty messages into typed readings, flagging corrupt messages."""
    decoded = decode_messages(spread(inputs.messages(spark, data_dir), "seq"))
    return decoded.select("seq", "corrupt", *TYPED_FIELDS)


def local_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's local arrival time as the date and timestamp keys used in file names."""
    arrived_at = col("arrived_at")
    return inputs.messages(spark, data_dir).select(
        "seq",
        day_key(arrived_at).alias("arrival_day"),
        second_key(arrived_at).alias("arrival_time"),
    )


def roster_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return each loaded row with lineage to its source response."""
    work_dir = create_scratch_folder(spark, "chain")
    topic = FolderTopic(spark, work_dir / "topic", FETCH_LINEAGE_SCHEMA)
    target = AppendTable(spark, work_dir / "facts", f"seq bigint, {FACTS_SCHEMA}")
    run_pipeline(
        _fetch(spark, data_dir, split=True),
        topic,
        work_dir / "archive",
        target,
        work_dir / "state",
    )
    arrival_day = day_key(col("arrived_at")).alias("arrival_day")
    lineage = topic.read().select("seq", *_LINEAGE_COLUMNS, arrival_day)
    return (
        target.read()
        .join(lineage, "seq")
        .select(*_LINEAGE_COLUMNS, "arrival_day", *FACT_COLUMNS)
    )


def _fetch(spark: SparkSession, data_dir: str, split: bool = False) -> Fetch:
    return Fetch.run(
        inputs.roster(spark, data_dir), inputs.service(spark, data_dir), split
    )


def _publish(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = FolderTopic(
        spark, create_scratch_folder(spark, "publish") / "topic", FETCH_LINEAGE_SCHEMA
    )
    _fetch(spark, data_dir, split=True).publish(topic)
    return topic.read()


def _decode_published_messages(messages: DataFrame) -> DataFrame:
    payload = col("payload")
    return (
        decode_records(
            spread(messages, "seq").withColumn("payload", payload.cast("string")),
            payload,
        )
        .withColumn("entries", object_entries(payload))
        .withColumn("key_count", array_size(array_distinct("entries.key")))
    )
