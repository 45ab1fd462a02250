"""Streaming jobs that handle duplicate deliveries, out-of-order readings and late corrections.

Their state must never expire, so it is stored in tables instead of the executors' state
stores, and each micro-batch looks up only the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions.clock import seconds_between
from fleettrail.operators.frames import top_n_per_group, spread
from fleettrail.operators.ordered_groups import OrderedGroups, Running, Span
from fleettrail.operators.readings import decode_messages
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.validate import filter_row_valid_with_timestamp
from fleettrail.plans.incremental import CleanedTable
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import MESSAGES_SCHEMA
from fleettrail.sinks.tables import AppendTable, TripTable
from fleettrail.streaming.state import StreamState

LATE_READINGS_SCHEMA = (
    "seq bigint, vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz, "
    "newest_seen timestamp_ntz, behind_s double"
)

_TRIP_KEY = ("trip_id", "vehicle_id")
_LATEST_TIMESTAMPS_SCHEMA = (
    "trip_id bigint, vehicle_id bigint, tstamp timestamp_ntz, home_day date"
)


def first_delivery_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of deduplicated messages. Its directory can be consumed as a topic."""
    return AppendTable(spark, path, MESSAGES_SCHEMA)


def drop_redeliveries(
    messages: DataFrame, target: AppendTable, state: StreamState
) -> StreamingQuery:
    """Deduplicate by ``message_id``, keeping the first delivery no matter how late duplicates arrive."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        deduplicated = top_n_per_group(batch_df, ["message_id"], ["seq"])
        existing = target.lookup(batch_df.select("message_id"), before=label)
        target.append(deduplicated.join(existing, "message_id", "left_anti"), label)

    return state.for_each_portion(messages, process_batch)


def straggler_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of late readings, which arrived after a newer reading from the same trip."""
    return AppendTable(spark, path, LATE_READINGS_SCHEMA)


def flag_stragglers(
    readings: DataFrame,
    target: AppendTable,
    state: StreamState,
    rules: RuleSet = STANDARD_RULES,
) -> StreamingQuery:
    """Append each valid reading that is older than the latest timestamp already seen for its trip."""
    latest_timestamps = TripTable(
        state.spark,
        state.path("newest"),
        _LATEST_TIMESTAMPS_SCHEMA,
        _TRIP_KEY,
        dated_by="home_day",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming = materialize(batch_df).withColumn("home_day", lit(None).cast("date"))
        combined = incoming
        if latest_timestamps.labels():
            # Stored timestamps have a null seq, so they sort before the micro-batch's readings.
            stored = materialize(latest_timestamps.lookup(incoming.select(*_TRIP_KEY)))
            combined = incoming.unionByName(stored, allowMissingColumns=True)
        arrival_order = OrderedGroups(_TRIP_KEY, ["seq"]).fitted_to(combined)
        late_readings = (
            arrival_order.with_running(
                combined, newest_seen=Running.max(col("tstamp"), Span.BEFORE)
            )
            .filter("tstamp < newest_seen")
            .withColumn("behind_s", seconds_between(col("tstamp"), col("newest_seen")))
        )
        target.append(late_readings, label)
        home_day = coalesce(F.max("home_day"), F.min("tstamp").cast("date")).alias(
            "home_day"
        )
        latest_timestamps.upsert(
            combined.groupBy(*_TRIP_KEY).agg(home_day, F.max("tstamp").alias("tstamp")),
            label,
        )

    valid_readings = filter_row_valid_with_timestamp(readings, rules).select(
        "seq", *_TRIP_KEY, "tstamp"
    )
    return state.for_each_portion(valid_readings, process_batch)


def clean_continuously(
    messages: DataFrame, target: CleanedTable, state: StreamState
) -> StreamingQuery:
    """Clean the stream incrementally to match a batch run, updating stored rows as late data arrives."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        target.add(decode_messages(spread(batch_df, "seq")), label)

    return state.for_each_portion(messages, process_batch)
