"""Streaming subcommands. Each processes available data and exits, or keeps running with ``--every``."""

import signal
import threading
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fleettrail.cli import options as o
from fleettrail.cli.options import Command, Option
from fleettrail.operators.batches import BatchPolicy
from fleettrail.operators.readings import cast_readings
from fleettrail.plans.incremental import CleanedTable
from fleettrail.schemas import RAW_READINGS_SCHEMA
from fleettrail.sources.dataset import stream_parquet
from fleettrail.streaming import activity, arrivals, live_views
from fleettrail.streaming.archiver import archive_messages
from fleettrail.streaming.state import StreamState
from fleettrail.streaming.subscriber import Subscriber


def subscribe(spark: SparkSession, args: Namespace) -> dict:
    """Archive topic messages, then validate and load them in batches, flushing on shutdown."""
    subscriber = Subscriber(
        spark,
        o.topic(spark, args),
        args.archive,
        o.target(spark, args),
        args.state,
        BatchPolicy(args.batch_size, args.batch_minutes),
        args.rules,
        args.zone,
    )
    if not args.every:
        return asdict(subscriber.drain())
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return asdict(subscriber.run(stop_event, args.every, args.keep_archiving))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append every topic message to the archive, partitioned by arrival day."""
    messages = _stream_messages(spark, args)
    state = _create_stream_state(spark, args)
    archive_messages(messages, args.archive, state, args.zone).awaitTermination()


def clean_stream(spark: SparkSession, args: Namespace) -> None:
    """Maintain a cleaned table of the whole topic, updating it as late readings arrive."""
    state = _create_stream_state(spark, args)
    table = CleanedTable(spark, args.target, state.path("readings"), args.rules)
    arrivals.clean_continuously(
        _stream_messages(spark, args), table, state
    ).awaitTermination()


def drop_redeliveries(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages redelivered by the broker."""
    table = arrivals.first_delivery_table(spark, args.target)
    arrivals.drop_redeliveries(
        _stream_messages(spark, args), table, _create_stream_state(spark, args)
    ).awaitTermination()


def monitor_rules(spark: SparkSession, args: Namespace) -> None:
    """Count rule violations per 20-minute window and flag windows with poor data quality."""
    table = live_views.rule_monitor_table(spark, args.target, args.rules)
    messages = _stream_messages(spark, args)
    state = _create_stream_state(spark, args)
    live_views.monitor_rules(messages, table, state, args.rules).awaitTermination()


def track_positions(spark: SparkSession, args: Namespace) -> None:
    """Track each vehicle's latest valid position."""
    table = live_views.latest_position_table(spark, args.target)
    messages = _stream_messages(spark, args)
    state = _create_stream_state(spark, args)
    live_views.track_latest_positions(
        messages, table, state, args.rules
    ).awaitTermination()


def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track each vehicle's activity sessions."""
    table = activity.SessionTable(spark, args.target)
    readings = _stream_readings(spark, args)
    state = _create_stream_state(spark, args)
    activity.track_sessions(readings, table, state, args.rules).awaitTermination()


def flag_stragglers(spark: SparkSession, args: Namespace) -> None:
    """Record readings that arrive out of order within their trip."""
    table = arrivals.straggler_table(spark, args.target)
    readings = _stream_readings(spark, args)
    state = _create_stream_state(spark, args)
    arrivals.flag_stragglers(readings, table, state, args.rules).awaitTermination()


def count_activity(spark: SparkSession, args: Namespace) -> None:
    """Count readings and vehicles per area over a 15-minute sliding window."""
    table = activity.area_activity_table(spark, args.target)
    readings = _stream_readings(spark, args)
    state = _create_stream_state(spark, args)
    activity.count_area_activity(readings, table, state, args.rules).awaitTermination()


def _create_stream_state(spark: SparkSession, args: Namespace) -> StreamState:
    return StreamState(
        spark, args.state, f"{args.every} seconds" if args.every else None
    )


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return o.topic(spark, args).stream()


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return cast_readings(
        stream_parquet(
            spark, args.readings, RAW_READINGS_SCHEMA, args.files_per_portion
        )
    )


_RUN_OPTIONS = (
    o.STATE,
    Option("--every", "keep running, looking for news every so many seconds", type=int),
    Option(
        "--files-per-portion",
        "save progress after so many files of a folder (all new ones)",
        type=int,
    ),
)
_SUBSCRIBE_OPTIONS = (
    Option(
        "--batch-size",
        "most messages per batch (%(default)s)",
        type=int,
        default=BatchPolicy.size,
    ),
    Option(
        "--batch-minutes",
        "longest batch (%(default)s)",
        type=int,
        default=BatchPolicy.minutes,
    ),
    Option(
        "--keep-archiving",
        "after a failed load, archive until stopped",
        action="store_true",
    ),
)
_TOPIC_STREAM_OPTIONS = (*o.TOPIC, o.TABLE, *_RUN_OPTIONS, o.RULES)
_READINGS_STREAM_OPTIONS = (o.READINGS, o.TABLE, *_RUN_OPTIONS, o.RULES)

COMMANDS = (
    Command(
        subscribe,
        (
            *o.TOPIC,
            o.ARCHIVE,
            *o.TARGET,
            *_RUN_OPTIONS,
            *_SUBSCRIBE_OPTIONS,
            o.RULES,
            o.ZONE,
        ),
    ),
    Command(archive, (*o.TOPIC, o.ARCHIVE, *_RUN_OPTIONS, o.ZONE)),
    Command(clean_stream, _TOPIC_STREAM_OPTIONS),
    Command(drop_redeliveries, (*o.TOPIC, o.TABLE, *_RUN_OPTIONS)),
    Command(monitor_rules, _TOPIC_STREAM_OPTIONS),
    Command(track_positions, _TOPIC_STREAM_OPTIONS),
    Command(track_sessions, _READINGS_STREAM_OPTIONS),
    Command(flag_stragglers, _READINGS_STREAM_OPTIONS),
    Command(count_activity, _READINGS_STREAM_OPTIONS),
)
