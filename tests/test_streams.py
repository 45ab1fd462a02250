"""Tests that stateful streaming jobs match the batch result across micro-batches, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fleettrail.operators.readings import cast_readings
from fleettrail.plans.incremental import CleanedTable
from fleettrail.queries import streams_sql
from fleettrail.sinks.tables import AppendTable
from fleettrail.sources.dataset import TABLES, read_table, stream_parquet
from fleettrail.streaming import activity, arrivals, live_views
from fleettrail.streaming.state import StreamState
from tests.support import assert_matches_sql, at, frame, collect_tuples


def cleaned_table(spark, path):
    return CleanedTable(spark, path / "rows", path / "state")


MESSAGE_JOBS = {
    "STREAM_CONTINUOUS_TRIPS": (arrivals.clean_continuously, cleaned_table),
    "STREAM_DROP_REDELIVERIES": (
        arrivals.drop_redeliveries,
        arrivals.first_delivery_table,
    ),
    "STREAM_RULE_MONITOR": (live_views.monitor_rules, live_views.rule_monitor_table),
    "STREAM_LATEST_POSITION": (
        live_views.track_latest_positions,
        live_views.latest_position_table,
    ),
}
READING_JOBS = {
    "STREAM_VEHICLE_SESSIONS": (activity.track_sessions, activity.SessionTable),
    "STREAM_OUT_OF_ORDER": (arrivals.flag_stragglers, arrivals.straggler_table),
    "STREAM_AREA_ACTIVITY": (
        activity.count_area_activity,
        activity.area_activity_table,
    ),
}


class CrashBeforeCheckpoint(StreamState):
    """Stream state that fails after a micro-batch finishes its writes, forcing Spark to replay it."""

    def for_each_portion(self, stream, process_batch, mode="append"):
        def process_then_fail(batch_df, label):
            process_batch(batch_df, label)
            raise OSError("made-up outage")

        return super().for_each_portion(stream, process_then_fail, mode)


@pytest.mark.parametrize("name", [*MESSAGE_JOBS, *READING_JOBS])
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, data_dir, tmp_path, name
):
    job, make_target = (MESSAGE_JOBS | READING_JOBS)[name]
    table_name = "topic_messages" if name in MESSAGE_JOBS else "readings"
    input_df = read_table(spark, data_dir, table_name)
    seq = col("seq")
    low, high = input_df.approxQuantile("seq", [0.35, 0.6], 0.01)
    source = AppendTable(spark, tmp_path / "source", TABLES[table_name])
    target = make_target(spark, tmp_path / "target")

    def append_and_run(predicate, state_cls=StreamState):
        source.append(input_df.filter(predicate))
        stream = stream_parquet(spark, tmp_path / "source", TABLES[table_name])
        stream = stream if name in MESSAGE_JOBS else cast_readings(stream)
        job(stream, target, state_cls(spark, tmp_path / "state")).awaitTermination()

    append_and_run(seq < low)
    assert not target.read().isEmpty()
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        append_and_run(seq.between(low, high), CrashBeforeCheckpoint)
    append_and_run(seq > high)
    assert_matches_sql(
        target.read(), data_dir, getattr(streams_sql, name), partial=True
    )


def test_late_reading_merges_two_sessions(spark, tmp_path):
    sessions = activity.SessionTable(spark, tmp_path / "sessions")
    schema = "vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz"
    sessions.add(
        frame(spark, schema, [(1, 1, at(0)), (1, 2, at(2400)), (1, 2, at(3600.5))]), "a"
    )
    assert sessions.read().count() == 3
    sessions.add(frame(spark, schema, [(1, 1, at(1200))]), "b")
    assert collect_tuples(sessions.read()) == [
        (1, at(0), at(2400), 3, 2),
        (1, at(3600.5), at(3600.5), 1, 1),
    ]


def test_job_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    target = AppendTable(spark, tmp_path / "target", "id bigint")
    for state_dir in ("first", "first", "second"):
        stream = stream_parquet(spark, tmp_path / "source", "id bigint")
        StreamState(spark, tmp_path / state_dir).for_each_portion(
            stream, target.append
        ).awaitTermination()
    assert target.read().count() == 6
