"""Scalability tests: work must not grow with history size or recursion depth, or quadratically with group size."""

import json
import math
import random
import re
import uuid
from contextlib import contextmanager
from datetime import timedelta
from fractions import Fraction
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fleettrail import schemas
from fleettrail.analytics import bunching
from fleettrail.analytics.bunching import find_proximity_matches
from fleettrail.functions.clock import SECOND, to_micros
from fleettrail.operators import ordered_groups, simplify
from fleettrail.operators.ordered_groups import SLICE, OrderedGroups, Running
from fleettrail.operators.points import Tracks
from fleettrail.operators.responses import explode_records
from fleettrail.operators.similarity import SetIndex
from fleettrail.operators.simplify import simplify_tracks
from fleettrail.operators.skew import MAX_GROUP_ROWS_KEY
from fleettrail.operators.stable_cleaning import clean_to_fixpoint
from fleettrail.plans.producer import Fetch
from fleettrail.runtime.scratch import (
    LoopState,
    get_checkpoint_root,
    materialize,
    materialize_table,
)
from fleettrail.sinks.tables import AppendTable, DailyTable, TripTable
from fleettrail.sources.dataset import stream_parquet
from fleettrail.sources.service import RecordedService
from fleettrail.streaming.state import StreamState
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    NOON_UTC,
    frame,
    history,
    physical_plan,
    point,
    make_reading,
    collect_tuples,
    typed,
    values,
)

DATED_ROWS_SCHEMA = "seq bigint, trip_id bigint, tstamp timestamp_ntz"


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs started within the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def get_scanned_days(df) -> set[str]:
    return {
        day for path in df.inputFiles() for day in re.findall(r"/day=([^/]+)/", path)
    }


def partition_sizes(df) -> list[int]:
    return [
        size
        for (size,) in collect_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]


def test_trip_lookup_prunes_day_partitions(spark, tmp_path):
    trip_ids = random.Random(1).sample(range(10**6), 300)
    rows = [
        (seq, trip, MIDNIGHT + timedelta(days=seq // 10))
        for seq, trip in enumerate(trip_ids)
    ]
    table = TripTable(
        spark, tmp_path / "table", DATED_ROWS_SCHEMA, ["seq"], dated_by="tstamp"
    )
    table.upsert(frame(spark, DATED_ROWS_SCHEMA, rows))
    table.upsert(
        frame(
            spark,
            DATED_ROWS_SCHEMA,
            [(900, trip_ids[45], None), (901, trip_ids[45], rows[50][2])],
        )
    )
    batch_df = frame(spark, DATED_ROWS_SCHEMA, rows[40:50])

    matched_df = table.lookup(batch_df.select("trip_id"))
    assert values(matched_df, "seq") == [*range(40, 50), 900, 901]
    assert get_scanned_days(matched_df) == {"2025-05-05", "2025-05-06", "none"}
    assert get_scanned_days(table.lookup(batch_df.select("trip_id", "tstamp"))) == {
        "2025-05-05"
    }
    assert len(get_scanned_days(table.read())) == 31


def test_compaction_rewrites_only_the_frequently_updated_partition(spark, tmp_path):
    table = DailyTable(
        spark, tmp_path, DATED_ROWS_SCHEMA, ["seq"], dated_by="tstamp", compact_after=2
    )
    table.upsert(
        frame(
            spark, DATED_ROWS_SCHEMA, [(1, 0, MIDNIGHT), (2, 0, MIDNIGHT), (3, 0, None)]
        )
    )
    table.upsert(
        frame(spark, f"{DATED_ROWS_SCHEMA}, deleted boolean", [(2, 0, MIDNIGHT, True)])
    )
    for version in (1, 2):
        table.upsert(frame(spark, DATED_ROWS_SCHEMA, [(1, version, MIDNIGHT)]))
    assert [path.name for path in tmp_path.glob("*snapshot*/day=*")] == [
        "day=2025-05-01"
    ]
    assert collect_tuples(table.read(), "seq", "trip_id") == [(1, 2), (3, 0)]


def test_stream_frees_scratch_space_after_each_micro_batch(spark, tmp_path):
    spark.range(0, 10, numPartitions=10).write.parquet(str(tmp_path / "source"))
    root = Path(urlsplit(get_checkpoint_root(spark)).path)
    target = AppendTable(spark, tmp_path / "copy", "id bigint")

    def list_scratch_dirs() -> set[Path]:
        return {
            path
            for prefix in ("", "*/")
            for pattern in ("table-*", "rdd-*")
            for path in root.glob(prefix + pattern)
        }

    initial_dirs = list_scratch_dirs()
    retained_dfs = []
    dir_counts = []

    def process_batch(batch_df, label):
        # Keep a reference so that Spark's ContextCleaner cannot do the cleanup instead.
        retained_dfs.append(materialize(materialize_table(batch_df)))
        target.append(retained_dfs[-1], label)
        dir_counts.append(len(list_scratch_dirs() - initial_dirs))

    source_df = stream_parquet(
        spark, tmp_path / "source", "id bigint", files_per_portion=1
    )
    StreamState(spark, tmp_path / "state").for_each_portion(
        source_df, process_batch
    ).awaitTermination()
    assert dir_counts == [2] * 10
    assert list_scratch_dirs() <= initial_dirs


def test_materializes_only_hot_group_rows(spark, setting, monkeypatch):
    setting(MAX_GROUP_ROWS_KEY, 12)
    df = spark.range(300).selectExpr("id AS seq", "if(id < 50, 0, id) AS key")
    groups = OrderedGroups(["key"], ["seq"]).fitted_to(df)
    monkeypatch.setattr(
        ordered_groups, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    groups.with_running(groups.with_previous(df, "seq"), total=Running.sum(col("seq")))
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [50, 50]


def test_large_document_records_are_evenly_partitioned(spark):
    sizes = [300] * 20 + [6000] + [300] * 20
    bodies = [json.dumps([{"n": n} for n in range(size)]) for size in sizes]
    responses = [
        (n, str(n), NOON_UTC, 200, "", None, body.encode())
        for n, body in enumerate(bodies)
    ]
    roster_df = frame(
        spark,
        "line_no bigint, requested_id string",
        [response[:2] for response in responses],
    )
    service = RecordedService(frame(spark, schemas.RESPONSES_SCHEMA, responses))
    topic = Mock()
    assert Fetch.run(roster_df, service, split=True).publish(topic) == 18_000
    (messages_df,) = topic.publish.call_args.args

    expected_order = [
        (response_id, n) for response_id, size in enumerate(sizes) for n in range(size)
    ]
    assert collect_tuples(messages_df, "position", "response_id", "element_no") == [
        (n, *record_key) for n, record_key in enumerate(expected_order)
    ]
    assert "Generate posexplode" in physical_plan(
        messages_df
    ) and "from_json" not in physical_plan(messages_df)
    for records_df in (
        messages_df,
        explode_records(frame(spark, "path int, content string", enumerate(bodies))),
    ):
        rows_per_partition = partition_sizes(records_df)
        assert max(rows_per_partition) < 1.5 * 18_000 / len(rows_per_partition)


def test_set_index_prunes_overlapping_but_dissimilar_sets(spark):
    def count_candidates(num_sets: int) -> int:
        rng = random.Random(num_sets)
        dissimilar_sets = [rng.sample(range(400), 30) for _ in range(num_sets)]
        sets = [*dissimilar_sets, *(members[1:] for members in dissimilar_sets[::10])]
        sets_df = frame(
            spark,
            "id bigint, members array<bigint>, weight bigint",
            [(*s, 1) for s in enumerate(sets)],
        )
        index = SetIndex(sets_df, Fraction(3, 5))
        return index.candidates(index.entries, index.entries).distinct().count()

    assert [count_candidates(250), count_candidates(1000)] == [2 * 25, 2 * 100]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4)])
def test_set_index_finds_all_jaccard_matches_across_set_sizes(spark, threshold):
    rng = random.Random(1)
    sizes = [1, 2, 3, 5, 20, 31, 33, 43, 60, 66, 90, 130, 170] * 6
    sets = list(
        {frozenset(rng.sample(range(size + size // 6 + 1), size)) for size in sizes}
    )
    sets_df = frame(
        spark,
        "id bigint, members array<bigint>, weight bigint",
        [(n, [*s], 1) for n, s in enumerate(sets)],
    )
    index = SetIndex(sets_df, threshold)
    assert collect_tuples(
        index.search(index.entries, index.entries), "id", "other"
    ) == [
        (m, n)
        for m, a in enumerate(sets)
        for n, b in enumerate(sets)
        if m != n and Fraction(len(a & b), len(a | b)) >= threshold
    ]


def test_nearby_stationary_trips_produce_one_row_per_pair(spark):
    rows = [
        point(trip, 40 + 5 * step, x=trip % 5, y=step % 3)
        for trip in range(40)
        for step in range(24)
    ]
    points_df = history(spark, rows).withColumns(
        {SLICE: lit(0), "time": to_micros(col("tstamp"))}
    )
    assert collect_tuples(
        find_proximity_matches(points_df, 50, 30 * SECOND), "near"
    ) == [(2**24 - 1,)] * (40 * 39)


def test_bunching_shuffles_before_replicating_and_skips_isolated_trips(
    spark, monkeypatch
):
    monkeypatch.setattr(
        bunching, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    monkeypatch.setattr(
        bunching, "salted_join", join_spy := Mock(wraps=bunching.salted_join)
    )
    y_by_trip = {1: 0, 2: 10, 3: 5000}
    rows = [
        point(trip, 5 * step, 40 * step, y)
        for trip, y in y_by_trip.items()
        for step in range(50)
    ]
    bunched_df = bunching.find_bunched_trips(Tracks.of(history(spark, rows)))
    assert collect_tuples(bunched_df) == [(1, 50, 50, 1, 2, 50), (2, 50, 50, 1, 1, 50)]

    left_df, right_df = join_spy.call_args.args[:2]
    assert (
        set(collect_tuples(left_df, "trip_id"))
        == set(collect_tuples(right_df, "other"))
        == {(1,), (2,)}
    )
    plan = physical_plan(materialize_spy.call_args.args[0]).rpartition(
        "== Initial Plan =="
    )[2]
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "box_time" in after_shuffle and "box_time" not in before_shuffle


def test_simplifying_a_looping_trip_runs_far_fewer_jobs_than_laps(spark, setting):
    setting(MAX_GROUP_ROWS_KEY, 2000)
    lap = [
        (300 * math.cos(step * math.pi / 6), 200 * math.sin(step * math.pi / 6))
        for step in range(12)
    ]
    track = [point(1, 5 * i, *xy) for i, xy in enumerate(lap * 400)]
    with counting_jobs(spark) as get_job_count:
        actual = collect_tuples(
            simplify_tracks(Tracks.of(history(spark, track))), "tstamp"
        )
        assert get_job_count() < 100
    assert actual == [(row["tstamp"],) for row in brute_force.douglas_peucker(track)]


@pytest.mark.parametrize(
    "lengths", [[20] * 30, [1, 2, 19, 20, 21, 70, 3, 40] * 4], ids=["even", "uneven"]
)
def test_simplification_buffers_at_most_one_batch_plus_one_trip(
    spark, setting, monkeypatch, lengths
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(1)
    original_keep_mask = simplify._keep_mask
    tracks = [
        [point(trip, 5 * step, 30 * step, rng.uniform(0, 30)) for step in range(length)]
        for trip, length in enumerate(lengths)
    ]

    def bounded_keep_mask(xy, *args):
        if xy.shape[1] > 20 + max(lengths):
            raise MemoryError(f"{xy.shape[1]} points at once")
        return original_keep_mask(xy, *args)

    monkeypatch.setattr(simplify, "_keep_mask", bounded_keep_mask)
    rows = rng.sample([row for track in tracks for row in track], sum(lengths))
    assert collect_tuples(
        simplify_tracks(Tracks.of(history(spark, rows))), "trip_id", "tstamp"
    ) == [
        (row["trip_id"], row["tstamp"])
        for track in tracks
        for row in brute_force.douglas_peucker(track)
    ]


def test_odometer_jump_propagates_across_slices_in_few_iterations(
    spark, setting, monkeypatch
):
    setting(MAX_GROUP_ROWS_KEY, 100)
    iterations = []
    original_advance = LoopState.advance
    monkeypatch.setattr(
        LoopState, "advance", lambda *args: iterations.append(original_advance(*args))
    )
    rows = [
        make_reading(seq, 5 * seq, 10 * seq + (10**9 if seq > 1 else 0))
        for seq in range(3000)
    ]
    assert values(clean_to_fixpoint(typed(spark, rows)), "dropped_round") == [
        None,
        None,
        *range(1, 2999),
    ]
    assert len(iterations) <= 3
