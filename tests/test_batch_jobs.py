"""Test load, merge and refresh jobs: row counts, idempotency, and failure recovery."""

import json
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from fleettrail import schemas
from fleettrail.functions.clock import local_date
from fleettrail.operators.frames import ROWS_PER_TASK_KEY
from fleettrail.operators.rules import Bounds, RuleSet
from fleettrail.plans import maintenance, merge
from fleettrail.plans.chain import PipelineReport, run_pipeline
from fleettrail.plans.incremental import CleanedTable, change_log, refresh_by_day
from fleettrail.plans.load import (
    CorruptRecordError,
    LoadReport,
    backfill,
    load_readings,
    quarantine_table,
)
from fleettrail.plans.producer import Fetch
from fleettrail.queries import inputs, loading, loading_sql
from fleettrail.sinks.exports import write_jsonl_records
from fleettrail.sinks.tables import AppendTable, DailyTable, KeyedTable
from fleettrail.sources.archive import read_archive
from fleettrail.sources.service import RecordedService
from fleettrail.sources.topic import FolderTopic
from tests import brute_force
from tests.support import (
    MAY_2,
    NOON_UTC,
    assert_matches_sql,
    at,
    frame,
    history,
    physical_plan,
    point,
    make_reading,
    record_json,
    collect_tuples,
    typed,
    generate_dirty_readings,
)


def write_archive(spark, folder, *daily_entries):
    """Write one daily file per list of readings or raw lines, then read the archive back."""
    folder.mkdir(exist_ok=True)
    for day, entries in enumerate(daily_entries, 1):
        lines = [
            entry if isinstance(entry, str) else record_json(entry) for entry in entries
        ]
        (folder / f"raw_2025050{day}.json").write_text("\n".join(lines))
    return read_archive(spark, folder)


@pytest.fixture
def facts(spark, tmp_path):
    return AppendTable(spark, tmp_path / "facts", schemas.FACTS_SCHEMA)


def test_load_cleans_each_batch_independently_of_loaded_rows(spark, facts):
    assert (
        load_readings(
            typed(spark, [make_reading(1, 0), make_reading(2, 5, 50)]), facts
        ).loaded
        == 2
    )
    second_batch = [make_reading(1, 5, 50), make_reading(2, None)]
    assert load_readings(typed(spark, second_batch), facts) == LoadReport(2, 1, 1)
    assert collect_tuples(facts.read(), "tstamp", "speed") == [
        (at(0), 10),
        (at(5), 10),
        (at(5), None),
    ]


def test_empty_batch_loads_nothing(spark, facts):
    assert load_readings(typed(spark, []), facts) == LoadReport()


def test_backfill_cleans_days_independently_and_quarantines_invalid_records(
    spark, tmp_path, facts
):
    # The truncated line is synthetic test data.
    first_day = [
        make_reading(0, 0),
        " \t",
        make_reading(0, 5, 50),
        '{"VEHICLE_ID": 1,',
        "null",
    ]
    lines_df = write_archive(
        spark, tmp_path / "archive", first_day, [make_reading(0, 5, 50), "{}"]
    )
    quarantine = quarantine_table(spark, tmp_path / "quarantine")
    for expected in (LoadReport(6, 3, 3), LoadReport()):
        assert backfill(lines_df, facts, quarantine=quarantine, label="may") == expected
    assert collect_tuples(facts.read(), "tstamp", "speed") == [
        (at(0), 10),
        (at(5), 10),
        (at(5), None),
    ]
    assert collect_tuples(
        quarantine.read(), "arrival_day", "seq", "line", "corrupt", "violations"
    ) == [
        ("20250501", 4, first_day[3], True, "V1,V2,V3,V5,V9"),
        ("20250501", 5, "null", True, "V1,V2,V3,V5,V9"),
        ("20250502", 2, "{}", False, "V1,V2,V3,V5"),
    ]
    assert len(list(tmp_path.glob("quarantine/*/arrival_day=*"))) == 2


def test_quarantined_records_can_be_replayed_with_different_rules(
    spark, tmp_path, facts
):
    after_midnight = [make_reading(0, 90_000), make_reading(0, 90_005, 50), "null"]
    first_quarantine, second_quarantine = (
        quarantine_table(spark, tmp_path / name) for name in ("first", "second")
    )
    backfill(
        write_archive(spark, tmp_path / "archive", after_midnight),
        facts,
        quarantine=first_quarantine,
    )
    relaxed_rules = RuleSet.standard(Bounds(max_act_time=108_000))
    assert backfill(
        read_archive(spark, tmp_path / "first"), facts, relaxed_rules, second_quarantine
    ) == LoadReport(3, 1, 2)
    assert collect_tuples(second_quarantine.read(), "arrival_day", "seq", "line") == [
        ("20250501", 3, "null")
    ]


def test_backfill_raises_on_corrupt_lines_when_configured(spark, tmp_path, facts):
    lines_df = write_archive(spark, tmp_path / "archive", [make_reading(0, 0), "", "{"])
    with pytest.raises(CorruptRecordError, match="raw_20250501.json: line 3"):
        backfill(lines_df, facts, fail_on_corrupt=True)
    assert facts.read().count() == 0


def test_merge_never_overwrites_speed_with_null(spark, tmp_path):
    first_day = [
        make_reading(0, 0),
        make_reading(0, 5, 50),
        make_reading(0, 9, opd_date="unknown"),
    ]
    lines_df = write_archive(
        spark, tmp_path / "archive", first_day, [make_reading(0, 5, gps_latitude=45.6)]
    )
    target = merge.keyed_fact_table(spark, tmp_path / "facts")
    untimed = merge.untimed_fact_table(spark, tmp_path / "untimed")
    for _ in range(2):
        assert merge.merge_facts(lines_df, target, untimed) == merge.MergeReport(3, 1)
    assert collect_tuples(
        target.read(), "tstamp", "latitude", "speed", "file_name"
    ) == [
        (at(0), 45.5, 10, "raw_20250501.json"),
        (at(5), 45.6, 10, "raw_20250502.json"),
    ]
    assert untimed.read().count() == 1


def test_merges_are_idempotent_and_independent_of_file_order(spark, data_dir, tmp_path):
    lines_df = inputs.archive(spark, data_dir)
    file_names = [
        name for (name,) in collect_tuples(lines_df.select("file_name").distinct())
    ]
    facts = merge.keyed_fact_table(spark, tmp_path / "facts")
    untimed = merge.untimed_fact_table(spark, tmp_path / "untimed")
    trips = merge.trip_table(spark, tmp_path / "trips")
    for batch_files in (file_names[1::2], file_names[::2], file_names[:2]):
        batch_df = lines_df.filter(col("file_name").isin(batch_files))
        merge.merge_facts(batch_df, facts, untimed)
        merge.merge_trips(batch_df, trips)
    assert_matches_sql(
        facts.read(), data_dir, loading_sql.BACKFILL_UPSERT, partial=True
    )
    assert_matches_sql(
        trips.read(), data_dir, loading_sql.TRIP_TABLE_UPSERT, partial=True
    )


def test_remerging_appended_file_replaces_its_partial_trip_aggregate(spark, tmp_path):
    trips = merge.trip_table(spark, tmp_path / "trips")
    for count in (2, 3):
        readings = [make_reading(0, 5 * i) for i in range(count)]
        merge.merge_trips(write_archive(spark, tmp_path / "archive", readings), trips)
    assert collect_tuples(trips.read(), "readings", "last_tstamp") == [(3, at(10))]


def expected_changes(rows):
    changes, old_speeds = [], {}
    for day in sorted({row["arrived_at"].date() for row in rows}):
        new_speeds = brute_force.get_valid_speeds(
            [row for row in rows if row["arrived_at"].date() <= day]
        )
        for seq, _ in dict(old_speeds.items() ^ new_speeds.items()).items():
            action = (
                "insert"
                if seq not in old_speeds
                else "update" if seq in new_speeds else "delete"
            )
            changes.append((day, seq, action, old_speeds.get(seq), new_speeds.get(seq)))
        old_speeds = new_speeds
    return sorted(changes)


def assert_refreshed(table, changes, rows):
    logged_changes = collect_tuples(
        changes.read(), "arrival_day", "seq", "action", "old_speed", "new_speed"
    )
    assert logged_changes == expected_changes(rows)
    assert {entry[2] for entry in logged_changes} == {"insert", "update", "delete"}
    assert collect_tuples(table.read(), "seq", "speed") == sorted(
        brute_force.get_valid_speeds(rows).items()
    )


@pytest.fixture
def refreshed(spark, tmp_path):
    table = CleanedTable(spark, tmp_path / "cleaned", tmp_path / "state")
    return table, change_log(spark, tmp_path / "changes")


@pytest.mark.parametrize("days_per_pass", [1, 3])
def test_daily_refresh_matches_full_recompute(
    spark, refreshed, any_split, days_per_pass
):
    rows = generate_dirty_readings(5, 240, trips=16, days=4)
    refresh_by_day(typed(spark, rows), *refreshed, days_per_pass=days_per_pass)
    assert_refreshed(*refreshed, rows)


def test_refresh_with_small_partitions_matches_full_recompute(
    spark, refreshed, any_split, setting
):
    setting(ROWS_PER_TASK_KEY, 15)
    rows = generate_dirty_readings(5, 240, trips=16, days=3)
    rows += [
        make_reading(1000, 0.0, vehicle_id=50),
        make_reading(1001, -0.0, vehicle_id=50, event_no_trip=2),
    ]
    refresh_by_day(typed(spark, rows), *refreshed, days_per_pass=2)
    assert_refreshed(*refreshed, rows)


@pytest.fixture
def unstored_revisions(spark, refreshed, setting, monkeypatch):
    """Return a factory for unmaterialized revisions of `num_readings` readings, at 20 rows per task."""
    setting(ROWS_PER_TASK_KEY, 20)
    monkeypatch.setattr(
        "fleettrail.plans.incremental.materialize_table", lambda df, *_: df
    )
    table, _ = refreshed

    def build_revisions(num_readings):
        return table.revisions(
            typed(spark, generate_dirty_readings(7, num_readings)).withColumn(
                "step", lit(1)
            ),
            steps=1,
        )

    return build_revisions


def test_revision_partition_count_scales_with_input_size(unstored_revisions, any_split):
    assert [
        unstored_revisions(count).rdd.getNumPartitions() for count in (200, 400)
    ] == [10, 20]


def test_revisions_scale_shuffle_partitions_without_extra_shuffles(unstored_revisions):
    plan = physical_plan(unstored_revisions(400))
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\),", plan) == ["20", "20"]


def test_merge_on_read_partition_count_scales_with_stored_versions(
    spark, tmp_path, setting
):
    setting(ROWS_PER_TASK_KEY, 100)
    table = DailyTable(
        spark, tmp_path, "id bigint, version int, since date", ["id"], dated_by="since"
    )
    for version in (1, 2):
        table.upsert(
            spark.range(1000).selectExpr(
                "id", f"{version} AS version", "DATE'2025-05-01' AS since"
            )
        )
    assert collect_tuples(table.read(), "id", "version") == [
        (row_id, 2) for row_id in range(1000)
    ]
    assert max(table.read().rdd.glom().map(len).collect()) <= 100


def test_late_duplicate_on_another_trip_permanently_deletes_reading(spark, refreshed):
    def with_arrival_day(day_offset, row):
        return row | {"arrived_at": NOON_UTC + timedelta(days=day_offset)}

    rows = [make_reading(1, 0), make_reading(2, 10, 100), make_reading(3, 20, 200)]
    rows += [
        with_arrival_day(1, make_reading(4, 10, event_no_trip=2)),
        with_arrival_day(3, make_reading(5, 15, 120)),
    ]
    refresh_by_day(typed(spark, rows), *refreshed)
    assert_refreshed(*refreshed, rows)


def test_batch_reprocesses_only_affected_trips(spark, refreshed):
    table, _ = refreshed
    null_trip = {"event_no_trip": None}
    stored_rows = [
        make_reading(1, 0),
        make_reading(2, 5, event_no_trip=2),
        make_reading(3, 7, event_no_trip=3),
    ]
    stored_rows += [
        make_reading(4, 9, **null_trip),
        make_reading(5, 9, **null_trip),
        make_reading(6, 11, **null_trip),
    ]
    table.add(typed(spark, stored_rows), "first")
    new_rows = [
        make_reading(7, 9),
        make_reading(8, 11),
        make_reading(9, 5, **null_trip),
    ]
    revisions_df = table.revisions(
        typed(spark, new_rows).withColumn("step", lit(1)), steps=1
    )
    assert dict(collect_tuples(revisions_df, "seq", "kept")) == {
        1: True
    } | dict.fromkeys([2, 6, 7, 8, 9], False)


def test_batch_reads_each_stored_partition_once(spark, refreshed, monkeypatch):
    table, _ = refreshed
    rows = [
        make_reading(1, 86_380),
        make_reading(2, 0, 300, opd_date=MAY_2),
        make_reading(3, 86_385, 50),
    ]
    late_reading = make_reading(4, 86_390, 100)
    table.add(typed(spark, rows[:2]), "first")
    table.add(typed(spark, rows[2:]), "second")
    read_counts = Counter()
    original_read_folders = AppendTable.read_folders

    def counting_read(table, names):
        read_counts.update(name for name in names if "/day=" in name)
        return original_read_folders(table, names)

    monkeypatch.setattr(AppendTable, "read_folders", counting_read)
    table.add(typed(spark, [late_reading]), "third")
    # Each of the two earlier batches wrote to both of the trip's day partitions.
    assert list(read_counts.values()) == [1, 1, 1, 1]
    assert collect_tuples(table.read(), "seq", "speed") == [
        (1, 10),
        (2, 20),
        (3, 10),
        (4, 10),
    ]


def test_refresh_indexes_trips_for_all_days_in_one_commit(spark, tmp_path, refreshed):
    rows = [
        make_reading(1, 0),
        make_reading(2, 5),
        make_reading(2, 5),
        make_reading(3, 0, opd_date=MAY_2),
    ]
    rows += [
        make_reading(4, 9, event_no_trip=None, opd_date=None),
        make_reading(5, 20, event_no_trip=2),
    ]
    rows = [row | {"arrived_at": NOON_UTC + timedelta(days=row["seq"])} for row in rows]
    assert refresh_by_day(typed(spark, []), *refreshed) == []
    refresh_by_day(
        typed(spark, rows), *refreshed, through=date(2025, 5, 5), days_per_pass=3
    )
    (index_path,) = tmp_path.glob("state/_trip_days/commit=*")
    assert collect_tuples(spark.read.parquet(str(index_path))) == [
        (1, "2025-05-01"),
        (1, "2025-05-02"),
        (None, "none"),
    ]


def test_add_handles_empty_batches_null_keys_and_duplicate_ids(spark, refreshed):
    table, _ = refreshed
    null_keys = {"vehicle_id": None, "event_no_trip": None, "opd_date": None}
    batches = [
        [
            make_reading(1, 0),
            make_reading(2, 10, 100),
            make_reading(3, None, **null_keys),
        ],
        [],
        [make_reading(2, 50, event_no_trip=2), make_reading(4, None, **null_keys)],
        # Only the latest version of reading 2 is stored now, so reading 5 follows reading 1.
        [make_reading(5, 20, 400), make_reading(6, None, **null_keys)],
    ]
    for batch_id, rows in enumerate(batches):
        table.add(typed(spark, rows), str(batch_id))
    assert collect_tuples(table.read(), "seq", "trip_id", "speed") == [
        (1, 1, 20),
        (2, 2, None),
        (5, 1, 20),
    ]


@pytest.mark.parametrize("failing_write", [1, 2], ids=["target", "state"])
def test_refresh_resumes_after_write_failure(
    spark, refreshed, monkeypatch, failing_write
):
    rows = generate_dirty_readings(6, 120, days=4)
    readings_df = typed(spark, rows)
    original_upsert = KeyedTable.upsert
    calls = []
    assert refresh_by_day(readings_df, *refreshed, through=date(2025, 5, 1)) == [
        date(2025, 5, 1)
    ]

    def failing_upsert(*args):
        calls.append(args)
        if len(calls) == failing_write:
            raise OSError("made-up outage")
        original_upsert(*args)

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)
    with pytest.raises(OSError):
        refresh_by_day(readings_df, *refreshed)
    assert len(refresh_by_day(readings_df, *refreshed, days_per_pass=5)) == 3
    assert refresh_by_day(readings_df, *refreshed) == []
    assert_refreshed(*refreshed, rows)


def test_queries_commit_each_day_and_file_separately(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    commit_counts = Counter()
    original_append = AppendTable.append

    def counting_append(table, *args):
        commit_counts[str(table.folder).rpartition("/")[2]] += 1
        original_append(table, *args)

    num_files = (
        loading.archive_backfill(spark, folder).select("file_name").distinct().count()
    )
    num_days = (
        inputs.readings(spark, folder)
        .select(local_date(col("arrived_at")))
        .distinct()
        .count()
    )
    monkeypatch.setattr(AppendTable, "append", counting_append)
    for query in (
        loading.backfill_upsert,
        loading.trip_table_upsert,
        loading.incremental_trip_refresh,
    ):
        query(spark, folder)
    assert commit_counts["facts"] == commit_counts["trips"] == num_files > 1
    assert (
        commit_counts["cleaned"]
        == commit_counts["changes"]
        == commit_counts["state"]
        == num_days
        > 1
    )


def test_export_writes_raw_lines_in_order(spark, tmp_path):
    daily_lines = [[f'{{"n": {i}}}' for i in range(count)] for count in (30, 2)]
    write_jsonl_records(
        write_archive(spark, tmp_path / "archive", *daily_lines), tmp_path / "export"
    )
    files = sorted(tmp_path.glob("export/day=20250501/part-*"))
    assert "".join(file.read_text() for file in files).splitlines() == daily_lines[0]


def test_pipeline_reports_every_stage_and_loads_each_message_once(
    spark, tmp_path, facts
):
    roster_df = frame(
        spark, "line_no bigint, requested_id string", [(1, "1"), (2, "2")]
    )
    topic = FolderTopic(spark, tmp_path / "topic")

    def run_with_readings(*readings):
        body = f"[{', '.join(map(record_json, readings))}]".encode()
        responses = [
            (1, "1", NOON_UTC, 200, "", None, body),
            (2, "2", NOON_UTC, 404, "", None, body),
        ]
        fetch = Fetch.run(
            roster_df,
            RecordedService(frame(spark, schemas.RESPONSES_SCHEMA, responses)),
            split=True,
        )
        return run_pipeline(
            fetch, topic, tmp_path / "archive", facts, tmp_path / "state"
        )

    assert run_with_readings() == PipelineReport(2, 1, 0, 0, 0, 0)
    assert run_with_readings(
        make_reading(0, 0), make_reading(0, 5, 50), make_reading(0, None)
    ) == PipelineReport(2, 1, 3, 3, 1, 2)
    assert run_with_readings(make_reading(0, 10, 70)) == PipelineReport(
        2, 1, 1, 1, 0, 1
    )
    assert collect_tuples(facts.read(), "tstamp", "speed") == [
        (at(0), 10),
        (at(5), 10),
        (at(10), None),
    ]


def test_typed_archive_is_partitioned_by_service_day(spark, tmp_path):
    extra_keys_line = '{"é": 1, "Z": {"a": 1}, "meters": 2, "Z": 3, "METERS": 4}'
    lines_df = write_archive(
        spark,
        tmp_path / "archive",
        [make_reading(0, 0, opd_date=MAY_2), extra_keys_line, "["],
    )
    typed_df = maintenance.convert_archive(lines_df, tmp_path / "typed")
    assert collect_tuples(
        typed_df, "seq", "service_day", "corrupt", "meters", "extra_keys"
    ) == [
        (1, date(2025, 5, 2), False, 0, []),
        (2, None, False, 4, ["Z", "meters", "é"]),
        (3, None, True, None, None),
    ]
    assert (tmp_path / "typed" / "service_day=2025-05-02").is_dir()


def test_compaction_keeps_duplicate_with_highest_speed(spark, tmp_path):
    speeds_by_second = {
        0: [None, float("nan"), float("-inf")],
        5: [float("nan")],
        10: [1.0, 2.0],
    }
    rows = [
        point(1, second, speed=speed)
        for second, speeds in speeds_by_second.items()
        for speed in speeds
    ]
    southern_point = point(1, 10, x=9, y=-9, speed=2.0)
    facts_df = history(spark, [*rows, southern_point, point(1, None)])
    points_df = maintenance.compact_history(
        facts_df, tmp_path / "points", tmp_path / "untimed"
    )
    assert collect_tuples(points_df, "tstamp", "speed", "copies") == [
        (at(0), float("-inf"), 3),
        (at(5), None, 1),
        (at(10), 2, 3),
    ]
    assert (
        collect_tuples(points_df, "tstamp", "latitude")[-1][1]
        == southern_point["latitude"]
    )
    assert spark.read.parquet(str(tmp_path / "untimed")).count() == 1


def test_exported_tracks_contain_every_point_in_order(spark, tmp_path, any_split):
    track = [point(7, 86_300 + 5 * i, x=i / 3, y=i % 2) for i in range(60)]
    facts_df = history(spark, [*track[::-1], track[3], point(7, None), point(8, 0)])
    maintenance.export_tracks(facts_df, tmp_path / "tracks")
    (file,) = tmp_path.glob("tracks/event_day=2025-05-01/part-*")
    geometry = {
        "type": "LineString",
        "coordinates": [[p["longitude"], p["latitude"]] for p in track],
    }
    expected = {"type": "Feature", "properties": {"trip_id": 7}, "geometry": geometry}
    assert json.loads(file.read_text()) == expected
