"""Test catalog queries against their DuckDB reference SQL, on regular, skewed and empty tables."""

import importlib
import importlib.util
import json
from collections import Counter
from itertools import count, groupby

import pytest

from fleettrail.operators.skew import MAX_GROUP_ROWS_KEY
from fleettrail.queries import inputs, network_sql, shared_sql
from fleettrail.queries.catalog import QUERIES
from fleettrail.sources.dataset import TABLES, table_path
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    records,
    collect_tuples,
)

# Put a third of the rows in one trip, make a sixth duplicates of one reading, and inject nulls throughout.
SKEWED_TABLE_SQL = {
    "readings": """
        SELECT * REPLACE (
            CASE WHEN hash(seq) % 50 = 0 THEN NULL WHEN hash(seq) % 6 < 3 THEN 7
                 ELSE vehicle_id END AS vehicle_id,
            CASE WHEN hash(seq) % 6 < 2 THEN 9223372036854775807 ELSE event_no_trip END
                AS event_no_trip,
            if(hash(seq) % 6 = 2, '30OCT2025:00:00:00', opd_date) AS opd_date,
            if(hash(seq) % 6 = 2, '100', act_time) AS act_time,
            if(hash(seq) % 17 = 0, NULL, meters) AS meters)
        FROM readings ORDER BY hash(seq + 1)""",
    "breadcrumb_history": """
        SELECT * REPLACE (
            if(trip_id % 3 = 0, -9223372036854775807, trip_id) AS trip_id,
            if(hash(latitude) % 23 = 0, NULL, speed) AS speed)
        FROM (FROM breadcrumb_history UNION ALL FROM breadcrumb_history WHERE trip_id % 7 = 0)""",
    "topic_messages": """
        SELECT * REPLACE (if(hash(seq) % 3 = 0, 1, message_id) AS message_id,
                          if(hash(seq) % 3 = 1, 'junk'::BLOB, payload) AS payload)
        FROM topic_messages ORDER BY hash(seq + 1)""",
    "archive_lines": """
        SELECT * REPLACE (if(hash(seq) % 3 = 0, max(line) OVER (), line) AS line) FROM archive_lines""",
}


def get_reference_sql(name):
    """Return the query's reference SQL and whether it omits a column, or None if it has no SQL."""
    module = f"{QUERIES[name].__module__}_sql"
    constants = (
        vars(importlib.import_module(module))
        if importlib.util.find_spec(module)
        else {}
    )
    for suffix in ("", "_FIELDS"):
        if sql := constants.get(name.upper() + suffix):
            return sql, bool(suffix)
    return None


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
COMPOSITE_QUERIES = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("steps")
]


def derive_dataset(data_dir, output_dir, sql_by_table):
    with connect_duckdb(data_dir) as connection:
        for name in TABLES:
            sql = sql_by_table.get(name, f"FROM {name}")
            connection.execute(f"COPY ({sql}) TO '{table_path(output_dir, name)}'")
    return str(output_dir)


@pytest.fixture(scope="module")
def lopsided_dir(data_dir, tmp_path_factory):
    return derive_dataset(
        data_dir, tmp_path_factory.mktemp("lopsided"), SKEWED_TABLE_SQL
    )


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    empty_table_sql = {name: f"FROM {name} LIMIT 0" for name in TABLES}
    return derive_dataset(data_dir, tmp_path_factory.mktemp("empty"), empty_table_sql)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, *get_reference_sql(name))
    plan = physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        n
        for n in QUERIES_WITH_SQL
        if n in COMPOSITE_QUERIES
        and any(table in get_reference_sql(n)[0] for table in SKEWED_TABLE_SQL)
    ],
)
def test_query_matches_reference_sql_on_skewed_data(spark, lopsided_dir, setting, name):
    setting(MAX_GROUP_ROWS_KEY, 250)
    assert_matches_sql(
        QUERIES[name](spark, lopsided_dir), lopsided_dir, *get_reference_sql(name)
    )


@pytest.mark.parametrize("name", COMPOSITE_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"validation_report": 11}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )


def test_fixpoint_cleaning_matches_iterated_reference_sql(spark, data_dir):
    expected = []
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TABLE verdicts AS {shared_sql.VALIDATED_READINGS}")
        revalidation_sql = shared_sql.apply_validation_rules(
            f"SELECT seq, {shared_sql.TYPED_COLUMNS} FROM verdicts WHERE kept"
        )
        for iteration in count(1):
            dropped = connection.sql(
                f"SELECT seq, {iteration}, speed FROM verdicts WHERE NOT kept"
            ).fetchall()
            if not dropped:
                break
            expected += dropped
            connection.execute(
                f"CREATE OR REPLACE TABLE verdicts AS {revalidation_sql}"
            )
        expected += connection.sql("SELECT seq, NULL, speed FROM verdicts").fetchall()
    assert_same_rows(
        collect_tuples(QUERIES["clean_until_stable"](spark, data_dir)), expected
    )


def test_track_simplify_matches_recursive_douglas_peucker(spark, lopsided_dir, setting):
    setting(MAX_GROUP_ROWS_KEY, 2000)
    points = records(inputs.points(spark, lopsided_dir).orderBy("trip_id", "tstamp"))
    expected = [
        (trip, row["tstamp"], row["latitude"], row["longitude"])
        for trip, track in groupby(points, lambda point: point["trip_id"])
        for row in brute_force.douglas_peucker(list(track))
    ]
    assert collect_tuples(QUERIES["track_simplify"](spark, lopsided_dir)) == expected


def test_similar_trips_returns_all_matches_up_to_five_per_trip(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        pairs = connection.sql(network_sql.TRIP_SIMILARITIES).fetchall()
    matches = {
        (trip, other, score)
        for trip, other, _, score in pairs
        if trip != other and score >= 0.6
    }
    actual = collect_tuples(QUERIES["approx_similar_trips"](spark, data_dir))
    assert set(actual) <= matches
    assert (
        len(set(actual))
        == len(actual)
        == sum(min(5, n) for n in Counter(m[0] for m in matches).values())
    )


def test_replayed_payloads_match_snapshot_records(spark, data_dir):
    content_by_path = dict(
        collect_tuples(inputs.snapshots(spark, data_dir), "path", "content")
    )
    replayed = collect_tuples(
        QUERIES["snapshot_replay"](spark, data_dir), "path", "element_no", "payload"
    )
    for path, messages in groupby(replayed, lambda message: message[0]):
        assert [json.loads(payload) for *_, payload in messages] == json.loads(
            content_by_path[path]
        )


def test_archived_lines_match_message_payloads(spark, data_dir):
    payload_by_seq = dict(
        collect_tuples(inputs.messages(spark, data_dir), "seq", "payload")
    )
    archived_df = QUERIES["stream_archive"](spark, data_dir).filter("NOT corrupt")
    for seq, line in collect_tuples(archived_df, "seq", "line"):
        assert json.loads(line, parse_constant=str) == json.loads(
            payload_by_seq[seq], parse_constant=str
        )
