"""Tests for file-backed tables, database tables, exports and scratch space."""

import math
import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from fleettrail.operators.frames import with_row_index
from fleettrail.plans.load import LoadReport, load_readings
from fleettrail.runtime.scratch import (
    CHECKPOINT_SETTING,
    LoopState,
    get_checkpoint_root,
    create_scratch_folder,
    scratch_scope,
)
from fleettrail.schemas import FACT_COLUMNS
from fleettrail.sinks.database import DatabaseTable
from fleettrail.sinks.exports import read_bulk_files, write_bulk_files
from fleettrail.sinks.tables import AppendTable, KeyedTable
from tests.support import (
    at,
    frame,
    history,
    physical_plan,
    point,
    make_reading,
    collect_tuples,
    typed,
)

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    assert table.read().count() == 0
    for label in ("a", "b", "a", None, None):
        table.append(spark.range(2), label)
    assert table.read().count() == 8
    assert table.labels()[:2] == ["a", "b"]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 8
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(
            spark.range(0, 100, numPartitions=4).select(fail_on_last_row.alias("id")),
            "a",
        )
    assert (table.read().count(), table.has("a")) == (0, False)
    table.append(spark.range(100), "a")
    assert table.read().count() == 100


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = spark.range(0, 1000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    table.append(flaky_df)
    assert collect_tuples(table.read()) == [(i,) for i in range(1000)]
    assert collect_tuples(with_row_index(flaky_df)) == [(i, i) for i in range(1000)]


def test_append_to_plain_parquet_folder_preserves_existing_rows(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    table.append(spark.range(2))
    assert collect_tuples(table.read()) == [(0,), (0,), (1,), (1,), (2,)]


@pytest.mark.parametrize("compact_after", [2, 64])
def test_upsert_updates_and_deletes_rows(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark, tmp_path / "table", KEY_VALUE_SCHEMA, ["key"], compact_after
    )
    table.upsert(
        frame(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "a"), (3, "a"), (None, "a")]),
        "first",
    )
    table.upsert(
        frame(
            spark,
            f"{KEY_VALUE_SCHEMA}, deleted boolean",
            [(1, None, False), (2, "a", True)],
        )
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(3, "repeated")]), "first")
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(4, "b")]))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(4, "c")]))
    assert collect_tuples(table.read()) == [(1, None), (3, "a"), (4, "c"), (None, "a")]
    assert len(table.labels()) == 4
    matched_df = table.lookup(frame(spark, "key bigint", [(2,), (3,), (None,)]))
    assert collect_tuples(matched_df) == [(3, "a"), (None, "a")]
    assert "GreaterThanOrEqual(key,2)" in physical_plan(matched_df)


def test_bulk_files_preserve_nulls_and_precision(spark, tmp_path):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        point(2**62, None, speed=None),
        point(1, 0, speed=-math.inf),
        point(1, 0, speed=1e-7 / 3),
    ]
    facts = history(
        spark, [*rows, rows[1], point(1, 0, speed=math.inf) | {"tstamp": dst_gap_time}]
    )
    write_bulk_files(facts, tmp_path / "csv")
    round_trip_df = read_bulk_files(spark, tmp_path / "csv")
    assert collect_tuples(round_trip_df, *FACT_COLUMNS) == collect_tuples(facts)
    lines = [line for (line,) in collect_tuples(round_trip_df, "csv_line")]
    assert rf"\N,45.5001,-122.4999,\N,{2**62}" in lines
    assert "2025-03-09 02:30:00.000001,45.5001,-122.4999,Infinity,1" in lines
    with pytest.raises(PySparkException, match="already exists"):
        write_bulk_files(facts, tmp_path / "csv")


@pytest.fixture
def database_table(spark, tmp_path):
    """Create an empty table in Spark's bundled in-memory Derby, which needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().executeUpdate(
        "CREATE TABLE crumbs (moment TIMESTAMP, lat DOUBLE, lon DOUBLE, "
        "speed DOUBLE CHECK (speed < 30), trip BIGINT)"
    )
    connection.close()
    return DatabaseTable(spark, url, "crumbs")


def test_database_load_is_idempotent(spark, database_table):
    rows = [
        make_reading(1, 0.5),
        make_reading(2, 5.5, 50),
        make_reading(3, 9, vehicle_id=2),
        make_reading(4, None),
    ]
    assert load_readings(typed(spark, rows), database_table, label="a") == LoadReport(
        4, 1, 3
    )
    assert load_readings(typed(spark, rows), database_table, label="a") == LoadReport()
    loaded_rows = collect_tuples(database_table.read(), "tstamp", "speed")
    assert loaded_rows == [(at(0.5), 10), (at(5.5), 10), (at(9), None)]


def test_database_append_is_atomic(spark, database_table):
    duplicate_rows = [point(1, 0), point(1, 0)]
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database_table.append(
            history(spark, [*duplicate_rows, point(1, 5, speed=35.0)]), "a"
        )
    assert (database_table.read().count(), database_table.has("a")) == (0, False)
    database_table.append(history(spark, duplicate_rows), "a")
    assert database_table.read().count() == 2


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path, setting):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(CHECKPOINT_SETTING, tmp_path)
    assert (
        Path(urlsplit(str(create_scratch_folder(spark, "work"))).path).parent
        == tmp_path
    )
    with scratch_scope():
        state = LoopState(spark.range(3))
        for _ in range(3):
            state.advance(state.frame.withColumn("id", col("id") + 1))
        assert collect_tuples(state.frame) == [(3,), (4,), (5,)]
        assert len(list(tmp_path.glob("loop-*"))) == 1
    assert [path.name.partition("-")[0] for path in tmp_path.iterdir()] == ["work"]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
