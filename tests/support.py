"""Test data builders and assertion helpers. All test values are synthetic."""

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail import schemas
from fleettrail.operators.readings import cast_readings
from fleettrail.sources.dataset import TABLES, table_path

MAY_1 = "01MAY2025:00:00:00"
MAY_2 = "02MAY2025:00:00:00"
MIDNIGHT = datetime(2025, 5, 1)
NOON_UTC = datetime(2025, 5, 1, 12, tzinfo=UTC)


def frame(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts using a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_nulls_last_key
    )


def values(df: DataFrame, column: str, by: str = "seq") -> list:
    """Collect the values of ``column``, sorted by the ``by`` column."""
    return [row[column] for row in sorted(records(df), key=lambda row: row[by])]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_exact_values_first_key)
    expected = sorted(expected, key=_exact_values_first_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, partial: bool = False
) -> None:
    """Assert that ``df`` matches the DuckDB query result, allowing extra columns if ``partial`` is set."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert partial or df.columns == expected.column_names
    expected_rows = [tuple(row.values()) for row in expected.to_pylist()]
    assert_same_rows(collect_tuples(df, *expected.column_names), expected_rows)


def make_reading(
    seq: int, act_time: object, meters: object = 0, **changes: object
) -> dict:
    """Build a raw reading for vehicle 1 on trip 1, overriding valid defaults with ``changes``."""
    fields = {
        "vehicle_id": 1,
        "event_no_trip": 1,
        "opd_date": MAY_1,
        "act_time": act_time,
        "meters": meters,
        "gps_latitude": 45.5,
        "gps_longitude": -122.5,
        "gps_satellites": 10,
        "gps_hdop": 1.0,
    }
    return {"seq": seq, "arrived_at": NOON_UTC, **fields, **changes}


def make_raw_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw readings with measurements stored as strings."""

    def stringify_measurements(row: dict) -> dict:
        return row | {
            name: str(row[name])
            for name in schemas.MEASUREMENTS
            if row[name] is not None
        }

    return frame(
        spark, schemas.RAW_READINGS_SCHEMA, map(stringify_measurements, readings)
    )


def typed(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of readings cast to their target types."""
    return cast_readings(make_raw_df(spark, readings))


def record_json(row: dict) -> str:
    """Serialize a reading as the JSON record sent by an onboard unit."""
    return json.dumps({key: row[key.lower()] for key in schemas.RECORD_KEYS})


def make_message(row: dict) -> tuple:
    """Convert a reading to a row matching ``MESSAGES_SCHEMA``."""
    return row["seq"], row["seq"], row["arrived_at"], record_json(row).encode()


def generate_dirty_readings(
    seed: int, count: int, trips: int = 4, days: int = 1
) -> list[dict]:
    """Generate shuffled readings with timestamp ties, duplicates, odometer jumps, nulls and infinite odometer values."""
    rng = random.Random(seed)
    anomalies = [
        {"meters": None},
        {"meters": math.inf},
        {"meters": -1},
        {"vehicle_id": None},
        {"event_no_trip": None},
        {"opd_date": "unknown"},
        {"opd_date": MAY_1.lower()},
        {"gps_latitude": None},
        {"gps_satellites": 2},
    ]
    elapsed_seconds = [0] * trips
    odometer = [0] * trips
    rows = []
    for _ in range(count):
        trip = rng.randrange(trips)
        elapsed_seconds[trip] += rng.choice([0, 4, 5, 5, 5, 5, 6, 7, 9, 11, 40])
        odometer[trip] += rng.choices(
            [rng.randint(0, 120), 900, 3000, -500], [40, 2, 1, 1]
        )[0]
        spike = rng.choices([0, 700], [15, 1])[0]
        row = make_reading(
            0, elapsed_seconds[trip], 5000 + odometer[trip] + spike, event_no_trip=trip
        )
        rows.append(
            row
            | {"vehicle_id": trip // 2}
            | (rng.choice(anomalies) if rng.random() < 0.1 else {})
        )
    rng.shuffle(rows)
    return [
        row | {"seq": seq, "arrived_at": NOON_UTC + timedelta(days=seq * days // count)}
        for seq, row in enumerate(rows)
    ]


def point(
    trip_id: int,
    seconds: float | None,
    x: float = 0,
    y: float = 0,
    speed: float | None = 5.0,
) -> dict:
    """Build a fact row at ``seconds`` after midnight, ``x`` metres east and ``y`` metres north of a fixed origin."""
    return {
        "tstamp": None if seconds is None else at(seconds),
        "latitude": 45.5001 + y / 111_000,
        "longitude": -122.4999 + x / 78_000,
        "speed": speed,
        "trip_id": trip_id,
    }


def at(seconds: float) -> datetime:
    """Return the naive datetime ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def history(spark: SparkSession, points: Iterable[dict]) -> DataFrame:
    """Create a fact table DataFrame from ``points``."""
    return frame(spark, schemas.FACTS_SCHEMA, points)


def physical_plan(df: DataFrame) -> str:
    """Return the Spark physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _nulls_last_key(row: Iterable) -> list:
    return [(value is None, value) for value in row]


def _exact_values_first_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_last_key(exact_values), _nulls_last_key(row)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, int | float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
