"""Event-time streaming jobs that accept arbitrarily late readings.

A watermark would drop late data, and without one Spark's state grows without bound. These jobs store
partial aggregates per micro-batch instead. They merge in any order, so late data adds no overhead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    some,
)
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions.clock import MINUTE, from_micros, micros_between, to_micros
from fleettrail.functions.geo import CELL_COLUMNS, grid_cell
from fleettrail.functions.numbers import floor_div
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.validate import filter_row_valid_with_timestamp
from fleettrail.sinks.tables import AppendTable, KeyedTable
from fleettrail.streaming.state import StreamState

AREA_ACTIVITY_SCHEMA = "window_start timestamp_ntz, cell_lat int, cell_lon int, readings bigint, vehicles bigint"

_PARTIAL_SESSIONS_SCHEMA = (
    "vehicle_id bigint, slot bigint, trip_id bigint, "
    "first timestamp_ntz, last timestamp_ntz, readings bigint"
)
_PRESENCE_SCHEMA = (
    "slot bigint, cell_lat int, cell_lon int, vehicle_id bigint, readings bigint"
)


class SessionTable:
    """Per-vehicle activity sessions, separated by more than ``gap_minutes`` of inactivity.

    Readings are pre-aggregated per trip into time slots as long as the gap. A slot cannot span two
    sessions, so sessionization runs on slots, and even a hot key has only a few of those per day.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 20):
        self._gap = gap_minutes * MINUTE
        self._spells = AppendTable(spark, path, _PARTIAL_SESSIONS_SCHEMA)

    def add(self, readings: DataFrame, label: str) -> None:
        """Aggregate and append timestamped readings, which may extend a session or merge two."""
        slot = floor_div(to_micros(col("tstamp")), self._gap).alias("slot")
        partial_sessions = readings.groupBy("vehicle_id", slot, "trip_id").agg(
            F.min("tstamp").alias("first"),
            F.max("tstamp").alias("last"),
            count("*").alias("readings"),
        )
        self._spells.append(partial_sessions, label)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        partial_sessions = self._spells.read()
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
        gap_micros = micros_between(lag("last").over(vehicle_window), col("first"))
        slot_sessions = (
            partial_sessions.groupBy("vehicle_id", "slot")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("opens", gap_micros > self._gap)
            .select(
                "vehicle_id",
                "slot",
                count_if("opens").over(vehicle_window).alias("session"),
            )
        )
        return (
            partial_sessions.join(slot_sessions, ["vehicle_id", "slot"])
            .groupBy("vehicle_id", "session")
            .agg(
                F.min("first").alias("session_start"),
                F.max("last").alias("session_end"),
                F.sum("readings").alias("readings"),
                count_distinct("trip_id").alias("trips"),
            )
            .drop("session")
        )


def track_sessions(
    readings: DataFrame,
    target: SessionTable,
    state: StreamState,
    rules: RuleSet = STANDARD_RULES,
) -> StreamingQuery:
    """Sessionize each vehicle's valid readings. A session can span multiple trips."""
    valid_readings = filter_row_valid_with_timestamp(readings, rules).select(
        "vehicle_id", "trip_id", "tstamp"
    )
    return state.for_each_portion(valid_readings, target.add)


def area_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the area activity table, keyed by sliding window and grid cell."""
    return KeyedTable(
        spark, path, AREA_ACTIVITY_SCHEMA, ["window_start", *CELL_COLUMNS]
    )


def count_area_activity(
    readings: DataFrame,
    target: KeyedTable,
    state: StreamState,
    rules: RuleSet = STANDARD_RULES,
    slide_minutes: int = 5,
    slides_per_window: int = 3,
    cells_per_degree: int = 100,
) -> StreamingQuery:
    """Compute exact counts of valid readings and distinct vehicles per grid cell and sliding window."""
    slide_micros = slide_minutes * MINUTE
    presence_table = AppendTable(state.spark, state.path("presence"), _PRESENCE_SCHEMA)
    slot = col("slot")
    overlap = slides_per_window - 1
    containing_windows = explode(sequence(slot - overlap, slot)).alias("window")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts = batch_df.groupBy("slot", *CELL_COLUMNS, "vehicle_id").agg(
            count("*").alias("readings")
        )
        presence_table.append(counts, label)
        new_counts = presence_table.read_commits([label]).drop("commit")
        keys_df = new_counts.select(
            explode(sequence(slot - overlap, slot + overlap)).alias("slot"),
            *CELL_COLUMNS
        )
        previous_counts = presence_table.lookup(keys_df, before=label)
        window_counts = (
            new_counts.withColumn("is_new", lit(True))
            .unionByName(previous_counts.withColumn("is_new", lit(False)))
            .select("*", containing_windows)
            .groupBy(
                from_micros(col("window") * slide_micros).alias("window_start"),
                *CELL_COLUMNS
            )
            .agg(
                F.sum("readings").alias("readings"),
                count_distinct("vehicle_id").alias("vehicles"),
                some("is_new").alias("changed"),
            )
        )
        target.upsert(window_counts.filter("changed"), label)

    binned_readings = filter_row_valid_with_timestamp(readings, rules).withColumns(
        {
            "slot": floor_div(to_micros(col("tstamp")), slide_micros),
            **grid_cell(cells_per_degree),
        }
    )
    return state.for_each_portion(
        binned_readings.select("slot", *CELL_COLUMNS, "vehicle_id"), process_batch
    )
