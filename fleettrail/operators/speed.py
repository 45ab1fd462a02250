"""Speed along a trip, derived from odometer readings and timestamps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when

from fleettrail.functions.clock import seconds_between
from fleettrail.functions.numbers import nan_to_null
from fleettrail.operators.ordered_groups import OrderedGroups, Running

# Salt for null keys: set to ``seq`` when the vehicle or trip ID is null, so that the reading forms its
# own group. Such rows have no neighbours and cannot cause skew, however many there are.
STRAY = "stray"
TRIP_GROUP = ("trip_id", "vehicle_id", STRAY)


def mark_strays(readings: DataFrame) -> DataFrame:
    """Add the ``STRAY`` column if it is not already present."""
    if STRAY in readings.columns:
        return readings
    has_null_key = col("vehicle_id").isNull() | col("trip_id").isNull()
    return readings.withColumn(STRAY, when(has_null_key, col("seq")))


def unsliced_trip_groups(batch_keys: Sequence[str] = ()) -> OrderedGroups:
    """Group by trip within each batch, ordered by timestamp (nulls last) and then by arrival order."""
    return OrderedGroups((*TRIP_GROUP, *batch_keys), ("tstamp", "seq"), nulls_last=True)


def build_trip_groups(
    readings: DataFrame, batch_keys: Sequence[str] = ()
) -> OrderedGroups:
    """Build ordered trip groups for typed readings, slicing any trip that is too large for one task."""
    return unsliced_trip_groups(batch_keys).fitted_to(mark_strays(readings))


def add_row_number(readings: DataFrame, trips: OrderedGroups) -> DataFrame:
    """Add ``row_no``: the reading's 1-based position in its trip, or null if it has no trip."""
    numbered = trips.with_running(mark_strays(readings), row_no=Running.sum(lit(1)))
    return numbered.withColumn(
        "row_no", when(col(STRAY).isNull(), col("row_no").cast("int"))
    )


def add_speed(readings: DataFrame, trips: OrderedGroups) -> DataFrame:
    """Add ``delta_meters``, ``delta_seconds``, ``raw_speed`` and ``speed``.

    The raw speed is measured from the trip's previous reading, valid or not. Where it is null,
    as on a trip's first reading, ``speed`` is backfilled from the raw speed of the next reading,
    looking ahead one row only.
    """

    def get_lag_lead_columns(trip_window: WindowSpec) -> dict[str, Column]:
        return {
            "_meters_before": lag("meters").over(trip_window),
            "_time_before": lag("tstamp").over(trip_window),
            "_meters_after": lead("meters").over(trip_window),
            "_time_after": lead("tstamp").over(trip_window),
        }

    meters = col("meters")
    timestamp = col("tstamp")
    next_speed = _speed(
        nan_to_null(col("_meters_after") - meters),
        seconds_between(timestamp, col("_time_after")),
    )
    return (
        trips.with_neighbours(mark_strays(readings), get_lag_lead_columns)
        .withColumns(
            {
                "delta_meters": nan_to_null(meters - col("_meters_before")),
                "delta_seconds": seconds_between(col("_time_before"), timestamp),
            }
        )
        .withColumn("raw_speed", _speed(col("delta_meters"), col("delta_seconds")))
        .withColumn("speed", coalesce("raw_speed", next_speed))
        .drop("_meters_before", "_time_before", "_meters_after", "_time_after")
    )


def enrich(readings: DataFrame) -> DataFrame:
    """Add the per-trip row number, distance and time deltas, and speed to typed readings."""
    trips = build_trip_groups(readings)
    return add_row_number(add_speed(readings, trips), trips)


def _speed(metres: Column, seconds: Column) -> Column:
    """Compute speed. Movement in zero seconds is infinite, so the speed limit catches it; 0/0 is null."""
    return when(seconds != 0, metres / seconds).when(
        (seconds == 0) & (metres != 0), metres * math.inf
    )
