"""Jobs that convert, compact, export or summarize stored data. Each writes to a new directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, col, lit, sort_array, when

from fleettrail.analytics.tracks import build_geojson_lines
from fleettrail.analytics.traffic import build_daily_trip_sketches
from fleettrail.functions.json_text import object_keys
from fleettrail.operators.frames import spread
from fleettrail.operators.points import Tracks, compact
from fleettrail.operators.readings import decode_lines
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import RECORD_KEYS, TYPED_FIELDS, TYPED_READINGS_SCHEMA
from fleettrail.sinks.exports import read_by_day, write_by_day

POINTS_SCHEMA = (
    "trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double, speed double, "
    "copies bigint, event_day date"
)
TYPED_ARCHIVE_SCHEMA = (
    f"seq bigint, file_name string, service_day date, corrupt boolean, {TYPED_READINGS_SCHEMA}, "
    "extra_keys array<string>"
)
TRIP_SKETCHES_SCHEMA = (
    "cell_lat int, cell_lon int, event_day date, readings bigint, sketch binary"
)


def convert_archive(lines: DataFrame, path: str) -> DataFrame:
    """Write archive records as a typed table partitioned by service day, and return that table.

    No validation is applied. Late readings go to their service day, and unknown keys to ``extra_keys``.
    """
    known_keys = array(*map(lit, RECORD_KEYS))
    extra_keys = sort_array(array_except(object_keys(col("line")), known_keys))
    typed = decode_lines(spread(lines, "seq")).select(
        "seq",
        "file_name",
        col("service_date").cast("date").alias("service_day"),
        "corrupt",
        *TYPED_FIELDS,
        when(~col("corrupt"), extra_keys).alias("extra_keys"),
    )
    write_by_day(typed, path, "service_day")
    return read_by_day(lines.sparkSession, path, TYPED_ARCHIVE_SCHEMA)


def compact_history(history: DataFrame, path: str, untimed_path: str) -> DataFrame:
    """Deduplicate the fact table, write it partitioned by day, and return the result.

    Rows without a timestamp are written unchanged to ``untimed_path``.
    """
    points = compact(history).withColumn("event_day", col("tstamp").cast("date"))
    write_by_day(points, path, "event_day")
    history.filter("tstamp IS NULL").write.parquet(str(untimed_path))
    return read_by_day(history.sparkSession, path, POINTS_SCHEMA)


def export_tracks(history: DataFrame, path: str) -> DataFrame:
    """Write each trip as one line of GeoJSON, partitioned by day, and return the exported trips."""
    features = materialize(build_geojson_lines(Tracks.of(history)))
    write_by_day(features.select("event_day", "feature"), path, "event_day", "text")
    return features


def store_trip_sketches(history: DataFrame, path: str) -> None:
    """Write a sketch of the trips per cell and day, for estimating trip counts over any date range."""
    build_daily_trip_sketches(history).write.parquet(str(path))


def read_trip_sketches(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the sketches written by :func:`store_trip_sketches`."""
    return spark.read.schema(TRIP_SKETCHES_SCHEMA).parquet(*map(str, paths))
