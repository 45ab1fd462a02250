"""Detect bus bunching with a spatiotemporal proximity join."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    bit_or,
    col,
    collect_list,
    cos,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    isnotnull,
    lit,
    radians,
    sequence,
    shiftleft,
    size,
    some,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fleettrail.functions.clock import SECOND, to_micros
from fleettrail.functions.geo import EARTH_RADIUS_M, great_circle_m
from fleettrail.functions.numbers import floor_div
from fleettrail.operators.frames import sort_partition_count, with_column_no_pushdown
from fleettrail.operators.ordered_groups import SLICE, OrderedGroups
from fleettrail.operators.points import Tracks
from fleettrail.operators.skew import HotGroups, salted_join
from fleettrail.runtime.scratch import materialize

# Bucket size along each axis, as a multiple of the tolerance.
_BUCKET_SIZE = {"time": 8, "latitude": 4, "longitude": 4}
_BUCKET_COLUMNS = [f"box_{axis}" for axis in _BUCKET_SIZE]
# Region size in buckets per axis. Large enough that few points are within tolerance of a region boundary.
_REGION_SIZE = 8
_REGION_COLUMNS = [f"region_{axis}" for axis in _BUCKET_SIZE]
# Each point of a stay takes one bit in a bigint bitmask.
_MAX_POINTS_PER_STAY = 64
# Margin that prevents rounding errors from affecting checks based only on bounding boxes.
_SAFETY_FACTOR = 1.001


def find_bunched_trips(
    tracks: Tracks, max_metres: float = 50, max_seconds: int = 30
) -> DataFrame:
    """Return each bunched trip's matched point count, nearby trip count and most frequent companion."""
    points = materialize(
        tracks.trips.sliced(tracks.points).select(
            "trip_id",
            SLICE,
            to_micros(col("tstamp")).alias("time"),
            "latitude",
            "longitude",
        )
    )
    matches = find_proximity_matches(points, max_metres, max_seconds * SECOND)
    if tracks.trips.hot is not None:
        matches = matches.groupBy("trip_id", "stay", "other").agg(
            bit_or("near").alias("near")
        )
    top_companion = F.min(
        when(isnotnull("other"), struct(-col("count"), "other", "count"))
    )
    proximity_stats = (
        matches.groupingSets(
            [["trip_id", "other"], ["trip_id", "stay"]], "trip_id", "stay", "other"
        )
        .agg(F.sum(bit_count("near")).alias("count"), bit_or("near").alias("near"))
        .groupBy("trip_id")
        .agg(
            F.sum(when(isnotnull("stay"), bit_count("near"))).alias("near_points"),
            count("other").alias("other_trips"),
            top_companion["other"].alias("companion"),
            top_companion["count"].alias("companion_points"),
        )
    )
    return (
        points.groupBy("trip_id")
        .agg(count("*").alias("points"))
        .join(proximity_stats, "trip_id")
    )


def find_proximity_matches(
    points: DataFrame, max_metres: float, max_micros: int
) -> DataFrame:
    """Return one row per ``stay`` and ``other`` trip, with a ``near`` bitmask of the matching points.

    Points are bucketed by space and time. A *stay* is a trip's points in one bucket, and a *pass* is its
    points in and around that bucket; a hot trip has one pass per slice. Bounding boxes resolve most
    stay/pass pairs without comparing points: they are either too far apart, or so close that every point
    matches, as in a cluster of stationary buses.
    """
    lat_tolerance = math.degrees(max_metres / EARTH_RADIUS_M) * _SAFETY_FACTOR

    def get_tolerances(latitude: Column) -> dict[str, Column | float]:
        lon_tolerance = lat_tolerance / cos(
            radians(F.abs(latitude) + (_BUCKET_SIZE["latitude"] + 1) * lat_tolerance)
        )
        return {
            "time": max_micros,
            "latitude": lat_tolerance,
            "longitude": lon_tolerance,
        }

    def to_bucket(axis: str, value: Column) -> Column:
        if axis == "time":
            return floor_div(value, _BUCKET_SIZE[axis] * max_micros)
        return floor(value / (_BUCKET_SIZE[axis] * lat_tolerance))

    def append_bit(mask: Column, point: Column) -> Column:
        def is_near(other: Column) -> Column:
            metres = great_circle_m(
                point.latitude, point.longitude, other.latitude, other.longitude
            )
            return (F.abs(other.time - point.time) <= max_micros) & (
                metres <= max_metres
            )

        return shiftleft(mask, 1) + exists("pass.path", is_near).cast("int")

    bucket_ranges = [
        (to_bucket(axis, col(axis) - margin), to_bucket(axis, col(axis) + margin))
        for axis, margin in get_tolerances(col("latitude")).items()
    ]
    in_bucket = reduce(
        and_,
        [
            col(name) == to_bucket(axis, col(axis))
            for name, axis in zip(_BUCKET_COLUMNS, _BUCKET_SIZE)
        ],
    )
    visits = materialize(
        _aggregate_bucket_visits(
            _replicate_to_nearby_buckets(points, bucket_ranges).withColumn(
                "inside", in_bucket
            )
        )
    )

    candidates = salted_join(
        _extract_stays(visits),
        _extract_passes(visits),
        _BUCKET_COLUMNS,
        xxhash64("trip_id", "stay"),
    )
    candidates = candidates.filter("trip_id != other")
    own, other = col("own"), col("pass")
    for axis, margin in get_tolerances(own["min_latitude"]).items():
        low, high = f"min_{axis}", f"max_{axis}"
        candidates = candidates.filter(
            (own[high] >= other[low] - margin) & (own[low] <= other[high] + margin)
        )
    full_mask = expr(
        f"shiftrightunsigned(-1L, {_MAX_POINTS_PER_STAY} - size(own.path))"
    )
    pointwise_mask = aggregate("own.path", lit(0).cast("bigint"), append_bit)
    near_mask = when(
        _all_points_near(own, other, max_metres, max_micros), full_mask
    ).otherwise(pointwise_mask)
    return (
        with_column_no_pushdown(candidates, "near", near_mask)
        .filter("near != 0")
        .select("trip_id", "stay", "other", "near")
    )


def _explode_to_cells(
    points: DataFrame, columns: Sequence[str], ranges: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode each point into one row per grid cell, given an inclusive cell range for each axis."""
    for name, (first, last) in zip(columns, ranges):
        points = points.withColumn(name, explode(sequence(first, last)))
    return points


def _replicate_to_nearby_buckets(
    points: DataFrame, bucket_ranges: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Replicate each point to every bucket within tolerance, partitioned by ``share``.

    A point maps to several buckets but rarely to more than one region, so it is shuffled before being
    replicated. The ``share`` key identifies a whole region, or one trip's slice of a skewed
    (``crowded``) region.
    """
    region_ranges = [
        (floor_div(first, _REGION_SIZE), floor_div(last, _REGION_SIZE))
        for first, last in bucket_ranges
    ]
    by_region = _explode_to_cells(points, _REGION_COLUMNS, region_ranges)
    hot_regions = HotGroups.find(by_region, _REGION_COLUMNS)
    by_region = (
        by_region.withColumn("crowded", lit(False))
        if hot_regions is None
        else hot_regions.mark(by_region, "crowded")
    )
    partition_key = xxhash64(
        *_REGION_COLUMNS, when(col("crowded"), struct("trip_id", SLICE))
    )
    groups = OrderedGroups(["share"], order=[]).across(
        sort_partition_count(_explode_to_cells(points, _BUCKET_COLUMNS, bucket_ranges))
    )
    replicated = _explode_to_cells(
        groups.colocate(by_region.withColumn("share", partition_key)),
        _BUCKET_COLUMNS,
        bucket_ranges,
    )
    for bucket_col, region_col in zip(_BUCKET_COLUMNS, _REGION_COLUMNS):
        replicated = replicated.filter(
            floor_div(col(bucket_col), _REGION_SIZE) == col(region_col)
        )
    return replicated


def _aggregate_bucket_visits(around: DataFrame) -> DataFrame:
    """Aggregate each trip's path inside each bucket (``within``) and in or around it (``past``).

    Each is null if it has no other trip to match against.
    """
    bucket_window = Window.partitionBy(*_BUCKET_COLUMNS, "share")
    trip_id = col("trip_id")
    in_bucket = col("inside")

    def has_other_trip(trip_ids: Column) -> Column:
        # Assume true in a skewed region, where other trips have different partition keys.
        return (
            col("crowded")
            | (F.min(trip_ids).over(bucket_window) != trip_id)
            | (F.max(trip_ids).over(bucket_window) != trip_id)
        )

    path_filters = {
        "within": in_bucket & has_other_trip(trip_id),
        "past": has_other_trip(when(in_bucket, trip_id)),
    }
    return (
        around.withColumns(path_filters)
        .filter(col("within") | col("past"))
        .groupBy(*_BUCKET_COLUMNS, "share", "trip_id", SLICE)
        .agg(*[_aggregate_path(col(name)).alias(name) for name in path_filters])
        .drop("share", SLICE)
    )


def _aggregate_path(condition: Column) -> Column:
    """Aggregate points matching ``condition`` into a sorted ``path`` and bounding box; null if none match."""
    visit = struct(
        sort_array(collect_list(when(condition, struct(*_BUCKET_SIZE)))).alias("path"),
        *[
            F.min(when(condition, col(axis))).alias(f"min_{axis}")
            for axis in _BUCKET_SIZE
        ],
        *[
            F.max(when(condition, col(axis))).alias(f"max_{axis}")
            for axis in _BUCKET_SIZE
        ],
    )
    return when(some(condition), visit)


def _extract_stays(visits: DataFrame) -> DataFrame:
    chunk_starts = sequence(lit(1), size("visit.path"), lit(_MAX_POINTS_PER_STAY))
    chunks = explode(
        transform(
            chunk_starts,
            lambda start: F.slice("visit.path", start, _MAX_POINTS_PER_STAY),
        )
    )
    chunk = col("part")
    stays = (
        visits.withColumnRenamed("within", "visit")
        .filter("visit IS NOT NULL")
        .withColumn("part", chunks)
    )
    own = col("visit").withField("path", chunk).alias("own")
    return stays.select(
        *_BUCKET_COLUMNS, "trip_id", chunk[0]["time"].alias("stay"), own
    )


def _extract_passes(visits: DataFrame) -> DataFrame:
    times = col("visit.path.time")
    time_gaps = zip_with(
        F.slice(times, 2, size(times)), times, lambda later, earlier: later - earlier
    )
    visit_with_max_gap = col("visit").withField(
        "longest_step", zeroifnull(array_max(time_gaps))
    )
    passes = visits.withColumnRenamed("past", "visit").filter("visit IS NOT NULL")
    return passes.select(
        *_BUCKET_COLUMNS,
        col("trip_id").alias("other"),
        visit_with_max_gap.alias("pass"),
    )


def _all_points_near(
    own: Column, other: Column, max_metres: float, max_micros: int
) -> Column:
    """Check that all point pairs are within ``max_metres`` and the pass covers the stay without long gaps."""

    def max_separation(axis: str) -> Column:
        low, high = f"min_{axis}", f"max_{axis}"
        return radians(greatest(own[high] - other[low], other[high] - own[low]))

    east_west_separation = max_separation("longitude") * cos(
        radians(own["min_latitude"])
    )
    return (
        (
            EARTH_RADIUS_M
            * hypot(max_separation("latitude"), east_west_separation)
            * _SAFETY_FACTOR
            <= max_metres
        )
        & (other["longest_step"] <= 2 * max_micros)
        & (own["min_time"] >= other["min_time"] - max_micros)
        & (own["max_time"] <= other["max_time"] + max_micros)
    )
