"""Douglas-Peucker simplification of tracks of any length.

A hot trip is split into slices, and each slice is reduced once to its hull candidates (``outline``): the
points on or near its convex hull, which are the only ones that can lie farthest from a segment. Given the
end slices of a segment and the hull candidates in between, a task can recurse to any depth until a split
point falls in one of the inner slices. Only then is another Spark pass needed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from fleettrail.functions.geo import (
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    distance_to_segment,
    plane_point,
)
from fleettrail.operators.frames import union_all
from fleettrail.operators.ordered_groups import SLICE
from fleettrail.operators.points import Tracks
from fleettrail.operators.skew import max_group_rows
from fleettrail.runtime.library import distribute_library
from fleettrail.runtime.scratch import materialize_table

_POINT_COLUMNS = ("tstamp", "latitude", "longitude")
_POINT_SCHEMA = "tstamp timestamp_ntz, latitude double, longitude double"
_SLICED_POINT_TYPE = f"struct<{_POINT_SCHEMA}, {SLICE} int>"
_SEGMENT_COLUMNS = ["trip_id", "first", "last"]
_SEGMENT_SCHEMA = (
    f"trip_id bigint, first {_SLICED_POINT_TYPE}, last {_SLICED_POINT_TYPE}"
)
# Number of slices at each end of a segment that are sent to its task in full.
_END_SLICES = 2
_HULL_DIRECTIONS = np.exp(2j * np.pi * np.arange(128) / 128)
# Far above any rounding error, so that a point that may tie with a hull vertex remains a candidate.
_HULL_MARGIN_M = 0.001


def simplify_tracks(tracks: Tracks, tolerance_m: float = 10) -> DataFrame:
    """Return the points that preserve each trip's shape within the tolerance.

    Between two kept points, the one farthest from the segment joining them is also kept if its
    distance exceeds the tolerance. Ties are broken by earliest timestamp.
    """
    distribute_library(tracks.points.sparkSession)
    hot = tracks.trips.hot
    if hot is None:
        return _simplify_whole_trips(tracks.points, tolerance_m)
    unsliced = _simplify_whole_trips(hot.outside(tracks.points), tolerance_m)
    return unsliced.unionByName(
        _simplify_sliced_trips(
            tracks.trips.sliced(hot.inside(tracks.points)), tolerance_m
        )
    )


def _simplify_whole_trips(points: DataFrame, tolerance_m: float) -> DataFrame:
    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_trip(batches):
            bounds = np.r_[
                0, np.flatnonzero(np.diff(batch["trip_id"].to_numpy())) + 1, len(batch)
            ]
            yield batch.filter(
                _keep_mask(
                    _project_to_plane(batch.to_struct_array()), bounds, tolerance_m
                )
            )

    # Use one row per point, not per trip, so that Spark's Arrow batch size limit bounds the points per batch.
    by_trip = points.select("trip_id", *_POINT_COLUMNS).repartition("trip_id")
    sorted_points = by_trip.sortWithinPartitions("trip_id", "tstamp")
    return sorted_points.mapInArrow(
        simplify_batches, f"trip_id bigint, {_POINT_SCHEMA}"
    )


def _rebatch_by_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by trip to trip boundaries. Only each batch's last trip is buffered."""
    buffered = []
    for batch in batches:
        trip_ids = batch["trip_id"]
        last_trip_start = trip_ids.index(trip_ids[-1]).as_py()
        if last_trip_start or (buffered and buffered[0]["trip_id"][0] != trip_ids[0]):
            yield pa.concat_batches([*buffered, batch[:last_trip_start]])
            buffered = []
        buffered.append(batch[last_trip_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _simplify_sliced_trips(points: DataFrame, tolerance_m: float) -> DataFrame:
    @arrow_udf(f"array<{_SLICED_POINT_TYPE}>")
    def find_hull_candidates(paths: pa.Array) -> pa.Array:
        hulls = [
            path.values.filter(_hull_candidate_mask(_project_to_plane(path.values)))
            for path in paths
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, hulls)], dtype=np.int32), pa.concat_arrays(hulls)
        )

    def split_segment(candidates: pa.Table) -> pa.Table:
        return _split(candidates, tolerance_m)

    path = sort_array(collect_list(struct(*_POINT_COLUMNS, SLICE))).alias("path")
    slices = materialize_table(
        points.groupBy("trip_id", SLICE)
        .agg(path)
        .withColumn("outline", find_hull_candidates("path"))
    )
    endpoints = [
        F.min(element_at("path", 1)).alias("first"),
        F.max(element_at("path", -1)).alias("last"),
    ]
    pass_results = [materialize_table(slices.groupBy("trip_id").agg(*endpoints))]
    while not (
        pending_segments := pass_results[-1].filter("last IS NOT NULL")
    ).isEmpty():
        by_segment = _candidate_points(slices, pending_segments).groupBy(
            *_SEGMENT_COLUMNS
        )
        pass_results.append(
            materialize_table(by_segment.applyInArrow(split_segment, _SEGMENT_SCHEMA))
        )
    return union_all(pass_results).select("trip_id", "first.*").drop(SLICE).distinct()


def _candidate_points(slices: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's points in its end slices, plus the hull candidates of its ``inner`` slices.

    Hull candidates are deduplicated by location, keeping the earliest. If there are too many for one
    task, only the farthest is returned and ``complete`` is false.
    """

    def project_point(column: str) -> Column:
        return plane_point(col(f"{column}.latitude"), col(f"{column}.longitude"))

    first = col("first")
    last = col("last")
    point = col("point")
    segment_slices = segments.withColumn(
        SLICE, explode(sequence(first[SLICE], last[SLICE]))
    )
    # Safe to broadcast: pending segments do not overlap, and the number of slices is bounded.
    joined = slices.join(broadcast(segment_slices), ["trip_id", SLICE])
    is_inner = col(SLICE).between(first[SLICE] + _END_SLICES, last[SLICE] - _END_SLICES)
    end_slice_points = joined.filter(~is_inner).select(
        *_SEGMENT_COLUMNS, explode("path").alias("point")
    )
    end_slice_points = end_slice_points.filter(
        point["tstamp"].between(first["tstamp"], last["tstamp"])
    )

    hulls = joined.filter(is_inner).select(
        *_SEGMENT_COLUMNS, explode("outline").alias("point")
    )
    deduped = hulls.groupBy(*_SEGMENT_COLUMNS, "point.latitude", "point.longitude").agg(
        F.min(point).alias("point")
    )
    distance = distance_to_segment(
        project_point("point"), project_point("first"), project_point("last")
    )
    segment_stats = deduped.groupBy(*_SEGMENT_COLUMNS).agg(
        (count("*") <= max_group_rows(slices.sparkSession)).alias("complete"),
        F.min(struct(-distance, point))["point"].alias("farthest"),
    )
    inner_points = deduped.join(segment_stats, _SEGMENT_COLUMNS).filter(
        col("complete") | (point == col("farthest"))
    )
    return inner_points.select(
        *_SEGMENT_COLUMNS, point, lit(True).alias("inner"), "complete"
    ).union(end_slice_points.select(*_SEGMENT_COLUMNS, point, lit(False), lit(True)))


def _split(candidates: pa.Table, tolerance_m: float) -> pa.Table:
    """Return each confirmed point as ``first``, with the next as ``last`` if the segment is unresolved."""
    path = candidates["point"].combine_chunks()
    order = np.argsort(path.field("tstamp").to_numpy())
    path = path.take(order)
    is_inner = candidates["inner"].to_numpy()[order]
    is_complete = candidates["complete"].to_numpy().all()
    inner_cumsum = is_inner.cumsum()

    def is_unknown(kept: np.ndarray) -> np.ndarray:
        is_stale = (np.diff(inner_cumsum[kept]) > 0) & (
            not is_complete and len(kept) > 2
        )
        return is_inner[kept[:-1]] | is_inner[kept[1:]] | is_stale

    kept = np.flatnonzero(
        _keep_mask(
            _project_to_plane(path), np.array([0, len(path)]), tolerance_m, is_unknown
        )
    )
    next_kept = pa.array(np.roll(kept, -1), mask=np.append(~is_unknown(kept), True))
    return pa.table(
        [candidates["trip_id"][: len(kept)], path.take(kept), path.take(next_kept)],
        _SEGMENT_COLUMNS,
    )


def _keep_mask(
    xy: np.ndarray,
    bounds: np.ndarray,
    tolerance_m: float,
    is_unknown: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Simplify many paths at once, breadth-first. Segments flagged by ``is_unknown`` are not split."""
    keep = np.zeros(xy.shape[1], dtype=bool)
    keep[bounds[:-1]] = keep[bounds[1:] - 1] = True
    pending = np.flatnonzero(~keep)
    while pending.size:
        kept = np.flatnonzero(keep)
        segment_ids = np.searchsorted(kept, pending)
        distances = _distances_to_segment(
            xy[:, pending], xy[:, kept[segment_ids - 1]], xy[:, kept[segment_ids]]
        )
        max_distances = np.zeros(kept.size)
        np.maximum.at(max_distances, segment_ids, distances)
        needs_split = max_distances[segment_ids] > tolerance_m
        if is_unknown:
            needs_split &= ~is_unknown(kept)[segment_ids - 1]
        farthest = np.flatnonzero(
            needs_split & (distances == max_distances[segment_ids])
        )
        keep[pending[farthest[np.diff(segment_ids[farthest], prepend=-1) > 0]]] = True
        pending = pending[needs_split & ~keep[pending]]
    return keep


def _distances_to_segment(
    xy: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, segment = xy - start, end - start
    length_sq = (segment * segment).sum(axis=0)
    dot = (offset * segment).sum(axis=0)
    fraction = np.divide(
        dot, length_sq, out=np.zeros_like(dot), where=length_sq > 0
    ).clip(0, 1)
    residual = offset - fraction * segment
    return np.sqrt((residual * residual).sum(axis=0))


def _hull_candidate_mask(xy: np.ndarray) -> np.ndarray:
    """Return a mask excluding points well inside the convex hull, approximated by directional extremes."""
    points = xy[0] + 1j * xy[1]
    vertices = np.array(
        [points[(points / direction).real.argmax()] for direction in _HULL_DIRECTIONS]
    )
    edges = np.roll(vertices, -1) - vertices
    inside = np.full(len(points), edges.any())
    for vertex, edge in zip(vertices[edges != 0], edges[edges != 0]):
        inside &= ((points - vertex) * edge.conjugate()).imag > _HULL_MARGIN_M * abs(
            edge
        )
    return ~inside


def _project_to_plane(path: pa.StructArray) -> np.ndarray:
    longitude = path.field("longitude").to_numpy()
    latitude = path.field("latitude").to_numpy()
    return np.stack([longitude * METRES_PER_LONGITUDE, latitude * METRES_PER_LATITUDE])
