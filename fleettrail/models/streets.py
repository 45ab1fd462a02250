"""Infer a street network from GPS tracks and snap readings to it (map matching).

GPS errors scatter to both sides of a street, so the centroid of the points in a small grid cell
lies on the street. These centroids become the nodes, and trip transitions between them become the
segments. All operations are spatially local: the grid bounds the number of nearby nodes and segments.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    hypot,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    sin,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleettrail.functions.clock import seconds_between
from fleettrail.functions.geo import (
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    cell_id,
    distance_to_segment,
    plane_point,
    fraction_along_segment,
    surrounding_cells,
)
from fleettrail.functions.numbers import interpolate
from fleettrail.operators.points import Tracks
from fleettrail.runtime.scratch import materialize, materialize_table

# Weights of heading mismatch and segment traffic in the matching cost, relative to the distance term.
_HEADING_WEIGHT = 4.0
_USAGE_WEIGHT = 0.25


@dataclass(frozen=True)
class StreetMapper:
    """Street network inference and map matching. Distances are in metres, durations in seconds.

    A segment requires at least ``min_trips`` trips and ``min_share`` of the trips at its busier
    endpoint. Without the second threshold, GPS outliers from a large fleet would form spurious streets.
    """

    node_spacing: float = 40
    min_trips: int = 2
    min_share: float = 0.01
    max_step: float = 150
    max_step_seconds: float = 30
    max_snap: float = 30
    gps_error: float = 5

    def infer(self, tracks: Tracks) -> DataFrame:
        """Infer undirected segments: ``segment_id``, endpoint IDs and coordinates, length and trip count."""
        gridded_points = tracks.points.withColumns(
            {"at": _position(), "cell": self._cell(_position())}
        )
        steps = materialize(
            tracks.trips.with_previous(gridded_points, "cell", "tstamp").select(
                "trip_id",
                "at",
                "cell",
                when(
                    seconds_between(col("previous_tstamp"), col("tstamp"))
                    <= self.max_step_seconds,
                    col("previous_cell"),
                ).alias("previous_cell"),
            )
        )
        nodes = materialize_table(self._nodes(steps))
        edges = materialize_table(self._links(steps, nodes))
        return _drop_shortcut_edges(edges).select(
            xxhash64("a.id", "b.id").alias("segment_id"),
            col("a.id").alias("from_node"),
            col("b.id").alias("to_node"),
            *_to_lat_lon(col("a"), "from"),
            *_to_lat_lon(col("b"), "to"),
            "length_m",
            "trips",
        )

    def snap(self, readings: DataFrame, segments: DataFrame) -> DataFrame:
        """Add each reading's most likely ``segment_id``, its snapped position and ``offset_m``.

        Matching favours segments that are nearby, aligned with the reading's ``heading`` and heavily
        used. The new columns are null for readings far from any street.
        """
        position = _position()
        start = col("best.start")
        end = col("best.end")
        heading_vector = {
            "east": zeroifnull(cos("heading")),
            "north": zeroifnull(sin("heading")),
        }
        min_cost_index = array_position("costs", array_min("costs")).cast("int") - 1
        fraction = fraction_along_segment(position, start, end)
        snapped_point = struct(
            *[
                interpolate(start[axis], end[axis], fraction).alias(axis)
                for axis in "xy"
            ]
        )
        offset = distance_to_segment(position, start, end)
        match = struct(
            "best.segment_id",
            *_to_lat_lon(snapped_point, "snapped"),
            offset.alias("offset_m"),
        )
        return (
            readings.withColumns(
                {
                    "cell": self._cell(position),
                    "x": position["x"],
                    "y": position["y"],
                    **heading_vector,
                }
            )
            .join(materialize_table(self._lines_by_cell(segments)), "cell", "left")
            .withColumn("costs", transform("lines", self._cost))
            .withColumn("best", get("lines", min_cost_index))
            .withColumn("match", when(offset <= self.max_snap, match))
            .select(*readings.columns, "match.*")
        )

    def _nodes(self, steps: DataFrame) -> DataFrame:
        """Map each ``cell`` with enough trips to its ``node``.

        A street along a cell boundary produces two adjacent centroids, so each cell is merged into
        the busiest cell whose centroid lies within half the node spacing.
        """
        cells = materialize_table(
            steps.groupBy("cell")
            .agg(
                count_distinct("trip_id").alias("trips"),
                struct(avg("at.x").alias("x"), avg("at.y").alias("y")).alias("at"),
            )
            .filter(col("trips") >= self.min_trips)
        )
        merge_candidates = cells.select(
            explode(surrounding_cells(cells.cell)).alias("cell"),
            struct("trips", col("cell").alias("id"), "at").alias("rival"),
        )
        weight = col("trips")
        centroid = [
            (F.sum(col("at")[axis] * weight) / F.sum(weight)).alias(axis)
            for axis in "xy"
        ]
        return (
            cells.join(merge_candidates, "cell")
            .filter(_distance(col("at"), col("rival.at")) <= self.node_spacing / 2)
            .groupBy("cell", "trips", "at")
            .agg(F.max("rival")["id"].alias("id"))
            .groupBy("id")
            .agg(
                *centroid,
                F.max(weight).alias("trips"),
                collect_list("cell").alias("cells"),
            )
            .select(
                explode("cells").alias("cell"),
                struct("id", "x", "y", "trips").alias("node"),
            )
        )

    def _links(self, steps: DataFrame, nodes: DataFrame) -> DataFrame:
        """Build the edges (``a`` < ``b``) that meet the trip count and length thresholds."""
        transitions = steps.filter("cell != previous_cell").select(
            "trip_id", "cell", "previous_cell"
        )
        endpoints = ("node", "previous_node")
        return (
            transitions.join(nodes, "cell")
            .join(nodes.toDF("previous_cell", "previous_node"), "previous_cell")
            .filter("node.id != previous_node.id")
            .groupBy(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
            .agg(count_distinct("trip_id").alias("trips"))
            .withColumn("length_m", _distance(col("a"), col("b")))
            .filter(
                (col("trips") >= self.min_trips) & (col("length_m") <= self.max_step)
            )
            .filter(col("trips") >= self.min_share * greatest("a.trips", "b.trips"))
        )

    def _lines_by_cell(self, segments: DataFrame) -> DataFrame:
        """Build a spatial index of candidate ``lines`` per cell, with precomputed terms for :meth:`_cost`."""
        start = col("start")
        end = col("end")
        spacing = self.node_spacing
        east = cos(_direction(start, end))
        north = sin(_direction(start, end))
        mid_x, mid_y = ((start[axis] + end[axis]) / 2 for axis in "xy")
        line = struct(
            "segment_id",
            start,
            end,
            east.alias("east"),
            north.alias("north"),
            (mid_x * east + mid_y * north).alias("along"),
            (mid_y * east - mid_x * north).alias("across"),
            (col("length_m") / 2).alias("half_length"),
            (log("trips") * _USAGE_WEIGHT).alias("usage"),
        )

        def explode_cell_centres(axis: str) -> Column:
            low = floor((least(start[axis], end[axis]) - self.max_snap) / spacing)
            high = floor((greatest(start[axis], end[axis]) + self.max_snap) / spacing)
            return explode(
                transform(sequence(low, high), lambda n: (n + 0.5) * spacing)
            )

        centre = struct("x", "y")
        return (
            segments.withColumn(
                "start", plane_point(col("from_latitude"), col("from_longitude"))
            )
            .withColumn("end", plane_point(col("to_latitude"), col("to_longitude")))
            .withColumn("x", explode_cell_centres("x"))
            .withColumn("y", explode_cell_centres("y"))
            .filter(
                distance_to_segment(centre, start, end)
                <= self.max_snap + spacing / math.sqrt(2)
            )
            .groupBy(self._cell(centre).alias("cell"))
            .agg(sort_array(collect_list(line)).alias("lines"))
        )

    def _cost(self, line: Column) -> Column:
        """Return the negative log-likelihood, up to a constant, that the reading was taken on ``line``."""
        x = col("x")
        y = col("y")
        east = line["east"]
        north = line["north"]
        along_track = x * east + y * north - line["along"]
        cross_track = y * east - x * north - line["across"]
        overshoot = greatest(F.abs(along_track) - line["half_length"], lit(0.0))
        sin_heading_error = col("east") * north - col("north") * east
        distance_cost = (F.pow(cross_track, 2) + F.pow(overshoot, 2)) / (
            2 * self.gps_error**2
        )
        return (
            distance_cost
            + F.pow(sin_heading_error, 2) * _HEADING_WEIGHT
            - line["usage"]
        )

    def _cell(self, point: Column) -> Column:
        return cell_id(*(floor(point[axis] / self.node_spacing) for axis in "yx"))


def infer_streets_and_snap(
    history: DataFrame, segments_path: str, mapper: StreetMapper = StreetMapper()
) -> DataFrame:
    """Infer and save the segments, then snap all points and null-timestamp rows to them."""
    tracks = Tracks.of(history)
    segments = mapper.infer(tracks)
    segments.write.parquet(str(segments_path))
    saved_segments = history.sparkSession.read.schema(segments.schema).parquet(
        str(segments_path)
    )
    null_timestamp_df = history.filter("tstamp IS NULL").withColumn("copies", lit(1))
    readings = with_headings(tracks).unionByName(
        null_timestamp_df, allowMissingColumns=True
    )
    return mapper.snap(readings, saved_segments).drop("speed", "heading")


def with_headings(tracks: Tracks, min_metres: float = 15) -> DataFrame:
    """Return the points with ``heading`` in radians; null where the bus moved less than ``min_metres``."""

    def adjacent_positions(window: WindowSpec) -> dict[str, Column]:
        pos = _position()
        prev_pos = coalesce(lag(pos).over(window), pos)
        next_pos = coalesce(lead(pos).over(window), pos)
        return {"behind": prev_pos, "ahead": next_pos}

    prev_pos = col("behind")
    next_pos = col("ahead")
    heading = when(
        _distance(prev_pos, next_pos) >= min_metres, _direction(prev_pos, next_pos)
    )
    neighbours_df = tracks.trips.with_neighbours(tracks.points, adjacent_positions)
    return neighbours_df.select(*tracks.points.columns, heading.alias("heading"))


def _drop_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Drop the longest edge of each triangle, which arises when a fast bus skips nodes between readings."""
    directed_edges = edges.select(
        stack(lit(2), "a.id", "b.id", "b.id", "a.id").alias("end", "via"), "length_m"
    )
    keyed_edges = edges.withColumns({"a_id": col("a.id"), "b_id": col("b.id")})
    shortcuts = (
        keyed_edges.join(directed_edges.toDF("a_id", "via", "first_leg"), "a_id")
        .join(directed_edges.toDF("b_id", "via", "second_leg"), ["b_id", "via"])
        .filter("first_leg < length_m AND second_leg < length_m")
    )
    return keyed_edges.join(
        shortcuts.select("a_id", "b_id"), ["a_id", "b_id"], "left_anti"
    )


def _position() -> Column:
    return plane_point(col("latitude"), col("longitude"))


def _to_lat_lon(point: Column, prefix: str) -> list[Column]:
    return [
        (point["y"] / METRES_PER_LATITUDE).alias(f"{prefix}_latitude"),
        (point["x"] / METRES_PER_LONGITUDE).alias(f"{prefix}_longitude"),
    ]


def _distance(a: Column, b: Column) -> Column:
    return hypot(b["x"] - a["x"], b["y"] - a["y"])


def _direction(a: Column, b: Column) -> Column:
    return atan2(b["y"] - a["y"], b["x"] - a["x"])
