"""Infer stops, which the feed does not identify, and measure their headways.

A stop is a connected component of grid cells that each contain stationary points from several trips.
It is identified by its lowest cell ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, try_divide

from fleettrail.functions.clock import seconds_between
from fleettrail.functions.geo import (
    CELL_COLUMNS,
    decode_cell_id,
    grid_cell_id,
    surrounding_cells,
)
from fleettrail.functions.motion import is_stationary
from fleettrail.operators.components import label_components
from fleettrail.operators.ordered_groups import OrderedGroups
from fleettrail.operators.percentiles import WEIGHT, exact_percentiles
from fleettrail.runtime.scratch import materialize, materialize_table


def discover_stops(
    points: DataFrame, cells_per_degree: int = 5000, min_trips: int = 3
) -> DataFrame:
    """Return each stop or terminal with its cell, point and trip counts and its mean position."""
    return (
        _aggregate_stationary_points(points, cells_per_degree, min_trips)
        .groupBy(*CELL_COLUMNS)
        .agg(
            count_distinct("cell").alias("cells"),
            F.sum("points").alias("points"),
            count_distinct("trip_id").alias("trips"),
            (F.sum("latitude_sum") / F.sum("points")).alias("latitude"),
            (F.sum("longitude_sum") / F.sum("points")).alias("longitude"),
        )
    )


def headways(
    points: DataFrame, cells_per_degree: int = 5000, min_trips: int = 3
) -> DataFrame:
    """Summarise headways per stop: the seconds between consecutive trip arrivals on the same day.

    ``expected_wait_s`` is the mean wait for a passenger arriving at a random time. It is half the mean
    headway if buses are evenly spaced, and increases with bunching.
    """
    arrivals = materialize(
        _aggregate_stationary_points(points, cells_per_degree, min_trips)
        .groupBy(*CELL_COLUMNS, "trip_id")
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("day", col("arrival").cast("date"))
    )
    arrival_groups = OrderedGroups(
        [*CELL_COLUMNS, "day"], ["arrival", "trip_id"]
    ).fitted_to(arrivals)
    gaps = arrival_groups.with_previous(arrivals, "arrival").select(
        *CELL_COLUMNS,
        seconds_between(col("previous_arrival"), col("arrival")).alias("gap")
    )
    gap, weight = col("gap"), col(WEIGHT)
    aggregates = [
        F.sum(weight).alias("headways"),
        (F.sum(gap * weight) / F.sum(weight)).alias("mean_s"),
        try_divide(F.sum(gap * gap * weight), 2 * F.sum(gap * weight)).alias(
            "expected_wait_s"
        ),
    ]
    percentiles = {"median_s": 0.5, "p90_s": 0.9}
    return exact_percentiles(
        gaps.filter(gap.isNotNull()), CELL_COLUMNS, "gap", percentiles, aggregates
    )


def _aggregate_stationary_points(
    points: DataFrame, cells_per_degree: int, min_trips: int
) -> DataFrame:
    """Aggregate stationary points by ``cell`` and trip, and attach each cell's stop ID."""
    stationary_stats = materialize(
        points.filter(is_stationary(col("speed")))
        .groupBy(grid_cell_id(cells_per_degree).alias("cell"), "trip_id")
        .agg(
            count("*").alias("points"),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
            F.min("tstamp").alias("arrival"),
        )
    )
    dense_cells = materialize_table(
        stationary_stats.groupBy("cell")
        .count()
        .filter(col("count") >= min_trips)
        .select("cell")
    )
    neighbours = dense_cells.select(
        col("cell").alias("a"), explode(surrounding_cells(dense_cells.cell)).alias("b")
    )
    edges = neighbours.join(
        dense_cells.withColumnRenamed("cell", "b"), "b", "left_semi"
    )
    stop_cells = label_components(dense_cells, "cell", edges, "stop")
    stop_ids = stop_cells.groupBy("stop").agg(F.min("cell").alias("least_cell"))
    return stationary_stats.join(stop_cells.join(stop_ids, "stop"), "cell").withColumns(
        decode_cell_id(col("least_cell"))
    )
