"""Reachability and travel times on the observed network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc

from fleettrail.functions.clock import seconds_between
from fleettrail.functions.geo import (
    CELL_COLUMNS,
    decode_cell_id,
    grid_cell_id,
    surrounding_cells,
)
from fleettrail.operators.percentiles import exact_percentiles
from fleettrail.operators.points import Tracks
from fleettrail.operators.shortest_paths import shortest_path_costs


def compute_shortest_travel_times(
    tracks: Tracks, cells_per_degree: int = 200
) -> DataFrame:
    """Compute the shortest travel time from the cell with the most points to every reachable cell.

    An edge between adjacent cells is weighted by the median time from entering one to entering the next.
    """
    cell = col("cell")
    previous_cell = col("previous_cell")
    point_cells = tracks.points.select(
        "trip_id", "tstamp", grid_cell_id(cells_per_degree).alias("cell")
    )
    cell_entries = tracks.trips.with_previous(point_cells, "cell").filter(
        ~cell.eqNullSafe(previous_cell)
    )
    transitions = (
        tracks.trips.with_previous(cell_entries, "cell", "tstamp")
        .filter(array_contains(surrounding_cells(previous_cell), cell))
        .select(
            previous_cell.alias("cell"),
            cell.alias("next_cell"),
            seconds_between(col("previous_tstamp"), col("tstamp")).alias("seconds"),
        )
    )
    edges = exact_percentiles(
        transitions, ["cell", "next_cell"], "seconds", {"cost": 0.5}
    )
    busiest_cell = (
        point_cells.groupBy("cell").count().orderBy(desc("count"), "cell").limit(1)
    )
    return (
        shortest_path_costs(edges, busiest_cell)
        .withColumns(decode_cell_id(cell))
        .select(*CELL_COLUMNS, col("cost").alias("travel_s"))
    )
