"""Shortest paths on a grid of cells, partitioned by tile."""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fleettrail.functions.geo import cell_id, decode_cell_id
from fleettrail.functions.numbers import floor_div
from fleettrail.runtime.scratch import LoopState, materialize


def shortest_path_costs(
    edges: DataFrame, sources: DataFrame, tile_size: int = 160
) -> DataFrame:
    """Return each ``cell`` reachable from ``sources`` with its minimum total ``cost``.

    ``edges`` lead from ``cell`` to ``next_cell`` with a non-negative ``cost``. Each task runs Dijkstra's
    algorithm on one square tile, whose size bounds its work, and tiles exchange improved border costs
    until convergence. The iteration count depends on how many tiles a path crosses, not on its length.
    """

    def get_tile_id(cell_column: str) -> Column:
        return cell_id(
            *(
                floor_div(coord, tile_size)
                for coord in decode_cell_id(col(cell_column)).values()
            )
        )

    def run_dijkstra(
        key: tuple, tile_edges: pa.Table, tile_frontier: pa.Table
    ) -> pa.Table:
        adjacency = defaultdict(list)
        for edge in tile_edges.to_pylist():
            adjacency[edge["cell"]].append((edge["next_cell"], edge["cost"]))
        queue = sorted(
            zip(tile_frontier["cost"].to_pylist(), tile_frontier["cell"].to_pylist())
        )
        min_costs = {}
        while queue:
            cost, cell = heapq.heappop(queue)
            if cell not in min_costs:
                min_costs[cell] = cost
                for next_cell, edge_cost in adjacency[cell]:
                    heapq.heappush(queue, (cost + edge_cost, next_cell))
        cells = pa.array(min_costs.keys(), pa.int64())
        costs = pa.array(min_costs.values(), pa.float64())
        return pa.table(
            {"cell": cells, "cost": costs, "tile": pa.repeat(key[0], len(min_costs))}
        )

    edges_by_tile = materialize(edges.withColumn("tile", get_tile_id("cell"))).groupBy(
        "tile"
    )
    best_costs = LoopState(
        sources.select("cell", lit(0.0).alias("cost"), lit(True).alias("open"))
    )
    while not (frontier := best_costs.frame.filter("open")).isEmpty():
        cogrouped = edges_by_tile.cogroup(
            frontier.withColumn("tile", get_tile_id("cell")).groupBy("tile")
        )
        candidates = cogrouped.applyInArrow(
            run_dijkstra, "cell bigint, cost double, tile bigint"
        )
        candidates = candidates.select(
            "cell", "cost", (col("tile") != get_tile_id("cell")).alias("open")
        )
        explored_cost = coalesce(F.min(when(~col("open"), col("cost"))), lit(math.inf))
        best_costs.advance(
            candidates.unionByName(best_costs.frame.withColumn("open", lit(False)))
            .groupBy("cell")
            .agg(
                F.min("cost").alias("cost"),
                (F.min("cost") < explored_cost).alias("open"),
            )
        )
    return best_costs.frame.drop("open")
