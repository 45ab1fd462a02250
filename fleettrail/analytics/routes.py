"""Infer routes from the area each trip covers, since the feed has no route IDs.

A trip's footprint is the set of grid cells it has rows in, so its size is bounded by the map. Identical
footprints are deduplicated into one *shape*, and only shapes are compared.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from fleettrail.functions.geo import grid_cell_id
from fleettrail.operators.components import label_components
from fleettrail.operators.frames import top_n_per_group
from fleettrail.operators.similarity import SetIndex
from fleettrail.runtime.scratch import materialize_table


def group_into_routes(
    history: DataFrame,
    threshold: Fraction = Fraction(3, 4),
    cells_per_degree: int = 500,
) -> DataFrame:
    """Assign each trip to a route family: its connected component in the footprint similarity graph.

    The result is exact. Leader matches form initial groups that cover most of each family. Any missing
    edge connects two of these groups, so only shapes outside each bucket's largest group need to query
    the index.
    """
    trips, shapes = _build_trip_shapes(history, cells_per_degree)
    index = SetIndex(shapes, threshold)
    leader_edges = index.leader_matches().select(
        col("id").alias("a"), col("other").alias("b")
    )
    groups = materialize_table(
        label_components(shapes.select("id", "weight"), "id", leader_edges, "group")
    )

    entries = index.entries.join(groups.drop("weight"), "id")
    largest_group = F.max(struct("count", "group"))["group"].alias("group")
    largest_per_bucket = (
        entries.groupBy("bucket", "group").count().groupBy("bucket").agg(largest_group)
    )
    query_entries = entries.join(largest_per_bucket, ["bucket", "group"], "left_anti")
    cross_group_edges = (
        index.search(query_entries, entries, apart="group")
        .join(groups.select("id", col("group").alias("a")), "id")
        .join(groups.select(col("id").alias("other"), col("group").alias("b")), "other")
    )
    members = label_components(groups, "group", cross_group_edges, "family")
    families = members.groupBy("family").agg(
        F.min("id").alias("family_id"), F.sum("weight").alias("family_trips")
    )
    return trips.join(members.join(families, "family"), "id").select(
        "trip_id", "family_id", "family_trips", "cells"
    )


def find_similar_trips(
    history: DataFrame,
    max_matches: int = 5,
    threshold: Fraction = Fraction(3, 5),
    cells_per_degree: int = 500,
) -> DataFrame:
    """For each trip, return ``max_matches`` others with a similar footprint, or all of them if fewer exist.

    These are not necessarily the most similar trips. Identical shapes and leader matches are enough for
    most trips; shapes with too few matches fall back to an exact search.
    """
    trips, shapes = _build_trip_shapes(history, cells_per_degree)
    index = SetIndex(shapes, threshold)
    self_matches = shapes.select(
        "id", col("id").alias("other"), lit(1.0).alias("similarity")
    )
    initial_matches = materialize_table(
        self_matches.unionByName(index.leader_matches())
    )
    fallback_shapes = (
        initial_matches.join(shapes.select(col("id").alias("other"), "weight"), "other")
        .groupBy("id")
        .agg(F.sum("weight").alias("trips"))
        .filter(col("trips") <= max_matches)
    )
    fallback_matches = index.search(
        index.entries.join(fallback_shapes, "id", "left_semi"), index.entries
    )

    # Keep one extra trip because self-matches are filtered out later.
    candidate_trips = top_n_per_group(
        trips, ["id"], ["trip_id"], max_matches + 1
    ).select(col("id").alias("other"), col("trip_id").alias("other_trip_id"))
    matches = (
        initial_matches.unionByName(fallback_matches)
        .distinct()
        .join(candidate_trips, "other")
    )
    scored = matches.withColumn("distance", 1 - col("similarity"))
    match = struct("distance", "other_trip_id", "similarity")
    top_matches = (
        top_n_per_group(scored, ["id"], ["distance", "other_trip_id"], max_matches + 1)
        .groupBy("id")
        .agg(sort_array(collect_list(match)).alias("offers"))
    )
    other_trips = F.filter(
        "offers", lambda candidate: candidate["other_trip_id"] != col("trip_id")
    )
    trip_matches = trips.join(top_matches, "id").select(
        "trip_id", inline(F.slice(other_trips, 1, max_matches))
    )
    return trip_matches.drop("distance")


def _build_trip_shapes(
    history: DataFrame, cells_per_degree: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trip-to-shape mapping and the distinct shapes. A shape's ``id`` is its lowest trip ID."""
    footprint = sort_array(collect_set(grid_cell_id(cells_per_degree))).alias("members")
    footprints = materialize_table(history.groupBy("trip_id").agg(footprint))
    shapes = materialize_table(
        footprints.groupBy("members").agg(
            F.min("trip_id").alias("id"), count("*").alias("weight")
        )
    )
    cell_count = array_size("members").cast("bigint").alias("cells")
    return (
        footprints.join(shapes, "members").select("trip_id", "id", cell_count),
        shapes,
    )
