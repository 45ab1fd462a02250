"""Identify congestion patterns by clustering grid cells on their time-of-day speed profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hour,
    when,
)

from fleettrail.functions.geo import CELL_COLUMNS, grid_cell
from fleettrail.functions.motion import is_moving
from fleettrail.runtime.scratch import materialize

# Inclusive hour range for each period of the day.
PERIODS = {"morning": (6, 9), "midday": (10, 14), "evening": (15, 18)}
CENTROIDS_SCHEMA = "cluster_no int, morning double, midday double, evening double"


def speed_profiles(
    points: DataFrame, cells_per_degree: int = 500, min_points: int = 5
) -> DataFrame:
    """Compute the mean moving speed per period for cells with at least ``min_points`` in every period."""

    def mean_speed(hours: tuple[int, int]) -> Column:
        speed = when(hour("tstamp").between(*hours), col("speed"))
        return when(count(speed) >= min_points, avg(speed))

    return (
        points.filter(is_moving(col("speed")))
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .agg(*[mean_speed(hours).alias(period) for period, hours in PERIODS.items()])
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 4
) -> DataFrame:
    """Assign ``cluster_no`` using k-means and save the centroids. Cluster 0 is the slowest."""
    profiles = materialize(profiles)
    centroids = fit_centroids(profiles, num_clusters)
    rows = [(cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)]
    profiles.sparkSession.createDataFrame(rows, CENTROIDS_SCHEMA).write.parquet(
        str(centroids_path)
    )
    return profiles.withColumn("cluster_no", nearest_centroid(centroids))


def fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int = 1
) -> list[list[float]]:
    """Fit k-means and return up to ``num_clusters`` centroids, ordered from slowest to fastest."""
    if profiles.isEmpty():
        return []
    vectors = profiles.select(array_to_vector(array(*PERIODS)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, tol=0.01).fit(vectors)
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to each row's speed profile."""
    squared_distances = [
        sum(F.pow(col(period) - speed, 2) for period, speed in zip(PERIODS, centroid))
        for centroid in centroids
    ]
    distances = array(*squared_distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
