"""Network-wide reports on speeds, traffic volume, stops and routes."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.analytics import reach, routes, stops, traffic
from fleettrail.plans.maintenance import read_trip_sketches, store_trip_sketches
from fleettrail.queries import inputs
from fleettrail.runtime.scratch import create_scratch_folder


def speed_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds by weekday and hour, with subtotals and a grand total."""
    return traffic.build_weekly_speed_cube(inputs.points(spark, data_dir))


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a speed heatmap of the service area at three grid resolutions."""
    return traffic.compute_speed_by_cell(inputs.points(spark, data_dir))


def active_trips_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per minute to help size the fleet for peak demand."""
    return traffic.count_active_trips(inputs.history(spark, data_dir))


def origin_destination_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the travel time distribution for each pair of origin and destination cells."""
    return traffic.compute_journey_times(inputs.history(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 95th percentile speeds per grid cell and hour."""
    return traffic.compute_speed_quantiles(inputs.history(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fine-grained grid cells that account for at least 0.1% of all readings."""
    return traffic.find_busiest_cells(inputs.history(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per grid cell and day, then use them to estimate distinct trips per cell."""
    path = create_scratch_folder(spark, "sketches") / "trips"
    store_trip_sketches(inputs.history(spark, data_dir), path)
    return traffic.estimate_distinct_trips(read_trip_sketches(spark, path))


def stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops and terminals as connected components of cells where many trips are stationary."""
    return stops.discover_stops(inputs.points(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and expected passenger wait time at each discovered stop."""
    return stops.headways(inputs.points(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest grid cell to every reachable cell."""
    return reach.compute_shortest_travel_times(inputs.tracks(spark, data_dir))


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips into routes by the overlap of the grid cells they visit."""
    return routes.group_into_routes(inputs.history(spark, data_dir))


def approx_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, find up to five other trips with a similar path."""
    return routes.find_similar_trips(inputs.history(spark, data_dir))
