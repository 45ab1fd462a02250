"""Reports on individual trips and vehicles."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.analytics import tracks, traffic, trips
from fleettrail.analytics.bunching import find_bunched_trips
from fleettrail.analytics.overlaps import find_overlapping_trips
from fleettrail.operators.simplify import simplify_tracks
from fleettrail.operators.validate import clean
from fleettrail.plans.maintenance import export_tracks
from fleettrail.queries import inputs
from fleettrail.runtime.scratch import create_scratch_folder


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip's start, end, distance and speeds from its valid readings."""
    return trips.summarise_trips(inputs.readings(spark, data_dir))


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily trips, distance, service and layover time, plus its mileage."""
    return trips.compute_daily_usage(trip_summary(spark, data_dir))


def trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap in time with another trip for the same vehicle ID."""
    return find_overlapping_trips(trip_summary(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in cleaned trips and attribute each to missing or rejected readings."""
    return trips.find_gaps(inputs.readings(spark, data_dir))


def fleet_positions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position at five-minute intervals."""
    return trips.sample_last_known_positions(inputs.readings(spark, data_dir))


def slowdowns_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new trip's speed with the historical baseline for the same locations."""
    return traffic.flag_slow_trips(
        clean(inputs.readings(spark, data_dir)), inputs.points(spark, data_dir)
    )


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, location and duration of each period when a bus was stationary."""
    return tracks.find_dwells(inputs.tracks(spark, data_dir))


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration events."""
    return tracks.find_harsh_changes(inputs.tracks(spark, data_dir))


def fastest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trips per day by sustained speed."""
    return tracks.rank_by_sustained_speed(inputs.tracks(spark, data_dir))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that ran close to other buses, and the trip each was most often bunched with."""
    return find_bunched_trips(inputs.tracks(spark, data_dir))


def trip_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each trip at ten-second intervals for comparison and animation."""
    return tracks.resample_tracks(inputs.tracks(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track with a ten-metre tolerance and return the retained points."""
    return simplify_tracks(inputs.tracks(spark, data_dir))


def trip_tracks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each trip as a GeoJSON LineString and return the features."""
    return export_tracks(
        inputs.history(spark, data_dir),
        create_scratch_folder(spark, "export") / "tracks",
    )
