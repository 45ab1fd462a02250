"""Queries that fit and persist a model, then return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleettrail.models import congestion, faulty_units, forecasts, streets
from fleettrail.queries import inputs
from fleettrail.runtime.scratch import create_scratch_folder

# Default train/test split: forecasts are trained on data before this date and tested on the rest.
TEST_FROM = date(2025, 10, 22)


def speed_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the predicted and actual speed for each moving point in the test period."""
    model = forecasts.SpeedModel(spark, create_scratch_folder(spark, "model") / "speed")
    return forecasts.backtest_speed(
        inputs.points(spark, data_dir), model, test_from
    ).predictions


def trip_time_remaining(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the predicted and actual time remaining at each point of the test period's trips."""
    model = forecasts.RemainingTimeModel(
        spark, create_scratch_folder(spark, "model") / "remaining"
    )
    tracks = inputs.tracks(spark, data_dir)
    return forecasts.backtest_remaining_time(tracks, model, test_from).predictions


def congestion_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their morning, midday and evening speeds."""
    profiles = congestion.speed_profiles(inputs.points(spark, data_dir))
    return congestion.cluster_profiles(
        profiles, create_scratch_folder(spark, "model") / "centres"
    )


def faulty_unit_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicles by telemetry anomaly score and report each one's main symptom."""
    path = create_scratch_folder(spark, "model") / "norms"
    return faulty_units.detect_faulty_units(inputs.readings(spark, data_dir), path)


def street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the street segments used by buses, with their endpoints, lengths and trip counts."""
    return streets.StreetMapper().infer(inputs.tracks(spark, data_dir))


def street_network_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each reading in the fact table to its most likely inferred street segment."""
    path = create_scratch_folder(spark, "model") / "segments"
    return streets.infer_streets_and_snap(inputs.history(spark, data_dir), path)
