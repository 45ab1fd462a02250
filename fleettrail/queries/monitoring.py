"""Health and data quality reports for the telemetry feed and vehicle units."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.analytics import feed, quality
from fleettrail.queries import inputs


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, empty, corrupt, rejected and loaded messages per flush window."""
    return feed.summarise_message_outcomes(inputs.messages(spark, data_dir))


def batch_cut_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose validation result or speed depends on batch boundaries."""
    return feed.find_batch_boundary_mismatches(inputs.messages(spark, data_dir))


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two records and the record count of each daily archive."""
    return feed.preview_archive(inputs.archive(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types in each daily archive, flagging new combinations."""
    return feed.detect_schema_drift(inputs.archive(spark, data_dir))


def snapshot_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API snapshots with the archive, counting missing and surplus readings per trip."""
    return feed.reconcile_reading_counts(
        inputs.snapshots(spark, data_dir), inputs.archive(spark, data_dir)
    )


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roster vehicles with no readings and reporting vehicles missing from the roster."""
    return feed.classify_vehicle_coverage(
        inputs.roster(spark, data_dir), inputs.readings(spark, data_dir)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per day to help choose a threshold for late-arriving data."""
    return feed.compute_arrival_delays(inputs.readings(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fact table volumes, flagging missing days, low volume and duplicate loads."""
    return feed.flag_daily_volume_anomalies(inputs.history(spark, data_dir))


def vehicle_day_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reject rate and most violated rule per vehicle and service day to guide repairs."""
    return quality.compute_daily_reject_rates(inputs.readings(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each group of duplicate readings as identical, cross-trip or conflicting."""
    return quality.classify_duplicate_groups(inputs.readings(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, unparseable and extreme values of each measurement per arrival day."""
    return quality.profile_fields(inputs.raw_readings(spark, data_dir))


def gps_quality_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise GPS reception per grid cell."""
    return quality.compute_gps_reception_by_cell(inputs.readings(spark, data_dir))


def odometer_gps_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare odometer and GPS distance per vehicle to detect miscalibrated odometers."""
    return quality.compute_odometer_ratios(inputs.readings(spark, data_dir))


def position_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate positions for readings with missing or invalid coordinates."""
    return quality.interpolate_missing_positions(inputs.readings(spark, data_dir))
