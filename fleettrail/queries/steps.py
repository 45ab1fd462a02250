"""One query per cleaning step, for tracing a reading's speed or validation result."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators.readings import coerce_measurements
from fleettrail.operators.rules import STANDARD_RULES
from fleettrail.operators.speed import enrich
from fleettrail.operators.validate import find_rule_violations, clean, validate_readings
from fleettrail.queries import inputs
from fleettrail.schemas import FACT_COLUMNS, MEASUREMENTS, TRIP_KEY, TYPED_FIELDS


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the six measurements to numbers, returning null for non-numeric text."""
    numeric_df = coerce_measurements(inputs.raw_readings(spark, data_dir))
    return numeric_df.select("seq", *MEASUREMENTS.values())


def service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed service date alongside its source string."""
    return inputs.readings(spark, data_dir).select("seq", "opd_date", "service_date")


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event timestamp with the service date and seconds offset it is derived from."""
    return inputs.readings(spark, data_dir).select(
        "seq", "service_date", "act_time", "tstamp"
    )


def trip_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row number within its trip."""
    return _select_enriched(spark, data_dir, *TRIP_KEY, "row_no")


def trip_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metres and seconds since the trip's previous reading."""
    return _select_enriched(spark, data_dir, "delta_meters", "delta_seconds")


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed since the trip's previous reading, before nulls are backfilled."""
    return _select_enriched(spark, data_dir, "raw_speed")


def speed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed before and after nulls are backfilled from the next reading."""
    return _select_enriched(spark, data_dir, "raw_speed", "speed")


def readings_with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the validation rules: all typed fields, deltas and speed."""
    return _select_enriched(
        spark, data_dir, *TYPED_FIELDS, "delta_meters", "delta_seconds", "speed"
    )


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a missing vehicle, trip, date, time or position."""
    return _select_violations(
        spark,
        data_dir,
        "required",
        *TRIP_KEY,
        "opd_date",
        "act_time",
        "latitude",
        "longitude"
    )


def rule_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose latitude is missing or outside the service area."""
    return _select_violations(spark, data_dir, "latitude", "latitude")


def rule_longitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose longitude is missing or outside the service area."""
    return _select_violations(spark, data_dir, "longitude", "longitude")


def rule_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a negative odometer value."""
    return _select_violations(spark, data_dir, "meters", "meters")


def rule_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose satellite count is missing or out of range."""
    return _select_violations(spark, data_dir, "satellites", "satellites")


def rule_act_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose time falls after the end of their service day."""
    return _select_violations(spark, data_dir, "act_time", "act_time")


def rule_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed the maximum plausible bus speed."""
    return _select_violations(spark, data_dir, "speed", "speed")


def rule_hdop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a dilution of precision (HDOP) but no satellite count."""
    return _select_violations(spark, data_dir, "hdop", "hdop")


def rule_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with a duplicate (vehicle, date string, time) key."""
    return _select_violations(
        spark, data_dir, "unique", "vehicle_id", "opd_date", "act_time"
    )


def rule_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose timestamp is not strictly after the previous one in their trip."""
    return _select_violations(spark, data_dir, "monotonic", *TRIP_KEY, "tstamp")


def violation_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected reading, listing every rule it violates."""
    rejected_df = validate_readings(inputs.readings(spark, data_dir)).filter("NOT kept")
    return rejected_df.select("seq", STANDARD_RULES.violations().alias("violations"))


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that pass every rule, with all their typed fields."""
    return clean(inputs.readings(spark, data_dir)).select("seq", *TYPED_FIELDS, "speed")


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid readings onto the five fact table columns."""
    return clean(inputs.readings(spark, data_dir)).select(*FACT_COLUMNS)


def _select_enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return enrich(inputs.readings(spark, data_dir)).select("seq", *columns)


def _select_violations(
    spark: SparkSession, data_dir: str, rule: str, *evidence: str
) -> DataFrame:
    return find_rule_violations(inputs.readings(spark, data_dir), rule).select(
        "seq", *evidence
    )
