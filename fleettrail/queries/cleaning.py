"""Queries that cast, enrich and validate the readings table as one batch."""

from pyspark.sql import DataFrame, Observation, SparkSession

from fleettrail.operators.recleaning import (
    compare_rule_sets,
    prefilter_and_clean,
    deduplicate_and_clean,
)
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.speed import enrich
from fleettrail.operators.stable_cleaning import clean_to_fixpoint
from fleettrail.operators.validate import clean, validate_readings, rule_report
from fleettrail.queries import inputs
from fleettrail.schemas import CLEAN_COLUMNS, MEASUREMENTS, TRIP_KEY

# Tighten the satellite and speed bounds, allow service past midnight, and reject negative speeds.
PROPOSED_RULES = RuleSet.from_config(
    {
        "bounds": {"satellites": (4, 31), "max_act_time": 108_000, "max_speed": 30},
        "added_rules": [
            {"code": "V11", "name": "reversing", "broken_when": "speed < 0"}
        ],
    }
)


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's numeric measurements, service date and timestamp."""
    typed = inputs.readings(spark, data_dir)
    return typed.select("seq", *MEASUREMENTS.values(), "service_date", "tstamp")


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its row number in the trip, distance and time deltas, and speed."""
    motion_columns = ["meters", "delta_meters", "delta_seconds", "raw_speed", "speed"]
    readings = inputs.readings(spark, data_dir).select(
        "seq", *TRIP_KEY, "tstamp", "meters"
    )
    return enrich(readings).select(
        "seq", *TRIP_KEY, "row_no", "tstamp", *motion_columns
    )


def reading_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with the rules that it violates."""
    validated = validate_readings(inputs.readings(spark, data_dir))
    return validated.select(
        "seq", STANDARD_RULES.violations().alias("violations"), "kept"
    )


def clean_breadcrumbs(
    spark: SparkSession,
    data_dir: str,
    rules: RuleSet = STANDARD_RULES,
    counts: Observation | None = None,
) -> DataFrame:
    """Return the valid readings with their speeds.

    ``counts`` collects the ``read``, ``rejected`` and ``loaded`` metrics when the result is computed.
    """
    return clean(inputs.readings(spark, data_dir), rules, counts).select(*CLEAN_COLUMNS)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule and the distinct readings rejected."""
    return rule_report(validate_readings(inputs.readings(spark, data_dir)))


def revalidate_with_bounds(
    spark: SparkSession, data_dir: str, proposed: RuleSet = PROPOSED_RULES
) -> DataFrame:
    """Return the readings whose validation result would change under the proposed rules."""
    return compare_rule_sets(inputs.readings(spark, data_dir), STANDARD_RULES, proposed)


def clean_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the first occurrence, then return the valid readings."""
    return deduplicate_and_clean(inputs.raw_readings(spark, data_dir)).select(
        *CLEAN_COLUMNS, "copies"
    )


def clean_before_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings, prefiltering invalid rows before speeds are computed."""
    return prefilter_and_clean(inputs.readings(spark, data_dir)).select(
        *CLEAN_COLUMNS, "rescued"
    )


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's final status after repeating the cleaning until no more rows are dropped."""
    return clean_to_fixpoint(inputs.readings(spark, data_dir))
