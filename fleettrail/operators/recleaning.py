"""Alternative batch cleaning strategies that retain more valid data, and a preview of rule changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    row_number,
    when,
)

from fleettrail.functions.numbers import parse_number
from fleettrail.operators.frames import (
    repartition_by_keys,
    cpu_bound_partition_count,
    get_shuffle_partitions,
)
from fleettrail.operators.readings import cast_readings
from fleettrail.operators.rules import FAULTS, STANDARD_RULES, RuleSet, Scope
from fleettrail.operators.skew import HotGroups, mark_duplicate_keys
from fleettrail.operators.speed import add_speed, build_trip_groups
from fleettrail.operators.validate import (
    apply_row_rules,
    clean,
    apply_cross_row_rules,
    validate_readings,
)
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import RAW_FIELDS

# Exact duplicates and duplicate keys always share a vehicle and hour, so one shuffle detects both.
# This partitioning also keeps consecutive readings together, which improves compression.
_VEHICLE_HOUR = ("vehicle_id", "opd_date", "_hour")
_DEDUP_KEY = (*_VEHICLE_HOUR, "_seconds")


def deduplicate_and_clean(
    raw_df: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Deduplicate readings with identical raw strings, keeping the first occurrence, then clean.

    This stops a re-sent reading from invalidating its original. ``copies`` holds the occurrence count.
    """
    df = raw_df.select(*RAW_FIELDS, "seq", floor(_seconds() / 3600).alias("_hour"))
    hot_groups = HotGroups.find(df, _VEHICLE_HOUR)
    if hot_groups is None:
        deduped_df = _deduplicate(df)
    else:
        deduped_df = _deduplicate(hot_groups.outside(df)).unionByName(
            _deduplicate_hot_groups(hot_groups.inside(df))
        )
    return clean(cast_readings(deduped_df), rules, repeats_marked=True)


def prefilter_and_clean(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Drop invalid and duplicate readings before computing speeds, so they cannot affect adjacent rows.

    ``rescued`` flags the rows that standard cleaning would have rejected.
    """
    trips = build_trip_groups(readings)
    prefiltered_df = (
        validate_readings(readings, rules, trips=trips)
        .filter(~rules.breaks(*rules.within(Scope.ROW, Scope.BATCH)))
        .withColumns({"rescued": ~col("kept"), FAULTS: lit(0)})
    )
    return apply_cross_row_rules(add_speed(prefiltered_df, trips), rules).filter("kept")


def compare_rule_sets(
    readings: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Return the readings that pass only one of two rule sets, labelled ``admitted`` or ``withdrawn``."""
    before_df = validate_readings(readings, old_rules).withColumns(
        {"was_kept": col("kept"), "old_violations": old_rules.violations()}
    )
    after_df = apply_cross_row_rules(apply_row_rules(before_df, new_rules), new_rules)
    return after_df.filter("kept != was_kept").select(
        "seq",
        when(col("kept"), "admitted").otherwise("withdrawn").alias("verdict"),
        "old_violations",
        new_rules.violations().alias("new_violations"),
    )


def _seconds() -> Column:
    """Parse the raw ``act_time`` as a number, since duplicates may format it differently."""
    return parse_number(col("act_time"))


def _deduplicate(df: DataFrame) -> DataFrame:
    """Keep the first of any exact duplicates, count its ``copies`` and flag duplicate keys as ``repeated``."""
    # Use two tasks per input split to allow for unevenly sized hours.
    num_partitions = max(
        2 * cpu_bound_partition_count(df), get_shuffle_partitions(df.sparkSession)
    )
    dedup_window = Window.partitionBy(*dict.fromkeys(_DEDUP_KEY + RAW_FIELDS)).orderBy(
        asc_nulls_last("seq")
    )
    count_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduped_df = (
        repartition_by_keys(df, _VEHICLE_HOUR, num_partitions)
        .withColumn("_seconds", _seconds())
        .withColumns(
            {
                "copies": count("*").over(count_window),
                "_place": row_number().over(dedup_window),
            }
        )
        .filter("_place = 1")
    )
    return materialize(
        mark_duplicate_keys(deduped_df, _DEDUP_KEY, hot=None).drop(
            "_hour", "_seconds", "_place"
        )
    )


def _deduplicate_hot_groups(df: DataFrame) -> DataFrame:
    """Deduplicate vehicle-hours too large for one task using map-side aggregation; see :func:`_deduplicate`."""
    deduped_df = df.groupBy(*RAW_FIELDS, "_hour").agg(
        F.min("seq").alias("seq"), count("*").alias("copies")
    )
    deduped_df = materialize(deduped_df).withColumn("_seconds", _seconds())
    return mark_duplicate_keys(
        deduped_df, _DEDUP_KEY, HotGroups.find(deduped_df, _DEDUP_KEY)
    ).drop("_hour", "_seconds")
