"""Validate typed readings against a rule set.

Rows are flagged first and filtered last: a rejected reading still counts as the previous row for
speed calculation and as a duplicate, and speeds are not recomputed after it is dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from fleettrail.operators.frames import filter_no_pushdown, with_column_no_pushdown
from fleettrail.operators.ordered_groups import OrderedGroups
from fleettrail.operators.rules import FAULTS, STANDARD_RULES, RuleSet, Scope
from fleettrail.operators.skew import HotGroups, mark_duplicate_keys
from fleettrail.operators.speed import (
    add_speed,
    mark_strays,
    unsliced_trip_groups,
    build_trip_groups,
)

# Key for duplicate detection; the date is compared as a raw string. The highest-cardinality column
# comes first because Spark sorts fastest when the first column determines the order.
DUPLICATE_GROUP = ("act_time", "vehicle_id", "opd_date")


def validate_readings(
    readings: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    batch: Sequence[str] = (),
    trips: OrderedGroups | None = None,
    repeats_marked: bool = False,
) -> DataFrame:
    """Add speeds, ``faults`` and ``kept`` to every reading, using two shuffles.

    Each group of ``batch`` columns is validated independently. The key columns are scanned once up
    front to detect skew, so materialize inputs that are expensive to compute. Pass ``trips`` to
    share the trip grouping with later steps. Set ``repeats_marked`` if the input already has the
    ``repeated`` column, as :func:`mark_duplicates` would set it; this skips the first shuffle.
    """
    if repeats_marked:
        return apply_cross_row_rules(
            add_speed(
                apply_row_rules(readings, rules),
                trips or build_trip_groups(readings, batch),
            ),
            rules,
        )
    keys = [*DUPLICATE_GROUP, *batch]
    if trips is None:
        rows = mark_strays(readings)
        unsliced_trips = unsliced_trip_groups(batch)
        hot_trips, hot_duplicates = HotGroups.find_each(rows, unsliced_trips.keys, keys)
        trips = unsliced_trips.cut_in(rows, hot_trips)
    else:
        hot_duplicates = HotGroups.find(readings, keys)
    marked = mark_duplicate_keys(apply_row_rules(readings, rules), keys, hot_duplicates)
    return apply_cross_row_rules(add_speed(marked, trips), rules)


def validate_small_batches(
    readings: DataFrame, rules: RuleSet, batch: Sequence[str]
) -> DataFrame:
    """Like :func:`validate_readings`, for batches that fit in one task; no shuffle if partitioned by batch."""
    marked = mark_duplicate_keys(
        apply_row_rules(readings, rules), [*DUPLICATE_GROUP, *batch], hot=None
    )
    return apply_cross_row_rules(add_speed(marked, unsliced_trip_groups(batch)), rules)


def clean(
    readings: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    counts: Observation | None = None,
    repeats_marked: bool = False,
) -> DataFrame:
    """Return the valid readings of one batch, with their speeds.

    ``counts`` collects the ``read``, ``rejected`` and ``loaded`` metrics when the result is computed.
    For ``repeats_marked``, see :func:`validate_readings`.
    """
    validated = validate_readings(readings, rules, repeats_marked=repeats_marked)
    if counts is not None:
        validated = validated.observe(counts, *validation_counts())
    return validated.filter("kept")


def apply_row_rules(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Initialize ``faults`` from the row-level rules, so their input columns need not be shuffled."""
    return readings.withColumn(FAULTS, rules.check(Scope.ROW))


def mark_duplicates(readings: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Add ``repeated``, true for all rows that share a vehicle, raw date and time, including the first."""
    keys = [*DUPLICATE_GROUP, *batch]
    return mark_duplicate_keys(readings, keys, HotGroups.find(readings, keys))


def apply_cross_row_rules(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add batch- and trip-level violations to ``faults``, and derive ``kept``."""
    faults = col(FAULTS).bitwiseOR(rules.check(Scope.BATCH, Scope.TRIP))
    return with_column_no_pushdown(readings, FAULTS, faults).withColumn(
        "kept", col(FAULTS) == 0
    )


def find_rule_violations(
    readings: DataFrame, rule_name: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the readings that violate one rule, computing only what that rule needs."""
    rule = rules[rule_name]
    if rule.scope is Scope.ROW:
        return filter_no_pushdown(readings, expr(rule.broken_when))
    if rule.scope is Scope.BATCH:
        return mark_duplicates(readings).filter(rule.broken_when)
    return validate_readings(readings, rules.only(rule_name)).filter("NOT kept")


def filter_valid_with_timestamp(validated: DataFrame) -> DataFrame:
    """Return the valid readings that have a non-null timestamp."""
    return validated.filter("kept AND tstamp IS NOT NULL")


def filter_row_valid_with_timestamp(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the readings that have a timestamp and pass the row-level rules. Supports streaming."""
    return filter_no_pushdown(
        readings, col("tstamp").isNotNull() & (rules.check(Scope.ROW) == 0)
    )


def validation_counts() -> list[Column]:
    """Return count aggregates for validated rows. A row that violates several rules is counted once."""
    return [
        count("*").alias("read"),
        count_if(~col("kept")).alias("rejected"),
        count_if("kept").alias("loaded"),
    ]


def rule_report(validated: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """For each rule and for ``ANY``, count the violating rows and those with no other violation."""
    faults = col(FAULTS)
    conditions = [
        (rule.code, rules.breaks(rule), faults == rules.mask(rule)) for rule in rules
    ]
    conditions.append(("ANY", faults != 0, bit_count(faults) == 1))
    rule_stats = [
        struct(
            lit(code).alias("rule"),
            count("*").alias("checked"),
            count_if(is_violation).alias("broken"),
            count_if(is_sole_cause).alias("sole_cause"),
        )
        for code, is_violation, is_sole_cause in conditions
    ]
    report = validated.agg(array(*rule_stats).alias("lines")).select(inline("lines"))
    return report.withColumn("passed", col("broken") == 0)
