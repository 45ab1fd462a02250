"""Incremental revalidation: how validation results and speeds change as new readings arrive."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from fleettrail.operators.frames import repartition_by_keys, sort_partition_count
from fleettrail.operators.ordered_groups import OrderedGroups, Running, Span
from fleettrail.operators.rules import RuleSet
from fleettrail.operators.skew import HotGroups
from fleettrail.operators.speed import (
    TRIP_GROUP,
    add_speed,
    mark_strays,
    unsliced_trip_groups,
)
from fleettrail.operators.validate import (
    DUPLICATE_GROUP,
    apply_row_rules,
    apply_cross_row_rules,
)

# The steps at which a trip changes are stored as a bitmask in one bigint.
MAX_STEPS = 62

# A double cannot be used as a partition key here, so the time is cast to a string.
_DUPLICATE_KEY = tuple(
    "_act_time" if key == "act_time" else key for key in DUPLICATE_GROUP
)
_READING_KEY = (*TRIP_GROUP, "seq")


def revalidate_by_step(
    readings: DataFrame, num_steps: int, rules: RuleSet
) -> DataFrame:
    """Revalidate whole trips after each of several deliveries, using two shuffles in total.

    ``readings`` carry the ``step``, from 1 to ``num_steps``, at which they arrive. Previously validated
    readings have step 0 and provide ``was_repeated``, ``was_kept`` and ``was_speed``. The input should be
    cheap to scan: it is counted first, so that the partition count scales with the data.

    The result has one row per reading and per step (``as_of``) that affects its trip. Each row holds
    whether the reading is ``kept`` at that step, its ``new_speed`` and ``old_speed`` (null while absent),
    the change ``action``, if any, and ``is_news``, which is true if the reading is new or has changed.
    """
    if not 1 <= num_steps <= MAX_STEPS:
        raise ValueError(f"between 1 and {MAX_STEPS} deliveries can be applied at once")
    step, as_of = col("step"), col("as_of")

    def find_first_duplicate_step(window: WindowSpec) -> dict[str, Column]:
        already_duplicate = col("was_repeated") | lag("seq").over(window).isNotNull()
        return {
            "repeated_from": when(already_duplicate, step).otherwise(
                lead(step).over(window)
            )
        }

    # Adding zero normalises -0.0 to 0.0, so that both produce the same key.
    keyed = mark_strays(readings).withColumn(
        "_act_time", (col("act_time") + 0.0).cast("string")
    )
    num_partitions = sort_partition_count(keyed)
    hot_trips, hot_duplicates = HotGroups.find_each(keyed, TRIP_GROUP, _DUPLICATE_KEY)
    duplicates = (
        OrderedGroups(_DUPLICATE_KEY, ("step", "seq"))
        .cut_in(keyed, hot_duplicates)
        .across(num_partitions)
    )
    trips = unsliced_trip_groups().cut_in(keyed, hot_trips).across(num_partitions)
    flagged = duplicates.with_neighbours(
        duplicates.colocate(apply_row_rules(keyed, rules)), find_first_duplicate_step
    )
    change_bits = expr(
        "shiftleft(1L, step) | shiftleft(1L, coalesce(repeated_from, 0))"
    )
    with_change_mask = trips.with_running(
        trips.colocate(flagged.drop("_act_time")),
        touched_at=Running(bit_or, Column.bitwiseOR, change_bits, Span.WHOLE),
    )
    versions = (
        with_change_mask.withColumn(
            "as_of", explode(sequence(greatest(step, lit(1)), lit(num_steps)))
        )
        .filter(getbit("touched_at", as_of) == 1)
        .withColumn("repeated", coalesce(col("repeated_from") <= as_of, lit(False)))
    )
    validated = apply_cross_row_rules(
        add_speed(versions, trips.subdivided("as_of")), rules
    )
    if hot_trips is not None:
        validated = repartition_by_keys(validated, _READING_KEY, num_partitions)

    history_window = Window.partitionBy(*_READING_KEY).orderBy(as_of)
    current_state = struct("kept", col("new_speed").alias("speed"))
    stored_state = struct(
        col("was_kept").alias("kept"), col("was_speed").alias("speed")
    )
    previous_state = coalesce(lag(current_state).over(history_window), stored_state)
    return (
        validated.withColumn("new_speed", when(col("kept"), col("speed")))
        .withColumn("before", previous_state)
        .withColumn("old_speed", col("before.speed"))
        .withColumn("action", _change_action(col("before.kept"), col("old_speed")))
        .withColumn(
            "is_news",
            isnotnull("action")
            | (as_of == step)
            | as_of.eqNullSafe(col("repeated_from")),
        )
        .drop("before")
    )


def _change_action(old_kept: Column, old_speed: Column) -> Column:
    """Return the ``insert``, ``delete`` or ``update`` needed to reach ``kept`` and ``new_speed``, or null."""
    kept = col("kept")
    return (
        when(kept & ~old_kept, "insert")
        .when(old_kept & ~kept, "delete")
        .when(~old_speed.eqNullSafe(col("new_speed")), "update")
    )
