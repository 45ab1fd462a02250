"""Small live tables, maintained by streaming aggregations and upserted on each micro-batch.

Their state has only one row per time window or vehicle, so it is never evicted and late messages are
never dropped. Partial aggregation prevents a hot window or vehicle key from overloading one task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions.clock import floor_instant
from fleettrail.operators.readings import decode_messages
from fleettrail.operators.rules import FAULTS, STANDARD_RULES, RuleSet, Scope
from fleettrail.operators.validate import (
    apply_row_rules,
    filter_row_valid_with_timestamp,
)
from fleettrail.sinks.tables import KeyedTable
from fleettrail.streaming.state import StreamState

LATEST_POSITIONS_SCHEMA = (
    "vehicle_id bigint, seq bigint, trip_id bigint, tstamp timestamp_ntz, "
    "latitude double, longitude double, messages bigint"
)


def rule_monitor_table(
    spark: SparkSession, path: str, rules: RuleSet = STANDARD_RULES
) -> KeyedTable:
    """Return the per-window metrics table, with a count column named by each row rule's lowercase code."""
    rule_columns = [f"`{rule.code.lower()}`" for rule in rules.within(Scope.ROW)]
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("messages", "corrupt", *rule_columns, "bad")
    )
    return KeyedTable(
        spark,
        path,
        f"window_start timestamp, {counts_ddl}, alert boolean",
        ["window_start"],
    )


def monitor_rules(
    messages: DataFrame,
    target: KeyedTable,
    state: StreamState,
    rules: RuleSet = STANDARD_RULES,
    minutes: int = 20,
    alert_share: float = 0.1,
) -> StreamingQuery:
    """Count rule violations per arrival window; alert if the invalid fraction exceeds ``alert_share``."""
    violation_counts = [
        count_if(rules.breaks(rule)).alias(rule.code.lower())
        for rule in rules.within(Scope.ROW)
    ]
    metrics = (
        apply_row_rules(decode_messages(messages), rules)
        .groupBy(floor_instant(col("arrived_at"), minutes).alias("window_start"))
        .agg(
            count("*").alias("messages"),
            count_if("corrupt").alias("corrupt"),
            *violation_counts,
            count_if(col(FAULTS) != 0).alias("bad"),
        )
        .withColumn("alert", col("bad") / col("messages") > alert_share)
    )
    return state.for_each_portion(metrics, _upsert_into(target), mode="update")


def latest_position_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest positions, with one row per vehicle."""
    return KeyedTable(spark, path, LATEST_POSITIONS_SCHEMA, ["vehicle_id"])


def track_latest_positions(
    messages: DataFrame,
    target: KeyedTable,
    state: StreamState,
    rules: RuleSet = STANDARD_RULES,
) -> StreamingQuery:
    """Upsert each vehicle's latest valid reading. Older, late readings only increment ``messages``."""
    latest_reading = F.max(struct("tstamp", "seq", "trip_id", "latitude", "longitude"))
    positions = (
        filter_row_valid_with_timestamp(decode_messages(messages), rules)
        .groupBy("vehicle_id")
        .agg(latest_reading.alias("newest"), count("*").alias("messages"))
        .select("vehicle_id", "newest.*", "messages")
    )
    return state.for_each_portion(positions, _upsert_into(target), mode="update")


def _upsert_into(target: KeyedTable) -> Callable[[DataFrame, str], None]:
    # Omit the commit label: the rows are totals, so the upsert is already idempotent, and skipping a
    # replayed micro-batch would leave Spark's aggregation state uncommitted.
    return lambda updates, label: target.upsert(updates)
