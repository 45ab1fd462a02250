"""Feed-level checks on completeness, latency, schema drift and processing outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    isnull,
    least,
    lit,
    median,
    posexplode,
    reverse,
    sequence,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from fleettrail.functions.clock import SERVICE_ZONE, local_time, seconds_between
from fleettrail.functions.json_text import key_types
from fleettrail.operators.batches import BATCH, BatchPolicy
from fleettrail.operators.frames import (
    top_n_per_group,
    spread,
    filter_no_pushdown,
    with_column_no_pushdown,
)
from fleettrail.operators.percentiles import WEIGHT, exact_percentiles
from fleettrail.operators.readings import decode_records, has_payload, drop_blank_lines
from fleettrail.operators.responses import explode_records
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.validate import validate_readings, validate_small_batches
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import RECORD_KEYS, TRIP_KEY


def preview_archive(lines: DataFrame, records_per_file: int = 2) -> DataFrame:
    """Return the first records of each archive file, with the file's total count in ``records``."""
    records = drop_blank_lines(lines)
    first_records = top_n_per_group(records, ["file_name"], ["seq"], records_per_file)
    totals = records.groupBy("file_name").agg(count("*").alias("records"))
    return first_records.selectExpr(
        "file_name", "place AS record_no", "seq", "line"
    ).join(totals, "file_name")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count each JSON key/type pair per file, setting ``is_new`` in the first file that contains it."""
    entries = with_column_no_pushdown(
        spread(lines, "seq"), "entries", key_types(col("line"))
    )
    # Nearly all records share a few schemas, so aggregate by schema before exploding.
    schema_counts = entries.groupBy("file_name", "entries").agg(
        count("*").alias("records")
    )
    keys = col("entries.json_key")
    last_key_position = array_size(keys) - array_position(
        reverse(keys), col("entry.json_key")
    )
    first_file = F.min("file_name").over(Window.partitionBy("json_key", "json_type"))
    return (
        schema_counts.select("*", posexplode("entries").alias("position", "entry"))
        .filter(col("position") == last_key_position)
        .groupBy("file_name", "entry.json_key", "entry.json_type")
        .agg(F.sum("records").alias("records"))
        .withColumn("known", col("json_key").isin(*RECORD_KEYS))
        .withColumn("is_new", col("file_name") == first_file)
    )


def reconcile_reading_counts(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the readings reported by the service with those in the archive, per trip."""
    reported = explode_records(spread(snapshots, "path")).select("payload", lit(True))
    archived = spread(lines, "seq").select("line", lit(False))
    records = decode_records(
        reported.union(archived).toDF("text", "is_reported"), col("text")
    )
    return (
        filter_no_pushdown(records, ~col("corrupt"))
        .groupBy(*TRIP_KEY, "opd_date", "act_time")
        .agg(
            count_if("is_reported").alias("reported"),
            count_if(~col("is_reported")).alias("archived"),
        )
        .withColumn("matched", least("reported", "archived"))
        .groupBy(*TRIP_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("reported", "archived", "matched")])
        .withColumn("missing", col("reported") - col("matched"))
        .withColumn("surplus", col("archived") - col("matched"))
    )


def summarise_message_outcomes(
    messages: DataFrame,
    batching: BatchPolicy = BatchPolicy(),
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Count a topic's messages by subscriber outcome for each flush window."""
    validated = validate_small_batches(
        batching.cut(batching.decode(messages)), rules, BATCH
    )
    empty_messages = messages.filter(~has_payload()).select(batching.flush_window())
    return (
        validated.select(*BATCH, "corrupt", "kept")
        .unionByName(empty_messages, allowMissingColumns=True)
        .groupBy("flush_window")
        .agg(
            count("*").alias("received"),
            count_if(isnull("kept")).alias("empty"),
            zeroifnull(F.max("batch_no") + 1).cast("bigint").alias("batches"),
            count_if("corrupt").alias("corrupt"),
            count_if(~col("kept")).alias("rejected"),
            count_if("kept").alias("loaded"),
        )
    )


def find_batch_boundary_mismatches(
    messages: DataFrame,
    batching: BatchPolicy = BatchPolicy(),
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Return messages whose validity or speed differs between per-batch and full-stream validation."""
    decoded = batching.decode(messages)
    stream_results = validate_readings(decoded, rules).withColumnsRenamed(
        {"kept": "whole_kept", "speed": "whole_speed"}
    )
    combined_results = validate_small_batches(
        batching.cut(stream_results, decoded), rules, BATCH
    )
    valid_in_batch = col("kept")
    valid_in_stream = col("whole_kept")
    mismatch_type = (
        when(valid_in_batch & ~valid_in_stream, "only_batched")
        .when(valid_in_stream & ~valid_in_batch, "only_whole")
        .when(
            valid_in_batch & ~col("speed").eqNullSafe(col("whole_speed")),
            "speed_differs",
        )
    )
    return combined_results.select(
        "seq",
        "trip_id",
        mismatch_type.alias("effect"),
        col("speed").alias("batched_speed"),
        "whole_speed",
    ).filter("effect IS NOT NULL")


def classify_vehicle_coverage(roster: DataFrame, readings: DataFrame) -> DataFrame:
    """Classify each vehicle as ``active``, ``silent`` (on the roster, no readings) or ``unlisted``."""
    day = col("service_date").cast("date")
    vehicle = col("vehicle_id").cast("string").alias("vehicle")
    vehicle_stats = (
        readings.filter("vehicle_id IS NOT NULL")
        .groupBy(vehicle, day.alias("day"))
        .count()
        .groupBy("vehicle")
        .agg(
            F.sum("count").alias("readings"),
            count("day").alias("service_days"),
            F.max("day").alias("last_service_day"),
        )
    )
    roster_vehicles = roster.select(
        col("requested_id").alias("vehicle"), lit(True).alias("listed")
    )
    status = when(isnull("listed"), "unlisted").when(isnull("readings"), "silent")
    return vehicle_stats.join(roster_vehicles.distinct(), "vehicle", "full").select(
        "vehicle",
        status.otherwise("active").alias("status"),
        zeroifnull("readings").alias("readings"),
        zeroifnull("service_days").alias("service_days"),
        "last_service_day",
    )


def compute_arrival_delays(readings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Summarise ingestion latency in seconds per arrival day, measured in local time."""
    local_arrival = local_time(col("arrived_at"), zone)
    delay = col("delay")
    delays = readings.select(
        local_arrival.cast("date").alias("arrival_day"),
        seconds_between(col("tstamp"), local_arrival).alias("delay"),
    )
    count_conditions = {
        "readings": lit(True),
        "early": delay < 0,
        "over_hour": delay > 3600,
    }
    return exact_percentiles(
        filter_no_pushdown(delays, delay.isNotNull()),
        ["arrival_day"],
        "delay",
        {"p50": 0.5, "p95": 0.95, "p99": 0.99, "max_delay": 1.0},
        [
            F.sum(col(WEIGHT) * condition.cast("int")).alias(name)
            for name, condition in count_conditions.items()
        ],
    )


def flag_daily_volume_anomalies(
    history: DataFrame,
    baseline_days: int = 7,
    low_volume_ratio: float = 0.25,
    reload_ratio: float = 1.5,
) -> DataFrame:
    """Flag each calendar day of the fact table for low volume (``thin``) or duplicate loads (``reloaded``).

    The baseline is the median point count over the preceding ``baseline_days``. Days without rows count
    as 0.
    """
    day = col("event_day")
    daily_counts = materialize(
        history.filter("tstamp IS NOT NULL")
        .groupBy("trip_id", "tstamp")
        .count()
        .groupBy(col("tstamp").cast("date").alias("event_day"))
        .agg(
            F.sum("count").alias("loaded"),
            count("*").alias("points"),
            count_distinct("trip_id").alias("trips"),
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min(unix_date(day)), F.max(unix_date(day))).alias("days")
    )
    calendar = date_range.select(
        explode(transform("days", date_from_unix_date)).alias("event_day")
    )
    filled_counts = calendar.join(daily_counts, "event_day", "left").fillna(0)
    day_offset = col("lead")
    aggregates = [
        F.max(when(day_offset == 0, col(name))).alias(name)
        for name in daily_counts.columns[1:]
    ]
    return (
        filled_counts.withColumn("lead", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add(day, day_offset).alias("event_day"))
        .agg(*aggregates, median(when(day_offset > 0, col("points"))).alias("baseline"))
        .filter("loaded IS NOT NULL")
        .withColumn("thin", col("points") < zeroifnull("baseline") * low_volume_ratio)
        .withColumn("reloaded", col("loaded") > col("points") * reload_ratio)
    )
