"""Trip and vehicle analytics derived from validated readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from fleettrail.functions.clock import (
    MINUTE,
    SECOND,
    from_micros,
    micros_between,
    seconds_between,
    to_micros,
)
from fleettrail.functions.motion import is_plausible
from fleettrail.functions.numbers import ceil_to
from fleettrail.operators.ordered_groups import OrderedGroups, Running, Span
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.speed import STRAY, TRIP_GROUP, build_trip_groups
from fleettrail.operators.validate import validate_readings, filter_valid_with_timestamp
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import TRIP_KEY


def summarise_trips(readings: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Compute each trip's start, end, distance and speeds, ignoring odometer resets and jumps."""
    speed = when(is_plausible(col("speed")), col("speed"))
    step_distance = when(is_plausible(col("raw_speed")), col("delta_meters")).otherwise(
        0.0
    )
    return (
        filter_valid_with_timestamp(validate_readings(readings, rules))
        .groupBy(*TRIP_KEY, STRAY)
        .agg(
            count("*").alias("readings"),
            F.min("tstamp").alias("start_time"),
            F.max("tstamp").alias("end_time"),
            seconds_between(F.min("tstamp"), F.max("tstamp")).alias("duration_s"),
            F.sum(step_distance).alias("distance_m"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
        .drop(STRAY)
    )


def compute_daily_usage(trip_summaries: DataFrame) -> DataFrame:
    """Compute trip count, distance, service and layover time per vehicle and departure day.

    Also adds each vehicle's cumulative distance. Overlapping trip time is counted only once.
    """
    start = col("start_time")
    end = col("end_time")
    trips = materialize(
        trip_summaries.select(
            *TRIP_KEY, start, end, "distance_m", start.cast("date").alias("event_day")
        )
    )
    vehicle_days = OrderedGroups(
        ["vehicle_id", "event_day"], ["start_time", "trip_id"]
    ).fitted_to(trips)
    non_overlapping_micros = greatest(
        micros_between(greatest(start, "covered_until"), end), lit(0)
    )
    service_micros = F.sum(non_overlapping_micros)
    running_distance = F.sum("distance_m").over(
        Window.partitionBy("vehicle_id").orderBy("event_day")
    )
    return (
        vehicle_days.with_running(trips, covered_until=Running.max(end, Span.BEFORE))
        .groupBy("vehicle_id", "event_day")
        .agg(
            count("*").alias("trips"),
            F.sum("distance_m").alias("distance_m"),
            (service_micros / SECOND).alias("service_s"),
            (
                (micros_between(F.min(start), F.max(end)) - service_micros) / SECOND
            ).alias("layover_s"),
        )
        .withColumn("running_distance_m", running_distance)
    )


def find_gaps(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES, threshold_seconds: float = 30
) -> DataFrame:
    """Find gaps between a trip's valid readings and label the cause as ``silence`` or ``rejected``."""
    trip_groups = build_trip_groups(readings)
    timestamp = col("tstamp")
    is_valid = col("kept")
    timestamped = validate_readings(readings, rules, trips=trip_groups).filter(
        timestamp.isNotNull()
    )
    gaps = (
        trip_groups.with_running(
            timestamped, gap_start=Running.max(when(is_valid, timestamp), Span.BEFORE)
        )
        .groupBy(*TRIP_GROUP, "gap_start")
        .agg(
            F.max(when(is_valid, timestamp)).alias("gap_end"),
            count_if(~is_valid & (timestamp > col("gap_start"))).alias(
                "rejected_inside"
            ),
        )
    )
    return gaps.select(
        *TRIP_KEY,
        "gap_start",
        "gap_end",
        seconds_between(col("gap_start"), col("gap_end")).alias("gap_s"),
        "rejected_inside",
        when(col("rejected_inside") == 0, "silence")
        .otherwise("rejected")
        .alias("cause"),
    ).filter(col("gap_s") > threshold_seconds)


def sample_last_known_positions(
    readings: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    interval_minutes: int = 5,
    max_age_seconds: int = 600,
) -> DataFrame:
    """Sample each vehicle's last known position at a fixed interval, dropping stale positions.

    Pre-aggregating to the latest reading per interval avoids an as-of join and reduces skew
    before the shuffle when many units share a vehicle ID.
    """
    interval = interval_minutes * MINUTE
    reading = struct("tstamp", "seq", "trip_id", "latitude", "longitude", "speed")
    sample_time = col("mark")
    candidate_times = sequence(
        sample_time, sample_time + max_age_seconds * SECOND, lit(interval)
    )
    return (
        filter_valid_with_timestamp(validate_readings(readings, rules))
        .groupBy(
            "vehicle_id", ceil_to(to_micros(col("tstamp")), interval).alias("mark")
        )
        .agg(F.max(reading).alias("latest"))
        .withColumn("mark", explode(candidate_times))
        .groupBy("vehicle_id", from_micros(sample_time).alias("as_of"))
        .agg(F.max("latest").alias("latest"))
        .select("vehicle_id", "as_of", "latest.*")
        .withColumn("age_s", seconds_between(col("tstamp"), col("as_of")))
        .filter(col("age_s") <= max_age_seconds)
        .drop("tstamp")
    )
