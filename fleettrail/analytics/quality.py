"""Data quality reports on readings by vehicle, field and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from fleettrail.functions.clock import SECOND, SERVICE_ZONE, local_date, seconds_between
from fleettrail.functions.geo import CELL_COLUMNS, grid_cell, step_length_m
from fleettrail.functions.numbers import interpolate, is_finite, parse_number
from fleettrail.operators.frames import filter_no_pushdown
from fleettrail.operators.ordered_groups import Running, Span
from fleettrail.operators.rules import STANDARD_RULES, Bounds, RuleSet
from fleettrail.operators.speed import STRAY, mark_strays, build_trip_groups
from fleettrail.operators.validate import (
    DUPLICATE_GROUP,
    validate_readings,
    filter_valid_with_timestamp,
    mark_duplicates,
)
from fleettrail.schemas import MEASUREMENTS


def compute_daily_reject_rates(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute the reject rate and most frequently violated rule per vehicle and service day."""
    violation_counts = [
        struct(
            count_if(rules.breaks(rule)).alias("rows"),
            lit(-index).alias("precedence"),
            lit(rule.code).alias("code"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        validate_readings(readings, rules)
        .groupBy("vehicle_id", col("service_date").cast("date").alias("service_day"))
        .agg(
            count("*").alias("readings"),
            count_if(~col("kept")).alias("rejected"),
            array_max(array(*violation_counts)).alias("top"),
        )
        .withColumn("reject_rate", col("rejected") / col("readings"))
        .withColumn("top_rule", when(col("top.rows") > 0, col("top.code")))
        .withColumn("top_rule_rows", col("top.rows"))
        .drop("top")
    )


def classify_duplicate_groups(readings: DataFrame) -> DataFrame:
    """Classify each duplicate group as a harmless ``repeat``, a ``cross_trip`` collision or a ``conflict``."""
    value_columns = ["trip_id", "meters", "latitude", "longitude", "satellites", "hdop"]
    arrival = unix_micros("arrived_at")
    variants = (
        mark_duplicates(readings)
        .filter("repeated")
        .groupBy(*DUPLICATE_GROUP, *value_columns)
        .agg(
            F.min("seq").alias("seq"),
            count("*").alias("rows"),
            F.min(arrival).alias("earliest"),
            F.max(arrival).alias("latest"),
        )
    )
    trip = struct("trip_id")
    kind = when(count("*") == 1, "repeat").when(
        F.min(trip) != F.max(trip), "cross_trip"
    )
    groups = variants.groupBy(*DUPLICATE_GROUP).agg(
        F.min("seq").alias("first_seq"),
        F.sum("rows").alias("copies"),
        count("*").alias("variants"),
        kind.otherwise("conflict").alias("kind"),
        ((F.max("latest") - F.min("earliest")) / SECOND).alias("spread_seconds"),
    )
    key_columns = ["first_seq", "vehicle_id", "opd_date", "act_time"]
    return groups.select(*key_columns, "copies", "variants", "kind", "spread_seconds")


def profile_fields(raw: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Profile each measurement per arrival day: missing and invalid counts, and the range of finite values."""
    day = local_date(col("arrived_at"), zone).alias("arrival_day")
    unpivoted = raw.select(day, *MEASUREMENTS).unpivot(
        "arrival_day", list(MEASUREMENTS), "field", "text"
    )
    value_counts = unpivoted.groupBy(
        "arrival_day",
        "field",
        isnull("text").alias("absent"),
        parse_number(col("text")).alias("value"),
    ).count()
    value = col("value")
    finite_value = when(is_finite(value), value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("arrival_day", "field").agg(
        count_rows_where(col("absent")).alias("missing"),
        count_rows_where(~col("absent") & value.isNull()).alias("unreadable"),
        count_rows_where(~is_finite(value)).alias("infinite"),
        count_rows_where(is_finite(value)).alias("finite"),
        count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def compute_gps_reception_by_cell(
    readings: DataFrame,
    bounds: Bounds = Bounds(),
    cells_per_degree: int = 200,
    weak_satellite_threshold: int = 7,
) -> DataFrame:
    """Aggregate satellite counts and dilution of precision per grid cell over all in-bounds readings."""
    satellites = col("satellites")
    hdop = col("hdop")
    return (
        filter_no_pushdown(readings, _is_within_bounds(bounds))
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_if(
                satellites.isNull() | (satellites < weak_satellite_threshold)
            ).alias("weak"),
            avg(when(satellites.between(*bounds.satellites), satellites)).alias(
                "mean_satellites"
            ),
            avg(when(is_finite(hdop) & (hdop > 0), hdop)).alias("mean_hdop"),
        )
    )


def compute_odometer_ratios(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES, tolerance: float = 0.1
) -> DataFrame:
    """Compute each vehicle's GPS-to-odometer distance ratio, flagging it as ``suspect`` if far from 1.

    Only short steps of 20 to 400 metres are used, to limit the effect of GPS noise and road curvature.
    """
    trips = build_trip_groups(readings)
    valid = filter_valid_with_timestamp(validate_readings(readings, rules, trips=trips))
    steps = trips.with_previous(
        valid, "tstamp", "meters", "latitude", "longitude"
    ).select(
        "vehicle_id",
        seconds_between(col("previous_tstamp"), col("tstamp")).alias("seconds"),
        (col("meters") - col("previous_meters")).alias("odometer_m"),
        step_length_m().alias("gps_m"),
    )
    return (
        steps.filter("seconds <= 10 AND odometer_m BETWEEN 20 AND 400 AND gps_m <= 400")
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("steps"),
            F.sum("odometer_m").alias("odometer_m"),
            F.sum("gps_m").alias("gps_m"),
        )
        .withColumn("ratio", col("gps_m") / col("odometer_m"))
        .withColumn("suspect", ~col("ratio").between(1 - tolerance, 1 + tolerance))
    )


def interpolate_missing_positions(
    readings: DataFrame, bounds: Bounds = Bounds(), max_gap_seconds: float = 60
) -> DataFrame:
    """Interpolate missing or out-of-bounds positions from the trip's previous and next valid GPS fixes."""
    trip_readings = filter_no_pushdown(
        mark_strays(readings), isnull(STRAY) & isnotnull("tstamp")
    )
    valid_fix = when(
        _is_within_bounds(bounds), struct("tstamp", "seq", "latitude", "longitude")
    )
    missing_positions = (
        build_trip_groups(readings)
        .with_running(
            trip_readings,
            before=Running.max(valid_fix, Span.BEFORE),
            after=Running.min(valid_fix, Span.AFTER),
        )
        .filter(valid_fix.isNull())
    )
    before, after = col("before"), col("after")
    gap = seconds_between(before["tstamp"], after["tstamp"])
    fraction = when(
        (gap > 0) & (gap <= max_gap_seconds),
        seconds_between(before["tstamp"], col("tstamp")) / gap,
    )
    return missing_positions.select(
        "seq",
        before["seq"].alias("before_seq"),
        after["seq"].alias("after_seq"),
        *[
            interpolate(before[axis], after[axis], fraction).alias(axis)
            for axis in ("latitude", "longitude")
        ],
    )


def _is_within_bounds(bounds: Bounds) -> Column:
    return col("latitude").between(*bounds.latitude) & col("longitude").between(
        *bounds.longitude
    )
