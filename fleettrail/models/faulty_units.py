"""Detect vehicles with anomalous tracking units, whether or not they violate a validation rule.

Each reading yields several *signals*, such as its satellite count or whether its position jumped.
Each signal's fleet-wide baseline uses the median and interquartile range, so faulty units don't
skew it. A vehicle is scored by how far its signal means deviate from these baselines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    hypot,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
)

from fleettrail.functions.clock import SERVICE_ZONE, local_time, seconds_between
from fleettrail.functions.geo import step_length_m
from fleettrail.operators.frames import with_row_index
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.speed import build_trip_groups
from fleettrail.operators.validate import validate_readings
from fleettrail.runtime.scratch import materialize

# Converts the interquartile range of a normal distribution to its standard deviation.
_IQR_TO_SIGMA = 1 / 1.349


def detect_faulty_units(readings: DataFrame, baselines_path: str) -> DataFrame:
    """Fit and save the fleet baselines, then rank vehicles against the saved baselines."""
    signals = materialize(aggregate_unit_signals(readings))
    baselines = fit_baselines(signals)
    baselines.write.parquet(str(baselines_path))
    return rank_units(
        signals,
        readings.sparkSession.read.schema(baselines.schema).parquet(
            str(baselines_path)
        ),
    )


def aggregate_unit_signals(
    readings: DataFrame, rules: RuleSet = STANDARD_RULES, time_zone: str = SERVICE_ZONE
) -> DataFrame:
    """Compute the ``mean``, ``variance`` and number of ``samples`` per vehicle and ``signal``."""
    trips = build_trip_groups(readings)
    steps = trips.with_previous(
        validate_readings(readings, rules, trips=trips), "latitude", "longitude", "kept"
    )
    steps = steps.withColumn(
        "gps_m", when(col("kept") & col("previous_kept"), step_length_m())
    )
    signals = _signal_columns(time_zone)
    signal_stats = [
        struct(
            lit(name).alias("signal"),
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
            count(name).alias("samples"),
        )
        for name in signals
    ]
    return (
        steps.filter("vehicle_id IS NOT NULL")
        .select(
            "vehicle_id",
            *[value.cast("double").alias(name) for name, value in signals.items()]
        )
        .groupBy("vehicle_id")
        .agg(count("*").alias("readings"), array(*signal_stats).alias("signals"))
        .select("vehicle_id", "readings", inline("signals"))
        .filter("samples > 0")
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate each signal's median (``usual``), between-vehicle ``spread`` and per-reading ``noise``."""
    quartiles = percentile_approx("mean", [0.25, 0.5, 0.75])
    return signals.groupBy("signal").agg(
        quartiles[1].alias("usual"),
        ((quartiles[2] - quartiles[0]) * _IQR_TO_SIGMA).alias("spread"),
        sqrt(avg("variance")).alias("noise"),
    )


def rank_units(
    signals: DataFrame, baselines: DataFrame, z_threshold: float = 5
) -> DataFrame:
    """Rank all vehicles by descending anomaly score and report each one's most anomalous signal.

    ``deviation`` is that signal's z-score against the baseline, and ``score`` combines the z-scores
    of all signals. A small sample or a few outlier readings are not enough to flag a vehicle.
    """
    noise = greatest("noise", sqrt("variance"))
    uncertainty = hypot("spread", noise / sqrt("samples"))
    z_score = (col("mean") - col("usual")) / greatest(uncertainty, lit(1e-3))
    scored_signal = struct(
        F.abs(z_score),
        "signal",
        col("mean").alias("value"),
        "usual",
        z_score.alias("deviation"),
    )
    scored = materialize(
        signals.join(broadcast(baselines), "signal")
        .groupBy("vehicle_id", "readings")
        .agg(
            sqrt(F.sum(z_score * z_score)).alias("score"),
            F.max(scored_signal).alias("top"),
        )
    )
    return with_row_index(scored.orderBy(desc("score"), "vehicle_id")).select(
        (col("position") + 1).alias("rank"),
        "vehicle_id",
        "readings",
        "score",
        (F.abs("top.deviation") >= z_threshold).alias("suspect"),
        "top.signal",
        "top.value",
        "top.usual",
        "top.deviation",
    )


def _signal_columns(time_zone: str) -> dict[str, Column]:
    """Return a per-reading expression for each signal, null where the signal does not apply."""
    is_valid, hdop = col("kept"), col("hdop")
    gps_m = col("gps_m")
    odometer_m = col("delta_meters")
    interval_s = col("delta_seconds")
    is_short_step = (
        (interval_s <= 10)
        & odometer_m.between(20, 400)
        & gps_m.between(odometer_m / 3, odometer_m * 3)
    )
    delay_s = seconds_between(col("tstamp"), local_time(col("arrived_at"), time_zone))
    return {
        "rejected": ~is_valid,
        "repeated": col("repeated"),
        "satellites": when(is_valid, col("satellites")),
        "hdop": when(is_valid & hdop.between(0, 100), hdop),
        "odometer_scale": when(is_short_step, gps_m / odometer_m),
        "odometer_missing": col("meters").isNull(),
        "odometer_reverses": when(gps_m.isNotNull(), odometer_m < 0),
        "odometer_stuck": when(gps_m > 30, odometer_m == 0),
        "position_jumps": when(odometer_m >= 0, gps_m > 2 * odometer_m + 100),
        "position_frozen": when(odometer_m > 30, gps_m == 0),
        "report_interval": when(is_valid & (interval_s <= 30), interval_s),
        "falls_silent": when(is_valid, interval_s > 30),
        "clock_ahead": when(is_valid, delay_s < 0),
    }
