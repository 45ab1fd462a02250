"""Per-trip track analytics: dwells, harsh acceleration, resampling, sustained speed and GeoJSON."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from fleettrail.functions.clock import SECOND, from_micros, seconds_between, to_micros
from fleettrail.functions.geo import step_length_m
from fleettrail.functions.motion import is_plausible, is_stationary
from fleettrail.functions.numbers import ceil_to, interpolate
from fleettrail.operators.frames import top_n_per_group
from fleettrail.operators.ordered_groups import SLICE, Running
from fleettrail.operators.points import Tracks


def find_dwells(
    tracks: Tracks, min_seconds: float = 15, max_gap_seconds: float = 60
) -> DataFrame:
    """Return stationary periods of at least ``min_seconds``, with their times and mean position."""
    timestamp = col("tstamp")
    continues_dwell = is_stationary(col("previous_speed")) & (
        _step_seconds() <= max_gap_seconds
    )
    stationary_points = tracks.with_previous("tstamp", "speed").filter(
        is_stationary(col("speed"))
    )
    dwell_start = Running.max(when(continues_dwell, None).otherwise(timestamp))
    return (
        tracks.trips.with_running(stationary_points, start_time=dwell_start)
        .groupBy("trip_id", "start_time")
        .agg(
            F.max(timestamp).alias("end_time"),
            seconds_between(col("start_time"), F.max(timestamp)).alias("dwell_s"),
            count("*").alias("points"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
        .filter(col("dwell_s") >= min_seconds)
    )


def find_harsh_changes(
    tracks: Tracks, threshold: float = 2, max_gap_seconds: float = 10
) -> DataFrame:
    """Return points where acceleration or braking is at least ``threshold`` m/s^2."""
    speed = col("speed")
    previous_speed = col("previous_speed")
    acceleration = col("acceleration")
    return (
        tracks.with_previous("tstamp", "speed")
        .filter(
            is_plausible(speed)
            & is_plausible(previous_speed)
            & (_step_seconds() <= max_gap_seconds)
        )
        .withColumn("acceleration", (speed - previous_speed) / _step_seconds())
        .filter(F.abs(acceleration) >= threshold)
        .withColumn("kind", when(acceleration > 0, "accelerate").otherwise("brake"))
        .select(
            "trip_id",
            "tstamp",
            "latitude",
            "longitude",
            "speed",
            "acceleration",
            "kind",
        )
    )


def resample_tracks(
    tracks: Tracks, tick_seconds: int = 10, max_gap_seconds: float = 60
) -> DataFrame:
    """Resample each trip at a fixed interval, interpolating across gaps up to ``max_gap_seconds``."""
    interval = tick_seconds * SECOND
    prev_ts = col("then")
    ts = col("now")
    tick = col("tick")
    first_tick = ceil_to(
        when(ts - prev_ts <= max_gap_seconds * SECOND, prev_ts + 1).otherwise(ts),
        interval,
    )
    ticks = when(first_tick <= ts, sequence(first_tick, ts, lit(interval)))

    def interpolate_coordinate(axis: str) -> Column:
        interpolated = interpolate(
            col(f"previous_{axis}"), col(axis), (tick - prev_ts) / (ts - prev_ts)
        )
        return when(tick == ts, col(axis)).otherwise(interpolated).alias(axis)

    return (
        tracks.with_previous("tstamp", "latitude", "longitude")
        .withColumns(
            {"then": to_micros(col("previous_tstamp")), "now": to_micros(col("tstamp"))}
        )
        .withColumn("tick", explode(ticks))
        .select(
            "trip_id",
            from_micros(tick).alias("tick"),
            interpolate_coordinate("latitude"),
            interpolate_coordinate("longitude"),
            (tick == ts).alias("observed"),
        )
    )


def rank_by_sustained_speed(
    tracks: Tracks,
    top_n: int = 10,
    window_size: int = 5,
    max_window_seconds: float = 60,
) -> DataFrame:
    """Return each day's fastest trips, using a rolling minimum of speed to ignore spikes."""
    lookahead = window_size - 1

    def build_rolling_stats(trip_window: WindowSpec) -> dict[str, Column]:
        rolling_window = trip_window.rowsBetween(Window.currentRow, lookahead)
        return {
            "sustained_speed": F.min("speed").over(rolling_window),
            "plausible": count_if(is_plausible(col("speed"))).over(rolling_window),
            "stretch_end": F.max("tstamp").over(rolling_window),
        }

    speed = col("sustained_speed")
    start = col("tstamp")
    fastest_window = F.min(struct(-speed, start.alias("stretch_start"), speed))
    daily_trip_speeds = (
        tracks.trips.with_neighbours(tracks.points, build_rolling_stats, lookahead)
        .filter(col("plausible") == window_size)
        .filter(seconds_between(start, col("stretch_end")) <= max_window_seconds)
        .groupBy("trip_id", start.cast("date").alias("event_day"))
        .agg(fastest_window.alias("best"))
    )
    ranked = top_n_per_group(
        daily_trip_speeds,
        ["event_day"],
        [desc("best.sustained_speed"), "trip_id"],
        top_n,
    )
    return ranked.select(
        "event_day", "place", "trip_id", "best.sustained_speed", "best.stretch_start"
    )


def build_geojson_lines(tracks: Tracks) -> DataFrame:
    """Return the GeoJSON ``feature``, day and length of each trip with at least two points.

    Skewed trips are serialised per slice, so the final task only concatenates prebuilt strings.
    """

    def concat_sorted(sort_key: str, text: Column) -> Column:
        parts = sort_array(collect_list(struct(sort_key, text.alias("text"))))
        return array_join(parts["text"], ",")

    position = concat(lit("["), "longitude", lit(","), "latitude", lit("]"))
    feature = format_string(
        '{"type":"Feature","properties":{"trip_id":%d},'
        '"geometry":{"type":"LineString","coordinates":[%s]}}',
        "trip_id",
        concat_sorted(SLICE, col("coordinates")),
    )
    return (
        tracks.trips.sliced(tracks.with_previous("latitude", "longitude"))
        .groupBy("trip_id", SLICE)
        .agg(
            F.min("tstamp").alias("start"),
            count("*").alias("points"),
            F.sum(step_length_m()).alias("length_m"),
            concat_sorted("tstamp", position).alias("coordinates"),
        )
        .groupBy("trip_id")
        .agg(
            F.min("start").cast("date").alias("event_day"),
            F.sum("points").alias("points"),
            F.sum("length_m").alias("length_m"),
            feature.alias("feature"),
        )
        .filter("points >= 2")
    )


def _step_seconds() -> Column:
    return seconds_between(col("previous_tstamp"), col("tstamp"))
