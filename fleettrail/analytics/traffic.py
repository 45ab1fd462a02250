"""Network speed and traffic volume, aggregated by time and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    stack,
    struct,
    weekday,
    when,
)

from fleettrail.functions.clock import (
    DAY,
    MINUTE,
    from_micros,
    seconds_between,
    to_micros,
)
from fleettrail.functions.geo import CELL_COLUMNS, cell_index, grid_cell
from fleettrail.functions.motion import is_moving, is_plausible, is_stationary
from fleettrail.functions.numbers import floor_div
from fleettrail.operators.percentiles import WEIGHT, exact_percentiles
from fleettrail.operators.points import dedup_sort_key
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import TRIP_KEY

_MINUTES_PER_DAY = DAY // MINUTE
# 2^14 buckets give under 1% standard error and use at most 16 kB per sketch.
_SKETCH_BITS = 14


def build_weekly_speed_cube(points: DataFrame) -> DataFrame:
    """Aggregate speeds by weekday (1 is Monday) and hour. Subtotals have a null weekday or hour."""
    speed = col("speed")
    per_trip = (
        points.filter(is_plausible(speed))
        .groupBy(
            "trip_id",
            (weekday(col("tstamp").cast("date")) + 1).alias("day_of_week"),
            hour("tstamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("points"),
            F.sum(speed).alias("total"),
            F.max(speed).alias("top"),
            count_if(is_stationary(speed)).alias("still"),
        )
    )
    return per_trip.cube("day_of_week", "hour_of_day").agg(
        F.sum("points").alias("points"),
        count_distinct("trip_id").alias("trips"),
        (F.sum("total") / F.sum("points")).alias("mean_speed"),
        F.max("top").alias("max_speed"),
        (F.sum("still") / F.sum("points")).alias("still_share"),
    )


def compute_speed_by_cell(
    points: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Compute mean and exact median speed per grid cell at each zoom level (cells per degree)."""
    keys = ["cells_per_degree", *CELL_COLUMNS]
    gridded_points = (
        materialize(points.filter(is_plausible(col("speed"))).drop("tstamp", "copies"))
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(grid_cell(col("cells_per_degree")))
    )
    cell_stats = gridded_points.groupBy(*keys).agg(
        count("*").alias("points"),
        count_distinct("trip_id").alias("trips"),
        avg("speed").alias("mean_speed"),
    )
    return cell_stats.join(
        exact_percentiles(gridded_points, keys, "speed", {"median_speed": 0.5}), keys
    )


def compute_journey_times(history: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute travel time percentiles for each origin-destination pair of grid cells.

    Only each trip's two endpoints are needed, so the table is not deduplicated first.
    """
    micros = to_micros(col("tstamp"))
    tiebreaker = dedup_sort_key().alias("row")
    trips = (
        history.filter("tstamp IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.min(struct(micros, tiebreaker))["row"].alias("origin"),
            F.min(struct(-micros, tiebreaker))["row"].alias("destination"),
            seconds_between(F.min("tstamp"), F.max("tstamp")).alias("seconds"),
        )
    )
    endpoint_cells = {
        f"{endpoint}_{suffix}": cell_index(col(endpoint)[axis], cells_per_degree)
        for endpoint in ("origin", "destination")
        for suffix, axis in (("lat", "latitude"), ("lon", "longitude"))
    }
    return exact_percentiles(
        trips.withColumns(endpoint_cells).filter("seconds > 0"),
        list(endpoint_cells),
        "seconds",
        {"min_s": 0.0, "median_s": 0.5, "p90_s": 0.9, "max_s": 1.0},
        [F.sum(WEIGHT).alias("trips")],
    )


def count_active_trips(history: DataFrame) -> DataFrame:
    """Count active trips per minute and flag each day's peak.

    Counts come from a running sum of start and end events, forward-filled between events. Trips
    are split at midnight so that the window can be partitioned by day.
    """
    event_minute = col("at")
    active = col("active")
    day_window = Window.partitionBy("day").orderBy(event_minute)

    def event_count_or_zero(name: str) -> Column:
        return when(col("minute") == event_minute, col(name)).otherwise(0)

    peak_window = Window.partitionBy("day").orderBy(active.desc(), "minute")
    return (
        _count_starts_and_ends(history)
        .withColumn("staying", F.sum(col("joins") - col("leaves")).over(day_window))
        .withColumn(
            "until",
            when(col("staying") > 0, lead(event_minute).over(day_window) - 1).otherwise(
                event_minute
            ),
        )
        .withColumn("minute", explode(sequence(event_minute, "until")))
        .withColumn("active", col("staying") + event_count_or_zero("leaves"))
        .select(
            from_micros(col("minute") * MINUTE).alias("minute_start"),
            active,
            event_count_or_zero("started").alias("started"),
            event_count_or_zero("ended").alias("ended"),
            (row_number().over(peak_window) == 1).alias("daily_peak"),
        )
    )


def flag_slow_trips(
    valid_readings: DataFrame,
    points: DataFrame,
    cells_per_degree: int = 500,
    min_points: int = 10,
    ratio_threshold: float = 0.5,
) -> DataFrame:
    """Flag slow trips by comparing their moving speed with the historical mean for the same cells."""

    def grid_moving_points(df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("tstamp") & is_moving(col("speed"))).withColumns(
            grid_cell(cells_per_degree)
        )

    aggregations = [count("*").alias("rows"), F.sum("speed").alias("total")]
    row_count = col("rows")
    speed_sum = col("total")
    cell_stats = grid_moving_points(points).groupBy(*CELL_COLUMNS).agg(*aggregations)
    baseline = cell_stats.filter(row_count >= min_points).select(
        *CELL_COLUMNS, (speed_sum / row_count).alias("usual")
    )
    return (
        grid_moving_points(valid_readings)
        .groupBy(*TRIP_KEY, *CELL_COLUMNS)
        .agg(*aggregations)
        .join(baseline, list(CELL_COLUMNS))
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum(row_count).alias("compared"),
            (F.sum(speed_sum) / F.sum(row_count)).alias("mean_speed"),
            (F.sum(col("usual") * row_count) / F.sum(row_count)).alias("usual_speed"),
        )
        .withColumn("ratio", col("mean_speed") / col("usual_speed"))
        .withColumn("slow", col("ratio") < ratio_threshold)
    )


def compute_speed_quantiles(
    history: DataFrame, cells_per_degree: int = 100, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p85 and p95 speed per cell and hour, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
    estimates = percentile_approx("speed", list(quantiles.values()), accuracy)
    return (
        history.filter(isnotnull("tstamp") & is_plausible(col("speed")))
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS, hour("tstamp").alias("hour_of_day"))
        .agg(
            count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_busiest_cells(
    history: DataFrame, cells_per_degree: int = 5000, one_in: int = 1000
) -> DataFrame:
    """Return the cells that contain at least ``1 / one_in`` of all rows (heavy hitters).

    Counts are exact. Cell cardinality is bounded by the map extent, so partial aggregation
    shuffles about as little data as a sketch would and avoids a single-task merge.
    """
    total_rows = history.count()
    return (
        history.withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("readings"))
        .filter(col("readings") * one_in >= total_rows)
        .withColumn("total_readings", lit(total_rows).cast("bigint"))
    )


def build_daily_trip_sketches(
    history: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of trip IDs per cell and day."""
    return (
        history.filter("tstamp IS NOT NULL")
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS, col("tstamp").cast("date").alias("event_day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("trip_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per cell and day from sketches. All-time totals have a null day."""
    all_time_sketches = sketches.groupBy(*CELL_COLUMNS).agg(
        F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_time_sketches, allowMissingColumns=True).select(
        *CELL_COLUMNS,
        "event_day",
        "readings",
        hll_sketch_estimate("sketch").alias("trips"),
    )


def _count_starts_and_ends(history: DataFrame) -> DataFrame:
    """Count trip start and end events per ``day`` and minute (``at``).

    ``joins`` and ``leaves`` include splits at midnight; ``started`` and ``ended`` do not.
    """
    minute = floor_div(to_micros(col("tstamp")), MINUTE)
    trip_start = col("first")
    trip_end = col("last")
    midnight = col("day") * _MINUTES_PER_DAY
    segment_start = greatest(trip_start, midnight)
    segment_end = least(trip_end, midnight + _MINUTES_PER_DAY - 1)
    days = sequence(
        floor_div(trip_start, _MINUTES_PER_DAY), floor_div(trip_end, _MINUTES_PER_DAY)
    )
    false_lit = lit(False)
    events = stack(
        lit(2),
        *(segment_start, lit(1), lit(0), segment_start == trip_start, false_lit),
        *(segment_end, lit(0), lit(1), false_lit, segment_end == trip_end),
    )
    return (
        history.filter("tstamp IS NOT NULL")
        .groupBy("trip_id")
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn("day", explode(days))
        .select("day", events.alias("at", "joins", "leaves", "starts", "ends"))
        .groupBy("day", "at")
        .agg(
            F.sum("joins").alias("joins"),
            F.sum("leaves").alias("leaves"),
            count_if("starts").alias("started"),
            count_if("ends").alias("ended"),
        )
    )
