"""Find trips with the same vehicle ID that overlap in time, a sign of shared IDs or incorrect sign-ons.

An ID shared by many units can have thousands of concurrent trips, so overlapping pairs are never
enumerated. Instead, each vehicle's trips are ranked by start time and recursively split in half. Any
two trips fall into opposite halves of exactly one block, where the trip in the first half starts first.
With each block sorted by end time, running aggregates find each trip's longest overlap with the other
half.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    getbit,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from fleettrail.functions.clock import SECOND, to_micros
from fleettrail.operators.ordered_groups import OrderedGroups, Running, Span
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import TRIP_KEY


def find_overlapping_trips(trip_summaries: DataFrame) -> DataFrame:
    """Return each overlapping trip's overlap count, and the duration and other trip of its longest overlap."""
    blocks = materialize(_explode_rank_bits(_count_overlaps(trip_summaries)))
    start = col("start")
    end = col("end")
    in_first_half = col("early")

    def running_min_if(condition: Column, measure: Column, frame: Span) -> Running:
        return Running.min(
            when(condition, struct(measure.alias("measure"), "trip_id")), frame
        )

    by_end = OrderedGroups(
        ["vehicle_id", "level", "block"], ["end", "trip_id"]
    ).fitted_to(blocks)
    candidates = by_end.with_running(
        blocks,
        around=running_min_if(in_first_half, lit(0), Span.AFTER),
        into_start=running_min_if(in_first_half, -end, Span.BEFORE),
        inside=running_min_if(~in_first_half, start - end, Span.BEFORE),
        past_end=running_min_if(~in_first_half, start, Span.AFTER),
    )

    def build_candidate(
        condition: Column, candidate_col: str, overlap: Column
    ) -> Column:
        other_trip_id = col(candidate_col)["trip_id"]
        return when(
            condition & other_trip_id.isNotNull(),
            struct((-overlap).alias("shortfall"), other_trip_id),
        )

    longest_overlap = F.min(
        least(
            build_candidate(~in_first_half, "around", end - start),
            build_candidate(
                ~in_first_half, "into_start", -col("into_start.measure") - start
            ),
            build_candidate(in_first_half, "inside", -col("inside.measure")),
            build_candidate(in_first_half, "past_end", end - col("past_end.measure")),
        )
    )
    return candidates.groupBy(*TRIP_KEY, "other_trips").agg(
        (-longest_overlap["shortfall"] / SECOND).alias("longest_overlap_s"),
        longest_overlap["trip_id"].alias("longest_with"),
    )


def _count_overlaps(trip_summaries: DataFrame) -> DataFrame:
    """Return overlapping trips with their overlap count and start-time ``rank`` among the vehicle's ``trips``.

    A trip overlaps every other trip that starts before it ends, except those that end by its start.
    """
    intervals = trip_summaries.filter("start_time < end_time")
    endpoints = array(to_micros(col("end_time")), to_micros(col("start_time")))
    events = materialize(
        intervals.select(*TRIP_KEY, posexplode(endpoints).alias("is_start", "time"))
    )
    is_start = col("is_start")
    timeline = OrderedGroups(["vehicle_id"], ["time", "is_start", "trip_id"]).fitted_to(
        events
    )
    return (
        timeline.with_running(
            events,
            started=Running.sum(is_start),
            ended=Running.sum(1 - is_start),
            trips=Running.sum(is_start, Span.WHOLE),
        )
        .groupBy(*TRIP_KEY, "trips")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            (F.min("started") - 1).alias("rank"),
            (F.max("started") - F.min("ended") - 1).alias("other_trips"),
        )
        .filter("other_trips > 0")
    )


def _explode_rank_bits(trips: DataFrame) -> DataFrame:
    """Explode each trip into one row per bit of its rank."""
    levels = sequence(lit(0), length(F.bin(col("trips") - 1)) - 1)
    return (
        trips.withColumn("level", explode(levels))
        .withColumn("block", expr("shiftright(rank, level + 1)"))
        .withColumn("early", getbit("rank", "level") == 0)
        .drop("rank", "trips")
    )
