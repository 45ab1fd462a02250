"""Fixpoint cleaning: drop invalid readings repeatedly until the table passes validation.

Dropping a reading gives its successor a new predecessor and so a new speed, which may be too high
in turn. One odometer jump can cascade through a trip, dropping one reading per pass, so running each
pass as a Spark job would take thousands of jobs.

After the first pass only the speed limit can still reject anything, and a reading's outcome depends
on the readings before it. One sequential scan of the trip therefore simulates all passes at once. Only
the trips that the second pass would change are scanned, and hot trips are scanned in slices.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.functions.clock import SECOND, to_micros
from fleettrail.operators.frames import union_all
from fleettrail.operators.ordered_groups import SLICE, Running, Span
from fleettrail.operators.rules import Bounds, RuleSet
from fleettrail.operators.speed import TRIP_GROUP, add_speed, build_trip_groups
from fleettrail.operators.validate import validate_readings
from fleettrail.runtime.library import distribute_library
from fleettrail.runtime.scratch import LoopState, materialize, materialize_table
from fleettrail.schemas import TRIP_KEY

_SLICE_KEY = [*TRIP_KEY, SLICE]
_SLICE_KEY_SCHEMA = f"vehicle_id bigint, trip_id bigint, {SLICE} int"
_ROW_SCHEMA = "seq bigint, time bigint, meters double, speed double, dropped_round int, leads_from int, open boolean"
# Summary of a scanned slice: its outgoing carryover (the open rows), how many of its own rows were kept,
# and the minimum ``_metres_ahead_of_limit`` among those.
_SUMMARY_TYPE = (
    f"struct<leaves array<struct<{_ROW_SCHEMA}>>, survivors int, least_lead double>"
)


def clean_to_fixpoint(readings: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Return each reading's ``seq``, ``dropped_round`` (the 1-based pass; null if kept) and last ``speed``."""
    distribute_library(readings.sparkSession)
    trips = build_trip_groups(readings)
    validated = validate_readings(readings, RuleSet.standard(bounds), trips=trips)
    first_pass = materialize(
        validated.select(*TRIP_GROUP, "seq", "tstamp", "meters", "speed", "kept")
    )
    exceeds_limit = coalesce(col("speed") > bounds.max_speed, lit(False))
    second_pass = materialize(
        trips.with_running(
            add_speed(first_pass.where("kept"), trips).select(*first_pass.columns),
            unstable=Running.max(exceeds_limit, Span.WHOLE),
        )
    )
    null_round = lit(None).cast("int")
    unstable_rows = trips.sliced(second_pass.where("unstable")).select(
        *_SLICE_KEY,
        "seq",
        to_micros(col("tstamp")).alias("time"),
        "meters",
        lit(None).cast("double").alias("speed"),
        null_round.alias("dropped_round"),
        null_round.alias("leads_from"),
        lit(False).alias("open"),
    )
    clean_trips = _clean_slices if trips.hot is None else _clean_sliced_trips
    results = [
        first_pass.where("NOT kept").withColumn("dropped_round", lit(1)),
        second_pass.where("NOT unstable").withColumn("dropped_round", null_round),
        clean_trips(unstable_rows, bounds.max_speed),
    ]
    return union_all([df.select("seq", "dropped_round", "speed") for df in results])


def _clean_slices(pieces: DataFrame, max_speed: float) -> DataFrame:
    def clean(slice_rows: pa.Table) -> pa.Table:
        return _clean_slice(max_speed, slice_rows)

    return pieces.groupBy(*_SLICE_KEY).applyInArrow(
        clean, f"{_SLICE_KEY_SCHEMA}, {_ROW_SCHEMA}"
    )


def _clean_sliced_trips(rows: DataFrame, max_speed: float) -> DataFrame:
    """Clean trips that are split into slices, carrying each slice's open rows over to the next.

    Every slice starts with an empty incoming carryover. A state table with one short summary per slice
    then determines each slice's carryover, and slices whose carryover changed are marked stale and
    rescanned. A jump that drops whole slices is propagated across all of them at once, so few
    iterations are needed.
    """
    summary_schema = StructType.fromDDL(f"{_SLICE_KEY_SCHEMA}, fresh {_SUMMARY_TYPE}")

    def summarise(slice_rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_summarise_slice(max_speed, slice_rows)], to_arrow_schema(summary_schema)
        )

    def propagate(entries: pa.Table) -> pa.Table:
        return _propagate_carryover(max_speed, entries)

    def add_carryover(slice_rows: DataFrame, entries: DataFrame) -> DataFrame:
        return slice_rows.unionByName(entries.select(*_SLICE_KEY, inline("inherits")))

    rows = materialize_table(rows)
    initial_state = {
        "inherits": array().cast(f"array<struct<{_ROW_SCHEMA}>>"),
        "summary": lit(None).cast(_SUMMARY_TYPE),
        "stale": lit(True),
        "has_heir": lit(True),
    }
    state = LoopState(
        rows.where(col(SLICE) > 0)
        .select(*_SLICE_KEY)
        .distinct()
        .withColumns(initial_state)
    )
    while not (stale_slices := state.frame.where("stale")).isEmpty():
        pending = add_carryover(
            rows.join(stale_slices, _SLICE_KEY, "left_semi"), stale_slices
        )
        entries = state.frame.join(
            pending.groupBy(*_SLICE_KEY).applyInArrow(summarise, summary_schema),
            _SLICE_KEY,
            "left",
        )
        entries = entries.withColumn("summary", coalesce("fresh", "summary")).drop(
            "fresh"
        )
        state.advance(
            entries.groupBy(*TRIP_KEY).applyInArrow(propagate, entries.schema)
        )
    cleaned = _clean_slices(add_carryover(rows, state.frame), max_speed)
    carryover_keys = state.frame.where("has_heir").select(
        *_SLICE_KEY, lit(True).alias("open")
    )
    return cleaned.join(carryover_keys, [*_SLICE_KEY, "open"], "left_anti")


def _clean_slice(max_speed: float, slice_rows: pa.Table) -> pa.Table:
    """Simulate all cleaning passes over one slice of a trip.

    The ``open`` rows form a monotonic stack of possible predecessors for later readings: the last kept
    reading at the bottom, and above it readings dropped in progressively earlier passes. Each reading is
    compared with them from the top down as the passes advance. ``leads_from`` is the pass from which a
    reading has no predecessor, so it takes its successor's speed and is dropped along with it.
    """
    slice_rows = slice_rows.sort_by("time")
    results = {
        name: slice_rows[name].to_pylist()
        for name in ("speed", "dropped_round", "leads_from")
    }
    speeds, dropped_rounds, leads_from = results.values()
    times = slice_rows["time"].to_pylist()
    meters = slice_rows["meters"].to_pylist()
    open_stack = list(range(pc.sum(slice_rows["open"]).as_py()))

    def resolve_row(row: int) -> None:
        current_round = 2
        while open_stack:
            previous = open_stack[-1]
            speed = (meters[row] - meters[previous]) / (
                (times[row] - times[previous]) / SECOND
            )
            if speed > max_speed:
                speeds[row], dropped_rounds[row] = speed, current_round
                if (leads_from[previous] or math.inf) <= current_round:
                    speeds[previous], dropped_rounds[previous] = speed, current_round
                return
            if dropped_rounds[previous] is None:
                speeds[row] = None if math.isnan(speed) else speed
                if speeds[previous] is None:
                    speeds[previous] = speeds[row]
                return
            current_round = dropped_rounds[open_stack.pop()] + 1
        leads_from[row] = current_round

    for row in range(len(open_stack), len(slice_rows)):
        if times[row] is None or meters[row] is None:
            open_stack.clear()
            continue
        resolve_row(row)
        while open_stack and (dropped_rounds[open_stack[-1]] or math.inf) <= (
            dropped_rounds[row] or math.inf
        ):
            open_stack.pop()
        open_stack.append(row)
    results["open"] = pc.is_in(
        pa.array(range(len(slice_rows))), pa.array(open_stack, pa.int64())
    )
    updated_columns = {
        name: pa.array(values, slice_rows[name].type)
        for name, values in results.items()
    }
    return pa.table(
        {
            name: updated_columns.get(name, slice_rows[name])
            for name in slice_rows.column_names
        }
    )


def _summarise_slice(max_speed: float, slice_rows: pa.Table) -> dict:
    cleaned = _clean_slice(max_speed, slice_rows)
    kept_rows = cleaned[pc.sum(slice_rows["open"]).as_py() :].filter(
        pc.field("dropped_round").is_null()
    )
    metres_ahead = _metres_ahead_of_limit(
        max_speed, kept_rows["meters"].to_numpy(), kept_rows["time"].to_numpy()
    )
    outgoing = cleaned.filter(cleaned["open"]).drop_columns(_SLICE_KEY).to_pylist()
    # A null time or odometer value stops any cascade. It makes ``least_lead`` NaN, which never compares greater.
    summary = {
        "leaves": outgoing,
        "survivors": len(kept_rows),
        "least_lead": metres_ahead.min(initial=math.inf),
    }
    return slice_rows[:1].select(_SLICE_KEY).to_pylist()[0] | {"fresh": summary}


def _propagate_carryover(max_speed: float, trip_state: pa.Table) -> pa.Table:
    """Update each slice's incoming carryover from one trip's summaries, whose number is bounded."""
    entries = trip_state.sort_by(SLICE).to_pylist()
    incoming = []
    for entry in entries:
        is_stale = incoming != entry["inherits"]
        outgoing = (
            _estimate_carryover(max_speed, entry, incoming)
            if is_stale
            else entry["summary"]["leaves"]
        )
        entry.update(
            inherits=incoming, stale=is_stale, has_heir=entry is not entries[-1]
        )
        incoming = outgoing
    return pa.Table.from_pylist(entries, trip_state.schema)


def _estimate_carryover(
    max_speed: float, entry: dict, incoming: list[dict]
) -> list[dict]:
    """Estimate a slice's outgoing carryover for new ``incoming`` rows. The next iteration corrects any error."""
    summary = entry["summary"]
    outgoing = entry["summary"]["leaves"]
    if len(incoming) < 2 or incoming[0]["dropped_round"]:
        return outgoing
    anchor = incoming[0]
    latest_round = incoming[1]["dropped_round"]
    if summary["survivors"] and summary["least_lead"] > _metres_ahead_of_limit(
        max_speed, anchor["meters"], anchor["time"]
    ):
        last, *rest = outgoing
        speed = (last["meters"] - anchor["meters"]) / (
            (last["time"] - anchor["time"]) / SECOND
        )
        updates = {
            "speed": speed,
            "dropped_round": latest_round + summary["survivors"],
            "leads_from": None,
        }
        return [anchor, last | updates, *rest]
    if (
        len(outgoing) > 1
        and len(entry["inherits"]) > 1
        and outgoing[0]["seq"] == anchor["seq"]
    ):
        _, last, *rest = outgoing
        round_offset = latest_round - entry["inherits"][1]["dropped_round"]
        return [
            anchor,
            last | {"dropped_round": max(2, last["dropped_round"] + round_offset)},
            *rest,
        ]
    return outgoing


def _metres_ahead_of_limit[T](max_speed: float, meters: T, time: T) -> T:
    """Return the metres ahead of a vehicle travelling at the speed limit.

    The speed between two readings exceeds the limit if this value increases.
    """
    return meters - max_speed * time / SECOND
