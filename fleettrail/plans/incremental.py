"""Incrementally maintain a cleaned table, handling late-arriving readings.

A late reading can change the speed or validation result of adjacent readings, and a late duplicate
invalidates the original. Only the trips affected by a batch are revalidated.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, isnotnull, isnull, lit

from fleettrail.functions.clock import SERVICE_ZONE, end_of_day, local_date
from fleettrail.operators.frames import top_n_per_group, null_safe_join
from fleettrail.operators.revisions import MAX_STEPS, revalidate_by_step
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.speed import STRAY, mark_strays
from fleettrail.operators.validate import DUPLICATE_GROUP
from fleettrail.runtime.scratch import materialize, materialize_table, scratch_scope
from fleettrail.schemas import (
    CLEAN_READINGS_SCHEMA,
    TYPED_FIELDS,
    TYPED_READINGS_SCHEMA,
)
from fleettrail.sinks.tables import AppendTable, DailyTable, TripTable

log = logging.getLogger(__name__)

CHANGE_LOG_SCHEMA = (
    "arrival_day date, seq bigint, action string, trip_id bigint, "
    "old_speed double, new_speed double"
)
DAYS_PER_PASS = 7

_READING_COLUMNS = ("seq", *TYPED_FIELDS, STRAY, "service_day")
_PREVIOUS_RESULT_COLUMNS = ("was_repeated", "was_kept", "was_speed")
_STATE_SCHEMA = (
    f"seq bigint, {TYPED_READINGS_SCHEMA}, {STRAY} bigint, service_day date, "
    "was_repeated boolean, was_kept boolean, was_speed double"
)


def change_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the change log table of inserts, updates and deletes per arrival day."""
    return AppendTable(spark, path, CHANGE_LOG_SCHEMA)


def valid_reading_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the target table of a :class:`CleanedTable`, the only table that consumers need."""
    return DailyTable(spark, path, CLEAN_READINGS_SCHEMA, ["seq"], dated_by="tstamp")


class CleanedTable:
    """An incremental table equivalent to cleaning all readings received so far as one batch.

    ``target_path`` holds the valid readings. ``state_path`` holds every reading with its latest
    validation result, since rejected rows still affect speeds and duplicate detection. The state is
    written last, so retrying an interrupted batch produces the same result.
    Both are partitioned by day, and a batch reads only the partitions of the trips it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_path: str,
        state_path: str,
        rules: RuleSet = STANDARD_RULES,
    ):
        self.rules = rules
        self._target = valid_reading_table(spark, target_path)
        self._judged = TripTable(
            spark, state_path, _STATE_SCHEMA, ["seq"], dated_by="service_day"
        )

    def read(self) -> DataFrame:
        """Return the currently valid readings."""
        return self._target.read()

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return self._judged.labels()

    def add(self, readings: DataFrame, label: str) -> None:
        """Apply one batch of typed readings, unless its label is already committed."""
        if not self._judged.has(label):
            self.apply(
                self.revisions(readings.withColumn("step", lit(1)), steps=1), label
            )

    def index(self, readings: DataFrame) -> None:
        """Index ``trip_id`` and ``service_date`` for several batches before any of them is applied."""
        self._judged.index(readings.withColumn("service_day", _service_day()))

    def revisions(self, readings: DataFrame, steps: int) -> DataFrame:
        """Compute the table changes for new readings tagged with a ``step``; see :func:`revalidate_by_step`."""
        initial_state = {
            "service_day": _service_day(),
            "was_repeated": lit(False),
            "was_kept": lit(False),
            "was_speed": lit(None).cast("double"),
        }
        rows = (
            mark_strays(readings)
            .withColumns(initial_state)
            .select(*_READING_COLUMNS, *_PREVIOUS_RESULT_COLUMNS, "step")
        )
        rows = materialize(rows)
        if self.labels():
            rows = rows.unionByName(
                materialize(self._touched_by(rows)).withColumn("step", lit(0))
            )
        revalidated = revalidate_by_step(rows, steps, self.rules)
        result_columns = [
            "is_news",
            "repeated",
            "kept",
            "action",
            "old_speed",
            "new_speed",
            "as_of",
        ]
        return materialize_table(
            revalidated.select(*_READING_COLUMNS, *result_columns), "as_of"
        )

    def apply(self, revisions: DataFrame, label: str, indexed: bool = False) -> None:
        """Upsert the :meth:`revisions` of one step. Set ``indexed`` if its readings were passed to :meth:`index`."""
        target_columns = {"speed": col("new_speed"), "deleted": ~col("kept")}
        self._target.upsert(
            revisions.filter("action IS NOT NULL").withColumns(target_columns), label
        )
        state_columns = dict(
            zip(_PREVIOUS_RESULT_COLUMNS, map(col, ("repeated", "kept", "new_speed")))
        )
        self._judged.upsert(
            revisions.filter("is_news").withColumns(state_columns), label, indexed
        )

    def _touched_by(self, incoming: DataFrame) -> DataFrame:
        """Return all stored readings of the trips that have a new or newly duplicated reading."""
        keys = incoming.select(*DUPLICATE_GROUP, "service_day")
        same_days = self._judged.merge_beside(keys)
        duplicates = null_safe_join(
            same_days.rows, keys.distinct(), keys.columns, "left_semi"
        )
        # One stored row per key is enough to flag the new ones. Multiple stored rows are already flagged.
        first_matches = materialize(
            top_n_per_group(duplicates, DUPLICATE_GROUP, ["seq"]).drop("place")
        )
        trip_readings = (
            incoming.drop("step").unionByName(first_matches).filter(isnull(STRAY))
        )
        # Materialize the keys so that Spark has size statistics and broadcasts them only if they are small.
        trip_keys = materialize_table(
            trip_readings.select("trip_id", "vehicle_id").distinct()
        )
        affected_rows = self._judged.lookup(trip_keys, same_days)
        return affected_rows.unionByName(first_matches.filter(isnotnull(STRAY)))


def refresh_by_day(
    readings: DataFrame,
    table: CleanedTable,
    changes: AppendTable,
    through: date = date.max,
    days_per_pass: int = DAYS_PER_PASS,
    zone: str = SERVICE_ZONE,
) -> list[date]:
    """Process the arrival days after the last committed one, up to ``through``, and return them.

    Each day is applied only once, so pass only complete days. Days are logged and committed separately.
    When catching up, the states for ``days_per_pass`` days are computed in the same two shuffles.
    """
    arrived_at = col("arrived_at")
    if table.labels():
        readings = readings.filter(
            arrived_at >= end_of_day(date.fromisoformat(table.labels()[-1]), zone)
        )
    days = _index_days(readings, table, through, zone)

    for pass_days in batched(days, min(days_per_pass, MAX_STEPS)):
        is_in_pass = arrived_at < end_of_day(pass_days[-1], zone)
        with scratch_scope():
            _apply_days(readings.filter(is_in_pass), pass_days, table, changes, zone)
        readings = readings.filter(~is_in_pass)
    return days


def _service_day() -> Column:
    return col("service_date").cast("date")


def _index_days(
    readings: DataFrame, table: CleanedTable, through: date, zone: str
) -> list[date]:
    """List the arrival days up to ``through``, and index their trips from the same scan."""
    arrival_day = local_date(col("arrived_at"), zone).alias("arrival_day")
    with scratch_scope():
        trips = materialize(
            readings.select(arrival_day, "trip_id", "service_date").distinct()
        )
        day_rows = trips.select("arrival_day").distinct().collect()
        days = sorted(day for (day,) in day_rows if day <= through)
        if days:
            table.index(trips.filter(col("arrival_day") <= days[-1]))
    return days


def _apply_days(
    readings: DataFrame,
    days: Sequence[date],
    table: CleanedTable,
    changes: AppendTable,
    zone: str,
) -> None:
    step = array_position(
        array(*map(lit, days)), local_date(col("arrived_at"), zone)
    ).cast("int")
    revisions = table.revisions(readings.withColumn("step", step), len(days))
    for step_no, day in enumerate(days, 1):
        day_revisions = revisions.filter(col("as_of") == step_no)
        changes.append(
            day_revisions.filter("action IS NOT NULL").withColumn(
                "arrival_day", lit(day)
            ),
            str(day),
        )
        table.apply(day_revisions, str(day), indexed=True)
        log.info("cleaned table is complete through %s", day)
