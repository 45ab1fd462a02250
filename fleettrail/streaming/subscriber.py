"""Subscriber that archives a topic, then validates and loads its messages in independent batches."""

import logging
import threading
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)

from fleettrail.functions.clock import SERVICE_ZONE
from fleettrail.functions.numbers import floor_div, floor_to
from fleettrail.operators.batches import BATCH, BatchPolicy
from fleettrail.operators.readings import has_payload
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.validate import validate_small_batches
from fleettrail.plans.load import append_valid_rows
from fleettrail.schemas import FACTS_SCHEMA, TYPED_READINGS_SCHEMA
from fleettrail.sinks.tables import AppendTable, Target
from fleettrail.sources.topic import Topic
from fleettrail.streaming.archiver import Archiver
from fleettrail.streaming.state import StreamState

log = logging.getLogger(__name__)

# Fact rows with lineage columns. A target may store any subset of these columns.
TRACED_FACTS_SCHEMA = (
    f"seq bigint, run_no int, flush_window timestamp, batch_no int, {FACTS_SCHEMA}"
)

_BUFFER_SCHEMA = f"seq bigint, flush_window timestamp, {TYPED_READINGS_SCHEMA}"
# Per window and commit: first batch number, pending and ready message counts, and cumulative batch count.
_WINDOWS_SCHEMA = (
    "flush_window timestamp, first_batch int, held bigint, due bigint, batches int"
)
_FLUSH_SUFFIX = "-flush"


@dataclass
class IngestReport:
    """Message counts for one run. Messages left buffered by a failed run count as received in that run."""

    received: int = 0
    empty: int = 0
    rejected: int = 0
    loaded: int = 0


class BatchLoader:
    """Regroups micro-batches of any size into fixed-size batches and loads each exactly once.

    Each window's partial batch stays in a persistent buffer until it is flushed. Each step writes its
    plan, then the target, then the new buffer under one commit label, so it is safe to retry at any point.
    """

    def __init__(
        self, target: Target, state: StreamState, batching: BatchPolicy, rules: RuleSet
    ):
        self.report = IngestReport()
        self._target = target
        self._batching = batching
        self._rules = rules
        self._windows = AppendTable(state.spark, state.path("windows"), _WINDOWS_SCHEMA)
        self._buffer = AppendTable(state.spark, state.path("buffer"), _BUFFER_SCHEMA)
        runs_dir = state.folder / "runs"
        self._run_no = len(runs_dir.names()) + 1
        (runs_dir / str(self._run_no)).create()

    def add(self, batch_df: DataFrame, label: str, flush: bool = False) -> None:
        """Load the batches completed by a micro-batch. Buffer the rest, or load it if ``flush`` is set."""
        if self._buffer.has(label):
            return
        counts = Observation()
        observed = batch_df.observe(
            counts,
            count("*").alias("received"),
            count_if(~has_payload()).alias("empty"),
        )
        readings = (
            self._batching.decode(observed)
            .drop("corrupt")
            .unionByName(self._buffered())
        )
        self._step(readings, label, is_closed=lit(flush))
        self.report.received += counts.get["received"]
        self.report.empty += counts.get["empty"]

    def flush(self, ended_before: float | None = None) -> None:
        """Load buffered batches, optionally only for windows that end by ``ended_before`` (Unix time)."""
        is_closed = lit(True)
        if ended_before is not None:
            is_closed = (
                unix_seconds("flush_window") + 60 * self._batching.minutes
                <= ended_before
            )
        buffered = self._buffered()
        if not buffered.filter(is_closed).isEmpty():
            self._step(buffered, self._buffer.labels()[-1] + _FLUSH_SUFFIX, is_closed)

    def finish_interrupted_flush(self) -> None:
        """Retry an interrupted flush. Spark replays failed micro-batches but does not track flushes."""
        if any(
            self._windows.has(label + _FLUSH_SUFFIX)
            for label in self._buffer.labels()[-1:]
        ):
            self.flush()

    def _buffered(self) -> DataFrame:
        return self._buffer.read_commits(self._buffer.labels()[-1:]).drop("commit")

    def _step(self, readings: DataFrame, label: str, is_closed: Column) -> None:
        self._windows.append(self._plan(readings, is_closed), label)
        # The plan has only one row per time window, so it is small enough to broadcast.
        plan = self._windows.read_commits([label])
        batched = self._batching.cut(readings).join(broadcast(plan), "flush_window")
        validated = validate_small_batches(
            batched.filter("place <= due"), self._rules, BATCH
        ).withColumns(
            {
                "batch_no": col("first_batch") + col("batch_no"),
                "run_no": lit(self._run_no),
            }
        )
        load_result = append_valid_rows(validated, self._target, label)
        is_drained = plan.filter("due < held").isEmpty()
        self._buffer.append(
            readings.limit(0) if is_drained else batched.filter("place > due"), label
        )
        self.report.rejected += load_result.rejected
        self.report.loaded += load_result.loaded

    def _plan(self, readings: DataFrame, is_closed: Column) -> DataFrame:
        """Build the load plan: all readings for closed windows, and only full batches for open ones."""
        batch_size = self._batching.size
        previous_plan = self._windows.read_commits(self._buffer.labels()[-1:])
        windows = (
            readings.select("flush_window", "seq")
            .unionByName(
                previous_plan.select("flush_window", "batches"),
                allowMissingColumns=True,
            )
            .groupBy("flush_window")
            .agg(
                zeroifnull(F.max("batches")).alias("first_batch"),
                count("seq").alias("held"),
            )
        )
        ready_count = when(is_closed, col("held")).otherwise(
            floor_to(col("held"), batch_size)
        )
        total_batches = col("first_batch") + floor_div(
            ready_count + batch_size - 1, batch_size
        ).cast("int")
        return windows.withColumns({"due": ready_count, "batches": total_batches})


@dataclass(frozen=True)
class Subscriber:
    """Consumes a topic with two queries, one for the archive and one for the target.

    Messages are always archived before validation, and slow loads do not block archiving. Batches are
    cleaned independently, so adjacent readings and duplicates in other batches are not considered.
    A window closes only on shutdown or by wall-clock time; later messages start a new batch in it.
    """

    spark: SparkSession
    topic: Topic
    archive_path: str
    target: Target
    state_path: str
    batching: BatchPolicy = BatchPolicy()
    rules: RuleSet = STANDARD_RULES
    zone: str = SERVICE_ZONE

    def drain(self) -> IngestReport:
        """Consume and load all messages not processed by the previous run, then return."""
        stop_event = threading.Event()
        stop_event.set()
        return self.run(stop_event)

    def run(
        self,
        stop_event: threading.Event,
        poll_seconds: float = 60,
        keep_archiving: bool = False,
    ) -> IngestReport:
        """Poll the topic until ``stop_event`` is set, then flush the buffer.

        A failed load raises and is retried by the next run. The archive catches up before the error
        propagates, and with ``keep_archiving`` it keeps running until ``stop_event`` is set.
        """
        state = StreamState(self.spark, f"{self.state_path}/archive")
        with Archiver(
            self.topic, self.archive_path, state, poll_seconds, self.zone
        ) as archiver:
            try:
                report = self._load_until(stop_event, poll_seconds, archiver)
            except Exception:
                log.exception("loading has stopped and will be redone by the next run")
                if keep_archiving:
                    stop_event.wait()
                archiver.catch_up()
                raise
        log.info("%s", report)
        return report

    def _load_until(
        self, stop_event: threading.Event, poll_seconds: float, archiver: Archiver
    ) -> IngestReport:
        state = StreamState(self.spark, f"{self.state_path}/load")
        loader = BatchLoader(self.target, state, self.batching, self.rules)

        def archive_then_load(batch_df: DataFrame, label: str, flush: bool) -> None:
            archiver.catch_up()
            loader.add(batch_df, label, flush)

        loader.finish_interrupted_flush()
        while True:
            poll_started_at = time.time()
            is_last_poll = stop_event.is_set()
            # If the final poll is guaranteed to be a single micro-batch, it needs no separate flush.
            flush_inline = (
                is_last_poll
                and self.topic.delivers_at_once
                and not state.has_unfinished_portion()
            )
            process_batch = partial(archive_then_load, flush=flush_inline)
            state.for_each_portion(
                self.topic.stream(), process_batch
            ).awaitTermination()
            loader.flush(ended_before=None if is_last_poll else poll_started_at)
            if is_last_poll:
                return loader.report
            stop_event.wait(poll_seconds)
