"""Tests for subscriber batching across micro-batch boundaries, stops, restarts and failures."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from itertools import batched, groupby, pairwise
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from fleettrail.operators.batches import BatchPolicy
from fleettrail.schemas import MESSAGES_SCHEMA
from fleettrail.sinks.tables import AppendTable
from fleettrail.sources.archive import read_archive
from fleettrail.sources.topic import FolderTopic
from fleettrail.streaming.subscriber import (
    TRACED_FACTS_SCHEMA,
    IngestReport,
    Subscriber,
)
from tests import brute_force
from tests.support import (
    NOON_UTC,
    frame,
    make_message,
    make_reading,
    collect_tuples,
    generate_dirty_readings,
    values,
)


class SubscriberHarness:
    """A test-populated topic and a subscriber that consumes one delivery per micro-batch."""

    def __init__(self, spark, base_dir, batch_size):
        self.spark = spark
        self.archive = base_dir / "archive"
        self.deliveries = AppendTable(spark, base_dir / "topic", MESSAGES_SCHEMA)
        self.target = AppendTable(spark, base_dir / "facts", TRACED_FACTS_SCHEMA)
        topic = FolderTopic(spark, base_dir / "topic", files_per_portion=1)
        self.subscriber = Subscriber(
            spark,
            topic,
            self.archive,
            self.target,
            base_dir / "state",
            BatchPolicy(batch_size),
        )

    def deliver(self, *rows):
        messages = [make_message(row) if isinstance(row, dict) else row for row in rows]
        self.deliveries.append(frame(self.spark, MESSAGES_SCHEMA, messages).coalesce(1))


def test_batches_are_processed_independently(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=2)
    samples = [(100, 0), (105, 50), (110, 150), (115, 175), (115, 175)]
    harness.deliver(*[make_reading(seq, *sample) for seq, sample in enumerate(samples)])
    harness.subscriber.drain()
    assert values(harness.target.read(), "speed") == [10, 10, 5, 5, None]
    assert values(harness.target.read(), "batch_no") == [0, 0, 1, 1, 2]


def test_batch_size_counts_corrupt_but_not_empty_messages(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=2)
    # The second payload is deliberately corrupt.
    harness.deliver(
        (1, 1, NOON_UTC, b""),
        (2, 2, NOON_UTC, b"\xff"),
        make_reading(3, 0),
        make_reading(4, 5),
    )
    assert harness.subscriber.drain() == IngestReport(
        received=4, empty=1, rejected=1, loaded=2
    )
    assert values(harness.target.read(), "batch_no") == [0, 1]
    assert values(read_archive(spark, harness.archive), "seq") == [2, 3, 4]


def test_report_includes_micro_batches_without_valid_readings(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=2)
    harness.deliver((1, 1, NOON_UTC, b""))
    harness.deliver(make_reading(2, None))
    assert harness.subscriber.drain() == IngestReport(received=2, empty=1, rejected=1)


def test_output_is_independent_of_micro_batching(spark, tmp_path, any_split):
    rows = [
        row | {"arrived_at": NOON_UTC + timedelta(seconds=25 * row["seq"])}
        for row in generate_dirty_readings(8, 120, trips=2)
    ]
    harness = SubscriberHarness(spark, tmp_path, batch_size=20)
    for start, end in [(0, 7), (7, 40), (40, 110), (110, 120)]:
        harness.deliver(*rows[start:end])
    report = harness.subscriber.drain()
    expected = [
        (seq, NOON_UTC + timedelta(minutes=20 * window), batch_no, speed)
        for window, window_rows in groupby(rows, lambda row: row["seq"] * 25 // 1200)
        for batch_no, batch in enumerate(batched(window_rows, 20))
        for seq, speed in brute_force.get_valid_speeds(list(batch)).items()
    ]
    assert collect_tuples(
        harness.target.read(), "seq", "flush_window", "batch_no", "speed"
    ) == sorted(expected)
    assert report == IngestReport(120, 0, 120 - len(expected), len(expected))


def test_late_message_is_assigned_to_its_window_within_a_run(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=10)
    before_boundary, at_boundary = (
        NOON_UTC + timedelta(minutes=minute) for minute in (19, 20)
    )
    harness.deliver(
        make_reading(1, 0, arrived_at=before_boundary),
        make_reading(2, 5, arrived_at=at_boundary),
    )
    harness.deliver(make_reading(3, 0, arrived_at=before_boundary))
    harness.subscriber.drain()
    assert values(harness.target.read(), "seq") == [2]


@pytest.mark.parametrize("cuts", [[], [9, 50]])
def test_output_is_independent_of_micro_batching_with_out_of_order_arrivals(
    spark, tmp_path, cuts
):
    rng = random.Random(3)
    windows = [NOON_UTC + timedelta(minutes=20 * i) for i in range(3)]
    rows = [
        row | {"arrived_at": rng.choice(windows)}
        for row in generate_dirty_readings(9, 90, trips=2)
    ]
    harness = SubscriberHarness(spark, tmp_path, batch_size=12)
    for start, end in pairwise([0, *cuts, 90]):
        harness.deliver(*rows[start:end])
    harness.subscriber.drain()
    assert collect_tuples(
        harness.target.read(), "seq", "flush_window", "batch_no", "speed"
    ) == sorted(
        (seq, window, batch_no, speed)
        for window in windows
        for batch_no, batch in enumerate(
            batched((row for row in rows if row["arrived_at"] == window), 12)
        )
        for seq, speed in brute_force.get_valid_speeds(list(batch)).items()
    )


def test_subscriber_flushes_buffer_on_stop_and_resumes_on_restart(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=10)
    assert harness.subscriber.drain() == IngestReport()
    harness.deliver(make_reading(1, 0), make_reading(2, 5, 50))
    assert harness.subscriber.drain().loaded == 2
    harness.deliver(make_reading(3, 5, 50))
    assert harness.subscriber.drain() == IngestReport(received=1, loaded=1)
    assert harness.subscriber.drain() == IngestReport()
    loaded_rows = collect_tuples(
        harness.target.read(), "seq", "run_no", "batch_no", "speed"
    )
    assert loaded_rows == [(1, 2, 0, 10), (2, 2, 0, 10), (3, 3, 1, None)]


@pytest.mark.parametrize("table", ["facts", "buffer"])
@pytest.mark.parametrize("during_flush", [False, True], ids=["portion", "flush"])
def test_failed_write_stops_job_and_is_retried_on_restart(
    spark, tmp_path, monkeypatch, table, during_flush
):
    harness = SubscriberHarness(spark, tmp_path, batch_size=2)
    original_append = AppendTable.append
    harness.deliver(*[make_reading(seq, 5 * seq, 10 * seq) for seq in (1, 2, 3)])

    def failing_append(self, df, label=None):
        if str(self.folder).endswith(table) and label.endswith("flush") == during_flush:
            raise OSError("made-up outage")
        original_append(self, df, label)

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "append", failing_append)
        with pytest.raises((OSError, StreamingQueryException), match="made-up outage"):
            harness.subscriber.drain()
    assert values(read_archive(spark, harness.archive), "seq") == [1, 2, 3]
    harness.deliver(make_reading(4, 20, 40))
    harness.subscriber.drain()
    assert values(harness.target.read(), "seq") == [1, 2, 3, 4]
    assert values(read_archive(spark, harness.archive), "seq") == [1, 2, 3, 4]


@contextmanager
def running(subscriber, **options):
    """Run the subscriber in a background thread and yield a function that polls until a condition holds."""
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(subscriber.run, stop_event, 0.2, **options)

        def wait_until(condition):
            deadline = time.monotonic() + 120
            while not condition():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.2)

        try:
            yield wait_until
        finally:
            stop_event.set()
        future.result()


def test_idle_subscriber_flushes_buffer_after_window_closes(spark, tmp_path):
    harness = SubscriberHarness(spark, tmp_path, batch_size=10)
    harness.deliver(make_reading(1, 0))
    with running(harness.subscriber) as wait_until:
        wait_until(lambda: values(harness.target.read(), "seq") == [1])


def test_archiving_can_continue_after_load_failure(
    spark, tmp_path, monkeypatch, caplog
):
    harness = SubscriberHarness(spark, tmp_path, batch_size=1)
    monkeypatch.setattr(
        harness.target, "append", Mock(side_effect=OSError("made-up outage"))
    )
    harness.deliver(make_reading(1, 0))
    expected_failure = pytest.raises(StreamingQueryException, match="made-up outage")
    with expected_failure, running(
        harness.subscriber, keep_archiving=True
    ) as wait_until:
        wait_until(lambda: "loading has stopped" in caplog.text)
        harness.deliver(make_reading(2, 5))
        wait_until(
            lambda: values(read_archive(spark, harness.archive), "seq") == [1, 2]
        )


def test_stalled_load_does_not_block_archiving(spark, tmp_path, monkeypatch):
    harness = SubscriberHarness(spark, tmp_path, batch_size=1)
    blocked = threading.Event()
    released = threading.Event()
    original_append = harness.target.append

    def blocking_append(*args):
        blocked.set()
        released.wait(120)
        original_append(*args)

    monkeypatch.setattr(harness.target, "append", blocking_append)
    harness.deliver(make_reading(1, 0))
    with running(harness.subscriber) as wait_until:
        wait_until(blocked.is_set)
        harness.deliver(make_reading(2, 5))
        wait_until(
            lambda: values(read_archive(spark, harness.archive), "seq") == [1, 2]
        )
        assert harness.target.labels() == []
        released.set()
    assert values(harness.target.read(), "seq") == [1, 2]
