"""Streaming job that writes every message to the raw archive without validation."""

import logging
import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions.clock import SERVICE_ZONE
from fleettrail.sources.archive import build_archive_entries
from fleettrail.sources.topic import Topic
from fleettrail.streaming.state import StreamState

log = logging.getLogger(__name__)


def archive_messages(
    messages: DataFrame, archive_path: str, state: StreamState, zone: str = SERVICE_ZONE
) -> StreamingQuery:
    """Append each non-empty message exactly once to the partition for its local arrival day.

    The day is derived from the message's arrival timestamp, so a replay writes to the same partitions.
    The query needs no shuffle and has its own checkpoint, so a failing load cannot block it.
    """
    writer = (
        build_archive_entries(messages, zone)
        .writeStream.format("text")
        .partitionBy("arrival_day")
    )
    return state.start(writer.option("path", str(archive_path)))


class Archiver:
    """Context manager that archives a topic periodically and on demand."""

    def __init__(
        self,
        topic: Topic,
        archive_path: str,
        state: StreamState,
        interval_seconds: float,
        zone: str,
    ):
        self._start = lambda: archive_messages(
            topic.stream(), archive_path, state, zone
        )
        self._one_at_a_time = threading.Lock()
        self._left = threading.Event()
        self._timer = threading.Thread(
            target=self._keep_up, args=[interval_seconds], daemon=True
        )

    def __enter__(self) -> "Archiver":
        self._timer.start()
        return self

    def __exit__(self, *_) -> None:
        self._left.set()
        self._timer.join()

    def catch_up(self) -> None:
        """Block until every message currently in the topic has been archived."""
        with self._one_at_a_time:
            self._start().awaitTermination()

    def _keep_up(self, interval_seconds: float) -> None:
        while not self._left.wait(interval_seconds):
            try:
                self.catch_up()
            except StreamingQueryException:
                log.exception("archiving has failed and will be tried again")
