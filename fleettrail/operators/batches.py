"""Split the message stream into batches for validation.

Batch boundaries depend only on the messages, not on how the stream is delivered, so a replay
produces the same table as the live run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fleettrail.functions.clock import floor_instant
from fleettrail.functions.numbers import floor_div
from fleettrail.operators.frames import spread
from fleettrail.operators.ordered_groups import OrderedGroups, Running
from fleettrail.operators.readings import decode_messages
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import TYPED_FIELDS

BATCH = ("flush_window", "batch_no")


@dataclass(frozen=True)
class BatchPolicy:
    """A batch ends after ``size`` non-empty messages or when its tumbling window of ``minutes`` closes."""

    size: int = 10_000
    minutes: int = 20

    def __post_init__(self) -> None:
        if self.size < 1 or self.minutes < 1:
            raise ValueError("batch size and interval must be positive")

    def flush_window(self) -> Column:
        """Return the start of the window in which a message arrived."""
        return floor_instant(col("arrived_at"), self.minutes).alias("flush_window")

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode non-empty messages into typed readings with ``flush_window`` and materialize the result."""
        decoded_df = decode_messages(spread(messages, "seq"))
        return materialize(
            decoded_df.select("seq", self.flush_window(), "corrupt", *TYPED_FIELDS)
        )

    def cut(self, messages: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add ``place`` (1-based row number per window) and 0-based ``batch_no``, and partition by batch.

        The backlog after an outage lands in a single skewed window, which is numbered in slices.
        Pass ``source`` to detect skew on a form of the same messages that is cheaper to scan.
        """
        windows = OrderedGroups(["flush_window"], ["seq"]).fitted_to(source or messages)
        batch_no = floor_div(col("place") - 1, self.size).cast("int")
        numbered_df = windows.with_running(messages, place=Running.sum(lit(1)))
        batches = numbered_df.withColumn("batch_no", batch_no)
        return batches if windows.hot is None else batches.repartition(*BATCH)
