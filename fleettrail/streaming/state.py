"""State directory and micro-batch execution helpers shared by all streaming jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleettrail.runtime.files import Folder
from fleettrail.runtime.scratch import scratch_scope


class StreamState:
    """The shared directory where a streaming job persists its checkpoint and state between runs.

    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the job processes all
    available data and then stops.
    """

    def __init__(self, spark: SparkSession, path: str, every: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.every = every

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the state directory."""
        return str(self.folder / name)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that resumes from this job's checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.path("offsets"))
            .trigger(**trigger)
            .start()
        )

    def for_each_portion(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, label)`` for each micro-batch.

        Spark commits a micro-batch only after the callback returns, and replays it with the same
        label after a failure. Writes that use this commit label therefore take effect exactly once.
        """
        job_id = self._identity()

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, f"{job_id}-{batch_id}")

        return self.start(stream.writeStream.outputMode(mode).foreachBatch(run_batch))

    def has_unfinished_portion(self) -> bool:
        """Return whether the next query will start by replaying an uncommitted micro-batch."""

        def get_latest_batch_id(log_name: str) -> int:
            return max(
                map(
                    int,
                    filter(str.isdigit, (self.folder / f"offsets/{log_name}").names()),
                ),
                default=-1,
            )

        return get_latest_batch_id("offsets") > get_latest_batch_id("commits")

    def _identity(self) -> str:
        """Get or create the job ID that keeps labels distinct from earlier jobs with the same target."""
        folder = self.folder / "identity"
        if not folder.names():
            (folder / uuid.uuid4().hex).create()
        return folder.names()[0]
