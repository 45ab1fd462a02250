"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are never stored only in executor memory or on local disk, so losing an executor causes
a re-read instead of repeating side effects or recomputing a long iterative lineage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleettrail.runtime.files import Checkpoint, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder | Checkpoint]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = str(
            ScratchFolder(
                spark, f"file:{tempfile.gettempdir()}/fleettrail-{uuid.uuid4().hex}"
            )
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a shared directory, deleted when its :func:`scratch_scope` or the application exits."""
    folder = ScratchFolder(
        spark, f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories and checkpoints on exit. Use for repeated steps in long jobs."""
    resources: list[ScratchFolder | Checkpoint] = []
    token = _scope.set(resources)
    try:
        yield
    finally:
        _scope.reset(token)
        for resource in resources:
            resource.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so repeated reads do not recompute it."""
    get_checkpoint_root(frame.sparkSession)
    checkpoint = Checkpoint(frame)
    _scope.get([]).append(checkpoint)
    return checkpoint.frame


def materialize_table(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and accurate size statistics.

    Filters on ``partition_cols`` use partition pruning to read only the matching files.
    """
    return _write_and_read(
        frame, create_scratch_folder(frame.sparkSession, "table"), *partition_cols
    )


class LoopState:
    """The current DataFrame of an iterative computation.

    Each iteration is written as a table. A checkpoint would inherit its plan's size estimate, and
    across iterative joins those estimates multiply until planning takes longer than execution.
    """

    def __init__(self, first: DataFrame):
        self._folder = create_scratch_folder(first.sparkSession, "loop")
        self.frame = _write_and_read(first, self._folder)

    def advance(self, next_frame: DataFrame) -> None:
        """Write the next DataFrame and delete the previous one, which must not be read again."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            next_frame.sparkSession, "loop"
        )
        self.frame = _write_and_read(next_frame, self._folder)
        previous_folder.remove()


def _write_and_read(
    frame: DataFrame, folder: ScratchFolder, *partition_cols: str
) -> DataFrame:
    path = f"{folder}/rows"
    frame.write.partitionBy(*partition_cols).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
