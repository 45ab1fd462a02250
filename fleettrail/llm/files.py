"""Helpers for binary files that tasks read and write in a directory shared by all executors.

Each task attempt writes to unique file names, and a manifest table committed by Spark lists the files
from successful attempts. Readers use that manifest, so retries never lose or duplicate data.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext

from fleettrail.runtime.task_files import resolve_filesystem


def new_file_name(subdir: str, suffix: str) -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"{subdir}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
