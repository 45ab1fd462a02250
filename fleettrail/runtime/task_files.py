"""Write files directly from tasks when Spark's writers do not support the file names or format."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from fleettrail.runtime.files import Folder


def create_output_folder(spark: SparkSession, path: str, *subfolders: str) -> str:
    """Create an output directory, which must be missing or empty, and return its fully qualified URI."""
    folder = Folder(spark, path)
    if folder.paths():
        raise FileExistsError(path)
    folder.create()
    for name in subfolders:
        (folder / name).create()
    return str(folder)


@contextmanager
def create(address: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file unique to this attempt, then rename it to ``address`` on success."""
    fs, path = resolve_filesystem(address)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
