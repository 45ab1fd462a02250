"""Directory operations on any Hadoop-compatible file system (HDFS, object store or local)."""

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def paths(self) -> list[str]:
        """List the direct children's paths, sorted. A file lists itself; a missing path returns ``[]``."""
        if not self.exists():
            return []
        # Join in the JVM: one Py4J call per entry takes seconds for a directory with many commits.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(filter(None, joined_paths.split("\n")))

    def names(self) -> list[str]:
        """Return the base name of each entry in :meth:`paths`."""
        return [path.rpartition("/")[2] for path in self.paths()]

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def write(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Move the directory with a single rename, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class ScratchFolder(Folder):
    """A temporary directory at a new path. The library only ever deletes these and its own checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class Checkpoint:
    """A DataFrame eagerly checkpointed to a new directory and exposed as ``frame``."""

    def __init__(self, frame: DataFrame):
        self.frame = frame.checkpoint()

    def remove(self) -> None:
        """Delete the checkpoint files. The DataFrame must not be read afterwards."""
        checkpoint_path = (
            self.frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        folder = Folder(self.frame.sparkSession, checkpoint_path)
        folder._fs.delete(folder._path, True)
