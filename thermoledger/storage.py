"""File system utilities for storage shared across the cluster.

Commits rely on atomic renames, which HDFS and mounted disks support but S3-style object stores do not.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Wraps a folder on any Hadoop file system to provide file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._path_class(self.path_of(name))

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or None if it is on a remote file system."""
        uri = self._fs.makeQualified(self._entry("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in the folder or a subfolder. Return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subfolder))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def file_count(self, name: str) -> int:
        return (
            self._fs.getContentSummary(self._entry(name)).getFileCount()
            if self.has(name)
            else 0
        )

    def create(self, name: str) -> None:
        self._fs.mkdirs(self._entry(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a new entry and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def move(self, name: str, target: str) -> None:
        if self.has(target) or not self._fs.rename(
            self._entry(name), self._entry(target)
        ):
            raise FileExistsError(
                f"cannot move {self.path_of(name)} to {self.path_of(target)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = self.new_name(".draft")
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        self._made.remove(temp_name)
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._fs.delete(self._entry(name), True)
            self._made.remove(name)

    def new_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self.create(name)
        self._fs.deleteOnExit(self._entry(name))
        return self.path_of(name)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder set in ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermoledger-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared checkpoint root. It is deleted on application exit."""
    return Folder(spark, checkpoint_root(spark)).new_temporary(purpose)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, lets each consumer prune columns,
    and gives the optimizer accurate size statistics for join planning. Adaptive query execution can
    also split a skewed key in a join with such a table, but not in a join with an aggregate.
    """
    return _written(rows, f"{create_work_folder(rows.sparkSession, purpose)}/rows")


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits, so it can be used per micro-batch."""
    root = Folder(rows.sparkSession, checkpoint_root(rows.sparkSession))
    name = root.new_name(purpose)
    try:
        yield _written(rows, root.path_of(name))
    finally:
        root.discard(name)
