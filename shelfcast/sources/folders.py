"""Helpers for directories and marker files on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A Spark-writable path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for APIs that treat a path without a scheme as local."""
        return self._files.makeQualified(self._path).toUri().toString()

    def beside(self, suffix: str) -> Folder:
        """Return the hidden sibling directory ``.<name>.<suffix>``."""
        parent = self._files.makeQualified(self._path).getParent().toString()
        return Folder(self.spark, f"{parent}/.{self._path.getName()}.{suffix}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, destination: Folder) -> None:
        """Rename the directory so that all its files appear at the destination at once."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def mark(self, marker_type: str, value: str) -> None:
        """Create an empty marker file, which cannot be partially written and Spark ignores."""
        self._files.createNewFile(self._marker(marker_type, value)._path)

    def has_mark(self, marker_type: str, value: str) -> bool:
        return self._marker(marker_type, value).exists()

    def has_marks(self, marker_type: str) -> bool:
        marker_dir = self / f"_{marker_type}"
        return (
            marker_dir.exists()
            and self._files.listStatusIterator(marker_dir._path).hasNext()
        )

    def marks(self, marker_type: str) -> list[str]:
        """Return the values of all markers of the given type."""
        return [unquote(name) for name in (self / f"_{marker_type}").names()]

    def _marker(self, marker_type: str, value: str) -> Folder:
        return self / f"_{marker_type}/{quote(value, safe='')}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a scratch directory under the checkpoint root, deleted on application exit."""
        folder = cls(spark, f"{checkpoint_root(spark)}/shelfcast-{uuid.uuid4().hex}")
        folder.create()
        folder._files.deleteOnExit(folder._path)
        return folder


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temp one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='shelfcast-')}"


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table that survives executor loss, and read them back."""
    return _materialize_to_parquet(Folder.scratch(rows.sparkSession), rows)


@contextmanager
def temporary(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but clean up on exit so that micro-batches do not accumulate.

    The rows are read back with ``spark``, since a stream's own session may have AQE disabled.
    """
    scratch_dir = Folder.scratch(spark)
    try:
        yield _materialize_to_parquet(scratch_dir, rows)
    finally:
        scratch_dir._files.delete(scratch_dir._path, True)
        scratch_dir._files.cancelDeleteOnExit(scratch_dir._path)


def _materialize_to_parquet(scratch_dir: Folder, rows: DataFrame) -> DataFrame:
    path = (scratch_dir / "rows").path
    rows.write.parquet(path)
    return scratch_dir.spark.read.schema(rows.schema).parquet(path)
