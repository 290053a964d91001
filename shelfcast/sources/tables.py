"""Write derived tables as plain Parquet.

A table is replaced by writing to a hidden staging directory and swapping the two, so a failed write
leaves the table intact. The previous version stays in the staging directory until the next write.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder, temporary
from shelfcast.sources.inputs import CATALOG_PREFIX

log = logging.getLogger(__name__)

# Name prefixes expected in a table directory: data files, hidden files and partition directories.
SPARK_OUTPUT_PATTERN = re.compile(r"part-|[._]|\w+=")


def replace_table(rows: DataFrame, target: str) -> None:
    """Create or replace a Parquet path or ``catalog:database.table``, including its schema."""
    replace_partitioned(rows, target, partition_by=(), cluster_by=())


def replace_partitioned(
    rows: DataFrame, target: str, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> None:
    """Like :func:`replace_table`, but with partitioned and clustered output."""
    if target.startswith(CATALOG_PREFIX):
        # The catalog drops the old table first, so materialize the query before overwriting.
        with temporary(rows, rows.sparkSession) as materialized_df:
            writer = _overwrite_writer(
                cluster_by_range(materialized_df, partition_by, cluster_by),
                partition_by,
            )
            writer.saveAsTable(target.removeprefix(CATALOG_PREFIX))
    else:
        with replacing(Folder(rows.sparkSession, target)) as staging_dir:
            overwrite(
                cluster_by_range(rows, partition_by, cluster_by),
                staging_dir,
                partition_by,
            )
    log.info("wrote %s", target)


def cluster_by_range(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows so each task writes few partitions and key lookups skip files.

    The source partition ID is the tiebreaker, so even duplicate rows are spread across ranges.
    Unlike a random salt, it is stable across task retries.
    """
    if not cluster_by:
        return rows
    keys = [*partition_by, *cluster_by]
    return rows.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(
        *keys
    )


def overwrite(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a directory in place. Use only if its existing data is safe to lose on failure."""
    _check_is_table(folder)
    _overwrite_writer(rows, partition_by).save(folder.path)


@contextmanager
def replacing(folder: Folder) -> Iterator[Folder]:
    """Yield a staging directory to :func:`overwrite`, and swap it with the table on success."""
    finish_table_swap(folder)
    _check_is_table(folder)
    staging_dir = folder.beside("spare")
    yield staging_dir
    if folder.exists():
        folder.move_to(folder.beside("leaving"))
        finish_table_swap(folder)
    else:
        staging_dir.move_to(folder)


def finish_table_swap(folder: Folder) -> None:
    """Complete any pending swap between a table and its staging directory."""
    staging_dir = folder.beside("spare")
    backup_dir = folder.beside("leaving")
    if backup_dir.exists():
        if not folder.exists():
            staging_dir.move_to(folder)
        backup_dir.move_to(staging_dir)
        folder.spark.catalog.refreshByPath(folder.path)


def _overwrite_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    return (
        writer.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def _check_is_table(folder: Folder) -> None:
    """Reject a target that does not look like Spark output, to guard against mistyped paths."""
    if (folder / "_SUCCESS").exists():
        return
    unexpected = [
        name for name in folder.names() if not SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder.path} holds {unexpected[0]!r}, so it is no table to replace"
        )


class Table:
    """A Parquet table that is fully replaced on every write."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._schema: StructType | None = None

    def read(self) -> DataFrame:
        return self._scan()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table and return a DataFrame that reads the new data."""
        replace_table(rows, self.folder.path)
        self._schema = rows.schema
        return self.read()

    def _scan(self, *partitions: str) -> DataFrame:
        """Read the given partition directories, or the whole table if none are given."""
        path = self.folder.path
        reader = self.folder.spark.read
        reader = reader.schema(self._schema) if self._schema else reader
        paths = [f"{path}/{partition}" for partition in partitions] or [path]
        return reader.option("basePath", path).parquet(*paths)
