"""Tables with idempotent writes for ``foreachBatch``, where Spark may retry a batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import Schema, to_ddl
from shelfcast.sources.tables import overwrite

# Sentinel batch ID under which a job flushes its remaining state when the stream ends.
FINAL_BATCH = 2**63 - 1

# Spark local property holding the running query's ID, which is stable for a given checkpoint.
QUERY_ID_KEY = "sql.streaming.queryId"


def for_each_batch(
    stream_df: DataFrame, table: Folder, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that fails if another query already owns ``table``.

    A query with a new checkpoint restarts its batch IDs at 0. Its batches would be mistaken for
    retries, with no way to tell which of their lines are already in the table.
    """

    def process_batch_if_owner(batch_df: DataFrame, batch: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty(QUERY_ID_KEY)
        if set(table.marks("query")) - {query_id}:
            raise RuntimeError(
                f"{table.path} belongs to a query with another checkpoint"
            )
        table.mark("query", query_id)
        process_batch(batch_df, batch)
        # The first batch may have replaced the directory, including its markers.
        table.mark("query", query_id)

    return stream_df.writeStream.foreachBatch(process_batch_if_owner)


def _read(folder: Folder, schema: Schema) -> DataFrame:
    folder.create()
    return folder.spark.read.schema(to_ddl(schema)).parquet(folder.path)


class BatchLog:
    """An append-only table partitioned by batch ID. A retried batch overwrites its partition."""

    def __init__(self, folder: Folder, schema: Schema) -> None:
        self.folder = folder
        self.schema = schema

    def append(self, batch: int, df: DataFrame) -> DataFrame:
        """Write a batch's rows and read them back."""
        if batch != FINAL_BATCH and self.has_ended():
            raise RuntimeError(
                f"the stream that wrote {self.folder.path} was declared ended"
            )
        overwrite(df.select(*self.schema), self._folder_of(batch))
        return _read(self._folder_of(batch), self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        df = _read(self.folder, {**self.schema, "batch": "bigint"})
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def has_ended(self) -> bool:
        return self._folder_of(FINAL_BATCH).exists()

    def _folder_of(self, batch: int) -> Folder:
        return self.folder / f"batch={batch}"


class Snapshot:
    """A state table that each batch recomputes from the previous version.

    Writes alternate between two directories, so a retried batch can still read its input state.
    """

    def __init__(self, folder: Folder, schema: Schema) -> None:
        self.folder = folder
        self._copies = [folder / "a", folder / "b"]
        self._blank = folder / "blank"
        self.schema = schema

    def read(self, before: int = FINAL_BATCH) -> DataFrame:
        """Read the latest snapshot committed before the given batch; empty if there is none."""
        return _read(self._latest(before), self.schema)

    def note(self, before: int) -> str | None:
        """Return the note saved with the latest snapshot before the given batch, if any."""
        return next(iter(self._latest(before).marks("note")), None)

    def save(self, batch: int, df: DataFrame, note: str | None = None) -> None:
        folder = self._copies[self._latest(batch) is self._copies[0]]
        overwrite(df.select(*self.schema), folder)
        if note:
            folder.mark("note", note)
        folder.mark("batch", str(batch))

    def _latest(self, before: int) -> Folder:
        snapshots = {
            int(batch): folder
            for folder in self._copies
            for batch in folder.marks("batch")
        }
        return snapshots.get(
            max((batch for batch in snapshots if batch < before), default=-1),
            self._blank,
        )
