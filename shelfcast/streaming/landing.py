"""Stream invoice lines from a landing directory, and replay stored lines into one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import timestamp_to_date
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import INVOICE_LINES, to_ddl
from shelfcast.sources.tables import overwrite

DELIVERY_COLUMN = "delivery"
DEFAULT_NUM_DELIVERIES = 3


def stream_lines(
    landing_dir: Folder, columns: Sequence[str] = tuple(INVOICE_LINES)
) -> DataFrame:
    """Stream invoice lines from Parquet files in ``landing_dir`` and its subdirectories."""
    schema = to_ddl({name: INVOICE_LINES[name] for name in columns})
    return landing_dir.spark.readStream.schema(schema).parquet(
        landing_dir.path, recursiveFileLookup=True
    )


def catch_up(writer: DataStreamWriter, checkpoint_dir: Folder) -> None:
    """Start a query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    lines: DataFrame,
    columns: Sequence[str],
    job_dir: Folder,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay undelivered lines through a streaming query in arrival order.

    Lines are split into ``num_deliveries`` equal time intervals. The query restarts from its
    checkpoint for each one, as a scheduled job would. ``job_dir`` holds the files and checkpoint;
    if they already exist, the replay resumes with the lines added to the source since then.
    """
    staging_dir = job_dir / "waiting"
    landing_dir = job_dir / "landing"
    landing_dir.create()
    new_df, days = _find_undelivered_lines(
        lines.select(*dict.fromkeys([*columns, "loaded_at"])), landing_dir
    )
    first_day = min(days, default=0)
    last_day = max(days, default=0)
    delivery_index = F.floor(
        (_arrival_day() - first_day) * num_deliveries / (last_day - first_day + 1)
    )
    overwrite(
        new_df.withColumn(DELIVERY_COLUMN, delivery_index),
        staging_dir,
        [DELIVERY_COLUMN],
    )

    writer = build_writer(stream_lines(landing_dir, columns))
    for index in range(num_deliveries):
        delivery_dir = staging_dir / f"{DELIVERY_COLUMN}={index}"
        if delivery_dir.exists():
            delivery_dir.move_to(
                landing_dir / f"{DELIVERY_COLUMN}-{len(landing_dir.names())}"
            )
        catch_up(writer, job_dir / "checkpoint")


def _find_undelivered_lines(
    lines: DataFrame, landing_dir: Folder
) -> tuple[DataFrame, list[int]]:
    """Return the lines missing from ``landing_dir`` and their arrival days.

    Stored lines are assumed to be immutable, so daily row counts are enough to detect changes.
    Individual rows are compared only for partially delivered days.
    """
    arrival_day = _arrival_day()
    landed_df = landing_dir.spark.read.schema(lines.schema).parquet(
        landing_dir.path, recursiveFileLookup=True
    )
    landed_counts, source_counts = (
        dict(df.groupBy(arrival_day).count().collect()) for df in (landed_df, lines)
    )
    changed_days = [
        day for day, count in source_counts.items() if count != landed_counts.get(day)
    ]
    if not landed_counts:
        return lines, changed_days
    is_partial_day = arrival_day.isin(
        [day for day in changed_days if day in landed_counts]
    )
    new_days_df = lines.filter(
        arrival_day.isin([day for day in changed_days if day not in landed_counts])
    )
    return (
        new_days_df.union(
            lines.filter(is_partial_day).exceptAll(landed_df.filter(is_partial_day))
        ),
        changed_days,
    )


def _arrival_day() -> Column:
    return F.unix_date(timestamp_to_date("loaded_at"))
