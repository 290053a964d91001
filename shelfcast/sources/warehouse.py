"""Date-partitioned tables with partition-level updates, and the warehouse that holds them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.series import SERIES_KEYS, Span
from shelfcast.sources.folders import Folder, temporary
from shelfcast.sources.schemas import Schema, to_ddl
from shelfcast.sources.tables import (
    Table,
    cluster_by_range,
    finish_table_swap,
    overwrite,
    replacing,
)

log = logging.getLogger(__name__)

PERIOD_COLUMN = "period"
NULL_DATE_PERIOD = 0

# Divisors that turn a yyyyMMdd integer into a year, month or day partition value.
GRAIN_DIVISORS = {"year": 10_000, "month": 100, "day": 1}


class DatedTable(Table):
    """A time series table partitioned by the year, month or day of its ``time`` column.

    Each change rewrites only the affected partitions, in a single write. Changes are idempotent by
    ID: new partitions are staged, then moved into place, and the change ID is recorded last. An
    interrupted swap is completed by the next change. Assumes a single writer. Without ``time``,
    all rows go into one partition.

    Files within a partition cover non-overlapping ranges of store, category and time.
    """

    def __init__(self, folder: Folder, time: str | None, grain: str = "year") -> None:
        if grain not in GRAIN_DIVISORS:
            raise ValueError(
                f"unknown grain {grain!r}; choose from {', '.join(GRAIN_DIVISORS)}"
            )
        super().__init__(folder)
        self._time = time
        self._grain = grain
        self._order = [*SERIES_KEYS, time] if time else list(SERIES_KEYS)
        self._pending = folder / "_pending/rows"
        finish_table_swap(folder)

    def declared(self, schema: Schema) -> DatedTable:
        """Declare the schema so the table reads as empty before the first write."""
        self._schema = StructType.fromDDL(to_ddl({**schema, PERIOD_COLUMN: "int"}))
        self.folder.create()
        return self

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        if periods is None:
            return self._scan().drop(PERIOD_COLUMN)
        stored_periods = _list_stored_periods(self.folder)
        # If none of the requested partitions exists, scan any partition to get the schema.
        scan_periods = stored_periods.intersection(periods) or list(stored_periods)[:1]
        df = self._scan(*(f"{PERIOD_COLUMN}={period}" for period in scan_periods))
        return df.filter(F.col(PERIOD_COLUMN).isin(list(periods))).drop(PERIOD_COLUMN)

    def periods(self) -> set[int]:
        """Return the table's existing partition values."""
        return _list_stored_periods(self.folder)

    def period_of(self, day: date) -> int:
        return int(f"{day:%Y%m%d}") // GRAIN_DIVISORS[self._grain]

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``. The date range bounds their number."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def exists(self) -> bool:
        """Return whether a committed table exists, ignoring files from an interrupted write."""
        return self.folder.has_marks("applied")

    def has_applied(self, change_id: str) -> bool:
        """Complete any pending swap, then return whether the change has been applied."""
        self._swap_in_pending()
        return self.folder.has_mark("applied", change_id)

    def replace(
        self, df: DataFrame, change_id: str = "load", ranged: bool = False
    ) -> DataFrame:
        """Overwrite the table, reset its change history, and read it back.

        Set ``ranged`` if ``df`` is already range-partitioned by series, to avoid a shuffle.
        """
        with replacing(self.folder) as staging_dir:
            self._write(df, staging_dir, ranged)
            if not _list_stored_periods(staging_dir):
                self._write_schema(staging_dir)
            staging_dir.mark("grain", self._grain)
            staging_dir.mark("applied", change_id)
        return self.read()

    def rewrite(
        self,
        change_id: str,
        periods: Collection[int],
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``update`` to their rows."""
        if not self.folder.has_mark("grain", self._grain):
            raise ValueError(
                f"{self.folder.path} is no table that is laid out by {self._grain}"
            )
        if self.has_applied(change_id):
            return
        self._write(update(self.read(periods)), self._pending)
        stored_periods = _list_stored_periods(self.folder)
        staged_periods = _list_stored_periods(self._pending)
        if not staged_periods and stored_periods.issubset(periods):
            self._write_schema(self._pending)
        for emptied_period in stored_periods.intersection(
            periods
        ) - _list_stored_periods(self._pending):
            self._pending.mark("emptied", str(emptied_period))
        self._pending.mark("change", change_id)
        self._swap_in_pending()

    def upsert(
        self,
        change_id: str,
        df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        dates_df: DataFrame | None = None,
    ) -> None:
        """Upsert rows by series and time, creating the table if it does not exist.

        ``resolve`` receives the incoming rows together with existing rows that have matching keys,
        and returns one row per key.

        Pass all dates in ``df`` as ``dates_df`` to skip materializing ``df`` and looking up its
        keys. Each side is then read once, and ``resolve`` receives every existing row in the
        affected partitions, so it must leave unmatched rows unchanged.
        """
        if not self.exists():
            self.replace(resolve(df), change_id)
        elif dates_df is not None:
            self.rewrite(
                change_id,
                self.periods_of(dates_df),
                lambda stored_df: resolve(stored_df.unionByName(df)),
            )
        elif not self.has_applied(change_id):
            with temporary(df, self.folder.spark) as updates_df:
                key = F.struct(*self._order)
                keys_df = updates_df.select(key.alias("_key"))
                join_condition = key == F.col("_key")

                def merge_updates(stored_df: DataFrame) -> DataFrame:
                    upserted_df = resolve(
                        stored_df.join(
                            keys_df, join_condition, "left_semi"
                        ).unionByName(updates_df)
                    )
                    return upserted_df.unionByName(
                        stored_df.join(keys_df, join_condition, "left_anti")
                    )

                self.rewrite(change_id, self.periods_of(updates_df), merge_updates)

    def replace_span(self, change_id: str, df: DataFrame, span: Span) -> None:
        """Overwrite the rows within ``span`` from ``df``, leaving other dates unchanged."""
        periods = set(map(self.period_of, span.days))
        in_span = span.covers(self._time)
        updates_df = df.filter(in_span)
        self.rewrite(
            change_id,
            periods,
            lambda stored_df: stored_df.filter(~in_span).unionByName(updates_df),
        )

    def _period(self) -> Column:
        if self._time is None:
            return F.lit(NULL_DATE_PERIOD)
        date_key = (
            F.year(self._time) * 10_000 + F.month(self._time) * 100 + F.day(self._time)
        )
        return F.coalesce(
            (date_key / GRAIN_DIVISORS[self._grain]).cast("int"),
            F.lit(NULL_DATE_PERIOD),
        )

    def _write(self, df: DataFrame, folder: Folder, ranged: bool = False) -> None:
        df = df.withColumn(PERIOD_COLUMN, self._period())
        # Every task can write to the few yearly partitions; monthly ones would make too many files.
        if ranged and self._grain == "year":
            df = df.sortWithinPartitions(PERIOD_COLUMN, *self._order)
        else:
            df = cluster_by_range(df, [PERIOD_COLUMN], self._order)
        overwrite(df, folder, [PERIOD_COLUMN])
        self._schema = df.schema

    def _write_schema(self, folder: Folder) -> None:
        """Write a zero-row file so the schema stays readable when the table is empty."""
        empty_df = (
            folder.spark.createDataFrame([], self._schema).limit(0).drop(PERIOD_COLUMN)
        )
        overwrite(empty_df, folder / f"{PERIOD_COLUMN}={NULL_DATE_PERIOD}")

    def _swap_in_pending(self) -> None:
        """Move replaced partitions to a backup directory, then move staged ones into place."""
        for change_id in self._pending.marks("change"):
            if self.folder.has_mark("applied", change_id):
                continue
            backup_dir = self._pending / "_replaced"
            staged_periods = _list_stored_periods(self._pending)
            backup_dir.create()
            affected_periods = staged_periods.union(
                map(int, self._pending.marks("emptied"))
            )
            for period in affected_periods & _list_stored_periods(self.folder):
                (self.folder / f"{PERIOD_COLUMN}={period}").move_to(
                    backup_dir / f"{PERIOD_COLUMN}={period}"
                )
            for period in staged_periods:
                (self._pending / f"{PERIOD_COLUMN}={period}").move_to(
                    self.folder / f"{PERIOD_COLUMN}={period}"
                )
            self.folder.mark("applied", change_id)
            self.folder.spark.catalog.refreshByPath(self.folder.path)
            log.info("applied %r to %s", change_id, self.folder.path)


def _list_stored_periods(folder: Folder) -> set[int]:
    name_parts = (name.partition("=") for name in folder.names())
    return {int(value) for column, _, value in name_parts if column == PERIOD_COLUMN}


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. Dated tables are partitioned by ``grain``, or finer if updated."""

    root: Folder
    grain: str = "year"
    update_grain: str = "month"

    def within(self, name: str) -> Warehouse:
        return replace(self, root=self.root / name)

    def table(self, name: str) -> Table:
        return Table(self.root / name)

    def dated(self, name: str, time: str | None) -> DatedTable:
        return DatedTable(self.root / name, time, self.grain)

    def updated(self, name: str, time: str) -> DatedTable:
        return DatedTable(self.root / name, time, self.update_grain)
