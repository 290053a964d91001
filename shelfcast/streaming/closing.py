"""Finalize each week's sales after a grace period so that reported figures never change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import timestamp_to_date, get_week_start
from shelfcast.functions.money import MONEY_TYPE
from shelfcast.operators.corrections import add_up
from shelfcast.operators.filters import filter_not_null
from shelfcast.operators.panels import period_totals
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, WEEKLY
from shelfcast.sources.folders import Folder, temporary
from shelfcast.sources.schemas import INVOICE_LINES, SERIES
from shelfcast.streaming.landing import replay
from shelfcast.streaming.state import FINAL_BATCH, BatchLog, Snapshot, for_each_batch

# A week closes this many days after the start of its Monday.
ALLOWED_LATENESS_DAYS = 14

LINE_SCHEMA = {
    name: INVOICE_LINES[name]
    for name in ["line_id", *DAILY.grain, "sale_dollars", "loaded_at"]
}
WEEKLY_TOTAL_SCHEMA = {
    WEEKLY.time: "date",
    **SERIES,
    "closed_lines": "bigint",
    "closed_sales": MONEY_TYPE,
}


def stream_close_weeks(
    spark: SparkSession, source: str, target: str | None = None, end: bool = False
) -> DataFrame:
    """Close each week 14 days after its Monday, and report late lines alongside its final totals.

    Open weeks are reported with their running totals, which later runs add to. Setting ``end`` or
    running without a target closes them permanently.
    """
    run = Run(spark, source, target=target)
    job_dir = run.warehouse.root / "stream_close_weeks"
    processor = WeeklyCloseProcessor(job_dir)
    replay(run.inputs.invoice_lines, LINE_SCHEMA, job_dir, processor.writer)
    if end or not target:
        processor.close_all()
    return processor.report()


class WeeklyCloseProcessor:
    """Tracks the open weeks, closed weeks and late-arriving lines of a stream.

    Stream time is the maximum ``loaded_at`` seen so far. A watermark would drop late lines instead
    of retaining them, and would determine lateness per batch instead of by each line's arrival time.
    """

    def __init__(self, job_dir: Folder) -> None:
        self.open = Snapshot(job_dir / "open_weeks", WEEKLY_TOTAL_SCHEMA)
        self.closed = BatchLog(job_dir / "closed_weeks", WEEKLY_TOTAL_SCHEMA)
        self.late = BatchLog(job_dir / "late_lines", LINE_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            filter_not_null(lines, *DAILY.grain), self.closed.folder, self._book
        )

    def close_all(self) -> None:
        """Finalize the stream by closing all open weeks."""
        self.closed.append(FINAL_BATCH, self.open.read())

    def report(self) -> DataFrame:
        """Return on-time and late line counts and sales per series and week, open or closed."""
        late_df = period_totals(
            self.late.read(), WEEKLY.of("late_sales"), late_lines=F.count("*")
        )
        on_time_df = self.closed.read(before=FINAL_BATCH).unionByName(self.open.read())
        combined_df = on_time_df.unionByName(late_df, allowMissingColumns=True)
        return (
            add_up(combined_df, WEEKLY.grain)
            .fillna(0)
            .select(*WEEKLY_TOTAL_SCHEMA, "late_lines", "late_sales")
        )

    def _book(self, batch_df: DataFrame, batch: int) -> None:
        # An out-of-order line is also late if an earlier batch already closed its week.
        late_cutoff = F.greatest(
            F.date_sub(timestamp_to_date("loaded_at"), ALLOWED_LATENESS_DAYS),
            F.lit(self.open.note(batch)).cast("date"),
        )
        is_late = get_week_start("date") <= late_cutoff
        self.late.append(batch, batch_df.filter(is_late))
        closed_through = batch_df.agg(F.max(late_cutoff)).first()[0]
        if closed_through is None:
            return

        on_time_df = period_totals(
            batch_df.filter(~is_late),
            WEEKLY.of("closed_sales"),
            closed_lines=F.count("*"),
        )
        should_close = F.col(WEEKLY.time) <= closed_through
        merged_df = add_up(self.open.read(batch).unionByName(on_time_df), WEEKLY.grain)
        with temporary(merged_df, merged_df.sparkSession) as weekly_df:
            self.closed.append(batch, weekly_df.filter(should_close))
            self.open.save(
                batch, weekly_df.filter(~should_close), note=str(closed_through)
            )
