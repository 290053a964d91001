"""Date arithmetic for weeks starting on Monday, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.series import WEEK, Span


def get_week_start(date_col: str | Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a timestamp without time zone to a date."""
    return F.col(timestamp_col).cast("date")


def periods_between(start: str | Column, end: str | Column, step: int = WEEK) -> Column:
    """Return the number of whole ``step``-day periods from ``start`` to ``end``."""
    return F.floor(F.datediff(end, start) / step).cast("int")


def get_period_starts(span: Span) -> Column:
    """Return an array with the start date of each period in ``span``."""
    return F.sequence(
        F.lit(span.first), F.lit(span.last), F.make_interval(days=F.lit(span.step))
    )
