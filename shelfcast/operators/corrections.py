"""Apply change data capture (CDC) inserts, updates and deletes to sale lines and their totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panels import period_totals
from shelfcast.series import SeriesSpec
from shelfcast.sources.schemas import SALE

# Columns that identify a line and order its changes.
VERSION_COLUMNS = ("line_id", "changed_at", "change_id")


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark keeps only each task's top row per key before the shuffle, so a key with many versions
    or duplicates does not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = rows.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def get_latest_corrections(changes: DataFrame) -> DataFrame:
    """Return the latest change per line, for use as ``corrections`` in the functions below."""
    return get_latest_rows(changes, ["line_id"], ["changed_at", "change_id"])


def drop_superseded_corrections(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change per line, unless ``applied`` already has a newer version."""
    version = F.struct("changed_at", "change_id")
    applied_versions = applied.select(
        F.col("line_id").alias("known_id"), version.alias("known_version")
    )
    is_superseded = (F.col("line_id") == F.col("known_id")) & (
        version < F.col("known_version")
    )
    return get_latest_corrections(changes).join(
        applied_versions, is_superseded, "left_anti"
    )


def get_replacement_lines(corrections: DataFrame) -> DataFrame:
    """Return the lines that the corrections insert or update."""
    upserts = corrections.filter(~F.col("is_deleted"))
    return upserts.select("line_id", *SALE, F.lit(True).alias("is_corrected"))


def replaced_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the existing lines that the corrections replace or delete."""
    return lines.join(corrections.select("line_id"), "line_id", "left_semi")


def to_correctable_lines(lines: DataFrame) -> DataFrame:
    """Project source lines to the input and output schema of :func:`apply_corrections`."""
    return lines.select("line_id", *SALE, F.lit(False).alias("is_corrected"))


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply upserts and deletes idempotently, replacing all rows of each corrected ``line_id``."""
    unchanged = lines.join(corrections.select("line_id"), "line_id", "left_anti")
    return unchanged.unionByName(get_replacement_lines(corrections))


def compute_correction_deltas(
    lines: DataFrame, corrections: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Compute the non-zero deltas that the corrections cause per series and period.

    Only affected lines are aggregated: the negated old amounts plus the new amounts.
    """
    reversals = replaced_lines(lines, corrections).withColumn(
        "sale_dollars", -F.col("sale_dollars")
    )
    deltas = reversals.select(*SALE).unionByName(
        get_replacement_lines(corrections).select(*SALE)
    )
    return period_totals(deltas, spec).filter(F.col(spec.value) != 0)


def add_up(
    rows: DataFrame, keys: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates by key, taking the max of ``latest`` columns and summing the rest."""
    agg_exprs = [
        (F.max(name) if name in latest else F.sum(name).cast(dtype)).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
