"""Monetary expressions. Amounts are summed as decimals and cast to double only inside models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
CENTS_PER_DOLLAR = 100


def total(amount: str | Column) -> Column:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def sum_or_null(amount: str | Column) -> Column:
    """Return the exact sum of ``amount``, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_zero(amount: str | Column) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def to_cents(amount: str) -> Column:
    """Convert to whole cents as a double, so that sums, differences and comparisons are exact."""
    return (F.col(amount) * CENTS_PER_DOLLAR).cast("double")


def dollars(amount_in_cents: str | Column) -> Column:
    """Convert cents to dollars; the inverse of :func:`to_cents`."""
    return F.try_divide(amount_in_cents, F.lit(CENTS_PER_DOLLAR))


def round_two_decimals(value: str | Column) -> Column:
    """Round to two decimal places, half away from zero, and cast to double for reporting."""
    return F.round(value, 2).cast("double")
