"""Filtering and cleaning of sales line items. All functions also support streaming DataFrames.

Lookup lists are passed as DataFrames because the store roster grows with the business. No join has
a broadcast hint: Spark broadcasts small lookup tables and otherwise splits skewed store partitions.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.series import Span, year_span
from shelfcast.sources.schemas import SALE

AllowedValues = DataFrame | Collection


def filter_years(
    df: DataFrame, time_col: str, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Filter to an inclusive range of years, with no upper bound if ``last_year`` is omitted."""
    if last_year is None:
        return df.filter(F.col(time_col) >= date(first_year, 1, 1))
    return df.filter(year_span(first_year, last_year).covers(time_col))


def filter_allowed_values(
    df: DataFrame, allowed: Mapping[str, AllowedValues]
) -> DataFrame:
    """Keep rows that match the allowlist of every given column.

    An allowlist is a collection of values or a DataFrame with a column of the same name. Nulls
    never match, and duplicate allowlist entries do not duplicate rows.
    """
    columns = df.columns
    for column, values in allowed.items():
        if isinstance(values, DataFrame):
            df = df.join(values.select(column), column, "left_semi")
        else:
            df = df.filter(F.col(column).isin(list(values)))
    return df.select(*columns)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def stage_sales(
    sales: DataFrame, date_range: Span, stores: AllowedValues, categories: AllowedValues
) -> DataFrame:
    """Select the ``SALE`` columns for the given dates, stores and categories. Keeps duplicates."""
    sales_in_range = sales.select(*SALE).filter(date_range.covers("date"))
    return filter_allowed_values(
        sales_in_range, {"category_name": categories, "store_number": stores}
    )


def _build_exclusion_join(
    rules: DataFrame, key_col: str, name_col: str
) -> tuple[DataFrame, Column]:
    """Return the (key, name) and (key, null) rows for each rule, and the join condition.

    The explicit null row makes the name part of the join key, which avoids comparing every line
    item of a store with every rule for that store.
    """
    names = F.explode(F.array(F.col(name_col), F.lit(None)))
    exclusions = rules.select(
        F.col(key_col).alias("banned_key"), names.alias("banned_name")
    )
    return exclusions, (F.col(key_col) == F.col("banned_key")) & F.equal_null(
        name_col, "banned_name"
    )


def exclude_rows(
    df: DataFrame,
    rules: DataFrame,
    key_col: str = "store_number",
    name_col: str = "store_name",
) -> DataFrame:
    """Drop rows that match an exclusion rule's key and raw name.

    Rows with a matching key and a null name are also dropped, as they cannot be distinguished from
    excluded rows. Apply this before :func:`apply_canonical_names`, which overwrites the raw names.
    """
    exclusions, join_condition = _build_exclusion_join(rules, key_col, name_col)
    return df.join(exclusions, join_condition, "left_anti")


def flag_excluded(
    df: DataFrame,
    rules: DataFrame,
    key_col: str = "store_number",
    name_col: str = "store_name",
) -> DataFrame:
    """Add ``is_excluded``: whether :func:`exclude_rows` would drop the row."""
    exclusions, join_condition = _build_exclusion_join(rules, key_col, name_col)
    joined = df.join(exclusions.distinct(), join_condition, "left")
    return joined.select(
        *df.columns, F.col("banned_key").isNotNull().alias("is_excluded")
    )


def apply_canonical_names(
    df: DataFrame,
    roster: DataFrame,
    key_col: str = "store_number",
    name_col: str = "store_name",
    listed_only: bool = False,
) -> DataFrame:
    """Set ``name_col`` to the roster's ``canonical_name``, so a renamed store has a single name.

    Keys missing from the roster get null, because falling back to the raw name could split a
    series in two. With ``listed_only``, those rows are dropped instead.
    """
    joined = df.join(
        roster.select(key_col, "canonical_name"),
        key_col,
        "inner" if listed_only else "left",
    )
    columns = dict.fromkeys([*df.columns, name_col])
    return joined.withColumn(name_col, F.col("canonical_name")).select(*columns)


def split_by_time(
    df: DataFrame, time_col: str, train: Span, holdout: Span
) -> tuple[DataFrame, DataFrame]:
    """Split rows by time into training and holdout DataFrames."""
    labelled = label_split(df, time_col, train, holdout)
    is_train = F.col("split") == "train"
    return labelled.filter(is_train).drop("split"), labelled.filter(~is_train).drop(
        "split"
    )


def label_split(df: DataFrame, time_col: str, train: Span, holdout: Span) -> DataFrame:
    """Return the training and holdout rows together, labelled by a leading ``split`` column."""
    if holdout.first <= train.days.last:
        raise ValueError("the holdout must start after the training periods end")
    split = F.when(train.covers(time_col), "train").otherwise("holdout")
    return df.filter(train.covers(time_col) | holdout.covers(time_col)).select(
        split.alias("split"), "*"
    )
