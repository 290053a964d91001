"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.series import SERIES_KEYS, Span, monday_of
from shelfcast.sources import schemas

KEYS = list(SERIES_KEYS)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

day = date.fromisoformat

CALENDAR = Span(day("2017-01-02"), day("2025-03-31"))
TRAINING_WEEKS = 405
PAYDAY = (
    np.array([float(dt.day in (1, 15)) for dt in CALENDAR.days])
    .reshape(-1, 7)
    .max(axis=1)
)


def shared_tables_path(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: schemas.Schema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing columns are null; dates, timestamps and decimals may be strings."""

    def build_column(name: str, data_type: str) -> pa.Array:
        strings = [None if row.get(name) is None else str(row[name]) for row in rows]
        return pa.array(strings, pa.string()).cast(ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def frame(
    spark: SparkSession, schema: schemas.Schema, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame from tuples of the space-separated ``columns``; other schema columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def sales(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build an invoice lines DataFrame from (date, store, category, dollars) tuples."""
    columns = "date store_number category_name sale_dollars"
    return frame(spark, schemas.INVOICE_LINES, columns, *rows)


def make_weekly_panel(
    spark: SparkSession, values: np.ndarray, weeks: Span, **flags
) -> DataFrame:
    """Build a weekly panel with one series per row of ``values``; store numbers sort in row order."""
    n_series, n_periods = values.shape
    columns = {
        "week_start": list(weeks)[:n_periods] * n_series,
        "store_number": np.repeat(
            [f"{number:04d}" for number in range(n_series)], n_periods
        ),
        "category_name": ["tea"] * values.size,
        "weekly_sales": values.ravel(),
    }
    for name, flag in flags.items():
        columns[name] = np.broadcast_to(flag[..., :n_periods], values.shape).ravel()
    return spark.createDataFrame(pa.table(columns))


def collect_tuples(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated ``columns`` in row order, with dates as strings and decimals as floats."""

    def normalize_value(value: object) -> object:
        if isinstance(value, date):
            return str(value)
        return float(value) if isinstance(value, Decimal) else value

    return [
        tuple(map(normalize_value, row))
        for row in rows.select(*columns.split()).collect()
    ]


def collect_sorted(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Return the result of :func:`collect_tuples` in ascending order, nulls first."""
    return sorted(
        collect_tuples(rows, columns), key=lambda row: [(v is not None, v) for v in row]
    )


def to_pandas(rows: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by ``sort_columns``, casting decimals to floats."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    decimal_casts = {
        field.name: float for field in table.schema if pa.types.is_decimal(field.type)
    }
    return (
        table.to_pandas()
        .astype(decimal_casts)
        .sort_values(list(sort_columns), ignore_index=True)
    )


def list_data_files(directory: Path) -> set[Path]:
    """Return the Parquet files under a directory. Spark's unique file names make rewrites detectable."""
    files = set(directory.rglob("*.parquet"))
    assert files
    return files


def read_store_ranges(directory: Path) -> list[tuple[str, str]]:
    """Return the (min, max) store number of each file under a directory, in ascending order."""
    stores_per_file = (
        pq.read_table(file)["store_number"].to_pylist()
        for file in list_data_files(directory)
    )
    return sorted((min(stores), max(stores)) for stores in stores_per_file)


class ReadCounter:
    """Counts the rows Spark actually reads from a DataFrame across all jobs that use it."""

    def __init__(self, spark: SparkSession) -> None:
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._total.value

    def watch(self, rows: DataFrame) -> DataFrame:
        accumulator = self._total
        count_udf = F.udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()
        return rows.where(count_udf())


def run_sql(source: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with a view for every Parquet table in the ``source`` directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


@dataclass(frozen=True)
class WeeklySalesMatrix:
    """Weekly sales as a series-by-week matrix starting on 2017-01-02, built without Spark."""

    keys: pd.DataFrame
    sales: np.ndarray
    holiday: np.ndarray
    payday: np.ndarray

    @property
    def training(self) -> np.ndarray:
        return self.sales[:, :TRAINING_WEEKS]

    @property
    def holdout(self) -> np.ndarray:
        return self.sales[:, TRAINING_WEEKS : TRAINING_WEEKS + 12]

    @property
    def is_constant(self) -> np.ndarray:
        return np.ptp(self.training, axis=1) == 0

    @property
    def design(self) -> np.ndarray:
        """Design matrix for the training weeks: intercept, holiday flag and payday flag."""
        regressors = [np.ones_like(self.payday), self.holiday, self.payday]
        return np.column_stack(regressors)[:TRAINING_WEEKS]

    def matrix(self, rows: pd.DataFrame, column: str) -> np.ndarray:
        """Reshape a column into a series-by-period matrix.

        ``rows`` must be sorted by series and time, and contain exactly the series in ``keys``.
        """
        assert rows[KEYS].drop_duplicates().values.tolist() == self.keys.values.tolist()
        return rows[column].to_numpy().reshape(len(self.keys), -1)


def flag_weeks(dates: Iterable[date]) -> np.ndarray:
    """Return 1 for each ``CALENDAR`` week that contains any of the dates, and 0 otherwise."""
    week_starts = set(map(monday_of, dates))
    return np.array([float(week in week_starts) for week in CALENDAR])


def load_weekly_sales(
    source: str,
    start_date: str = "2017-01-02",
    end_date: str = "2024-10-06",
    table_name: str = "invoice_lines",
) -> WeeklySalesMatrix:
    """Load weekly sales for series with invoice lines in a date range (default: the training period)."""
    sql = f"""
        SELECT store_number, category_name, floor((date - DATE '2017-01-02') / 7)::INT AS week,
               coalesce(100 * sum(sale_dollars), 0)::BIGINT / 100 AS sales
        FROM {table_name}
        SEMI JOIN (FROM {table_name} WHERE date BETWEEN '{start_date}' AND '{end_date}')
            USING (store_number, category_name)
        WHERE date IS NOT NULL
        GROUP BY ALL
    """
    pivoted = (
        run_sql(source, sql)
        .to_pandas()
        .pivot(index=KEYS, columns="week", values="sales")
    )
    pivoted = pivoted.reindex(columns=range(len(CALENDAR))).fillna(0).sort_index()
    holidays = run_sql(source, "FROM holiday_dates")["holiday_date"].to_pylist()
    return WeeklySalesMatrix(
        pivoted.index.to_frame(index=False),
        pivoted.to_numpy(),
        flag_weeks(holidays),
        PAYDAY,
    )


def mape(actual: np.ndarray, forecast: np.ndarray) -> np.ndarray:
    """Return each row's mean absolute percentage error over non-zero actuals, or NaN if it has none."""
    relative_errors = np.abs(actual - forecast) / np.ma.masked_equal(actual, 0)
    return 100 * relative_errors.mean(axis=1).filled(np.nan)


def median_mape(actual: np.ndarray, forecast: np.ndarray) -> float:
    """Return the median MAPE across series with positive sales in every week."""
    all_positive = (actual > 0).all(axis=1)
    assert all_positive.sum() >= 30
    return np.median(mape(actual, forecast)[all_positive])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    if not ordered:
        sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-7, err_msg=name
        )
