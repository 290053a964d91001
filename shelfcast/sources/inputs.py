"""Read input tables from a directory of Parquet tables or from a catalog database."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.sizing import tune_partitions

CATALOG_PREFIX = "catalog:"


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path or ``catalog:database.table`` without schema validation."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def read_table(spark: SparkSession, location: str, schema: schemas.Schema) -> DataFrame:
    """Read a table, validate it against ``schema`` and select the schema's columns."""
    return schemas.validate_and_select(open_table(spark, location), schema, location)


def read_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read the nine sale columns from any table that has them."""
    return read_table(spark, location, schemas.SALE)


class Inputs:
    """The input tables in ``source``: a directory of ``NAME.parquet`` or ``catalog:database``.

    Tables are loaded lazily, so only those a job reads must exist. Loading the invoice lines
    raises the session's scan and shuffle parallelism if it is too low for the data volume.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.spark = spark
        self.source = str(source)

    def location(self, table_name: str) -> str:
        """Return a table's location in the format accepted by :func:`open_table`."""
        if self.source.startswith(CATALOG_PREFIX):
            return f"{self.source}.{table_name}"
        return f"{self.source}/{table_name}.parquet"

    def _read(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        return read_table(self.spark, self.location(table_name), schema)

    @cached_property
    def sales(self) -> DataFrame:
        """Invoice lines projected to the nine sale columns, which suffice for most jobs."""
        return tune_partitions(read_sales(self.spark, self.location("invoice_lines")))

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Sale lines with their line ID, item description and load timestamp."""
        return tune_partitions(self._read("invoice_lines", schemas.INVOICE_LINES))

    @cached_property
    def line_corrections(self) -> DataFrame:
        """Change records for sale lines: inserts, updates and deletes."""
        return self._read("line_corrections", schemas.LINE_CORRECTIONS)

    @cached_property
    def export_rows(self) -> DataFrame:
        """Raw text lines from CSV export files."""
        return self._read("export_rows", schemas.EXPORT_ROWS)

    @cached_property
    def store_roster(self) -> DataFrame:
        """One row per store to stage, with its canonical name and whether it is modelled."""
        return self._read("store_roster", schemas.STORE_ROSTER)

    @cached_property
    def category_scope(self) -> DataFrame:
        """The categories to stage."""
        return self._read("category_scope", schemas.CATEGORY_SCOPE)

    @cached_property
    def name_exclusions(self) -> DataFrame:
        """Pairs of store number and raw store name that identify known invalid sale lines."""
        return self._read("name_exclusions", schemas.NAME_EXCLUSIONS)

    @cached_property
    def holiday_dates(self) -> DataFrame:
        """Business-defined holiday dates, past and future."""
        return self._read("holiday_dates", schemas.HOLIDAY_DATES)

    @cached_property
    def region_holidays(self) -> DataFrame:
        """Named public holidays by region."""
        return self._read("region_holidays", schemas.REGION_HOLIDAYS)

    @cached_property
    def forecast_log(self) -> DataFrame:
        """Raw weekly forecasts from previous runs."""
        return self._read("forecast_log", schemas.FORECAST_LOG)

    @cached_property
    def regressor_plans(self) -> DataFrame:
        """Planner-supplied holiday and payday flags for future weeks."""
        return self._read("regressor_plans", schemas.REGRESSOR_PLANS)
