"""Required schemas for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.money import MONEY_TYPE

Schema = Mapping[str, str]

SERIES = {"store_number": "string", "category_name": "string"}

SALE = {
    "date": "date",
    "store_number": "string",
    "store_name": "string",
    "city": "string",
    "county": "string",
    "category_name": "string",
    "bottles_sold": "bigint",
    "sale_dollars": MONEY_TYPE,
    "volume_sold_liters": MONEY_TYPE,
}

INVOICE_LINES = {
    "line_id": "bigint",
    **SALE,
    "item_description": "string",
    "loaded_at": "timestamp_ntz",
}

LINE_CORRECTIONS = {
    "change_id": "bigint",
    "line_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_deleted": "boolean",
    **SALE,
}

FORECAST_LOG = {
    **SERIES,
    "forecast_timestamp": "timestamp_ntz",
    "forecast_value": "double",
    "standard_error": "double",
    "issued_at": "timestamp_ntz",
}

EXPORT_ROWS = {"record_id": "bigint", "file_name": "string", "raw_text": "string"}
STORE_ROSTER = {
    "store_number": "string",
    "canonical_name": "string",
    "is_modelled": "boolean",
}
NAME_EXCLUSIONS = {"store_number": "string", "store_name": "string"}
REGRESSOR_PLANS = {
    **SERIES,
    "week_start": "date",
    "has_holiday": "int",
    "has_payday": "int",
}
CATEGORY_SCOPE = {"category_name": "string"}
HOLIDAY_DATES = {"holiday_date": "date"}
REGION_HOLIDAYS = {
    "holiday_region": "string",
    "holiday_name": "string",
    "holiday_date": "date",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def validate_and_select(table: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the schema's columns, or raise :class:`SchemaError` listing every mismatch."""
    actual_types = dict(table.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return table.select(*schema)
