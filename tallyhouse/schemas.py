"""Column, key and type definitions for every table. A column has the same type wherever it appears."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)

SALES_KEY = ["store_id", "dept_id", "dt"]
ECONOMICS_KEY = ["store_id", "dt"]
STORE_KEY = ["store_id"]
SERIES_KEY = ["store_id", "dept_id"]
FACT_KEY = ["store_id", "dept_id", "date_id"]
STORE_WEEK_KEY = ["store_id", "date_id"]
# The fact key, ordered to cluster rows with the same economics values so that they compress to a few bytes.
FACT_KEY_BY_WEEK = [*STORE_WEEK_KEY, "dept_id"]

MARKDOWNS = [f"markdown{number}" for number in range(1, 6)]
FACTORS = ["temperature", "fuel_price", "cpi", "unemployment"]
ECONOMIC_MEASURES = ["fuel_price", "temperature", "unemployment", "cpi", *MARKDOWNS]

# SCD Type 2 tracked columns: a change creates a new fact version. store_type and isholiday are not tracked.
CHECKED_MEASURES = ["store_size", "store_weekly_sales", *ECONOMIC_MEASURES]

FACT_VALUES = [
    "store_size",
    "store_type",
    "store_weekly_sales",
    *ECONOMIC_MEASURES,
    "isholiday",
]
AUDIT_LABELS = [
    "time_zone",
    "source_sys_name",
    "instnc_st_nm",
    "process_id",
    "process_name",
]
AUDIT_TIMES = ["insert_dts", "update_dts"]
VALIDITY_COLUMNS = ["valid_from", "valid_to"]
UPSERT_TIMES = ["insert_date", "update_date"]

_COLUMNS_BY_TYPE = {
    LongType(): [
        *FACT_KEY,
        "store_size",
        "line_no",
        "request_id",
        "key_count",
        "amount_count",
        "written_in",
    ],
    DateType(): [
        "dt",
        "date",
        "date_start",
        "date_end",
        "sales_date",
        "sales_month",
        "opened_on",
        "closed_on",
    ],
    BooleanType(): ["isholiday", "matched"],
    DoubleType(): ["avg_weekly_sales"],
    AMOUNT_TYPE: ["weekly_sales", "store_weekly_sales", "old_sales", "new_sales"],
    TOTAL_TYPE: ["total_sales"],
    DecimalType(10, 2): ["temperature", *MARKDOWNS],
    DecimalType(10, 3): ["fuel_price", "unemployment"],
    DecimalType(12, 6): ["cpi"],
    TimestampNTZType(): [
        "loaded_at",
        "uploaded_at",
        "requested_at",
        *AUDIT_TIMES,
        *VALIDITY_COLUMNS,
        *UPSERT_TIMES,
    ],
    StringType(): [
        "store_type",
        "folder",
        "file_name",
        "line_text",
        "store_ids_json",
        "dept_ids_json",
        "holiday_filter",
        "column_name",
        "raw_value",
        "reason",
        "kind",
        *AUDIT_LABELS,
    ],
}
COLUMN_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def schema_of(*columns: str) -> StructType:
    """Build a schema from the named columns, in the given order."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in columns])


RAW_STORES = schema_of(*STORE_KEY, "store_type", "store_size")
RAW_SALES = schema_of(*SALES_KEY, "weekly_sales", "isholiday")
RAW_ECONOMICS = schema_of(
    *ECONOMICS_KEY,
    "temperature",
    "fuel_price",
    *MARKDOWNS,
    "cpi",
    "unemployment",
    "isholiday",
)

STORE_LOADS = schema_of(*RAW_STORES.names, "loaded_at")
SALES_LOADS = schema_of(*RAW_SALES.names, "loaded_at")
ECONOMICS_LOADS = schema_of(*RAW_ECONOMICS.names, "loaded_at")
STORE_PERIODS = schema_of(*STORE_KEY, "opened_on", "closed_on")
LANDING_LINES = schema_of("folder", "file_name", "line_no", "line_text", "uploaded_at")
DASHBOARD_REQUESTS = schema_of(
    "request_id",
    "requested_at",
    "date_start",
    "date_end",
    "store_ids_json",
    "dept_ids_json",
    "holiday_filter",
)

QUARANTINE = schema_of(
    "folder",
    "file_name",
    "line_no",
    "column_name",
    "uploaded_at",
    "raw_value",
    "reason",
    "line_text",
)
AUDIT_COLUMNS = schema_of(*AUDIT_LABELS, *AUDIT_TIMES)
JOINED_FACT = schema_of(*FACT_KEY, *FACT_VALUES, *AUDIT_COLUMNS.names)
CLEAN_FACT = schema_of(*FACT_KEY, *FACT_VALUES).add("zero_filled", IntegerType())
VERSIONED_FACT = schema_of(*FACT_KEY, *FACT_VALUES, *VALIDITY_COLUMNS)
STORED_FACT = schema_of(*VERSIONED_FACT.names, "written_in")
DATE_DIM = schema_of("date_id", "date", "isholiday", *UPSERT_TIMES)
STORE_DIM = schema_of(*SERIES_KEY, "store_type", "store_size", *UPSERT_TIMES)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` in schema order. Type mismatches raise an error; nothing is cast."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.columns == schema.names else df.selectExpr(*schema.names)
