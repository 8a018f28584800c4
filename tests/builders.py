"""Builders for synthetic test tables and landing files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.loads import INPUT_TABLES, LoadBatch

FIRST_FRIDAY = date(2021, 1, 1)
LARGE_ROW_COUNT = 100_000


def week(number: int) -> date:
    return FIRST_FRIDAY + timedelta(weeks=number)


def load(number: int) -> datetime:
    return datetime(2024, 2, 1, 6) + timedelta(days=number)


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def sales_row(store, dept, dt, amount, loaded_at=load(1), holiday=False) -> dict:
    return dict(
        store_id=store,
        dept_id=dept,
        dt=dt,
        weekly_sales=money(amount),
        isholiday=holiday,
        loaded_at=loaded_at,
    )


def economics_row(store, dt, loaded_at=load(1), **measures) -> dict:
    values = {name: money(value) for name, value in measures.items()}
    return dict(store_id=store, dt=dt, isholiday=False, loaded_at=loaded_at, **values)


def store_row(store, store_type, size, loaded_at=load(1)) -> dict:
    return dict(
        store_id=store, store_type=store_type, store_size=size, loaded_at=loaded_at
    )


def archived_file_rows(
    uploaded_at, folder, file_name, lines, first_line_no=1
) -> list[dict]:
    return [
        dict(
            folder=folder,
            file_name=file_name,
            line_no=line_no,
            line_text=text,
            uploaded_at=uploaded_at,
        )
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def make_sales_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_input_df(spark, "dept_sales", rows)


def make_large_sales_df(
    spark: SparkSession, loaded_at: datetime, amount: int = 1, step: int = 1
) -> DataFrame:
    """Generate sales for every ``step``-th key across 50 stores with sparse ids, 20 departments and 100 weeks."""
    return spark.range(0, LARGE_ROW_COUNT, step, 2).selectExpr(
        "id div 2000 * 5000 AS store_id",
        "id div 100 % 20 AS dept_id",
        f"date_add(DATE '{FIRST_FRIDAY}', int(id % 100 * 7)) AS dt",
        f"CAST({amount} AS decimal(18, 2)) AS weekly_sales",
        "false AS isholiday",
        f"TIMESTAMP_NTZ '{loaded_at}' AS loaded_at",
    )


def make_load_batch(
    spark: SparkSession, sales=(), economics=(), stores=()
) -> LoadBatch:
    tables = {"dept_sales": sales, "store_economics": economics, "store_master": stores}
    return LoadBatch(
        *(make_input_df(spark, table, rows) for table, rows in tables.items())
    )


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def write_landing_files(
    folder: Path, *, stores=None, sales=None, economics=None
) -> str:
    """Write each given list of data lines to a CSV file with a placeholder header."""
    folder.mkdir(parents=True)
    for name, lines in {
        "stores.csv": stores,
        "department.csv": sales,
        "fact.csv": economics,
    }.items():
        if lines is not None:
            (folder / name).write_text(
                "".join(f"{line}\n" for line in ["any,header", *lines]),
                encoding="utf-8",
            )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
