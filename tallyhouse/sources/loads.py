"""Readers for the input tables in a data folder. The three raw tables retain all loads, identified by ``loaded_at``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.session import run_concurrently, materialized

INPUT_TABLES = {
    "dept_sales": schemas.SALES_LOADS,
    "store_economics": schemas.ECONOMICS_LOADS,
    "store_master": schemas.STORE_LOADS,
    "landing_lines": schemas.LANDING_LINES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "store_periods": schemas.STORE_PERIODS,
}


def read_input(
    spark: SparkSession, data_dir: str, table: str, *, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. If ``verify`` is set, validate the file schema against it."""
    path = f"{data_dir}/{table}.parquet"
    if verify:
        return schemas.enforce_schema(spark.read.parquet(path), INPUT_TABLES[table])
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loads of weekly department sales."""
    return read_input(spark, data_dir, "dept_sales")


def read_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loads of weekly store economics."""
    return read_input(spark, data_dir, "store_economics")


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loads of the store master data."""
    return read_input(spark, data_dir, "store_master")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landing files, with one row per line."""
    return read_input(spark, data_dir, "landing_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filter selections submitted by dashboard users."""
    return read_input(spark, data_dir, "dashboard_requests")


def get_run_times(df: DataFrame, column: str = "loaded_at") -> list[datetime]:
    """Return the sorted distinct load or upload times. Collects one value per run, regardless of data volume."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def split_by_load(
    df: DataFrame, column: str = "loaded_at"
) -> dict[datetime, DataFrame]:
    """Split ``df`` into one DataFrame per load, oldest first, scanning the input once.

    Spark can't push a TIMESTAMP_NTZ predicate down to a Parquet scan, so filtering by load would cost a full scan
    per load. The data is materialized with one partition per load instead.
    """
    partitioned_df = materialized(df, column)
    return {
        time: partitioned_df.where(F.col(column) == timestamp_literal(time))
        for time in get_run_times(partitioned_df, column)
    }


@dataclass(frozen=True)
class LoadBatch:
    """The rows of the three raw tables for one or more loads."""

    sales: DataFrame
    economics: DataFrame
    stores: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, verify: bool = False
    ) -> LoadBatch:
        """Read all loads from a data folder."""
        tables = ("dept_sales", "store_economics", "store_master")
        return cls(
            *(read_input(spark, data_dir, table, verify=verify) for table in tables)
        )

    def times(self) -> list[datetime]:
        """Return the sales load times in ascending order."""
        return get_run_times(self.sales)

    def where(self, condition: Column) -> LoadBatch:
        """Filter all three tables by a condition on ``loaded_at``."""
        return LoadBatch(
            self.sales.where(condition),
            self.economics.where(condition),
            self.stores.where(condition),
        )

    def at(self, *load_times: datetime) -> LoadBatch:
        """Select the loads with the given load times."""
        return self.where(loaded_at(*load_times))

    def split(self) -> dict[datetime, LoadBatch]:
        """Split into one batch per sales load, oldest first, scanning each input once; see :func:`split_by_load`."""
        write_tasks = [
            partial(materialized, df, "loaded_at")
            for df in (self.sales, self.economics, self.stores)
        ]
        partitioned_batch = LoadBatch(
            *run_concurrently(self.sales.sparkSession, write_tasks)
        )
        return {time: partitioned_batch.at(time) for time in partitioned_batch.times()}


def loaded_at(*load_times: datetime) -> Column:
    """Return a predicate matching rows whose ``loaded_at`` is one of ``load_times``."""
    return F.col("loaded_at").isin([timestamp_literal(time) for time in load_times])
