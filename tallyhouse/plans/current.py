"""Current-state sales, economics, stores and holidays, derived from the latest raw load for each key.

These match the active fact versions and the dimensions, but read only the columns a report needs. After
deduplication, each (store, department) series and each store's economics have one row per date, so the size of any
window or array over them is bounded by the number of dates, regardless of store size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rows import all_not_null
from tallyhouse.operators.dedup import deduplicate_to_latest
from tallyhouse.operators.placement import repartition_by_keys
from tallyhouse.plans.dimensions import build_date_rows
from tallyhouse.schemas import ECONOMICS_KEY, SALES_KEY, SERIES_KEY, STORE_KEY
from tallyhouse.sources.loads import read_economics, read_sales, read_stores


def current_sales(sales: DataFrame) -> DataFrame:
    """Return each non-null key's latest ``loaded_at`` and its maximum ``weekly_sales`` in that load (may be null).

    The result is partitioned by series, so windows and aggregations over a series need no further shuffle.
    """
    keyed = sales.where(all_not_null(SALES_KEY)).select(
        *SALES_KEY, "weekly_sales", "loaded_at"
    )
    return deduplicate_to_latest(repartition_by_keys(keyed, SERIES_KEY), SALES_KEY)


def current_amounts(sales: DataFrame) -> DataFrame:
    """Return the rows of :func:`current_sales` with a non-null ``weekly_sales``."""
    return current_sales(sales).where(F.col("weekly_sales").isNotNull())


def current_economics(economics: DataFrame) -> DataFrame:
    """Return the maximum of each economic measure per store and date, from the latest load containing that key."""
    return deduplicate_to_latest(economics.drop("isholiday"), ECONOMICS_KEY).drop(
        "loaded_at"
    )


def current_stores(stores: DataFrame) -> DataFrame:
    """Return the maximum type and size per store, from the latest load containing that store."""
    return deduplicate_to_latest(stores, STORE_KEY).drop("loaded_at")


def holiday_calendar(sales: DataFrame) -> DataFrame:
    """Return one row per ``dt`` with the date dimension's ``isholiday`` flag."""
    return build_date_rows(sales).select(F.col("date").alias("dt"), "isholiday")


def store_weeks(amounts: DataFrame) -> DataFrame:
    """Sum ``weekly_sales`` into ``total_sales`` per store and date."""
    return amounts.groupBy(*ECONOMICS_KEY).agg(
        F.sum("weekly_sales").alias("total_sales")
    )


@dataclass(frozen=True)
class CurrentTables:
    """Current-state tables for a data directory. Each property reads only the raw table it depends on."""

    spark: SparkSession
    data_dir: str

    @property
    def amounts(self) -> DataFrame:
        return current_amounts(read_sales(self.spark, self.data_dir))

    @property
    def holidays(self) -> DataFrame:
        return holiday_calendar(read_sales(self.spark, self.data_dir))

    @property
    def economics(self) -> DataFrame:
        return current_economics(read_economics(self.spark, self.data_dir))

    @property
    def stores(self) -> DataFrame:
        return current_stores(read_stores(self.spark, self.data_dir))
