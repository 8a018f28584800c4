"""The dashboard's headline figures and its chart, computed where the rows are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import format_currency, safe_divide, total
from tallyhouse.schemas import SERIES_KEY

KPI_COLUMNS = ["total_sales", "avg_weekly_sales", "store_count", "dept_count"]


def to_dashboard_dataset(sales: DataFrame) -> DataFrame:
    """Rows with the raw sales columns under the names of the dashboard's dataset."""
    return sales.withColumnsRenamed(
        {"dt": "sales_date", "weekly_sales": "store_weekly_sales"}
    )


def compute_kpis(dataset: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count, total sales, average weekly sales, stores and departments, overall or per group."""
    return aggregate_by_series(dataset, by).groupBy(*by).agg(*_kpi_aggregates())


def compute_kpi_cube(summed_weeks: DataFrame, by: Sequence[str]) -> DataFrame:
    """From :func:`sum_weeks`, the figures for every subset of ``by``; ``rolled_up`` has a bit per column left out."""
    cube = summed_weeks.cube(*by).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *_kpi_aggregates()
    )
    return cube.select("rolled_up", *by, "row_count", *KPI_COLUMNS)


def build_kpi_panel(dataset: DataFrame) -> DataFrame:
    """One row with the four headline figures and the texts that show the two amounts."""
    return compute_kpis(dataset).select(
        *KPI_COLUMNS,
        format_currency(F.col("total_sales")).alias("total_sales_text"),
        format_currency(F.col("avg_weekly_sales")).alias("avg_sales_text"),
    )


def compute_sales_trend(dataset: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total sales of each date, in date order, overall or per group."""
    key = [*by, "sales_date"]
    return (
        dataset.groupBy(*key)
        .agg(total("store_weekly_sales").alias("total_sales"))
        .orderBy(*key)
    )


def compute_kpis_and_trend(
    dataset: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """The headline figures overall (``panel`` kpis) and per date (trend), from one read of the dataset.

    With ``by``, that is per group, and every row of ``groups`` gets a kpis row even if the dataset has none for it.
    Distinct ids are counted exactly, as bits in words of 64, so that neighbouring ids share a row of the shuffle.
    """
    groups = (
        dataset.sparkSession.range(1, numPartitions=1) if groups is None else groups
    )
    rows = dataset.select(
        *by, "sales_date", *SERIES_KEY, F.col("store_weekly_sales").alias("sales")
    )
    padded = rows.withColumn("rows", F.lit(1)).unionByName(
        groups.select(*by), allowMissingColumns=True
    )
    ids = padded.selectExpr(
        "*", "stack(2, true, store_id, false, dept_id) AS (is_store, id)"
    )
    bits = ids.selectExpr(
        "*", "shiftright(id, 6) AS word", "shiftleft(1L, int(id & 63)) AS bit"
    )
    overall = [*by, "is_store", "word"]
    is_store = F.col("is_store")
    words = bits.groupingSets(
        [overall, [*overall, "sales_date"]], *overall, "sales_date"
    ).agg(
        F.when(F.grouping("sales_date") == 1, "kpis").otherwise("trend").alias("panel"),
        F.bit_count(F.bit_or("bit")).alias("ids"),
        F.count("rows").alias("rows"),
        F.count("sales").alias("amounts"),
        F.sum("sales").alias("sales"),
    )
    # Every row was counted with its store and again with its department.
    once = words.withColumns(
        {name: F.when(is_store, F.col(name)) for name in ("rows", "amounts", "sales")}
    )
    panels = once.groupBy(*by, "panel", "sales_date").agg(
        *_sales_aggregates(),
        F.zeroifnull(F.sum(F.when(is_store, F.col("ids")))).alias("store_count"),
        F.zeroifnull(F.sum(F.when(~is_store, F.col("ids")))).alias("dept_count"),
    )
    shown = panels.where("panel = 'kpis' OR sales_date IS NOT NULL")
    return shown.select(*by, "panel", "sales_date", "row_count", *KPI_COLUMNS)


def aggregate_by_series(dataset: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per series and group. Distinct counts and cubes copy their input many times, so they start here."""
    return dataset.groupBy(*dict.fromkeys([*by, *SERIES_KEY])).agg(
        F.count("*").alias("rows"),
        F.count("store_weekly_sales").alias("amounts"),
        F.sum("store_weekly_sales").alias("sales"),
    )


def _kpi_aggregates() -> list[Column]:
    counts = [
        F.count_distinct("store_id").alias("store_count"),
        F.count_distinct("dept_id").alias("dept_count"),
    ]
    return [*_sales_aggregates(), *counts]


def _sales_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        total("sales").alias("total_sales"),
        safe_divide(F.sum("sales"), F.sum("amounts")).alias("avg_weekly_sales"),
    ]
