"""Sales rankings and peer benchmarks for stores and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import sales_year
from tallyhouse.functions.money import mean, safe_divide, share, total
from tallyhouse.functions.rows import make_struct
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import (
    compute_medians,
    rank_values,
    add_running_totals,
)
from tallyhouse.schemas import SERIES_KEY, STORE_KEY
from tallyhouse.session import materialized

TOP_DEPARTMENTS = 3
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_yearly_totals(amounts: DataFrame) -> DataFrame:
    """Compute ``total_sales`` per store, department and ``sales_year``."""
    return amounts.groupBy(*SERIES_KEY, sales_year()).agg(
        F.sum("weekly_sales").alias("total_sales")
    )


def rank_stores(amounts: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's sales, sales per unit area, and rank in the chain and its store type. Ties share a rank."""
    totals = amounts.groupBy(*STORE_KEY).agg(
        total("weekly_sales").alias("total_sales"),
        mean("weekly_sales").alias("avg_weekly_sales"),
        F.count_distinct("dept_id").alias("dept_count"),
        F.count_distinct("dt").alias("week_count"),
    )
    store_metrics = materialized(
        totals.join(stores, STORE_KEY, "left").select(
            *stores.columns,
            *totals.columns[1:],
            share(F.col("total_sales"), F.col("store_size")).alias("sales_per_size"),
        )
    )
    # Put each store in two groups to compute both ranks in one pass. Null store types compare equal inside a struct.
    rank_groups = [
        make_struct(whole_chain=True, store_type=None),
        make_struct(whole_chain=False, store_type=F.col("store_type")),
    ]
    exploded = store_metrics.withColumn("league", F.explode(F.array(*rank_groups)))
    ranked = lookup(
        exploded,
        rank_values(exploded, "total_sales", ["league"]),
        ["league", "total_sales"],
    )
    rank = F.col("above") + 1
    is_chain_wide = F.col("league.whole_chain")
    return ranked.groupBy(*store_metrics.columns).agg(
        F.max(F.when(is_chain_wide, rank)).alias("chain_rank"),
        F.max(F.when(~is_chain_wide, rank)).alias("type_rank"),
    )


def get_top_departments(amounts: DataFrame, top_n: int = TOP_DEPARTMENTS) -> DataFrame:
    """Return the top N departments per store and year with their sales share, breaking ties by lowest id.

    Filtering on the row number lets Spark keep only each task's top N before the shuffle. Store totals use a
    separate aggregation, because a window would move all of a large store's departments into one partition.
    """
    totals = compute_yearly_totals(amounts)
    store_year_key = ["store_id", "sales_year"]
    dept_rank = F.row_number().over(
        Window.partitionBy(*store_year_key).orderBy(F.desc("total_sales"), "dept_id")
    )
    top_depts = totals.withColumn("dept_rank", dept_rank).where(
        F.col("dept_rank") <= top_n
    )
    store_totals = totals.groupBy(*store_year_key).agg(
        F.sum("total_sales").alias("store_sales")
    )
    sales_share = share(F.col("total_sales"), F.col("store_sales")).alias("sales_share")
    return top_depts.join(store_totals, store_year_key).select(
        *store_year_key, "dept_rank", "dept_id", "total_sales", sales_share
    )


def assign_pareto_classes(amounts: DataFrame) -> DataFrame:
    """Rank store departments with positive sales and assign ABC classes by the cumulative share of preceding rows."""
    totals = amounts.groupBy(*SERIES_KEY).agg(
        F.sum("weekly_sales").alias("total_sales"), F.lit(1).alias("count")
    )
    ranked = add_running_totals(
        totals.where(F.col("total_sales") > 0),
        ["count", "total_sales"],
        [F.desc("total_sales"), *SERIES_KEY],
    )
    running_total = F.col("running_total_sales")
    grand_total = F.col("overall_total_sales")
    preceding_x100 = (running_total - F.col("total_sales")) * 100
    abc_class = F.when(preceding_x100 < grand_total * CLASS_A_PERCENT, "A").when(
        preceding_x100 < grand_total * CLASS_B_PERCENT, "B"
    )
    return ranked.select(
        *SERIES_KEY,
        "total_sales",
        F.col("running_count").alias("sales_rank"),
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_peer_benchmark(amounts: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each store department's yearly sales with the same department and year in stores of the same type."""
    with_store_type = lookup(
        compute_yearly_totals(amounts),
        stores.select(*STORE_KEY, "store_type"),
        STORE_KEY,
        salt_by=["dept_id"],
    )
    totals = materialized(with_store_type).withColumn(
        "peers", F.struct("dept_id", "sales_year", "store_type")
    )
    ranks = rank_values(totals, "total_sales", ["peers"])
    peer_stats = lookup(
        ranks, compute_medians(ranks, "total_sales", ["peers"]), ["peers"]
    )
    peer_count = F.col("below") + F.col("tied") + F.col("above")
    return lookup(totals, peer_stats, ["peers", "total_sales"]).select(
        *SERIES_KEY,
        "sales_year",
        "store_type",
        "total_sales",
        peer_count.alias("peer_count"),
        F.col("median").alias("peer_median"),
        safe_divide(F.col("below"), peer_count - 1).alias("peer_percentile"),
    )
