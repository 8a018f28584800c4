"""Data quality checks for raw loads, evaluated per load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import total
from tallyhouse.functions.rows import all_not_null, any_of, explode_structs, make_struct
from tallyhouse.functions.stats import disagree
from tallyhouse.operators.placement import Partitioning
from tallyhouse.operators.totals import sum_counters
from tallyhouse.schemas import (
    ECONOMIC_MEASURES,
    ECONOMICS_KEY,
    SALES_KEY,
    STORE_KEY,
    TOTAL_TYPE,
)
from tallyhouse.sources.loads import LoadBatch

RULES = {
    "sales": [
        "null_key",
        "duplicate_key",
        "null_amount",
        "negative_amount",
        "unknown_store",
        "missing_economics",
    ],
    "economics": ["null_key", "duplicate_key"],
    "stores": ["null_key", "duplicate_key", "bad_size"],
}


def build_quality_report(loads: LoadBatch) -> DataFrame:
    """Count checked rows and violations per load and rule.

    Counters are rolled up from sales key to store-week to store, with each table unioned in at its own grain. As a
    result, every table is shuffled once and cross-table rules need no join.
    """
    partitioning = _store_week_partitioning(loads)
    sales = partitioning.place(loads.sales).selectExpr(
        "loaded_at",
        *SALES_KEY,
        "1 AS sales_rows",
        "int(weekly_sales IS NULL) AS sales_null_amount",
        "int(weekly_sales < 0) AS sales_negative_amount",
    )
    economics = partitioning.place(loads.economics).selectExpr(
        "loaded_at", *ECONOMICS_KEY, "1 AS economics_rows"
    )
    stores = loads.stores.selectExpr(
        "loaded_at",
        *STORE_KEY,
        "1 AS stores_rows",
        "int(store_size IS NULL OR store_size < 1) AS stores_bad_size",
    )
    per_key = _count_key_violations([sales], "sales", SALES_KEY)
    per_week = _count_key_violations(
        [per_key.drop("dept_id"), economics], "economics", ECONOMICS_KEY
    ).withColumn(
        "sales_missing_economics", _unmatched_sales_count("economics", ECONOMICS_KEY)
    )
    per_store = _count_key_violations(
        [per_week.drop("dt"), stores], "stores", STORE_KEY
    ).withColumn("sales_unknown_store", _unmatched_sales_count("stores", STORE_KEY))
    rule_results = explode_structs(
        make_struct(
            rule_name=f"{table}_{rule}",
            checked_rows=F.col(f"{table}_rows"),
            violations=F.col(f"{table}_{rule}"),
        )
        for table, rules in RULES.items()
        for rule in rules
    )
    per_load = sum_counters([per_store.drop("store_id")], ["loaded_at"])
    return per_load.select("loaded_at", rule_results).withColumn(
        "passed", F.col("violations") == 0
    )


def _count_key_violations(
    counters: Sequence[DataFrame], table: str, keys: Sequence[str]
) -> DataFrame:
    count = F.col(f"{table}_rows")
    has_key = all_not_null(keys)
    return sum_counters(counters, ["loaded_at", *keys]).withColumns(
        {
            f"{table}_null_key": F.when(~has_key, count),
            f"{table}_duplicate_key": F.when(has_key & (count > 1), count - 1),
        }
    )


def _unmatched_sales_count(table: str, keys: Sequence[str]) -> Column:
    return F.when(
        all_not_null(keys) & (F.col(f"{table}_rows") == 0), F.col("sales_rows")
    )


def find_key_conflicts(loads: LoadBatch) -> DataFrame:
    """Return keys that would be duplicated in the joined fact table, with the row count from each source.

    Join fan-out is computed by multiplying counts; the duplicate rows themselves are never joined.
    """
    partitioning = _store_week_partitioning(loads)
    sales_counts = _count_rows_per_key(
        partitioning.place(loads.sales), "sales", SALES_KEY, ["weekly_sales"]
    )
    values_differ = any_of(
        F.col(f"{source}_differ").eqNullSafe(True)
        for source in ("sales", "economics", "store")
    )
    key_counts = _with_match_counts(sales_counts, loads, partitioning).select(
        "loaded_at",
        F.concat_ws("-", "store_id", "dept_id", date_key("dt")).alias("snapshot_key"),
        "sales_rows",
        "economics_rows",
        "store_rows",
        (F.col("sales_rows") * _fan_out()).alias("joined_rows"),
        values_differ.alias("values_differ"),
    )
    return key_counts.where(F.col("joined_rows") > 1)


def reconcile_layers(loads: LoadBatch) -> DataFrame:
    """Return row counts and sales totals per load for raw, joined, null-key, merged and post-load active rows."""
    partitioning = _store_week_partitioning(loads)
    sales = (
        partitioning.place(loads.sales)
        .groupBy(*SALES_KEY, "loaded_at")
        .agg(
            F.count("*").alias("rows"),
            F.sum("weekly_sales").alias("sales"),
            F.max("weekly_sales").alias("amount"),
        )
    )
    key_window = Window.partitionBy(*SALES_KEY).orderBy("loaded_at")
    amount = F.coalesce("amount", F.lit(0))
    per_key = _with_match_counts(sales, loads, partitioning).withColumns(
        {
            "is_new": F.row_number().over(key_window) == 1,
            "change": amount - F.lag(amount, 1, 0).over(key_window),
        }
    )
    has_key = all_not_null(SALES_KEY)
    row_count = F.col("rows")
    sales_total = F.col("sales")
    per_load = per_key.groupBy("loaded_at").agg(
        F.sum(row_count).alias("raw_rows"),
        total(sales_total).alias("raw_sales"),
        F.sum(row_count * _fan_out()).alias("joined_rows"),
        total(sales_total * _fan_out()).alias("joined_sales"),
        F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_key_rows"),
        total(F.when(~has_key, sales_total)).alias("null_key_sales"),
        F.count_if(has_key).alias("merged_rows"),
        total(F.when(has_key, amount)).alias("merged_sales"),
        F.count_if(has_key & F.col("is_new")).alias("new_keys"),
        total(F.when(has_key, F.col("change"))).alias("change"),
    )
    # An unpartitioned window is safe here because there is only one row per load.
    load_window = Window.orderBy("loaded_at")
    return per_load.withColumns(
        {
            "active_rows": F.sum("new_keys").over(load_window),
            "active_sales": F.sum("change").over(load_window).cast(TOTAL_TYPE),
        }
    ).drop("new_keys", "change")


def _count_rows_per_key(
    df: DataFrame, source: str, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    grouped = df.where(all_not_null(keys)).groupBy(*keys, "loaded_at")
    return grouped.agg(
        F.count("*").alias(f"{source}_rows"),
        any_of(map(disagree, measures)).alias(f"{source}_differ"),
    )


def _store_week_partitioning(loads: LoadBatch) -> Partitioning:
    return Partitioning.of(ECONOMICS_KEY, loads.sales, loads.economics)


def _with_match_counts(
    sales_keys: DataFrame, loads: LoadBatch, partitioning: Partitioning
) -> DataFrame:
    economics = _count_rows_per_key(
        partitioning.place(loads.economics),
        "economics",
        ECONOMICS_KEY,
        ECONOMIC_MEASURES,
    )
    stores = _count_rows_per_key(loads.stores, "store", STORE_KEY, ["store_size"])
    with_economics = partitioning.lookup(
        sales_keys, economics, [*ECONOMICS_KEY, "loaded_at"]
    )
    joined = partitioning.lookup_coarser(
        with_economics, stores, [*STORE_KEY, "loaded_at"], loads.sales
    )
    return joined.fillna(0, ["economics_rows", "store_rows"])


def _fan_out() -> Column:
    return F.greatest("economics_rows", F.lit(1)) * F.greatest("store_rows", F.lit(1))


def find_holiday_conflicts(sales: DataFrame, economics: DataFrame) -> DataFrame:
    """Return each load's dates with conflicting holiday flags, marking holidays set by a minority of sales rows."""
    keys = ["loaded_at", "dt"]
    counters = [
        df.where(F.col("dt").isNotNull()).selectExpr(
            *keys,
            f"int(isholiday) AS {source}_true",
            f"int(NOT isholiday) AS {source}_false",
        )
        for source, df in {"sales": sales, "economics": economics}.items()
    ]
    conflicts = sum_counters(counters, keys).where(
        "sales_true + economics_true > 0 AND sales_false + economics_false > 0"
    )
    return conflicts.withColumn(
        "minority_holiday", F.expr("sales_true > 0 AND sales_true < sales_false")
    )
