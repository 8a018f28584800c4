"""Reports on restated, late-arriving and withdrawn sales records. Each reads the full load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.dates import sales_month
from tallyhouse.functions.money import total
from tallyhouse.functions.rows import all_not_null
from tallyhouse.functions.series import DAYS_PER_WEEK, lag_by_days
from tallyhouse.operators.dedup import earliest_value, latest_value
from tallyhouse.operators.joins import join_calendar
from tallyhouse.schemas import SALES_KEY, SERIES_KEY


def compute_restatements(sales: DataFrame) -> DataFrame:
    """Compute the change between originally reported and current sales, per store and month."""
    key_history = _group_by_sales_key(sales).agg(
        earliest_value("weekly_sales").alias("first"),
        latest_value("weekly_sales").alias("current"),
    )
    change = F.zeroifnull("current") - F.zeroifnull("first")
    return key_history.groupBy("store_id", sales_month()).agg(
        F.count("*").alias("key_count"),
        F.count_if(~F.col("first").eqNullSafe(F.col("current"))).alias("restated_keys"),
        total("first").alias("first_sales"),
        total("current").alias("current_sales"),
        total(change).alias("net_change"),
        total(F.abs(change)).alias("gross_change"),
    )


def find_late_arrivals(sales: DataFrame) -> DataFrame:
    """Summarize keys that first arrived after the earliest load containing their date, per store and load."""
    first_arrivals = _group_by_sales_key(sales).agg(
        F.min("loaded_at").alias("arrived_at"),
        earliest_value("weekly_sales").alias("amount"),
    )
    due_times = (
        sales.where(all_not_null(SALES_KEY))
        .groupBy("dt")
        .agg(F.min("loaded_at").alias("due_at"))
    )
    return (
        join_calendar(first_arrivals, due_times)
        .where(F.col("arrived_at") > F.col("due_at"))
        .groupBy("store_id", "arrived_at")
        .agg(
            F.count("*").alias("late_keys"),
            total("amount").alias("late_sales"),
            F.min("dt").alias("oldest_dt"),
            F.max(F.datediff("arrived_at", "due_at")).alias("max_days_late"),
        )
    )


def find_withdrawn_keys(sales: DataFrame) -> DataFrame:
    """Find keys missing from a later load that contains both adjacent weeks of the same series."""
    key_history = _group_by_sales_key(sales).agg(
        F.collect_set("loaded_at").alias("loads"),
        F.max("loaded_at").alias("last_seen_at"),
        latest_value("weekly_sales").alias("active_sales"),
    )
    with_adjacent_weeks = key_history.withColumns(
        {
            "before": lag_by_days("loads", DAYS_PER_WEEK, SERIES_KEY),
            "after": lag_by_days("loads", -DAYS_PER_WEEK, SERIES_KEY),
        }
    )
    missed_loads = F.filter(
        F.array_intersect("before", "after"),
        lambda loaded_at: loaded_at > F.col("last_seen_at"),
    )
    candidates = with_adjacent_weeks.select(
        *SALES_KEY,
        "last_seen_at",
        F.array_min(missed_loads).alias("missed_at"),
        "active_sales",
    )
    return candidates.where(F.col("missed_at").isNotNull())


def _group_by_sales_key(sales: DataFrame) -> GroupedData:
    return sales.where(all_not_null(SALES_KEY)).groupBy(*SALES_KEY)
