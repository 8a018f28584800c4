"""Point-in-time monthly KPIs as of each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import sales_month
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.rows import all_not_null
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.totals import load_times_array, sum_counters
from tallyhouse.schemas import SALES_KEY, TOTAL_TYPE

MONTH_AND_LOAD = ["sales_month", "loaded_at"]


def compute_monthly_kpis_by_load(sales: DataFrame) -> DataFrame:
    """Compute each month's KPIs as of each load.

    Each load's effect on a month is computed once as a delta, and only this small set of deltas is carried
    forward. This avoids replicating the fact rows for every load.
    """
    key_window = Window.partitionBy(*SALES_KEY).orderBy("loaded_at")
    amount = F.col("weekly_sales")
    previous_amount = F.lag("weekly_sales").over(key_window)
    amount_deltas = deduplicate_per_load(sales.drop("isholiday"), SALES_KEY).select(
        sales_month(),
        "loaded_at",
        (F.row_number().over(key_window) == 1).cast("int").alias("key_count"),
        (
            amount.isNotNull().cast("int") - previous_amount.isNotNull().cast("int")
        ).alias("amounts"),
        (F.zeroifnull(amount) - F.coalesce(previous_amount, F.lit(0))).alias("sales"),
    )
    distinct_count_deltas = [
        _first_seen(sales, "store_id", "store_count"),
        _first_seen(sales, "dept_id", "dept_count"),
    ]
    carried_forward = (
        sum_counters([amount_deltas, *distinct_count_deltas], MONTH_AND_LOAD)
        .withColumn("loads", load_times_array(sales))
        .withColumn("as_of", F.explode("loads"))
        .where(F.col("as_of") >= F.col("loaded_at"))
        .drop("loads", "loaded_at")
    )
    return sum_counters([carried_forward], ["as_of", "sales_month"]).select(
        "as_of",
        "sales_month",
        "key_count",
        F.col("sales").cast(TOTAL_TYPE).alias("total_sales"),
        safe_divide(F.col("sales"), F.col("amounts")).alias("avg_weekly_sales"),
        "store_count",
        "dept_count",
    )


def _first_seen(sales: DataFrame, id_column: str, count_column: str) -> DataFrame:
    grouped = sales.where(all_not_null(SALES_KEY)).groupBy(sales_month(), id_column)
    return grouped.agg(F.min("loaded_at").alias("loaded_at")).select(
        *MONTH_AND_LOAD, F.lit(1).alias(count_column)
    )
