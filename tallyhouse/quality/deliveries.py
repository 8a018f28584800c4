"""Store delivery completeness checks and pre-load impact analysis for uploads."""

from __future__ import annotations

from calendar import FRIDAY

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.series import DAYS_PER_WEEK
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.joins import join_calendar
from tallyhouse.operators.totals import union_by_name
from tallyhouse.plans.current import current_sales
from tallyhouse.schemas import SALES_KEY, SERIES_KEY, STORE_KEY
from tallyhouse.session import materialized
from tallyhouse.sources.loads import LoadBatch

WEEK_ENDS_ON = int(FRIDAY)


def find_delivery_gaps(loads: LoadBatch, store_periods: DataFrame) -> DataFrame:
    """Return one row per load, store and ``problem``, with the store's latest sales and economics dates in that load.

    * ``unlisted``: the store has sales or economics but is missing from the store list.
    * ``no_sales``: it is listed or has economics, but has no sales dated on or before the load date.
    * ``sales_behind``: its sales lag the load's latest sales by a week or more.
    * ``economics_behind``: its economics are missing, or lag its sales by a week or more.

    Sales are not expected from a store if none of its ``store_periods`` overlap the load's latest week. A store with no
    period is assumed to be open.
    """
    keys = ["loaded_at", *STORE_KEY]
    deliveries = union_by_name(
        [
            loads.stores.selectExpr(*keys, "true AS listed"),
            loads.sales.selectExpr(
                *keys, "if(dt <= date(loaded_at), dt, NULL) AS last_sales_dt"
            ),
            loads.economics.selectExpr(*keys, "dt AS last_economics_dt"),
        ]
    )
    max_exprs = [
        F.max(name).alias(name) for name in deliveries.columns if name not in keys
    ]
    stores = materialized(
        deliveries.where(F.col("store_id").isNotNull()).groupBy(*keys).agg(*max_exprs)
    )
    sales_dt = F.col("last_sales_dt")
    econ_dt = F.col("last_economics_dt")
    latest_per_load = stores.groupBy("loaded_at").agg(
        F.max(sales_dt).alias("newest_dt")
    )
    with_latest = join_calendar(stores, latest_per_load, "loaded_at")
    is_open = F.greatest(
        "opened_on", F.date_sub("newest_dt", DAYS_PER_WEEK - 1)
    ) <= F.least("closed_on", "newest_dt")
    with_periods = with_latest.where(F.col("newest_dt").isNotNull()).join(
        store_periods.distinct(), STORE_KEY
    )
    open_status = with_periods.groupBy(*keys).agg(F.max(is_open).alias("trades"))
    expects_sales = F.coalesce("trades", F.lit(True))
    checks = {
        "unlisted": F.col("listed").isNull(),
        "no_sales": expects_sales & sales_dt.isNull(),
        "sales_behind": expects_sales
        & (F.datediff("newest_dt", sales_dt) >= DAYS_PER_WEEK),
        "economics_behind": sales_dt.isNotNull()
        & (econ_dt.isNull() | (F.datediff(sales_dt, econ_dt) >= DAYS_PER_WEEK)),
    }
    problem = F.explode(
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )
    )
    return with_latest.join(open_status, keys, "left").select(
        *keys, problem.alias("problem"), sales_dt, econ_dt
    )


def find_off_calendar_sales(
    sales: DataFrame, week_ends_on: int = WEEK_ENDS_ON
) -> DataFrame:
    """Return current sales that are not dated on a week-ending day and so appear as separate weeks.

    ``week_end`` is the nearest week-ending date. ``is_doubled`` is true if the series also has a row on that date.
    """
    offset = (
        F.pmod(
            F.weekday("dt") - week_ends_on + DAYS_PER_WEEK // 2, F.lit(DAYS_PER_WEEK)
        )
        - DAYS_PER_WEEK // 2
    )
    off_calendar = materialized(
        current_sales(sales.where(offset != 0)).withColumn(
            "week_end", F.date_sub("dt", offset)
        )
    )
    on_calendar = _current_sales_for_dates(
        sales, off_calendar.selectExpr("week_end AS dt")
    ).selectExpr(
        *SERIES_KEY,
        "dt AS week_end",
        "weekly_sales AS week_end_sales",
        "true AS is_doubled",
    )
    joined = off_calendar.join(on_calendar, [*SERIES_KEY, "week_end"], "left").fillna(
        False, "is_doubled"
    )
    return joined.select(
        *SALES_KEY, "weekly_sales", "week_end", "week_end_sales", "is_doubled"
    )


def compute_upload_impact(
    uploaded_sales: DataFrame, uploads: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute how each upload would change current sales, without modifying any table.

    ``uploads`` holds the ``upload_accepted`` flag for each ``uploaded_at``. Each upload is compared with the loads in
    ``sales`` and with earlier accepted uploads. A rejected upload changes nothing; its metrics show the impact it would
    have if corrected. An unusually high ``largest_change`` suggests a data entry error, which is cheaper to block than
    to roll back.
    """
    as_loads = uploaded_sales.selectExpr(
        *SALES_KEY, "weekly_sales", "uploaded_at AS loaded_at"
    )
    incoming = materialized(
        deduplicate_per_load(as_loads, SALES_KEY).withColumnRenamed(
            "loaded_at", "uploaded_at"
        )
    )
    existing = (
        _current_sales_for_dates(sales, incoming)
        .drop("loaded_at")
        .withColumn("upload_accepted", F.lit(True))
    )
    combined = join_calendar(incoming, uploads, "uploaded_at").unionByName(
        existing, allowMissingColumns=True
    )
    prior_window = (
        Window.partitionBy(*SALES_KEY)
        .orderBy("uploaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.last(
        F.when(F.col("upload_accepted"), F.struct("weekly_sales")), ignorenulls=True
    ).over(prior_window)
    is_new = F.col("held").isNull()
    is_unchanged = F.col("weekly_sales").eqNullSafe(F.col("held.weekly_sales"))
    change = F.when(
        ~is_new, F.zeroifnull("weekly_sales") - F.zeroifnull("held.weekly_sales")
    )
    return (
        combined.withColumn("held", previous)
        .where(F.col("uploaded_at").isNotNull())
        .groupBy("uploaded_at", "upload_accepted")
        .agg(
            F.count_if(is_new).alias("new_keys"),
            F.count_if(~is_new & ~is_unchanged).alias("changed_keys"),
            F.count_if(~is_new & is_unchanged).alias("unchanged_keys"),
            total(F.when(is_new, F.col("weekly_sales"))).alias("added_sales"),
            total(change).alias("net_change"),
            F.max(F.abs(change)).alias("largest_change"),
        )
    )


def _current_sales_for_dates(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return current sales for the given ``dates``, filtering out all other rows before the shuffle."""
    return current_sales(
        join_calendar(sales, dates.select("dt").distinct(), how="semi")
    )
