"""How sales grow: week on week, year on year, in comparable stores and in new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.rankings import compute_yearly_totals
from tallyhouse.functions.dates import sales_month
from tallyhouse.functions.money import growth, safe_divide, total
from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.functions.series import DAYS_PER_RETAIL_YEAR, DAYS_PER_WEEK, lag_by_days
from tallyhouse.operators.joins import join_calendar, lookup
from tallyhouse.plans.current import store_weeks
from tallyhouse.schemas import SERIES_KEY, STORE_KEY
from tallyhouse.session import materialized

# A store whose sales begin this soon after the data does was probably open before.
OPENING_GRACE_DAYS = 28
RAMP_WEEKS = 52


def compute_weekly_growth(amounts: DataFrame) -> DataFrame:
    """Each store week against the week before and the same week a year earlier; no nearby date stands in."""
    totals = F.col("total_sales")
    priors = {
        "prior_week_sales": lag_by_days(totals, DAYS_PER_WEEK, STORE_KEY),
        "prior_year_sales": lag_by_days(totals, DAYS_PER_RETAIL_YEAR, STORE_KEY),
    }
    rates = {
        f"{span}_growth": growth(totals, F.col(f"prior_{span}_sales"))
        for span in ("week", "year")
    }
    return store_weeks(amounts).withColumns(priors).withColumns(rates)


def compute_same_store_growth(amounts: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly growth by store type over the store weeks that also had sales a year earlier."""
    store_months = (
        compute_weekly_growth(amounts)
        .where(F.col("prior_year_sales").isNotNull())
        .groupBy(*STORE_KEY, sales_month())
        .agg(
            F.sum("total_sales").alias("sales"),
            F.sum("prior_year_sales").alias("prior"),
        )
    )
    return (
        lookup(store_months, stores, STORE_KEY)
        .groupBy("sales_month", "store_type")
        .agg(
            F.count("*").alias("store_count"),
            total("sales").alias("total_sales"),
            total("prior").alias("prior_sales"),
        )
        .withColumn("growth", growth(F.col("total_sales"), F.col("prior_sales")))
    )


def compute_growth_bridge(amounts: DataFrame) -> DataFrame:
    """Each store's change in yearly sales, split into new, dropped, growing and shrinking departments.

    A year is reported if the chain has sales in it and in the year before.
    """
    totals = compute_yearly_totals(amounts)
    year = F.col("sales_year")
    sold = F.col("total_sales")
    both_roles = explode_structs(
        [
            make_struct(sales_year=year, now=sold, before=None),
            make_struct(sales_year=year + 1, now=None, before=sold),
        ]
    )
    roles = totals.select(*SERIES_KEY, both_roles)
    now, before = F.col("now"), F.col("before")
    sides = [F.max(now).alias("now"), F.max(before).alias("before")]
    bridges = (
        roles.groupBy(*SERIES_KEY, "sales_year")
        .agg(*sides)
        .groupBy("store_id", "sales_year")
        .agg(
            total(before).alias("prior_sales"),
            total(F.when(before.isNull(), now)).alias("new_depts"),
            total(F.when(now.isNull(), -before)).alias("dropped_depts"),
            total(F.when(now > before, now - before)).alias("growing_depts"),
            total(F.when(now < before, now - before)).alias("shrinking_depts"),
            total(now).alias("total_sales"),
        )
    )
    bridged_years = (
        roles.groupBy("sales_year").agg(*sides).dropna().select("sales_year")
    )
    return join_calendar(bridges, bridged_years, "sales_year").select(*bridges.columns)


def compute_opening_ramp(amounts: DataFrame) -> DataFrame:
    """New stores by opening quarter, followed week by week through their first year."""
    weeks = materialized(store_weeks(amounts))
    opened = F.col("opened")
    is_new = F.datediff(opened, weeks.agg(F.min("dt")).scalar()) > OPENING_GRACE_DAYS
    ramp = (
        weeks.withColumn("opened", F.min("dt").over(Window.partitionBy(*STORE_KEY)))
        .withColumn(
            "age_weeks", F.floor(F.datediff("dt", opened) / DAYS_PER_WEEK).cast("int")
        )
        .where(is_new & (F.col("age_weeks") < RAMP_WEEKS))
        .groupBy(F.trunc(opened, "quarter").alias("opening_quarter"), "age_weeks")
        .agg(
            F.count_distinct("store_id").alias("store_count"),
            total("total_sales").alias("total_sales"),
        )
    )
    # Every store of a cohort sells in its opening week, so the largest count is the whole cohort.
    return ramp.select(
        "opening_quarter",
        "age_weeks",
        F.max("store_count")
        .over(Window.partitionBy("opening_quarter"))
        .alias("cohort_stores"),
        "store_count",
        "total_sales",
        safe_divide(F.col("total_sales"), F.col("store_count")).alias(
            "avg_store_sales"
        ),
    )
