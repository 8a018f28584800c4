"""Relationships between sales and economic factors: temperature, fuel price, CPI and unemployment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.functions.series import DAYS_PER_WEEK, lag_by_days
from tallyhouse.functions.stats import correlation
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import aggregate_with_grand_total
from tallyhouse.plans.current import store_weeks
from tallyhouse.schemas import ECONOMICS_KEY, FACTORS, STORE_KEY

BAND_WIDTHS = {
    "temperature": Decimal(10),
    "fuel_price": Decimal("0.25"),
    "cpi": Decimal(10),
    "unemployment": Decimal(1),
}
LAG_WEEKS = (0, 1, 2, 4, 8, 13)
LAGGED_MIN_PAIRS = 13


def join_factors_by_load(amounts: DataFrame, economics_loads: DataFrame) -> DataFrame:
    """Join each sales row to the economic factors from the same load, matching the fact table."""
    join_keys = [*ECONOMICS_KEY, "loaded_at"]
    return lookup(
        amounts,
        deduplicate_per_load(economics_loads, ECONOMICS_KEY).select(
            *join_keys, *_factors_as_doubles()
        ),
        join_keys,
    )


def compute_factor_correlations(amounts_with_factors: DataFrame) -> DataFrame:
    """Correlate sales with each factor, per department and chain-wide (null ``dept_id``)."""
    observations = amounts_with_factors.withColumn(
        "sales", F.col("weekly_sales").cast("double")
    )
    agg_exprs = [_correlate(name, F.col(name)) for name in FACTORS]
    return aggregate_with_grand_total(observations, "dept_id", agg_exprs).select(
        "dept_id", explode_structs(map(F.col, FACTORS))
    )


def compute_lagged_correlations(amounts: DataFrame, economics: DataFrame) -> DataFrame:
    """Correlate each store's weekly sales with its economic factors at each lag in ``LAG_WEEKS``."""
    totals = store_weeks(amounts).select(
        *ECONOMICS_KEY, F.col("total_sales").cast("double").alias("sales")
    )
    factors = economics.select(
        *ECONOMICS_KEY, F.struct(*_factors_as_doubles()).alias("factors")
    )
    with_lags = totals.join(factors, ECONOMICS_KEY, "full").withColumns(
        {
            f"lag_{weeks}": lag_by_days("factors", weeks * DAYS_PER_WEEK, STORE_KEY)
            for weeks in LAG_WEEKS
        }
    )
    unpivoted_lags = explode_structs(
        make_struct(lag_weeks=weeks, earlier=F.col(f"lag_{weeks}"))
        for weeks in LAG_WEEKS
    )
    return (
        with_lags.where(F.col("sales").isNotNull())
        .select("store_id", "sales", unpivoted_lags)
        .groupBy("store_id", "lag_weeks")
        .agg(*(_correlate(name, F.col(f"earlier.{name}")) for name in FACTORS))
        .select("store_id", "lag_weeks", explode_structs(map(F.col, FACTORS)))
        .where(F.col("pair_count") >= LAGGED_MIN_PAIRS)
        .select("store_id", "factor", "lag_weeks", "pair_count", "correlation")
    )


def aggregate_sales_by_band(amounts: DataFrame, economics: DataFrame) -> DataFrame:
    """Aggregate sales by factor band. Factors are store-level, so departments are summed before the join."""
    store_weeks = amounts.groupBy(*ECONOMICS_KEY).agg(
        F.count("*").alias("rows"), F.sum("weekly_sales").alias("sales")
    )
    bands = explode_structs(
        make_struct(
            factor=name,
            band_start=(F.floor(F.col(name) / width) * width).cast("decimal(12,2)"),
        )
        for name, width in BAND_WIDTHS.items()
    )
    return (
        store_weeks.join(economics, ECONOMICS_KEY)
        .select("store_id", "rows", "sales", bands)
        .where(F.col("band_start").isNotNull())
        .groupBy("factor", "band_start")
        .agg(
            F.sum("rows").alias("row_count"),
            total("sales").alias("total_sales"),
            safe_divide(F.sum("sales"), F.sum("rows")).alias("avg_weekly_sales"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )


def _factors_as_doubles() -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in FACTORS]


def _correlate(name: str, factor: Column) -> Column:
    return make_struct(
        factor=name,
        pair_count=F.count(factor),
        correlation=correlation(F.col("sales"), factor),
    ).alias(name)
