"""Regression estimates of sales drivers within each store-department series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import (
    sum_columns,
    all_not_null,
    explode_structs,
    make_struct,
)
from tallyhouse.functions.series import DAYS_PER_WEEK, lag_by_days
from tallyhouse.operators.joins import join_calendar, lookup
from tallyhouse.operators.least_squares import fit_fixed_effects
from tallyhouse.schemas import (
    ECONOMICS_KEY,
    FACTORS,
    MARKDOWNS,
    SALES_KEY,
    SERIES_KEY,
    STORE_KEY,
)
from tallyhouse.session import materialized

UPLIFT_MIN_STORES = 5
# Clip week-over-week sales ratios to [1/e, e]; larger changes indicate a data entry error or an opening.
MAX_LOG_CHANGE = 1.0


def fit_sales_regression(
    sales: DataFrame, economics: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Regress log sales on the four factors, markdowns in thousands and holidays, with an intercept per series."""
    features = economics.where(all_not_null(FACTORS)).select(
        *ECONOMICS_KEY,
        *(F.col(name).cast("double") for name in FACTORS),
        (_markdown_spend() / 1000).alias("markdown"),
    )
    sales_with_features = lookup(
        sales.where(F.col("weekly_sales") > 0), features, ECONOMICS_KEY, how="inner"
    )
    training_data = join_calendar(sales_with_features, holidays).withColumns(
        {
            "log_sales": F.log("weekly_sales"),
            "holiday": F.col("isholiday").cast("double"),
        }
    )
    fit = fit_fixed_effects(
        training_data, "log_sales", [*FACTORS, "markdown", "holiday"], SERIES_KEY
    )
    results = explode_structs(
        make_struct(
            feature=name,
            coefficient=F.lit(value).cast("double"),
            row_count=F.lit(fit.row_count).cast("bigint"),
        )
        for name, value in fit.coefficients.items()
    )
    return sales.sparkSession.sql("SELECT 1").select(results)


def estimate_markdown_uplift(
    sales: DataFrame, economics: DataFrame, stores: DataFrame
) -> DataFrame:
    """Estimate the sales uplift from markdown spend per department using difference-in-differences.

    Each series' week-over-week change in log sales is regressed on its store's change in spend per square foot.
    Differencing removes store fixed effects, such as size. Demeaning within each department and week removes shared
    effects, such as holidays and seasonality. The estimate is causal to the extent that stores don't time markdowns
    to local demand. A null markdown means unreported, not zero: only markdown types reported in both weeks are
    compared, and week pairs with none in common are excluded.

    ``effect`` is the change in log sales per unit of spend per square foot, with a ``standard_error`` clustered by
    store. ``extra_sales`` is the portion of ``sales`` attributed to the ``markdown_spend`` of these store-weeks.
    Departments with fewer than five comparable stores get a null estimate.
    """
    changes = materialized(_compute_weekly_changes(sales, economics, stores))
    department_week_key = ["dept_id", "dt"]
    mean_changes = changes.groupBy(*department_week_key).agg(
        F.avg("dx").alias("shared_dx"), F.avg("dy").alias("shared_dy")
    )
    x = F.col("dx") - F.col("shared_dx")
    y = F.col("dy") - F.col("shared_dy")
    series_stats = (
        lookup(changes, mean_changes, department_week_key)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(x).alias("weeks"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.sum("sales").alias("sales"),
            F.sum("spend").alias("spend"),
            F.sum(F.col("sales") * F.col("intensity")).alias("exposure"),
        )
    )
    xx = F.col("xx")
    xy = F.col("xy")
    n_clusters = F.count_if(F.col("xx") > 0)
    effect = F.when(n_clusters >= UPLIFT_MIN_STORES, F.sum(xy) / F.sum(xx))
    squared_scores = (
        F.sum(xy * xy) - 2 * effect * F.sum(xy * xx) + effect * effect * F.sum(xx * xx)
    )
    small_sample_factor = F.try_divide(n_clusters, n_clusters - 1)
    extra_sales = effect * F.sum("exposure")
    return series_stats.groupBy("dept_id").agg(
        F.count("*").alias("store_count"),
        F.sum("weeks").alias("week_pairs"),
        effect.alias("effect"),
        F.try_divide(
            F.sqrt(F.abs(squared_scores) * small_sample_factor), F.sum(xx)
        ).alias("standard_error"),
        F.sum("sales").alias("sales"),
        F.sum("spend").alias("markdown_spend"),
        extra_sales.alias("extra_sales"),
        F.try_divide(extra_sales, F.sum("spend")).alias("extra_sales_per_spend"),
    )


def _compute_weekly_changes(
    sales: DataFrame, economics: DataFrame, stores: DataFrame
) -> DataFrame:
    store_sizes = stores.where(F.col("store_size") > 0).select(*STORE_KEY, "store_size")
    markdowns_per_sqft = F.array(
        *(F.col(name).cast("double") / F.col("store_size") for name in MARKDOWNS)
    )
    spend = lookup(economics, store_sizes, STORE_KEY, how="inner").select(
        *ECONOMICS_KEY,
        _markdown_spend().alias("spend"),
        (_markdown_spend() / F.col("store_size")).alias("intensity"),
        markdowns_per_sqft.alias("kinds"),
    )
    positive_sales = sales.select(
        *SALES_KEY, F.col("weekly_sales").cast("double").alias("sales")
    ).where(F.col("sales") > 0)
    week_pairs = lookup(positive_sales, spend, ECONOMICS_KEY, how="inner").withColumn(
        "before", lag_by_days(F.struct("sales", "kinds"), DAYS_PER_WEEK, SERIES_KEY)
    )
    spend_deltas = [
        F.col("kinds")[i] - F.col("before.kinds")[i] for i in range(len(MARKDOWNS))
    ]
    is_comparable = F.coalesce(*spend_deltas).isNotNull()
    log_change = F.log(F.col("sales") / F.col("before.sales"))
    clipped = F.when(
        F.abs(log_change) > MAX_LOG_CHANGE, F.signum(log_change) * MAX_LOG_CHANGE
    ).otherwise(log_change)
    changes = {
        "dx": F.when(is_comparable, sum_columns(map(F.zeroifnull, spend_deltas))),
        "dy": F.when(is_comparable, clipped),
    }
    return week_pairs.withColumns(changes).drop("before", "kinds")


def _markdown_spend() -> Column:
    return sum_columns(F.zeroifnull(name) for name in MARKDOWNS).cast("double")
