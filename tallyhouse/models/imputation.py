"""Impute economic factors and markdowns that are missing from the source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rows import sum_columns, all_not_null, count_true
from tallyhouse.functions.series import window_by_day
from tallyhouse.schemas import ECONOMICS_KEY, FACTORS, MARKDOWNS, STORE_KEY
from tallyhouse.session import materialized

MAX_FORWARD_FILL_DAYS = 91
MAIN_MARKDOWN, *OTHER_MARKDOWNS = MARKDOWNS


def forward_fill_factors(
    sales: DataFrame, economics: DataFrame, max_days: int = MAX_FORWARD_FILL_DAYS
) -> DataFrame:
    """Forward-fill each factor per store for up to ``max_days``, returning the store-weeks present in ``sales``."""
    sales_weeks = (
        sales.where(all_not_null(ECONOMICS_KEY))
        .select(*ECONOMICS_KEY)
        .distinct()
        .withColumn("sells", F.lit(True))
    )
    running_window = window_by_day(STORE_KEY).rowsBetween(Window.unboundedPreceding, 0)
    filled_cols, imputed_flags = [], []
    for name in FACTORS:
        age_days = F.datediff(
            "dt",
            F.max(F.when(F.col(name).isNotNull(), F.col("dt"))).over(running_window),
        )
        filled_cols.append(
            F.when(
                age_days <= max_days,
                F.last(name, ignorenulls=True).over(running_window),
            ).alias(name)
        )
        imputed_flags.append(age_days.between(1, max_days))
    timeline = sales_weeks.join(economics, ECONOMICS_KEY, "full")
    filled = timeline.select(
        *ECONOMICS_KEY,
        *filled_cols,
        count_true(imputed_flags).alias("carried_count"),
        "sells",
    )
    return filled.where("sells").drop("sells")


def estimate_main_markdown(economics: DataFrame, train_through: date) -> DataFrame:
    """Estimate ``markdown1`` for store-weeks outside the training set that report at least one other markdown.

    A store's markdowns are correlated from week to week. On a log scale, the estimate is the store's baseline
    ``markdown1`` plus a slope times that week's mean deviation of the other markdowns from their store averages.
    A separate slope is fitted for each number of available predictors. Stores without training data fall back to the
    chain-wide average ratio between ``markdown1`` and each other markdown.
    """
    is_training = (F.col("dt") <= train_through) & F.col(MAIN_MARKDOWN).isNotNull()
    training_target = F.when(is_training, F.log(MAIN_MARKDOWN))
    store_window = Window.partitionBy(*STORE_KEY)
    log_deviations = [
        F.log(name) - F.avg(F.log(name)).over(store_window) for name in OTHER_MARKDOWNS
    ]
    mean_deviation = F.col("swing")
    target = F.col("target")
    features = materialized(
        economics.dropna(how="all", subset=OTHER_MARKDOWNS)
        .select(
            *ECONOMICS_KEY,
            *MARKDOWNS,
            training_target.alias("target"),
            _mean_ignoring_nulls(log_deviations).alias("swing"),
        )
        .withColumn("signals", count_true(F.col(name) > 0 for name in OTHER_MARKDOWNS))
        .withColumn(
            "usual", F.avg(target - F.zeroifnull(mean_deviation)).over(store_window)
        )
    )

    def fit_slope(n_predictors: int) -> Column:
        x = F.when(
            target.isNotNull() & (F.col("signals") == n_predictors), mean_deviation
        )
        return F.sum(x * (target - F.col("usual"))) / (F.sum(x * x) + 1)

    chain_params = features.agg(
        F.struct(
            F.array(
                *(fit_slope(n_predictors) for n_predictors in range(len(MARKDOWNS)))
            ).alias("slopes"),
            *(F.avg(target - F.log(name)).alias(name) for name in OTHER_MARKDOWNS),
            F.avg(target).alias("usual"),
        )
    )
    store_estimate = F.col("usual") + F.zeroifnull(
        F.get("chain.slopes", "signals") * mean_deviation
    )
    ratio_estimate = _mean_ignoring_nulls(
        [F.log(name) + F.col(f"chain.{name}") for name in OTHER_MARKDOWNS]
    )
    estimate = F.zeroifnull(
        F.exp(F.coalesce(store_estimate, ratio_estimate, "chain.usual"))
    )
    held_out = features.where(~is_training).withColumn("chain", chain_params.scalar())
    return held_out.select(*ECONOMICS_KEY, MAIN_MARKDOWN, estimate.alias("estimate"))


def _mean_ignoring_nulls(columns: list[Column]) -> Column:
    non_null_count = count_true(column.isNotNull() for column in columns)
    return F.try_divide(
        sum_columns(F.coalesce(column, F.lit(0.0)) for column in columns),
        non_null_count,
    )
