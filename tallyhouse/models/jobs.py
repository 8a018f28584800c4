"""Job entry points that run the models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import (
    effects,
    imputation,
    peers,
    sales_index,
    segments,
    series_fits,
)
from tallyhouse.models.forecast import SeasonalForecast
from tallyhouse.plans.current import CurrentTables
from tallyhouse.schemas import SALES_KEY
from tallyhouse.session import create_work_folder
from tallyhouse.sources.loads import read_sales

TRAIN_THROUGH = date(2023, 9, 29)


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear sales trend to each store-department series.

    Returns one row per series, with the weekly slope and the intercept at its first date.
    """
    return series_fits.fit_linear_trends(CurrentTables(spark, data_dir).amounts)


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store-department series four weeks ahead with Holt exponential smoothing (level and trend).

    Returns one row per series. Each observation counts as one time step, regardless of gaps between dates.
    """
    return series_fits.apply_holt_smoothing(CurrentTables(spark, data_dir).amounts)


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive (previous week) and seasonal naive (same week last year) forecasts.

    Returns one row per department, as a baseline for evaluating other forecasts.
    """
    return series_fits.backtest_naive_forecasts(CurrentTables(spark, data_dir).amounts)


def sales_forecast_model(
    spark: SparkSession,
    data_dir: str,
    train_through: date = TRAIN_THROUGH,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit and save a model on data up to and including ``train_through``, then forecast the holdout period.

    Returns one row per holdout key with its ``actual_sales``, which the model does not use.
    """
    sales = CurrentTables(spark, data_dir).amounts
    is_training = F.col("dt") <= train_through
    model = SeasonalForecast.fit(
        sales.where(is_training),
        model_folder or create_work_folder(spark, "forecast_model"),
    )
    return model.predict(
        sales.where(~is_training).selectExpr(*SALES_KEY, "weekly_sales AS actual_sales")
    )


def mix_adjusted_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly sales index adjusted for the mix of reporting stores and departments.

    Returns one row per date, where a value near 1 is a typical week. Only positive sales are included.
    """
    return sales_index.compute_mix_adjusted_index(
        CurrentTables(spark, data_dir).amounts
    )


def sales_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the effects of weather, fuel, prices, unemployment, markdowns and holidays on sales.

    Returns one row per feature, with its effect on log sales within a store-department series.
    """
    tables = CurrentTables(spark, data_dir)
    return effects.fit_sales_regression(
        tables.amounts, tables.economics, tables.holidays
    )


def markdown_causal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal sales uplift from markdowns, controlling for holidays, seasonality and store size.

    Returns one row per department, with the effect, its standard error and the incremental sales per unit of spend.
    """
    tables = CurrentTables(spark, data_dir)
    return effects.estimate_markdown_uplift(
        tables.amounts, tables.economics, tables.stores
    )


def economics_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing economic factors for every store-week with sales.

    Returns one row per store and date. Values are forward-filled for at most 13 weeks and never backfilled.
    """
    return imputation.forward_fill_factors(
        read_sales(spark, data_dir), CurrentTables(spark, data_dir).economics
    )


def markdown_imputation(
    spark: SparkSession, data_dir: str, train_through: date = TRAIN_THROUGH
) -> DataFrame:
    """Impute the main markdown where it is missing, and predict known values after the training period for validation.

    Returns one row for each such store-week that reports at least one other markdown.
    """
    return imputation.estimate_main_markdown(
        CurrentTables(spark, data_dir).economics, train_through
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their seasonal sales profiles.

    Returns one row per store with positive sales. ``distance`` measures how atypical the store is for its segment.
    """
    return segments.segment_stores(
        segments.build_seasonal_profiles(CurrentTables(spark, data_dir).amounts)
    )


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each store by department mix.

    Returns one row per store and peer. The search is validated on a sample, and each ``similarity`` is exact.
    """
    return peers.find_peers(CurrentTables(spark, data_dir).amounts)
