"""Simple time series models fitted independently for each store and department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import mean
from tallyhouse.functions.rows import make_struct
from tallyhouse.functions.series import (
    DAYS_PER_RETAIL_YEAR,
    DAYS_PER_WEEK,
    lag_by_days,
    collect_sorted_by_date,
)
from tallyhouse.functions.stats import correlation
from tallyhouse.schemas import SERIES_KEY

LEVEL_GAIN = 0.3
TREND_GAIN = 0.1


def fit_linear_trends(sales: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series' sales against the weeks since its first date."""
    week, amount = F.col("week"), F.col("amount")
    points = sales.withColumns(
        {
            "week": F.unix_date("dt") / DAYS_PER_WEEK,
            "amount": F.col("weekly_sales").cast("double"),
        }
    )
    slope = F.try_divide(F.covar_pop(week, amount), F.var_pop(week))
    return (
        points.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("week_count"),
            F.min("dt").alias("first_dt"),
            slope.alias("slope_per_week"),
            (F.avg(amount) - slope * (F.avg(week) - F.min(week))).alias("intercept"),
            (correlation(week, amount) ** 2).alias("r_squared"),
        )
    )


def apply_holt_smoothing(
    sales: DataFrame, level_gain: float = LEVEL_GAIN, trend_gain: float = TREND_GAIN
) -> DataFrame:
    """Apply Holt's linear smoothing to each series, one update per observation, and forecast four weeks ahead."""

    def update_state(state: Column, amount: Column) -> Column:
        level = level_gain * amount + (1 - level_gain) * (state.level + state.trend)
        return make_struct(
            level=level,
            trend=trend_gain * (level - state.level) + (1 - trend_gain) * state.trend,
        )

    series = (
        sales.withColumn("amount", F.col("weekly_sales").cast("double"))
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("week_count"),
            F.max("dt").alias("last_dt"),
            collect_sorted_by_date("amount").alias("amounts"),
        )
    )
    initial_state = make_struct(level=F.col("amounts")[0], trend=0.0)
    return series.withColumn(
        "final",
        F.aggregate(
            F.slice("amounts", 2, F.size("amounts")), initial_state, update_state
        ),
    ).selectExpr(
        *SERIES_KEY,
        "week_count",
        "last_dt",
        "final.level AS final_level",
        "final.trend AS final_trend",
        "final.level + 4 * final.trend AS forecast_4_weeks",
    )


def backtest_naive_forecasts(sales: DataFrame) -> DataFrame:
    """Compare naive (last week) and seasonal naive (last year) forecast errors per department, on the same keys."""
    lags = {"last_week": DAYS_PER_WEEK, "last_year": DAYS_PER_RETAIL_YEAR}
    errors = sales.withColumns(
        {
            name: lag_by_days("weekly_sales", days, SERIES_KEY) - F.col("weekly_sales")
            for name, days in lags.items()
        }
    ).dropna(subset=list(lags))
    is_seasonal_better = F.sum(F.abs("last_year")) < F.sum(F.abs("last_week"))
    return errors.groupBy("dept_id").agg(
        F.count("*").alias("scored_rows"),
        *(mean(F.abs(name)).alias(f"{name}_mae") for name in lags),
        mean("last_year").alias("last_year_bias"),
        F.when(is_seasonal_better, "last_year").otherwise("last_week").alias("better"),
    )
