"""Time-series analytics on the weekly sales of each store department.

A series has one amount per date, so it stays small regardless of store or department size, and each function needs a
single shuffle on the series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.series import DAYS_PER_WEEK, window_by_day
from tallyhouse.functions.stats import median_of_sorted
from tallyhouse.schemas import SALES_KEY, SERIES_KEY

OUTLIER_MIN_WEEKS = 13
OUTLIER_DEVIATIONS = 6
SEASONAL_MIN_WEEKS = 52
STREAK_MIN_DECLINES = 4


def find_gaps(sales: DataFrame) -> DataFrame:
    """Find gaps of one or more whole weeks between consecutive dates in each series."""
    previous_date = F.lag("dt").over(window_by_day(SERIES_KEY))
    date_pairs = sales.select(
        *SERIES_KEY,
        previous_date.alias("last_before"),
        F.col("dt").alias("first_after"),
    )
    missing_weeks = (
        F.floor(F.datediff("first_after", "last_before") / DAYS_PER_WEEK) - 1
    ).cast("int")
    return date_pairs.withColumn("missing_weeks", missing_weeks).where(
        F.col("missing_weeks") > 0
    )


def find_outliers(sales: DataFrame) -> DataFrame:
    """Find amounts more than six median absolute deviations from their series median, using exact decimals."""
    median = F.col("median")
    deviation = F.col("deviation")

    def absolute_deviation(amount: Column) -> Column:
        return F.abs(amount - median)

    series_stats = (
        sales.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("dt", "weekly_sales")).alias("weeks"))
        .where(F.size("weeks") >= OUTLIER_MIN_WEEKS)
        .withColumn("sorted", F.sort_array("weeks.weekly_sales"))
        .withColumn("median", median_of_sorted(F.col("sorted")).cast("decimal(19,3)"))
        .withColumn(
            "distances", F.sort_array(F.transform("sorted", absolute_deviation))
        )
        .withColumn(
            "deviation", median_of_sorted(F.col("distances")).cast("decimal(21,4)")
        )
        .withColumn("limit", F.when(deviation > 0, deviation * OUTLIER_DEVIATIONS))
    )
    outlier_weeks = F.filter(
        "weeks", lambda week: absolute_deviation(week.weekly_sales) > F.col("limit")
    )
    outliers = series_stats.select(
        *SERIES_KEY,
        median,
        deviation,
        F.inline(F.when(F.col("limit").isNotNull(), outlier_weeks)),
    )
    return outliers.select(
        *SALES_KEY,
        "weekly_sales",
        median.cast("double").alias("median_sales"),
        deviation.cast("double").alias("median_deviation"),
        safe_divide(F.col("weekly_sales") - median, deviation).alias("score"),
    )


def compute_rolling_metrics(sales: DataFrame) -> DataFrame:
    """Compute 4- and 13-week moving averages and year-to-date sales. Missing weeks are not treated as 0."""
    # Whole cents sum exactly as doubles, which are much cheaper than decimals in a sliding window frame.
    cents = F.rint(F.col("weekly_sales").cast("double") * 100)
    moving_averages = [
        (
            F.avg("cents").over(
                window_by_day(SERIES_KEY).rangeBetween(1 - weeks * DAYS_PER_WEEK, 0)
            )
            / 100
        ).alias(f"avg_{weeks}_weeks")
        for weeks in (4, 13)
    ]
    with_averages = sales.withColumn("cents", cents).select(
        *SALES_KEY, "weekly_sales", *moving_averages
    )
    return with_averages.withColumn(
        "ytd_sales",
        F.sum("weekly_sales").over(window_by_day([*SERIES_KEY, F.year("dt")])),
    )


def compute_seasonal_profile(sales: DataFrame) -> DataFrame:
    """Compute the seasonal index per department and ISO week, normalized by series mean to weight stores equally."""
    series_window = Window.partitionBy(*SERIES_KEY)
    week_count = F.col("weeks")
    series_total = F.col("sold")
    return (
        sales.withColumns(
            {
                "weeks": F.count("*").over(series_window),
                "sold": F.sum("weekly_sales").over(series_window),
            }
        )
        .where((week_count >= SEASONAL_MIN_WEEKS) & (series_total > 0))
        .groupBy("dept_id", F.weekofyear("dt").alias("week_of_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(safe_divide(F.col("weekly_sales"), series_total) * week_count).alias(
                "seasonal_index"
            ),
        )
    )


def find_decline_streaks(
    sales: DataFrame, min_declines: int = STREAK_MIN_DECLINES
) -> DataFrame:
    """Find streaks of consecutive week-over-week sales declines. Each weekday is evaluated separately."""
    weekday_window = window_by_day([*SERIES_KEY, "weekday"])
    declines = (
        sales.withColumn("weekday", F.weekday("dt"))
        .withColumns(
            {
                "previous_dt": F.lag("dt").over(weekday_window),
                "previous_sales": F.lag("weekly_sales").over(weekday_window),
            }
        )
        .where(
            (F.datediff("dt", "previous_dt") == DAYS_PER_WEEK)
            & (F.col("weekly_sales") < F.col("previous_sales"))
        )
    )
    # Gaps and islands: subtracting row_number weeks maps every row of a streak to the same date.
    streak_key = F.date_sub("dt", F.row_number().over(weekday_window) * DAYS_PER_WEEK)
    streaks = (
        declines.withColumn("streak", streak_key)
        .groupBy(*SERIES_KEY, "weekday", "streak")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").cast("int").alias("weeks"),
            F.max("previous_sales").alias("sales_before"),
            F.min("weekly_sales").alias("sales_after"),
        )
    )
    return streaks.where(F.col("weeks") >= min_declines).drop("weekday", "streak")
