"""Sales impact of holidays and markdowns. ``holidays`` is the holiday calendar, one row per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, share, total
from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.functions.series import DAYS_PER_WEEK, lag_by_days
from tallyhouse.operators.joins import join_calendar, lookup
from tallyhouse.operators.totals import aggregate_with_grand_total
from tallyhouse.schemas import ECONOMICS_KEY, MARKDOWNS, SERIES_KEY

EVENT_WEEK_OFFSETS = range(-2, 3)
BASELINE_WEEK_OFFSET = -3


def compute_holiday_lift(amounts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the sales lift of holiday over regular weeks, per department and chain-wide (null ``dept_id``)."""
    subtotals = (
        join_calendar(amounts, holidays)
        .groupBy("dept_id", "isholiday")
        .agg(*_count_and_sum())
    )
    conditions = {"holiday": F.col("isholiday"), "regular": ~F.col("isholiday")}
    agg_exprs = [
        *(
            _row_count_where(condition).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ),
        *(
            _sales_where(condition).alias(f"{name}_sales")
            for name, condition in conditions.items()
        ),
        *(
            _mean_where(condition).alias(f"{name}_avg")
            for name, condition in conditions.items()
        ),
    ]
    lift = safe_divide(F.col("holiday_avg"), F.col("regular_avg"))
    return aggregate_with_grand_total(subtotals, "dept_id", agg_exprs).withColumn(
        "lift", lift
    )


def compute_markdown_lift(
    amounts: DataFrame, economics: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare sales in weeks with and without each markdown type, per department and holiday flag.

    Sales are pre-aggregated by markdown flags, so only the subtotals are exploded per markdown type.
    """
    markdown_flags = economics.select(
        *ECONOMICS_KEY,
        *((F.col(name) > 0).eqNullSafe(True).alias(name) for name in MARKDOWNS),
    )
    flagged_sales = join_calendar(
        lookup(amounts, markdown_flags, ECONOMICS_KEY, how="inner"), holidays
    )
    unpivoted_markdowns = explode_structs(
        make_struct(markdown_no=number, promoted=F.col(name))
        for number, name in enumerate(MARKDOWNS, start=1)
    )
    subtotals = (
        flagged_sales.groupBy("dept_id", "isholiday", *MARKDOWNS)
        .agg(*_count_and_sum())
        .select("*", unpivoted_markdowns)
    )
    conditions = {"promoted": F.col("promoted"), "plain": ~F.col("promoted")}
    metrics = subtotals.groupBy("dept_id", "isholiday", "markdown_no").agg(
        *(
            _row_count_where(condition).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ),
        *(
            _mean_where(condition).alias(f"{name}_avg")
            for name, condition in conditions.items()
        ),
    )
    return metrics.withColumn(
        "lift", safe_divide(F.col("promoted_avg"), F.col("plain_avg"))
    )


def compute_event_windows(amounts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare weekly sales around each holiday with the same series' baseline three weeks before the holiday."""
    baselines = {
        f"baseline_{i}": lag_by_days(
            "weekly_sales", DAYS_PER_WEEK * (offset - BASELINE_WEEK_OFFSET), SERIES_KEY
        )
        for i, offset in enumerate(EVENT_WEEK_OFFSETS)
    }
    unpivoted_baselines = explode_structs(
        make_struct(
            holiday_date=F.date_sub("dt", DAYS_PER_WEEK * offset),
            week_offset=offset,
            baseline=F.col(baseline),
        )
        for offset, baseline in zip(EVENT_WEEK_OFFSETS, baselines)
    )
    holiday_dates = holidays.where("isholiday").select(
        F.col("dt").alias("holiday_date")
    )
    window_dates = [
        F.date_add("holiday_date", DAYS_PER_WEEK * offset)
        for offset in (BASELINE_WEEK_OFFSET, *EVENT_WEEK_OFFSETS)
    ]
    window_sales = join_calendar(
        amounts,
        holiday_dates.select(F.explode(F.array(*window_dates)).alias("dt")),
        how="semi",
    )
    with_baseline = (
        window_sales.withColumns(baselines)
        .select("weekly_sales", unpivoted_baselines)
        .where(F.col("baseline").isNotNull())
    )
    event_totals = (
        join_calendar(with_baseline, holiday_dates, "holiday_date")
        .groupBy("holiday_date", "week_offset")
        .agg(
            F.count("*").alias("series_count"),
            total("weekly_sales").alias("total_sales"),
            total("baseline").alias("baseline_sales"),
        )
    )
    return event_totals.withColumn(
        "sales_index", share(F.col("total_sales"), F.col("baseline_sales"))
    )


def _count_and_sum() -> list[Column]:
    return [F.count("*").alias("rows"), F.sum("weekly_sales").alias("sales")]


def _row_count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def _sales_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("sales")))


def _mean_where(condition: Column) -> Column:
    return safe_divide(_sales_where(condition), _row_count_where(condition))
