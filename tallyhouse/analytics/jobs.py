"""Analytics jobs that build reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    comovement,
    economy,
    growth,
    holidays,
    rankings,
    revisions,
    summaries,
    weekly_series,
)
from tallyhouse.plans.current import CurrentTables
from tallyhouse.session import create_work_folder
from tallyhouse.sources.loads import read_economics, read_sales
from tallyhouse.sources.tables import Table


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in holiday and regular weeks, chain-wide and per department.

    The chain-wide row has a null department. ``lift`` is the holiday average divided by the regular average.
    """
    tables = CurrentTables(spark, data_dir)
    return holidays.compute_holiday_lift(tables.amounts, tables.holidays)


def holiday_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales before and after each holiday with a baseline from the same store departments.

    One row per holiday and week offset (-2 to +2), indexed to the third week before the holiday.
    """
    tables = CurrentTables(spark, data_dir)
    return holidays.compute_event_windows(tables.amounts, tables.holidays)


def markdown_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's sales in weeks with and without each markdown type.

    One row per department, markdown type and holiday flag, since holidays lift sales independently of markdowns.
    """
    tables = CurrentTables(spark, data_dir)
    return holidays.compute_markdown_lift(
        tables.amounts, tables.economics, tables.holidays
    )


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sales chain-wide and within their store type, with sales per unit of floor area.

    One row per store that has sales. Stores with equal sales share a rank.
    """
    tables = CurrentTables(spark, data_dir)
    return rankings.rank_stores(tables.amounts, tables.stores)


def top_departments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top three departments by yearly sales, with their share of store sales.

    Up to three rows per store and year. Ties are broken by ascending department id.
    """
    return rankings.get_top_departments(CurrentTables(spark, data_dir).amounts)


def sales_pareto_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify store departments as A, B or C by their cumulative share of chain sales.

    Class A covers the first 80% of sales and B the next 15%. Store departments without a positive total are excluded.
    """
    return rankings.assign_pareto_classes(CurrentTables(spark, data_dir).amounts)


def department_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store department's yearly sales with the same department in stores of the same type.

    One row per store, department and year, with the exact peer median and the percentile rank in the peer group.
    """
    tables = CurrentTables(spark, data_dir)
    return rankings.compute_peer_benchmark(tables.amounts, tables.stores)


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's week-over-week and year-over-year sales growth.

    One row per store and date. A year is 52 weeks, and growth is null unless the prior total is positive.
    """
    return growth.compute_weekly_growth(CurrentTables(spark, data_dir).amounts)


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly same-store sales growth by store type, excluding the effect of openings and closures.

    One row per month and store type, using only store-weeks that also had sales 52 weeks earlier.
    """
    tables = CurrentTables(spark, data_dir)
    return growth.compute_same_store_growth(tables.amounts, tables.stores)


def sales_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's yearly sales change into new, dropped, growing and shrinking departments.

    One row per store and year. Prior-year sales plus the four components equal current-year sales.
    """
    return growth.compute_growth_bridge(CurrentTables(spark, data_dir).amounts)


def store_opening_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track first-year sales for new stores, grouped into cohorts by opening quarter.

    One row per opening quarter and store age in weeks. Stores with sales in the data's first four weeks are excluded.
    """
    return growth.compute_opening_ramp(CurrentTables(spark, data_dir).amounts)


def sales_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each store department's weekly sales series.

    One row per gap, with the dates on either side. Null sales count as missing; zero sales do not.
    """
    return weekly_series.find_gaps(CurrentTables(spark, data_dir).amounts)


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each store department's weekly sales, such as data entry errors.

    One row per amount more than six median absolute deviations from the median, for series of at least 13 weeks.
    """
    return weekly_series.find_outliers(CurrentTables(spark, data_dir).amounts)


def moving_and_ytd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and year-to-date sales for every store and department.

    One row per weekly amount. The windows span 4 and 13 calendar weeks, regardless of missing weeks.
    """
    return weekly_series.compute_rolling_metrics(CurrentTables(spark, data_dir).amounts)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's seasonal index by week of the year.

    One row per department and ISO week, where 1 is a typical week. Series with less than a year of data are excluded.
    """
    return weekly_series.compute_seasonal_profile(
        CurrentTables(spark, data_dir).amounts
    )


def sales_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store departments whose sales declined for four or more consecutive weeks.

    One row per streak, with the amounts before and after it. A missing week or an unchanged amount ends a streak.
    """
    return weekly_series.find_decline_streaks(CurrentTables(spark, data_dir).amounts)


def department_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-store sales correlations between departments present in multiple stores.

    One row per department pair with at least 26 overlapping store-weeks.
    """
    return comovement.compute_department_correlations(
        CurrentTables(spark, data_dir).amounts
    )


def economic_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weekly sales with each economic factor, chain-wide and per department.

    Chain-wide rows have a null department. The correlation is null if either variable is constant.
    """
    amounts = economy.join_factors_by_load(
        CurrentTables(spark, data_dir).amounts, read_economics(spark, data_dir)
    )
    return economy.compute_factor_correlations(amounts)


def lagged_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store's sales with lagged economic factors.

    One row per store, factor and lag (up to 13 weeks) with at least 13 paired observations.
    """
    tables = CurrentTables(spark, data_dir)
    return economy.compute_lagged_correlations(tables.amounts, tables.economics)


def economic_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average sales per band of each economic factor to expose nonlinear effects.

    One row per factor and band, identified by its lower bound.
    """
    tables = CurrentTables(spark, data_dir)
    return economy.aggregate_sales_by_band(tables.amounts, tables.economics)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's originally reported monthly sales with the current values.

    One row per store and month. Offsetting corrections cancel in ``net_change`` but not in ``gross_change``.
    """
    return revisions.compute_restatements(read_sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of late-arriving sales records by store.

    One row per store and load. A date is due in the first load in which any store reports it.
    """
    return revisions.find_late_arrivals(read_sales(spark, data_dir))


def withdrawn_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys dropped by the source that remain active because the fact table never applies deletes.

    One row per key missing from a later load that contains both the previous and the next week.
    """
    return revisions.find_withdrawn_keys(read_sales(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, table_folder: str | None = None
) -> DataFrame:
    """Persist mergeable monthly sketches and estimate distinct counts per month, per year and overall.

    One row per period. If ``table_folder`` is set, the sketches are appended to those from previous runs.
    """
    table = Table(
        spark,
        table_folder or create_work_folder(spark, "monthly_sketches"),
        summaries.MONTHLY_SKETCH_SCHEMA,
    )
    snapshot = table.current().commit(
        table.stage(summaries.build_monthly_sketches(read_sales(spark, data_dir)))
    )
    return summaries.estimate_distinct_counts(snapshot.read())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of weekly department sales for each month.

    One row per month and percentile. Each value is an amount observed in that month.
    """
    return summaries.estimate_monthly_percentiles(
        CurrentTables(spark, data_dir).amounts
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent store and department ids (heavy hitters) in each load.

    One row per load and id that appears in at least 2% of its rows. These keys are the most likely to cause skew.
    """
    return summaries.find_heavy_hitters(read_sales(spark, data_dir))


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 5% sample of current sales, stratified by store.

    Weighted sums estimate the population totals. The sample is deterministic and includes every store.
    """
    return summaries.stratified_sample(CurrentTables(spark, data_dir).amounts)
