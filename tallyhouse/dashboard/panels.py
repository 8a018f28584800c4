"""Registry of dashboard panels, keyed by name. Each panel takes the star schema and the user's filters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import economy, holidays, rankings
from tallyhouse.dashboard import figures, reports
from tallyhouse.dashboard.star import Filters, Star, filter_values
from tallyhouse.schemas import FACTORS

GROUP_BY_COLUMNS = (
    "store_type",
    "store_id",
    "dept_id",
    "sales_year",
    "sales_month",
    "sales_date",
    "isholiday",
)


def kpis(star: Star, filters: Filters) -> DataFrame:
    """Return the four KPIs."""
    return figures.build_kpi_panel(star.dataset(filters, with_store_type=False))


def trend(star: Star, filters: Filters) -> DataFrame:
    """Return total sales per date."""
    return figures.compute_sales_trend(star.dataset(filters, with_store_type=False))


def overview(star: Star, filters: Filters) -> DataFrame:
    """Return the KPIs followed by the sales trend, from a single filtered scan."""
    return figures.compute_kpis_and_trend(
        star.dataset(filters, with_store_type=False)
    ).orderBy("sales_date")


def compute_breakdown(star: Star, filters: Filters, by: Sequence[str]) -> DataFrame:
    """Compute the KPIs grouped by any subset of ``GROUP_BY_COLUMNS``."""
    if unknown_columns := [name for name in by if name not in GROUP_BY_COLUMNS]:
        raise ValueError(
            f"can't group by {', '.join(unknown_columns)}; choose from {', '.join(GROUP_BY_COLUMNS)}"
        )
    period_columns = {
        "sales_year": F.year("sales_date"),
        "sales_month": F.trunc("sales_date", "month"),
    }
    return figures.compute_kpis(
        star.dataset(filters, with_store_type="store_type" in by).withColumns(
            period_columns
        ),
        by,
    )


def holiday_impact(star: Star, filters: Filters) -> DataFrame:
    """Compare sales in holiday and non-holiday weeks."""
    return holidays.compute_holiday_lift(star.amounts(filters), star.holidays())


def store_performance(star: Star, filters: Filters) -> DataFrame:
    """Rank the stores that match the filters."""
    return rankings.rank_stores(star.amounts(filters), star.stores())


def factor_correlations(star: Star, filters: Filters) -> DataFrame:
    """Return the correlation between sales and each economic factor."""
    return economy.compute_factor_correlations(star.amounts(filters, FACTORS))


def choices(star: Star, _: Filters) -> DataFrame:
    """Return the available filter values, regardless of the current selection."""
    return filter_values(star.date_dim(), star.store_dim())


PANELS: dict[str, Callable[[Star, Filters], DataFrame]] = {
    "kpis": kpis,
    "trend": trend,
    "overview": overview,
    "rows": Star.dataset,
    "holidays": holiday_impact,
    "stores": store_performance,
    "store-types": reports.sales_by_store_type,
    "factors": factor_correlations,
    "choices": choices,
}
