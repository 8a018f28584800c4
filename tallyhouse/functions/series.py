"""Window and array helpers for time series with at most one row per ``dt``. Offsets are in days, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
# Use 52 weeks so that year-over-year comparisons fall on the same weekday.
DAYS_PER_RETAIL_YEAR = 52 * DAYS_PER_WEEK


def window_by_day(partition_by: Sequence[Column | str]) -> WindowSpec:
    """Return a window over each series in date order, with range frames measured in days."""
    return Window.partitionBy(*partition_by).orderBy(F.unix_date("dt"))


def lag_by_days(value: Column | str, days: int, partition_by: Sequence[str]) -> Column:
    """Return the value exactly ``days`` before this row's date (after it if negative), or null if there is none."""
    return F.first(value).over(window_by_day(partition_by).rangeBetween(-days, -days))


def collect_sorted_by_date(column: str) -> Column:
    """Aggregate the column's values into an array sorted by date."""
    return F.sort_array(F.collect_list(F.struct("dt", column)))[column]
