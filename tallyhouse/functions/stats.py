"""Statistical functions that return null, never NaN or an error, when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both values are non-null; null if either side is constant.

    Constant inputs are detected with min and max, because rounding can leave a merged variance slightly above zero.
    """
    x = F.when(right.isNotNull(), left.cast("double"))
    y = F.when(left.isNotNull(), right.cast("double"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even. Exact for decimals."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def disagree(column: str) -> Column:
    """Aggregate: whether a group has more than one distinct value, counting null as a value."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )
