"""Sums, means, ratios and display formatting for monetary amounts. Sums use exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TOTAL_TYPE

# The dashboard's currency prefix and its placeholder for null values.
CURRENCY_SIGN = "$"
NULL_PLACEHOLDER = "-"


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Average the non-null amounts in a group, using their exact sum so the result is independent of row order."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share(part: Column, base: Column) -> Column:
    """Return ``part / base`` as a double, or null if ``base`` is not positive."""
    return F.when(base > 0, safe_divide(part, base))


def growth(current: Column, prior: Column) -> Column:
    """Return the relative change from ``prior``, or null if ``prior`` is not positive."""
    return share(current - prior, prior)


def format_number(value: Column, decimals: int = 2) -> Column:
    """Format the value with comma thousands separators, rounding half to even."""
    return F.coalesce(_round_and_format(value, decimals), F.lit(NULL_PLACEHOLDER))


def format_currency(value: Column) -> Column:
    """Format the value in whole currency units, such as ``$1,234`` or ``$-5``."""
    return F.coalesce(
        F.concat(F.lit(CURRENCY_SIGN), _round_and_format(value, 0)),
        F.lit(NULL_PLACEHOLDER),
    )


def _round_and_format(value: Column, decimals: int) -> Column:
    return F.format_number(F.bround(value, decimals), decimals)
