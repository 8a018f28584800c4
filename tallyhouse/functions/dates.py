"""Date keys, calendar labels and naive timestamps. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end timestamp that reporting tools see on open versions.
END_OF_TIME = datetime(9999, 12, 31)

# SQL equivalent of ``quarter_number``.
QUARTER_OF_DATE_ID = "date_id div 10000 * 4 + (date_id % 10000 - 100) div 300"


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def date_key(date: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key, preserving nulls."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def date_from_key(key: str) -> Column:
    """Convert the yyyymmdd integer in column ``key`` to a date."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), int({key} % 100))"
    )


def sales_month() -> Column:
    """Truncate ``dt`` to the first day of the month."""
    return F.trunc("dt", "month").alias("sales_month")


def sales_year() -> Column:
    """Return the calendar year of ``dt``."""
    return F.year("dt").alias("sales_year")


def quarter_label(date: Column | str) -> Column:
    """Format the date's calendar quarter as a string, such as ``2023Q4``."""
    return F.concat(
        F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string")
    )


def quarter_label_from_key(key: str) -> Column:
    """Return the :func:`quarter_label` for the yyyymmdd integer in column ``key``, without converting it to a date."""
    return F.expr(
        f"concat(string({key} div 10000), 'Q', string(({key} div 100 % 100 + 2) div 3))"
    )


def quarter_number(key: Column) -> Column:
    """Return the number of quarters since year 0 for a yyyymmdd key."""
    return F.floor(key / 10000) * 4 + F.floor((key % 10000 - 100) / 300)


def time_label(timestamp: Column) -> Column:
    """Format a timestamp as a compact, path-safe ISO string, such as ``20240116T111209.5``."""
    label = timestamp.cast("string")
    for old, new in (("-", ""), (":", ""), (" ", "T")):
        label = F.replace(label, F.lit(old), F.lit(new))
    return label


def format_time_label(timestamp: datetime) -> str:
    """Format a Python datetime like :func:`time_label`; ``datetime.fromisoformat`` can parse the result."""
    label = (
        timestamp.isoformat(timespec="microseconds").replace("-", "").replace(":", "")
    )
    return label.rstrip("0").removesuffix(".")


def parse_time_label(label: Column) -> Column:
    """Parse a :func:`time_label` string into a timestamp; return null for invalid input."""
    timestamp_text = F.regexp_replace(
        label, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3 $4:$5:"
    )
    return timestamp_text.try_cast("timestamp_ntz")
