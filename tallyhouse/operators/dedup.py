"""Deduplication by key, within a load and across loads.

All operators use aggregations, so duplicates of a hot key are combined map-side before the shuffle.
Rows with a null in any key column are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import all_not_null


def deduplicate_per_load(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``loaded_at`` with the maximum of each remaining column, ignoring nulls."""
    group_cols = [*keys, "loaded_at"]
    max_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in df.columns
        if name not in group_cols
    ]
    return df.where(all_not_null(keys)).groupBy(*group_cols).agg(*max_exprs)


def deduplicate_to_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its latest ``loaded_at`` and the maximum of each remaining column in that load."""
    latest_exprs = [
        latest_value(name).alias(name)
        for name in df.columns
        if name not in [*keys, "loaded_at"]
    ]
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(*latest_exprs, F.max("loaded_at").alias("loaded_at"))
    )


def latest_value(column: str) -> Column:
    """Aggregate a column to its maximum in the latest load, or null if all values in that load are null."""
    return F.expr(f"max(struct(loaded_at, {column})).{column}")


def earliest_value(column: str) -> Column:
    """Aggregate a numeric column to its maximum in the earliest load, or null if all values in that load are null."""
    return F.min_by(column, F.struct("loaded_at", F.isnull(column), -F.col(column)))


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest row per key, ordered by the ``precedence`` columns (nulls lowest), and add ``rows_removed``."""
    deduplicated = (
        df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*precedence)).alias("survivor"),
            (F.count("*") - 1).alias("rows_removed"),
        )
    )
    return deduplicated.select(*keys, "survivor.*", "rows_removed")
