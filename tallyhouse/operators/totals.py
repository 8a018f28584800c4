"""Aggregations with a grand total, and totals accumulated across loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_grand_total(
    df: DataFrame, key: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by non-null key and add a grand total row with a null key, even for empty input.

    An all-null row is appended to the input to guarantee the grand total row, so the aggregates must ignore nulls.
    """
    null_row = df.sparkSession.sql(f"SELECT NULL AS {key}")
    rolled_up = (
        df.unionByName(null_row, allowMissingColumns=True)
        .rollup(key)
        .agg(F.grouping(key).alias("_overall"), *aggregates)
    )
    return rolled_up.where(F.col(key).isNotNull() | (F.col("_overall") == 1)).drop(
        "_overall"
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_counters(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key across DataFrames, treating missing keys and columns as 0.

    This replaces a full outer join of counts, and partially aggregates hot and null keys before the shuffle.
    """
    combined = union_by_name(dfs)
    counter_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counter_cols)
    )


def load_times_array(df: DataFrame) -> Column:
    """Return a scalar subquery for the sorted array of distinct ``loaded_at`` values, one element per load."""
    return (
        df.select("loaded_at")
        .distinct()
        .agg(F.sort_array(F.collect_list("loaded_at")))
        .scalar()
    )
