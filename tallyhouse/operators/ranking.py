"""Exact ranks and running totals over groups of any size.

A window over a whole table, or over a heavily skewed group, runs in a single task. These operators range-partition
the rows by sort order instead. Each range computes its own window and adds the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialized


def add_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``overall_<measure>`` (group total) for each measure.

    ``order_by`` must uniquely identify each row within its group.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same partitions.
    partitioned = materialized(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", F.struct(*partition_by, F.spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_range.{name}" for name in partition_by))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = range_totals.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(f"overall_{name}" for name in measures),
    )


def rank_values(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct value, with the count of rows ``below``, ``tied`` with and ``above`` it."""
    value_counts = df.groupBy(*partition_by, value_col).agg(F.count("*").alias("tied"))
    return add_running_totals(value_counts, ["tied"], [value_col], partition_by).select(
        *partition_by,
        value_col,
        (F.col("running_tied") - F.col("tied")).alias("below"),
        "tied",
        (F.col("overall_tied") - F.col("running_tied")).alias("above"),
    )


def compute_medians(
    ranked_values: DataFrame, value_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of each group from the output of :func:`rank_values`."""
    is_middle = F.abs(F.col("below") - F.col("above")) <= F.col("tied")
    middle_values = ranked_values.where(is_middle).groupBy(*partition_by)
    return middle_values.agg(
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias("median")
    )
