"""Detect attribute drift between the versioned fact table and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import join_calendar
from tallyhouse.operators.placement import Partitioning
from tallyhouse.schemas import SERIES_KEY


def detect_attribute_drift(
    versions: DataFrame,
    date_dim: DataFrame,
    store_dim: DataFrame,
    partitioning: Partitioning = Partitioning(SERIES_KEY),
) -> DataFrame:
    """Return stores with open fact versions whose store type or holiday flag differs from the dimension value.

    A change to either column does not create a new version, so the fact keeps the value it was written with.
    ``stale_sales`` is the amount a report would misattribute by grouping on fact columns instead of dimension columns.
    ``partitioning`` co-partitions the versions and the store dimension for the join.
    """
    holidays = date_dim.selectExpr("date_id", "isholiday AS current_holiday")
    store_types = store_dim.selectExpr(*SERIES_KEY, "store_type AS current_type")
    open_versions = join_calendar(
        versions.where(F.col("valid_to").isNull()), holidays, "date_id"
    )
    is_type_stale = ~F.col("store_type").eqNullSafe(F.col("current_type"))
    is_holiday_stale = F.col("isholiday") != F.col("current_holiday")
    return (
        partitioning.lookup(
            partitioning.place(open_versions),
            partitioning.place(store_types),
            SERIES_KEY,
            how="inner",
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("open_versions"),
            F.count_if(is_type_stale).alias("stale_store_types"),
            F.count_if(is_holiday_stale).alias("stale_holiday_flags"),
            total(
                F.when(is_type_stale | is_holiday_stale, F.col("store_weekly_sales"))
            ).alias("stale_sales"),
        )
        .where("stale_store_types + stale_holiday_flags > 0")
    )
