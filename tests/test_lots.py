"""Tests for partitioning rows into store-week buckets. Store and sales data are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.fact import VersionedFact
from tallyhouse.plans.lots import BUCKET_COLUMN, StoreWeekBuckets
from tallyhouse.plans.versions import FactBatch
from tests.builders import make_load_batch, collect_sorted
from tests.random_loads import (
    LOAD_TIMES,
    VERSION_COLUMNS,
    of_loads,
    random_sales,
    expected_versions,
)


def test_buckets_are_balanced_and_span_few_quarters_despite_store_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", 4_000)
    df = spark.range(52_000).selectExpr(
        "if(id < 26000, 0, id div 52) AS store_id",
        "bigint(date_format(date_add(DATE '2023-01-06', int(id % 52 * 7)), 'yyyyMMdd')) AS date_id",
        "id % 52 div 13 AS quarter",
    )
    partitioned_df = (
        StoreWeekBuckets.sized_for(df)
        .place(df)
        .withColumn("task", F.spark_partition_id())
    )
    partition_stats = (
        partitioned_df.groupBy("task")
        .agg(F.count("*"), F.count_distinct("quarter"))
        .collect()
    )
    assert all(
        num_rows < 6_000 and num_quarters <= 2
        for _, num_rows, num_quarters in partition_stats
    )
    assert (
        partitioned_df.select("store_id", "date_id", "task").distinct().count()
        == df.distinct().count()
    )


def test_skewed_store_week_defers_partitioning_to_spark(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", 100)
    df = spark.range(1_000).selectExpr(
        "if(id < 900, 0, id) AS store_id", "20230106L AS date_id"
    )
    assert StoreWeekBuckets.sized_for(df).tasks is None


@pytest.mark.parametrize("is_hot", [False, True])
def test_history_is_independent_of_merge_and_write_partitioning(
    large_scale_spark, tmp_path, monkeypatch, is_hot
):
    monkeypatch.setattr("tallyhouse.plans.fact.MIN_ROWS_PER_FILE", 1)
    if is_hot:
        monkeypatch.setattr(
            StoreWeekBuckets, "sized_for", lambda *_: StoreWeekBuckets([BUCKET_COLUMN])
        )
    fact = VersionedFact(large_scale_spark, str(tmp_path))
    sales = random_sales()
    for load_times in (LOAD_TIMES[:1], LOAD_TIMES[1:3], LOAD_TIMES[3:]):
        fact.merge(
            FactBatch.of_loads(
                make_load_batch(large_scale_spark, of_loads(sales, load_times))
            )
        )
    assert collect_sorted(fact.read(), *VERSION_COLUMNS) == expected_versions(sales)
