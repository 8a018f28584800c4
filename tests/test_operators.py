"""Compare operators with naive implementations, using the query plans for tables too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import deduplicate_to_latest
from tallyhouse.operators.joins import lookup, possibly_among
from tallyhouse.operators.placement import Partitioning
from tallyhouse.operators.ranking import (
    compute_medians,
    rank_values,
    add_running_totals,
)
from tallyhouse.quality.intervals import audit_intervals
from tests.builders import make_input_df, store_row, load, collect_sorted
from tests.compare import assert_same_rows, get_physical_plan

ROWS = 6000


def skewed(spark) -> DataFrame:
    """Build a DataFrame with key 0 in half of its rows, some null keys and tied values."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 501 END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr, "pmod(hash(id), 40) AS value")


def labels(spark) -> DataFrame:
    return spark.range(450).selectExpr("id % 400 AS key", "id AS label")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("salt_by", [[], ["id"]])
def test_lookup_without_broadcast_matches_plain_join(large_scale_spark, how, salt_by):
    facts_df = skewed(large_scale_spark)
    lookup_df = labels(large_scale_spark)
    joined_df = lookup(facts_df, lookup_df, ["key"], how=how, salt_by=salt_by)

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how).toArrow())


def test_lookup_broadcasts_table_within_size_limit(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed(spark), labels(spark), ["key"])
    )


def test_salted_lookup_spreads_skewed_key_across_partitions(large_scale_spark):
    joined_df = lookup(
        skewed(large_scale_spark), labels(large_scale_spark), ["key"], salt_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.where("key = 0")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aqe_skew_join_splits_identical_rows_with_aggregated_lookup_table(
    large_scale_spark,
):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_scale_spark.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    facts_df = large_scale_spark.range(0, 1_000_000, numPartitions=8).selectExpr(
        "if(id < 50, id, 0) AS key"
    )
    joined_df = lookup(
        facts_df, labels(large_scale_spark).groupBy("key").count(), ["key"]
    )

    partition_sizes = [
        num_rows
        for _, num_rows in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]

    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_key_filter_has_no_false_negatives_and_isolates_saturated_group(spark):
    df = spark.range(2_000_000)
    is_even = F.col("id") % 2 == 0
    keys_df = spark.range(-6_000_000, 1000, 2).union(spark.range(1, 1000, 2))
    candidates_df = possibly_among(df, keys_df, group=F.pmod("id", F.lit(2)))
    true_positives, odd_false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 1000), F.count_if((F.col("id") > 1000) & ~is_even)
    ).first()
    assert true_positives == 1000 and odd_false_positives < 300


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_totals_match_window_functions(large_scale_spark, groups):
    df = skewed(large_scale_spark)
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*groups)
    expected = df.withColumns(
        {
            "running_value": F.sum("value").over(window.orderBy(*order_by)),
            "overall_value": F.sum("value").over(window),
        }
    )
    assert_same_rows(
        add_running_totals(df, ["value"], order_by, groups), expected.toArrow()
    )


def test_medians_from_ranks_are_exact(large_scale_spark):
    df = skewed(large_scale_spark)
    expected = df.groupBy("key").agg(F.median("value").alias("median"))
    assert_same_rows(
        compute_medians(rank_values(df, "value", ["key"]), "value", ["key"]),
        expected.toArrow(),
    )


def test_deduplication_takes_column_maxima_of_latest_load_and_preserves_nulls(spark):
    store_rows = [
        store_row(1, "Z", 9),
        store_row(1, "A", 5, load(2)),
        store_row(1, "B", None, load(2)),
        store_row(None, "A", 1),
    ]
    stores = make_input_df(
        spark,
        "store_master",
        [*store_rows, store_row(2, "A", 1), store_row(2, None, None, load(2))],
    )
    assert collect_sorted(deduplicate_to_latest(stores, ["store_id"])) == [
        (1, "B", 5, load(2)),
        (2, None, None, load(2)),
    ]


def test_interval_audit_reports_each_violation_type(spark):
    intervals = {
        "sound": [(1, 2), (2, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, 4)],
        "doubled": [(1, None)] * 3,
    }
    rows = [
        (key, *interval) for key, history in intervals.items() for interval in history
    ]
    versions = spark.createDataFrame(rows, "key string, valid_from int, valid_to int")
    assert collect_sorted(audit_intervals(versions, ["key"])) == [
        ("doubled", "many_open", 3),
        ("doubled", "overlap", 2),
        ("gap", "gap", 1),
        ("overlap", "no_open", 1),
        ("overlap", "overlap", 1),
    ]


def test_interval_audit_treats_weighted_rows_as_duplicates(spark):
    rows = [("a", 1, 2, 2), ("a", 2, None, 1), ("b", 1, None, 3)]
    versions = spark.createDataFrame(
        rows, "key string, valid_from int, valid_to int, times int"
    )
    violations = collect_sorted(audit_intervals(versions, ["key"], weight="times"))
    assert violations == [
        ("a", "overlap", 1),
        ("b", "many_open", 3),
        ("b", "overlap", 2),
    ]


def test_partitioning_bounds_task_size_and_defers_skewed_keys_to_spark(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", 100)
    assert Partitioning.of(["id"], skewed(spark)).tasks == ROWS / 100
    assert Partitioning.of(["key"], skewed(spark)).tasks is None
