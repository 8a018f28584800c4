"""Shuffle volume and task counts of jobs when nothing can be broadcast. Sales and economics data are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.dashboard.figures import compute_kpis_and_trend
from tallyhouse.models.forecast import SeasonalForecast
from tallyhouse.operators.placement import repartition_by_keys
from tallyhouse.plans.silver import join_deduplicated
from tallyhouse.plans.versions import FactBatch, build_fact_view_from_loads
from tallyhouse.quality.intervals import audit_intervals
from tallyhouse.schemas import COLUMN_TYPES, ECONOMIC_MEASURES
from tallyhouse.sources.loads import LoadBatch
from tallyhouse.streaming.enrich import EnrichedSalesStream, union_streams
from tallyhouse.streaming.gold import FactStream
from tests.builders import write_data_folder
from tests.compare import assert_same_rows, row_counts

ROWS = 20_000


@pytest.fixture(scope="module")
def chain_dir(spark, tmp_path_factory) -> str:
    """Write two loads of 50 stores, 10 weeks and 20 departments; the second corrects one department."""
    data_dir = write_data_folder(tmp_path_factory.mktemp("chain"), {})
    sales = spark.range(0, ROWS, 1, 2).selectExpr(
        "id div 200 % 50 AS store_id",
        "id % 20 AS dept_id",
        "date_add(DATE '2023-01-06', int(id div 20 % 10 * 7)) AS dt",
        "CAST(if(id % 20 = 0, id, id % 10000) + 1 AS decimal(18, 2)) AS weekly_sales",
        "false AS isholiday",
        "if(id < 10000, TIMESTAMP_NTZ '2023-11-01', TIMESTAMP_NTZ '2023-11-08') AS loaded_at",
    )
    noise = {
        name: F.pmod(F.hash("store_id", "dt", F.lit(name)), F.lit(10**6)) / 100
        for name in ECONOMIC_MEASURES
    }
    measures = {name: value.cast(COLUMN_TYPES[name]) for name, value in noise.items()}
    economics = (
        sales.where("dept_id = 0").drop("dept_id", "weekly_sales").withColumns(measures)
    )
    stores = sales.selectExpr(
        "store_id", "'A' AS store_type", "store_id AS store_size", "loaded_at"
    ).distinct()
    for table, df in {
        "dept_sales": sales,
        "store_economics": economics,
        "store_master": stores,
    }.items():
        df.write.mode("overwrite").parquet(f"{data_dir}/{table}.parquet")
    return data_dir


def measure_data_moved(job_name: str, spark, data_dir: str):
    with row_counts(spark) as metrics:
        JOBS[job_name](spark, data_dir).write.format("noop").mode("overwrite").save()
    return metrics


def test_incremental_merge_shuffles_each_sale_and_stored_version_once(
    large_scale_spark, chain_dir
):
    assert (
        measure_data_moved("fact_snapshot_merge", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 3.5 * ROWS
    )


def test_micro_batch_is_joined_and_versioned_in_one_shuffle(
    large_scale_spark, chain_dir, tmp_path
):
    loads = LoadBatch.read(large_scale_spark, chain_dir)
    with row_counts(large_scale_spark) as metrics:
        FactStream(
            large_scale_spark, str(tmp_path), loads.economics, loads.stores
        ).process(loads.sales, 0)
    assert metrics["shuffled"] < 2.5 * ROWS


def test_refresh_history_import_shuffles_each_sale_once(large_scale_spark, chain_dir):
    assert (
        measure_data_moved(
            "warehouse_incremental_refresh", large_scale_spark, chain_dir
        )["shuffled"]
        < 2.5 * ROWS
    )


def test_view_publish_merge_shuffles_each_sale_once(large_scale_spark, chain_dir):
    assert (
        measure_data_moved("fact_view_publish", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 2.5 * ROWS
    )


def test_archive_and_key_count_add_one_shuffle_per_version(
    large_scale_spark, chain_dir
):
    assert (
        measure_data_moved("snapshot_history_archive", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 3 * ROWS
    )


def test_rollback_adds_little_shuffle_overhead(large_scale_spark, chain_dir):
    assert (
        measure_data_moved("snapshot_rollback", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 2.5 * ROWS
    )


def test_interval_audit_of_repartitioned_versions_has_bounded_task_size(
    spark, chain_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", ROWS // 20)
    versions = LoadBatch.read(spark, chain_dir).sales.selectExpr(
        "*", "loaded_at AS valid_from", "loaded_at AS valid_to"
    )
    with row_counts(spark) as metrics:
        audit_intervals(
            repartition_by_keys(versions, ["store_id", "dept_id"]),
            ["store_id", "dept_id", "dt"],
        ).toArrow()
    assert metrics["most_tasks"] >= 20 and metrics["shuffled"] < 1.5 * ROWS


def test_sales_finalized_in_their_own_batch_join_economics_once(
    large_scale_spark, chain_dir, tmp_path
):
    loads = LoadBatch.read(large_scale_spark, chain_dir)
    job = EnrichedSalesStream(large_scale_spark, str(tmp_path))
    with row_counts(large_scale_spark) as metrics:
        job.process(union_streams(loads.sales, loads.economics), 0)
    assert job.read().count() == ROWS and metrics["shuffled"] < 2.4 * ROWS


def test_layer_reconciliation_shuffles_each_sale_once(large_scale_spark, chain_dir):
    assert (
        measure_data_moved("layer_reconciliation", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 2 * ROWS
    )


def test_drift_detection_shuffles_each_sale_and_open_version_once(
    large_scale_spark, chain_dir
):
    assert (
        measure_data_moved("fact_attribute_drift", large_scale_spark, chain_dir)[
            "shuffled"
        ]
        < 2.5 * ROWS
    )


def test_quality_report_task_count_scales_with_row_count(spark, chain_dir, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", ROWS // 20)
    assert (
        measure_data_moved("data_quality_report", spark, chain_dir)["most_tasks"] >= 20
    )


def test_fact_as_of_shuffles_each_sale_once(large_scale_spark, chain_dir):
    assert (
        measure_data_moved("fact_as_of", large_scale_spark, chain_dir)["shuffled"]
        < 2 * ROWS
    )


def test_streak_detection_task_count_scales_with_row_count(
    spark, chain_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.placement.ROWS_PER_TASK", ROWS // 20)
    assert (
        measure_data_moved("sales_decline_streaks", spark, chain_dir)["most_tasks"]
        >= 20
    )


def test_forecast_is_fitted_on_one_row_per_series_and_week_of_year(
    large_scale_spark, tmp_path
):
    twenty_year_sales = large_scale_spark.range(ROWS).selectExpr(
        "id % 4 AS store_id",
        "id % 5 AS dept_id",
        "date_add(DATE '2003-01-03', int(id div 20 * 7)) AS dt",
        "CAST(id % 97 + 1 AS decimal(18, 2)) AS weekly_sales",
    )
    with row_counts(large_scale_spark) as metrics:
        SeasonalForecast.fit(twenty_year_sales, str(tmp_path))
    assert metrics["written"] < ROWS / 5 and metrics["shuffled"] < 2 * ROWS


def test_change_log_shuffles_each_sale_once(large_scale_spark, chain_dir):
    assert (
        measure_data_moved("fact_change_log", large_scale_spark, chain_dir)["shuffled"]
        < 2 * ROWS
    )


def test_redelivered_week_does_not_shuffle_entire_quarter(
    large_scale_spark, chain_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.joins.WORDS_PER_FILTER", 2)
    loads = LoadBatch.read(large_scale_spark, chain_dir)
    job = FactStream(large_scale_spark, str(tmp_path), loads.economics, loads.stores)
    first_batch, second_batch = (
        loads.at(load_time).sales for load_time in loads.times()
    )
    job.process(first_batch, 0)
    with row_counts(large_scale_spark) as metrics:
        job.process(
            second_batch.where(
                "dt = DATE '2023-03-10' OR (store_id = 0 AND dept_id = 0)"
            ),
            1,
        )
    assert (
        job.read().where("valid_to IS NOT NULL").count() == 50 + 9
        and metrics["shuffled"] < ROWS / 5
    )


def test_join_deduplicated_shuffles_each_sale_once(large_scale_spark, chain_dir):
    with row_counts(large_scale_spark) as metrics:
        joined = join_deduplicated(
            LoadBatch.read(large_scale_spark, chain_dir)
        ).toArrow()
    assert joined.num_rows == ROWS and metrics["shuffled"] < 1.5 * ROWS


def test_sales_with_null_department_shuffle_only_matching_economics(
    large_scale_spark, chain_dir
):
    loads = LoadBatch.read(large_scale_spark, chain_dir)
    sales = loads.sales.withColumn(
        "dept_id", F.expr("if(store_id = 7 AND dept_id = 3, NULL, dept_id)")
    )
    batch = FactBatch.of_loads(replace(loads, sales=sales))
    with row_counts(large_scale_spark) as metrics:
        measures = batch.unkeyed.select(*ECONOMIC_MEASURES).toArrow()
    assert_same_rows(
        measures,
        loads.economics.where("store_id = 7").select(*ECONOMIC_MEASURES).toArrow(),
    )
    assert metrics["shuffled"] < loads.economics.count() / 2


def test_sales_with_null_date_join_stores_without_broadcast(
    large_scale_spark, chain_dir
):
    loads = LoadBatch.read(large_scale_spark, chain_dir)
    sales = loads.sales.withColumn("dt", F.expr("if(store_id = 7, NULL, dt)"))
    unkeyed = FactBatch.of_loads(replace(loads, sales=sales)).unkeyed
    assert unkeyed.groupBy("store_type", "store_size", "cpi").count().collect() == [
        ("A", 7, None, ROWS / 50)
    ]


def test_kpis_and_trend_count_distinct_ids_exactly_without_shuffling_a_row_per_id(
    spark,
):
    dataset = spark.range(0, ROWS, 1, 2).selectExpr(
        "id div 2 - 5000 AS store_id",
        "if(id < 2, 9223372036854775807, id div 2 % 130 - 65) AS dept_id",
        "date_add(DATE '2023-01-06', int(id % 2 * 7)) AS sales_date",
        "CAST(nullif(id % 2, 0) AS decimal(18, 2)) AS store_weekly_sales",
    )
    with row_counts(spark) as metrics:
        panels = sorted(compute_kpis_and_trend(dataset).drop("sales_date").collect())
    assert panels == [
        ("kpis", ROWS, ROWS / 2, 1.0, ROWS / 2, 131),
        ("trend", ROWS / 2, 0, None, ROWS / 2, 131),
        ("trend", ROWS / 2, ROWS / 2, 1.0, ROWS / 2, 131),
    ]
    assert metrics["shuffled"] < ROWS / 10


def test_fact_as_of_replicates_stores_per_bucket_not_per_week(
    large_scale_spark, chain_dir
):
    assert (
        measure_data_moved("fact_as_of", large_scale_spark, chain_dir)["shuffled"]
        < 1.12 * ROWS
    )


def test_change_log_replicates_stores_per_bucket_not_per_week(
    large_scale_spark, chain_dir
):
    assert (
        measure_data_moved("fact_change_log", large_scale_spark, chain_dir)["shuffled"]
        < 1.12 * ROWS
    )
