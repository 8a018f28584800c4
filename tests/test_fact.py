"""Tests for the versioned fact table, its backfills and rollbacks, and the incrementally refreshed monthly mart."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from functools import reduce

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import END_OF_TIME
from tallyhouse.plans.fact import (
    ArchivedHistoryError,
    MissingLoadsError,
    StaleLoadError,
    VersionedFact,
)
from tallyhouse.plans.mart import MonthlyMart
from tallyhouse.plans.versions import FactBatch, as_of
from tallyhouse.quality.intervals import audit_intervals
from tallyhouse.schemas import FACT_KEY
from tallyhouse.sources.loads import LoadBatch
from tests.builders import (
    LARGE_ROW_COUNT,
    store_row,
    load,
    make_load_batch,
    make_large_sales_df,
    money,
    collect_sorted,
    sales_row,
    week,
)
from tests.compare import row_counts
from tests.random_loads import (
    LOAD_TIMES,
    VERSION_COLUMNS,
    of_loads,
    random_sales,
    expected_versions,
)

SALES = random_sales()


def merge(
    fact: VersionedFact,
    sales: list[dict],
    source_system: str = "TILL",
    **other_tables: list[dict],
) -> None:
    fact.merge(
        FactBatch.of_loads(
            make_load_batch(fact.table.spark, sales, **other_tables), source_system
        )
    )


def read_stored_versions(fact: VersionedFact) -> list[tuple]:
    return collect_sorted(fact.read(), *VERSION_COLUMNS)


@pytest.fixture
def empty_fact(spark, tmp_path) -> VersionedFact:
    return VersionedFact(spark, str(tmp_path / "empty"))


@pytest.fixture(scope="module")
def history_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    for load_times in (LOAD_TIMES[:1], LOAD_TIMES[1:4], LOAD_TIMES[4:]):
        merge(VersionedFact(spark, str(folder)), of_loads(SALES, load_times))
    return folder


@pytest.fixture
def fact(spark, history_folder, tmp_path) -> VersionedFact:
    return VersionedFact(spark, str(shutil.copytree(history_folder, tmp_path / "fact")))


def test_batched_merges_match_sequential_replay(fact):
    assert read_stored_versions(fact) == expected_versions(SALES)
    assert audit_intervals(fact.read(), FACT_KEY).isEmpty()


def test_merge_without_broadcast_produces_same_history(large_scale_spark, tmp_path):
    fact = VersionedFact(large_scale_spark, str(tmp_path))
    for load_times in (LOAD_TIMES[:2], LOAD_TIMES[2:]):
        merge(fact, of_loads(SALES, load_times))
    assert read_stored_versions(fact) == expected_versions(SALES)


def test_unchanged_version_keeps_attributes_and_audit_columns(empty_fact):
    merge(
        empty_fact,
        [sales_row(1, 1, week(0), 5), sales_row(1, 2, week(0), 5)],
        "OLD",
        stores=[store_row(1, "A", 9)],
    )
    redelivered_sales = [
        sales_row(1, 1, week(0), 5, load(2), holiday=True),
        sales_row(1, 2, week(0), None, load(2)),
    ]
    merge(empty_fact, redelivered_sales, "NEW", stores=[store_row(1, "B", 9, load(2))])

    columns = [
        "dept_id",
        "insert_dts",
        "update_dts",
        "source_sys_name",
        "store_type",
        "isholiday",
        "valid_to",
    ]
    assert collect_sorted(empty_fact.read_with_audit_columns(), *columns) == [
        (1, load(1), load(1), "OLD", "A", False, None),
        (2, load(1), load(1), "OLD", "A", False, load(2)),
        (2, load(2), load(2), "NEW", "B", False, None),
    ]


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_merge_repair_and_mart_refresh_costs_scale_with_changed_rows(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    fact = VersionedFact(spark, str(tmp_path / "fact"))
    mart = MonthlyMart(spark, str(tmp_path / "mart"))

    def make_loads(*sales_dfs) -> LoadBatch:
        return replace(make_load_batch(spark), sales=reduce(DataFrame.union, sales_dfs))

    fact.merge(FactBatch.of_loads(make_loads(make_large_sales_df(spark, load(1)))))
    mart.follow(fact)
    corrections = {
        time: make_large_sales_df(spark, time, amount=2, step=1001)
        for time in (load(3), load(4))
    }
    changed_count = corrections[load(3)].count()

    with row_counts(spark) as correction_metrics:
        fact.merge(FactBatch.of_loads(make_loads(corrections[load(3)])))
    with row_counts(spark) as redelivery_metrics:
        fact.merge(FactBatch.of_loads(make_loads(corrections[load(4)])))
    with row_counts(spark) as refresh_metrics:
        mart.follow(fact)
    with row_counts(spark) as backfill_metrics:
        fact.backfill(
            make_loads(
                make_large_sales_df(spark, load(2), amount=3, step=1001),
                *corrections.values(),
            ),
            load(2),
        )
    with row_counts(spark) as rollback_metrics:
        fact.roll_back(load(1))

    step_metrics = [
        correction_metrics,
        redelivery_metrics,
        backfill_metrics,
        rollback_metrics,
    ]
    assert [step["written"] for step in step_metrics] == [
        3 * changed_count,
        0,
        4 * changed_count,
        2 * changed_count,
    ]
    assert (
        max(step["shuffled"] for step in step_metrics) < LARGE_ROW_COUNT / 20
        and refresh_metrics["read"] < LARGE_ROW_COUNT / 20
    )
    assert fact.read().agg(F.count("*"), F.sum("store_weekly_sales")).first() == (
        LARGE_ROW_COUNT,
        LARGE_ROW_COUNT,
    )


def test_version_removed_and_restored_by_backfills_is_not_duplicated(spark, empty_fact):
    sales = [
        sales_row(1, 1, week(0), amount, load(day))
        for day, amount in {1: 1, 2: 5, 3: 7, 4: 5}.items()
    ]
    merge(empty_fact, of_loads(sales, [load(1), load(4)]))
    for late_time in (load(2), load(3)):
        empty_fact.backfill(make_load_batch(spark, sales), late_time)
    assert read_stored_versions(empty_fact) == expected_versions(sales)


def test_stale_or_failed_merge_leaves_history_unchanged(spark, fact):
    with pytest.raises(StaleLoadError):
        merge(fact, [sales_row(1, 1, week(0), 7, LOAD_TIMES[-1])])
    batch = FactBatch.of_loads(
        make_load_batch(spark, [sales_row(1, 1, week(0), 7, load(9))])
    )
    with pytest.raises(PySparkException):
        fact.merge(
            replace(
                batch,
                keyed=batch.keyed.where("if(store_id = 1, raise_error('lost'), true)"),
            )
        )

    assert read_stored_versions(fact) == expected_versions(SALES)


@pytest.mark.parametrize("view", ["facts_of_session", "default.facts_in_catalog"])
def test_published_view_reflects_later_merges(spark, empty_fact, view):
    empty_fact.publish(view)
    assert spark.table(view).isEmpty()

    merge(
        empty_fact,
        [
            sales_row(1, 1, week(0), 1),
            sales_row(1, 1, week(0), 2, load(2)),
            sales_row(1, 1, week(30), 3, load(3)),
        ],
    )

    snapshots = as_of(spark.table(view), [load(0), load(1), load(2)])
    assert collect_sorted(
        snapshots, "as_of", "store_weekly_sales", "vrsn_end_date"
    ) == [
        (load(1), money(1), load(2)),
        (load(2), money(2), END_OF_TIME),
    ]


def test_failed_publish_does_not_register_view(empty_fact):
    with pytest.raises(PySparkException):
        empty_fact.publish("no_such_database.facts")
    assert empty_fact.table.current().marks == {}


@pytest.mark.parametrize("late_time", [LOAD_TIMES[0], LOAD_TIMES[2]])
def test_backfill_matches_history_of_in_order_loads(spark, empty_fact, late_time):
    sales = [
        row for row in SALES if row["loaded_at"] != late_time or row["dt"] != week(20)
    ]
    merge(empty_fact, [row for row in sales if row["loaded_at"] != late_time])
    with pytest.raises(MissingLoadsError):
        empty_fact.backfill(
            make_load_batch(spark, of_loads(sales, LOAD_TIMES[:-1])), late_time
        )

    empty_fact.backfill(make_load_batch(spark, sales), late_time)
    version_after_backfill = empty_fact.table.current().number
    empty_fact.backfill(make_load_batch(spark, sales), late_time)

    assert read_stored_versions(empty_fact) == expected_versions(sales)
    assert empty_fact.table.current().number == version_after_backfill


def test_rollback_matches_history_without_later_loads(fact):
    pre_rollback_df = fact.read()
    fact.roll_back(LOAD_TIMES[1])

    assert read_stored_versions(fact) == expected_versions(
        of_loads(SALES, LOAD_TIMES[:2])
    )
    assert collect_sorted(pre_rollback_df, *VERSION_COLUMNS) == expected_versions(SALES)
    merge(fact, of_loads(SALES, LOAD_TIMES[2:]))
    assert read_stored_versions(fact) == expected_versions(SALES)


def test_archive_does_not_lose_or_duplicate_rows_when_interrupted(fact, monkeypatch):
    def raise_connection_error(*_, **__):
        raise ConnectionError("the application was lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(fact.table.version_folder, "write_once", raise_connection_error)
        fact.archive(LOAD_TIMES[2])
    assert collect_sorted(fact.read_tiers(), *VERSION_COLUMNS) == expected_versions(
        SALES
    )

    fact.archive(LOAD_TIMES[2])
    fact.archive(LOAD_TIMES[2])

    assert collect_sorted(fact.read_tiers(), *VERSION_COLUMNS) == expected_versions(
        SALES
    )
    assert fact.read().agg(F.min("valid_to")).first()[0] == LOAD_TIMES[3]
    with pytest.raises(ArchivedHistoryError):
        fact.roll_back(LOAD_TIMES[1])


def test_rollback_after_partial_archive_leaves_no_orphaned_versions(fact, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(fact, "commit", lambda *_, **__: None)
        fact.archive(LOAD_TIMES[3])
    fact.roll_back(LOAD_TIMES[1])
    assert collect_sorted(fact.read_tiers(), *VERSION_COLUMNS) == expected_versions(
        of_loads(SALES, LOAD_TIMES[:2])
    )


def monthly_totals(sales: list[dict]) -> list[tuple]:
    key_counts, totals = Counter(), Counter()
    for store_id, _, date_id, _, valid_to, amount in expected_versions(sales):
        if valid_to is None:
            store_month = (store_id, date(date_id // 10000, date_id // 100 % 100, 1))
            key_counts[store_month] += 1
            totals[store_month] += amount or 0
    return sorted(
        (*store_month, key_counts[store_month], totals[store_month])
        for store_month in key_counts
    )


def test_monthly_totals_reflect_merges_and_rollbacks(spark, fact, tmp_path):
    mart = MonthlyMart(spark, str(tmp_path / "mart"))
    columns = ["store_id", "sales_month", "key_count", "total_sales"]
    mart.follow(fact)
    initial_version = mart.table.current()
    mart.follow(fact)
    assert mart.table.current() == initial_version

    correction = sales_row(1, 1, week(5), 50, load(9))
    merge(fact, [correction])
    mart.follow(fact)
    assert collect_sorted(mart.read(), *columns) == monthly_totals([*SALES, correction])
    partitions = mart.table.current().partitions
    assert [
        month
        for month in partitions
        if partitions[month] != initial_version.partitions[month]
    ] == ["2021-02-01"]

    fact.roll_back(LOAD_TIMES[0])
    mart.follow(fact)
    assert collect_sorted(mart.read(), *columns) == monthly_totals(
        of_loads(SALES, LOAD_TIMES[:1])
    )
