"""Tests comparing sketches and samples with exact results on synthetic sales skewed toward one store."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import variance

import pytest

from tallyhouse.analytics import summaries
from tallyhouse.plans.current import current_amounts
from tests.builders import load, collect_sorted, sales_row, make_sales_df, week

DEPARTMENTS = {1: 3000, **dict.fromkeys(range(2, 400), 7)}
EDGE_CASE_SALES = [
    sales_row(None, 1, week(0), 1),
    sales_row(1, None, week(0), 1),
    sales_row(1, 1, None, 1),
    sales_row(1, 1, week(0), 9, load(0)),
]


@pytest.fixture(scope="module")
def sales() -> list[dict]:
    rng = random.Random(2)
    base_rows = [
        sales_row(store, dept, week(week_index), round(rng.lognormvariate(5, 1) - 40))
        for store, dept_count in DEPARTMENTS.items()
        for dept in range(dept_count)
        for week_index in (0, 1, 2, 3, 4, 5 + store % 2, 60)
    ]
    return [*base_rows, sales_row(999, 1, week(100), "-9999999.99")]


def test_sketches_estimate_distinct_counts_across_overlapping_loads(spark, sales):
    series_by_period = defaultdict(set)
    for row in sales:
        for period in (f"{row['dt']:%Y-%m}", f"{row['dt']:%Y}", "all"):
            series_by_period[period].add((row["store_id"], row["dept_id"]))
    loads = [sales[:30000], sales[9000:] + EDGE_CASE_SALES]
    first_df, second_df = (
        summaries.build_monthly_sketches(make_sales_df(spark, rows)) for rows in loads
    )

    estimated_counts = {
        period: estimates
        for period, *estimates in summaries.estimate_distinct_counts(
            first_df.union(second_df)
        ).collect()
    }

    assert estimated_counts.keys() == series_by_period.keys()
    for period, series in series_by_period.items():
        stores, depts = map(set, zip(*series))
        assert estimated_counts[period] == pytest.approx(
            [len(stores), len(depts), len(series)], rel=0.02
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, sales):
    amounts_by_month = defaultdict(list)
    for row in sales:
        amounts_by_month[row["dt"].replace(day=1)].append(row["weekly_sales"])

    actual = collect_sorted(
        summaries.estimate_monthly_percentiles(
            current_amounts(make_sales_df(spark, sales + EDGE_CASE_SALES))
        )
    )

    assert [row[:2] for row in actual] == [
        (month, pct)
        for month in sorted(amounts_by_month)
        for pct in summaries.PERCENTILES
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for month, pct, count, value in actual:
        amounts = sorted(amounts_by_month[month])
        min_rank = bisect_left(amounts, value) + 1
        max_rank = bisect_right(amounts, value)
        tolerance = 0.002 * count + 1
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_stratified_sample_selects_lowest_hashes_per_store_regardless_of_row_order(
    large_scale_spark, sales
):
    amounts_df = current_amounts(
        make_sales_df(large_scale_spark, sales + EDGE_CASE_SALES)
    )
    rows_by_store = defaultdict(list)
    for row in (
        amounts_df.selectExpr("*", "xxhash64(0, store_id, dept_id, dt) AS lot")
        .orderBy("lot")
        .collect()
    ):
        rows_by_store[row.store_id].append(row)
    expected = sorted(
        row[:4]
        for rows in rows_by_store.values()
        for row in rows[: math.ceil(len(rows) / 20)]
    )

    sample = collect_sorted(
        summaries.stratified_sample(
            current_amounts(make_sales_df(large_scale_spark, reversed(sales)))
        )
    )

    assert [row[:4] for row in sample] == expected
    weight_totals = Counter()
    sample_sizes = Counter(row[0] for row in sample)
    for store, *_, weight in sample:
        weight_totals[store] += weight
    assert weight_totals == pytest.approx(
        {store: len(rows) for store, rows in rows_by_store.items()}
    )
    error_variance = sum(
        len(rows)
        * (len(rows) / sample_sizes[store] - 1)
        * variance(float(row.weekly_sales) for row in rows)
        for store, rows in rows_by_store.items()
        if len(rows) > 1
    )
    estimated_total = sum(float(amount) * weight for *_, amount, weight in sample)
    assert abs(
        estimated_total - float(sum(row["weekly_sales"] for row in sales))
    ) < 4 * math.sqrt(error_variance)
