"""Validate fitted models against brute-force references, known simulated effects and held-out weeks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.comovement import compute_department_correlations
from tallyhouse.definitions import load_definition
from tallyhouse.models import effects, imputation, jobs, peers, segments
from tallyhouse.plans.current import CurrentTables
from tallyhouse.schemas import FACTORS, MARKDOWNS, SERIES_KEY
from tests.builders import (
    economics_row,
    store_row,
    make_load_batch,
    collect_sorted,
    sales_row,
    make_sales_df,
    week,
    write_data_folder,
)
from tests.compare import assert_same_rows, run_sql, to_pandas_with_doubles


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    return to_pandas_with_doubles(run_sql(data_dir, load_definition(name)))


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    return to_pandas_with_doubles(df.toArrow())


def test_forecast_beats_series_mean_baseline_on_holdout_weeks(spark, odd_dir):
    amounts = run_sql_definition(odd_dir, "current_amounts")
    training = amounts[amounts.dt <= jobs.TRAIN_THROUGH]
    series_means = training.groupby(SERIES_KEY).weekly_sales.mean().rename("baseline")

    result = collect_as_pandas(jobs.sales_forecast_model(spark, odd_dir)).join(
        series_means, on=SERIES_KEY
    )

    baseline = result.baseline.fillna(training.weekly_sales.mean())
    assert len(result) == len(amounts) - len(training)
    assert np.isfinite(result.forecast).all()
    assert (result.forecast - result.actual_sales).abs().median() < 0.8 * (
        baseline - result.actual_sales
    ).abs().median()


def test_forecast_has_no_holdout_leakage_and_covers_unseen_series(spark, tmp_path):
    training = [
        sales_row(1, dept, week(week_index), amount)
        for dept, amount in {1: 10, 2: -4}.items()
        for week_index in range(3)
    ]
    holdout = [
        sales_row(store, dept, week(9), 1_000_000)
        for store, dept in [(1, 1), (1, 2), (2, 1), (2, 7)]
    ]
    data_dir = write_data_folder(tmp_path, {"dept_sales": training + holdout})

    result = collect_sorted(
        jobs.sales_forecast_model(spark, data_dir, train_through=week(2)),
        *SERIES_KEY,
        "forecast",
    )

    assert result == [(1, 1, 10), (1, 2, -4), (2, 1, 10), (2, 7, 3)]


def test_markdown_imputation_beats_store_means_without_target_leakage(spark, odd_dir):
    economics = run_sql_definition(odd_dir, "current_economics").dropna(
        how="all", subset=MARKDOWNS[1:]
    )
    training = economics[
        (economics.dt <= jobs.TRAIN_THROUGH) & economics.markdown1.notna()
    ]
    masked_markdown = F.when(F.col("dt") <= jobs.TRAIN_THROUGH, F.col("markdown1"))
    masked_df = CurrentTables(spark, odd_dir).economics.withColumn(
        "markdown1", masked_markdown
    )

    estimates = jobs.markdown_imputation(spark, odd_dir).toArrow()

    masked_estimates = imputation.estimate_main_markdown(masked_df, jobs.TRAIN_THROUGH)
    assert_same_rows(
        masked_estimates.drop("markdown1"), estimates.drop_columns("markdown1")
    )
    result = to_pandas_with_doubles(estimates)
    baseline = result.store_id.map(
        training.groupby("store_id").markdown1.mean()
    ).fillna(training.markdown1.mean())
    assert len(result) == len(economics) - len(training)
    assert np.isfinite(result.estimate).all()
    assert (result.estimate - result.markdown1).abs().mean() < 0.85 * (
        baseline - result.markdown1
    ).abs().mean()


def test_regression_matches_least_squares_with_series_dummies(spark, odd_dir):
    observations = run_sql_definition(odd_dir, "current_amounts").query(
        "weekly_sales > 0"
    )
    observations = observations.merge(
        run_sql_definition(odd_dir, "current_economics")
    ).merge(run_sql_definition(odd_dir, "holiday_calendar"))
    observations = observations.dropna(subset=FACTORS)
    features = observations[FACTORS].assign(
        markdown=observations[MARKDOWNS].sum(axis=1) / 1000,
        holiday=observations.isholiday,
    )
    design_matrix = np.hstack(
        [features, pd.get_dummies(observations.groupby(SERIES_KEY).ngroup())]
    ).astype(float)
    expected = dict(
        zip(
            features,
            np.linalg.lstsq(design_matrix, np.log(observations.weekly_sales))[0],
        )
    )

    result = jobs.sales_factor_regression(spark, odd_dir).collect()

    assert {row.feature: row.coefficient for row in result} == pytest.approx(
        expected, rel=1e-6
    )
    assert {row.row_count for row in result} == {len(observations)}


def test_collinear_features_yield_null_coefficients(spark, tmp_path):
    economics = [
        economics_row(
            1,
            week(n),
            temperature=n,
            fuel_price=n % 3,
            cpi=2 * n + n % 3,
            unemployment=n % 5,
            markdown1=n * n,
        )
        for n in range(30)
    ]
    sales = [
        sales_row(1, 1, week(n), 10 + n % 7, holiday=n % 4 == 0) for n in range(30)
    ]
    data_dir = write_data_folder(
        tmp_path, {"dept_sales": sales, "store_economics": economics}
    )
    assert (
        collect_sorted(
            jobs.sales_factor_regression(spark, data_dir), "coefficient", "row_count"
        )
        == [(None, 30)] * 6
    )


def test_sales_index_matches_iterative_demeaning(spark, odd_dir):
    sales = run_sql_definition(odd_dir, "current_amounts").query("weekly_sales > 0")
    log_sales = np.log(sales.weekly_sales)
    date_effect = 0
    for _ in range(10):
        series_effect = (
            (log_sales - date_effect)
            .groupby([sales.store_id, sales.dept_id])
            .transform("mean")
        )
        date_effect = (log_sales - series_effect).groupby(sales.dt).transform("mean")

    result = collect_as_pandas(jobs.mix_adjusted_sales_index(spark, odd_dir)).set_index(
        "sales_date"
    )

    assert result.sales_index.to_dict() == pytest.approx(
        np.exp(date_effect.groupby(sales.dt).first()).to_dict()
    )
    assert result.series_count.to_dict() == sales.groupby("dt").size().to_dict()


@pytest.mark.parametrize("unreported", [0, 0.2])
def test_recovers_true_markdown_effect_despite_seasonal_confounding(spark, unreported):
    rng = np.random.default_rng(3)
    missing_rng = np.random.default_rng(5)
    true_effect = 2.0
    sales = [
        sales_row(1, 2, week(0), 5),
        sales_row(1, 2, week(1), -5),
        sales_row(99, 1, week(0), 5),
    ]
    economics = []
    stores = []
    for store in range(1, 31):
        size = 10_000 * store
        stores.append(store_row(store, "A", size))
        for week_index in range(40):
            seasonality = 1 + math.sin(week_index)
            intensity = 0.05 * seasonality + rng.uniform(0, 0.05)
            reported_markdown = (
                None if missing_rng.random() < unreported else intensity * size
            )
            economics.append(
                economics_row(store, week(week_index), markdown2=reported_markdown)
            )
            amount = size * math.exp(
                0.3 * seasonality + true_effect * intensity + rng.normal(0, 0.02)
            )
            sales.append(sales_row(store, 1, week(week_index), amount))
    loads = make_load_batch(spark, sales, economics, stores)

    multi_store_dept, single_store_dept = sorted(
        effects.estimate_markdown_uplift(
            loads.sales, loads.economics, loads.stores
        ).collect()
    )

    assert multi_store_dept.standard_error < 0.1
    assert multi_store_dept.effect == pytest.approx(
        true_effect, abs=3 * multi_store_dept.standard_error
    )
    assert single_store_dept.effect is None


def test_segments_converge_with_inertia_no_worse_than_peak_quarter_grouping(
    spark, odd_dir
):
    store_weeks = run_sql_definition(odd_dir, "store_weeks")
    store_means = store_weeks.groupby("store_id").total_sales.mean()
    monthly_means = (
        store_weeks.groupby(["store_id", store_weeks.dt.map(lambda day: day.month)])
        .total_sales.mean()
        .unstack()
    )
    profiles = monthly_means.div(store_means, axis=0).fillna(1)[store_means > 0]

    result = (
        collect_as_pandas(jobs.store_segments(spark, odd_dir))
        .set_index("store_id")
        .sort_index()
    )

    assert list(result.index) == list(profiles.index)
    assert set(result.segment) == {0, 1, 2, 3}
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    baseline_residuals = profiles - profiles.groupby(
        (profiles.idxmax(axis=1) - 1) // 3
    ).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum() + 1e-9


def test_four_distinct_profiles_with_same_peak_yield_four_segments(spark):
    profiles = spark.range(8).selectExpr(
        "id AS store_id", "array(2d + id % 4) || array_repeat(1d, 11) AS profile"
    )
    assert collect_sorted(segments.segment_stores(profiles), "segment", "distance") == [
        (n // 2, 0) for n in range(8)
    ]


def test_segmentation_raises_when_not_converged(spark):
    profiles = spark.range(8).selectExpr(
        "id AS store_id", "array(2d + id) || array_repeat(1d, 11) AS profile"
    )
    with pytest.raises(segments.ConvergenceError):
        segments.segment_stores(profiles, max_steps=1)


@pytest.mark.parametrize(
    "stores, cell_size, share_found",
    [
        (400, peers.MAX_CELL_SIZE, 1.0),
        (400, 100, 0.95),
        (5000, peers.MAX_CELL_SIZE, 0.95),
    ],
)
def test_peer_search_has_high_recall_against_exact_nearest_neighbours(
    spark, stores, cell_size, share_found
):
    rng = np.random.default_rng(4)
    sales_mix = np.round(
        rng.lognormal(3, 1, (stores, 12)) * (rng.random((stores, 12)) < 0.5), 2
    )
    sales_mix[:130] = sales_mix[0]
    sales_mix[:, 10:] = sales_mix[-4:] = 0
    sales_mix[-4:-2, 10], sales_mix[-2, 11], sales_mix[-1, 0] = 5, 5, -5
    sales = [
        sales_row(int(store), int(dept), week(0), amount)
        for (store, dept), amount in np.ndenumerate(sales_mix)
        if amount
    ]
    unit_vectors = sales_mix.clip(0) / np.linalg.norm(
        sales_mix.clip(0), axis=1, keepdims=True
    ).clip(1e-9)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)

    result = collect_as_pandas(
        peers.find_peers(make_sales_df(spark, sales), cell_size=cell_size)
    )

    expected_ranks = [
        (store, rank + 1)
        for store, row in enumerate(similarities)
        for rank in range(min(5, (row > 0).sum()))
    ]
    assert sorted(zip(result.store_id, result.peer_rank)) == expected_ranks
    assert not result.duplicated(["store_id", "peer_store_id"]).any()
    np.testing.assert_allclose(
        result.similarity, similarities[result.store_id, result.peer_store_id]
    )
    top_similarities = -np.sort(-similarities)[result.store_id, result.peer_rank - 1]
    assert (result.similarity > top_similarities - 1e-9).mean() >= share_found


def test_splitting_departments_into_blocks_preserves_correlations(
    large_scale_spark, odd_dir
):
    result = compute_department_correlations(
        CurrentTables(large_scale_spark, odd_dir).amounts, departments_per_block=2
    )
    assert_same_rows(result, run_sql(odd_dir, load_definition("department_comovement")))
