"""Pairwise correlation of department sales within stores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import SERIES_KEY, STORE_KEY
from tallyhouse.session import materialized

MIN_PAIRS = 26
MIN_STORES = 2
DEPARTMENTS_PER_BLOCK = 32

_SUM_COLUMNS = ["sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]
_MIN_MAX_COLUMNS = ["min_a", "max_a", "min_b", "max_b"]
_MOMENT_TYPES = dict.fromkeys(["dept_a", "dept_b", "pairs"], "bigint") | dict.fromkeys(
    [*_SUM_COLUMNS, *_MIN_MAX_COLUMNS], "double"
)


def compute_department_correlations(
    amounts: DataFrame, departments_per_block: int = DEPARTMENTS_PER_BLOCK
) -> DataFrame:
    """Correlate sales for each pair of multi-store departments, after centering each series on its mean.

    Weekly pairs are never materialized as rows. Each store's series form a department-by-date matrix, and matrix
    products yield the partial sums for the correlation, which Spark then aggregates across stores.
    """
    tiles = _build_tiles(_get_multi_store_series(amounts), departments_per_block)
    moments = tiles.mapInArrow(
        _compute_moments,
        ", ".join(f"{name} {dtype}" for name, dtype in _MOMENT_TYPES.items()),
    )
    pair_count = F.sum("pairs")

    def co_moment(left: str, right: str) -> Column:
        return (
            F.sum(f"sum_{left}{right}")
            - F.sum(f"sum_{left}") * F.sum(f"sum_{right}") / pair_count
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator_squared = co_moment("a", "a") * co_moment("b", "b")
    correlations = moments.groupBy("dept_a", "dept_b").agg(
        pair_count.alias("pair_count"),
        F.count("*").alias("store_count"),
        F.when(
            both_vary & (denominator_squared > 0),
            co_moment("a", "b") / F.sqrt(denominator_squared),
        ).alias("correlation"),
    )
    return correlations.where(F.col("pair_count") >= MIN_PAIRS)


def _get_multi_store_series(amounts: DataFrame) -> DataFrame:
    cents = F.rint(F.col("weekly_sales").cast("double") * 100)
    observation = F.struct(F.unix_date("dt").alias("day"), cents.alias("cents"))
    by_series = amounts.repartition(*SERIES_KEY).groupBy(*SERIES_KEY)
    series = materialized(by_series.agg(F.collect_list(observation).alias("weeks")))
    multi_store_depts = (
        series.groupBy("dept_id")
        .count()
        .where(F.col("count") >= MIN_STORES)
        .select("dept_id")
    )
    return lookup(
        series, multi_store_depts, ["dept_id"], how="inner", salt_by=STORE_KEY
    )


def _build_tiles(series: DataFrame, departments_per_block: int) -> DataFrame:
    """Hash each store's departments into blocks and build one tile per block pair. Typical stores fit in one tile."""
    block_counts = series.groupBy(*STORE_KEY).agg(
        F.ceil(F.count("*") / departments_per_block).alias("blocks")
    )
    replicated = (
        lookup(series, block_counts, STORE_KEY, how="inner", salt_by=["dept_id"])
        .withColumn("block", F.pmod(F.xxhash64("dept_id"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tile_key = [
        *STORE_KEY,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    tiles = replicated.groupBy(*tile_key).agg(
        F.collect_list(F.struct("dept_id", "block", "weeks")).alias("series")
    )
    return tiles.select((F.col("low") == F.col("high")).alias("one_block"), "series")


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_moments = [
            _compute_tile_moments(is_diagonal.as_py(), series.values)
            for is_diagonal, series in zip(*batch.columns)
        ]
        if tile_moments:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*tile_moments)],
                names=list(_MOMENT_TYPES),
            )


def _compute_tile_moments(
    is_diagonal: bool, series: pa.StructArray
) -> list[np.ndarray]:
    depts = series.field("dept_id").to_numpy()
    blocks = series.field("block").to_numpy()
    weeks = series.field("weeks")
    lengths = weeks.value_lengths().to_numpy()
    days, cents = (column.to_numpy() for column in weeks.flatten().flatten())
    row_idx = np.repeat(np.arange(len(depts)), lengths)
    dates, col_idx = np.unique(days, return_inverse=True)

    # The numerator is an integer, so equal deviations produce identical doubles.
    deviation = np.zeros((len(depts), len(dates)))
    deviation[row_idx, col_idx] = (
        cents * lengths[row_idx] - np.bincount(row_idx, cents)[row_idx]
    ) / lengths[row_idx]
    observed = np.zeros_like(deviation)
    observed[row_idx, col_idx] = 1

    pair_counts = observed @ observed.T
    sums = deviation @ observed.T
    sum_squares = deviation**2 @ observed.T
    a, b = np.nonzero(
        (pair_counts > 0)
        & (depts[:, None] < depts)
        & (is_diagonal | (blocks[:, None] != blocks))
    )
    pair_mask = observed[a] * observed[b] > 0
    extrema = [
        reduce_fn(deviation[side], axis=1, where=pair_mask, initial=initial)
        for side in (a, b)
        for reduce_fn, initial in ((np.min, np.inf), (np.max, -np.inf))
    ]
    partial_sums = [
        sums[a, b],
        sums[b, a],
        sum_squares[a, b],
        sum_squares[b, a],
        (deviation @ deviation.T)[a, b],
    ]
    return [
        depts[a],
        depts[b],
        pair_counts[a, b].astype(np.int64),
        *partial_sums,
        *extrema,
    ]
