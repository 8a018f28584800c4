"""Approximate nearest neighbour search for stores with a similar department sales mix.

An all-pairs comparison is quadratic, so stores are partitioned into overlapping cells. Each store is assigned to its
few nearest *leaders* (randomly sampled stores), and oversized cells are split recursively. Within a cell, one matrix
product finds the nearest neighbours with their exact similarities. Partitioning is repeated with new leaders until
the target recall is reached on a random sample of stores, whose true peers are computed by brute force.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import SERIES_KEY, STORE_KEY
from tallyhouse.session import materialized

NUM_PEERS = 5
MAX_CELL_SIZE = 2048
MAX_BRANCHES = 1000
# Number of cells each store is assigned to at the first partitioning levels; deeper levels use one.
FAN_OUTS = (6, 3)
# Stop when the target fraction of the sampled stores' peers is within tolerance of the true peer at the same rank.
RECALL_SAMPLE_SIZE = 500
TARGET_RECALL = 0.97
SIMILARITY_TOLERANCE = 0.001
DEPARTMENT_BLOCK_SIZE = 1024

PAIR_SCHEMA = "store_id bigint, peer_store_id bigint, similarity double"


def find_peers(
    sales: DataFrame, peers: int = NUM_PEERS, cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return each store's top ``peers`` neighbours by cosine similarity, or all that share a department if fewer."""
    weights = _normalize_profiles(sales)
    vectors = weights.groupBy(*STORE_KEY).agg(
        F.collect_list(F.struct("dept_id", "weight")).alias("vector")
    )
    root_cell = _assign_chunks(
        vectors.withColumn("cell", F.lit(0).cast("bigint")), cell_size
    )
    sample_pairs = _compare_with_leaders(
        root_cell,
        F.lit(RECALL_SAMPLE_SIZE),
        partial(_find_nearest_neighbours, peers=peers),
        PAIR_SCHEMA,
    )
    ground_truth = materialized(
        _rank_top_peers(sample_pairs, peers).selectExpr(
            *STORE_KEY, "peer_rank", "similarity AS best"
        )
    )

    def find_neighbours_in_cell(cell: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(cell, cell, peers)

    previous_results = []
    for attempt in count(1):
        cells = _partition_into_cells(
            root_cell.withColumn("cell", F.lit(attempt).cast("bigint")), cell_size
        )
        candidates = cells.groupBy("cell").applyInArrow(
            find_neighbours_in_cell, PAIR_SCHEMA
        )
        top_peers = _fill_missing_peers(
            materialized(
                _rank_top_peers(
                    reduce(DataFrame.union, previous_results, candidates), peers
                )
            ),
            weights,
            peers,
        )
        is_within_tolerance = (
            F.col("similarity") >= F.col("best") - SIMILARITY_TOLERANCE
        )
        compared = ground_truth.join(top_peers, [*STORE_KEY, "peer_rank"], "left")
        hit_count, expected_count = compared.agg(
            F.count_if(is_within_tolerance), F.count("*")
        ).first()
        if hit_count >= TARGET_RECALL * expected_count:
            return top_peers
        previous_results = [top_peers.drop("peer_rank")]


def _normalize_profiles(sales: DataFrame) -> DataFrame:
    """L2-normalize each store's profile. Departments unique to one store contribute only to its norm."""
    dept_sales = F.col("sold")
    totals = (
        sales.groupBy(*SERIES_KEY)
        .agg(F.sum("weekly_sales").cast("double").alias("sold"))
        .where(dept_sales > 0)
    )
    norms = totals.groupBy(*STORE_KEY).agg(
        F.sqrt(F.sum(dept_sales * dept_sales)).alias("length")
    )
    shared_depts = totals.groupBy("dept_id").count().where(F.col("count") > 1)
    shared_totals = lookup(totals, shared_depts, ["dept_id"], how="inner")
    with_norms = lookup(shared_totals, norms, STORE_KEY, how="inner")
    return materialized(
        with_norms.select(*SERIES_KEY, (dept_sales / F.col("length")).alias("weight"))
    )


def _rank_top_peers(pairs: DataFrame, peers: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*STORE_KEY).orderBy(F.desc("similarity"), "peer_store_id")
    )
    return (
        pairs.groupBy(*STORE_KEY, "peer_store_id")
        .agg(F.max("similarity").alias("similarity"))
        .select(*STORE_KEY, rank.alias("peer_rank"), "peer_store_id", "similarity")
        .where(F.col("peer_rank") <= peers)
    )


def _assign_chunks(members: DataFrame, cell_size: int) -> DataFrame:
    """Add the ``size`` of each store's cell, and hash the cell into ``chunks`` small enough for one task."""
    members = materialized(members)
    num_chunks = F.ceil(F.col("size") / cell_size)
    with_size = lookup(
        members,
        members.groupBy("cell").agg(F.count("*").alias("size")),
        ["cell"],
        salt_by=STORE_KEY,
    )
    return with_size.withColumns(
        {"chunks": num_chunks, "chunk": F.pmod(F.xxhash64(*STORE_KEY), num_chunks)}
    )


def _partition_into_cells(pending_cells: DataFrame, cell_size: int) -> DataFrame:
    """Return one row per store and cell, with its ``vector``. No cell has more than ``cell_size`` stores.

    Each split targets a quarter of that size and produces at most ``MAX_BRANCHES`` child cells, so a very large
    cell needs several levels of splitting.
    """
    leaf_cells = []
    for fan_out in chain(FAN_OUTS, repeat(1)):
        num_leaders = F.least(
            F.ceil(F.col("size") * fan_out * 4 / cell_size), F.lit(MAX_BRANCHES)
        )
        assign_fn = partial(_assign_to_leaders, fan_out=fan_out)
        assignments = _compare_with_leaders(
            pending_cells,
            num_leaders,
            assign_fn,
            "cell bigint, store_id bigint, leader bigint",
        )
        with_vectors = assignments.join(pending_cells, ["cell", *STORE_KEY])
        child_cells = _assign_chunks(
            with_vectors.select(
                *STORE_KEY, "vector", F.xxhash64("cell", "leader").alias("cell")
            ),
            cell_size,
        )
        leaf_cells.append(child_cells.where("chunks = 1"))
        pending_cells = child_cells.where("chunks > 1")
        if pending_cells.isEmpty():
            return reduce(DataFrame.union, leaf_cells)


def _compare_with_leaders(
    members: DataFrame,
    num_leaders: Column,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Sample leaders from each cell and apply ``compare_fn(leaders, stores)`` to each of its chunks."""
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("cell", *STORE_KEY))
    )
    # The constant bound lets Spark drop all other stores before the window's shuffle.
    sampled = members.withColumn("draw", sample_rank).where(
        (F.col("draw") <= MAX_BRANCHES) & (F.col("draw") <= num_leaders)
    )
    leaders = sampled.selectExpr(
        "cell AS led_cell",
        "explode(sequence(0, chunks - 1)) AS led_chunk",
        "store_id AS leader",
        "vector AS leader_vector",
    )

    def compare_chunk(stores: pa.Table, chunk_leaders: pa.Table) -> pa.Table:
        return compare_fn(chunk_leaders.rename_columns(stores.column_names), stores)

    chunks = members.select("cell", "chunk", *STORE_KEY, "vector").groupBy(
        "cell", "chunk"
    )
    return chunks.cogroup(leaders.groupBy("led_cell", "led_chunk")).applyInArrow(
        compare_chunk, schema
    )


def _fill_missing_peers(
    top_peers: DataFrame, weights: DataFrame, peers: int
) -> DataFrame:
    incomplete_stores = weights.join(
        top_peers.where(F.col("peer_rank") == peers), STORE_KEY, "left_anti"
    )
    fallback_pairs = _score_candidates(
        _get_fallback_candidates(incomplete_stores, weights, peers), weights
    )
    return materialized(
        _rank_top_peers(top_peers.drop("peer_rank").unionByName(fallback_pairs), peers)
    )


def _get_fallback_candidates(
    incomplete_stores: DataFrame, weights: DataFrame, peers: int
) -> DataFrame:
    """Pair stores with the highest-weighted stores in each of their departments.

    Each store is guaranteed at least ``peers`` candidates, or else every store that shares a department with it.
    """
    rank = F.row_number().over(
        Window.partitionBy("dept_id").orderBy(F.desc("weight"), *STORE_KEY)
    )
    ranked_stores = weights.select(
        "dept_id", F.col("store_id").alias("peer_store_id"), rank.alias("place")
    )
    pairs = lookup(
        incomplete_stores,
        ranked_stores.where(F.col("place") <= peers + 1),
        ["dept_id"],
        how="inner",
    )
    return pairs.where(F.col("store_id") != F.col("peer_store_id"))


def _score_candidates(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of each distinct candidate pair."""
    pair_key = [*STORE_KEY, "peer_store_id"]
    store_weights = lookup(
        weights, candidates.select(*pair_key).distinct(), STORE_KEY, how="inner"
    )
    peer_weights = weights.selectExpr(
        "store_id AS peer_store_id", "dept_id", "weight AS peer_weight"
    )
    paired_weights = lookup(
        store_weights, peer_weights, ["peer_store_id", "dept_id"], how="inner"
    )
    return paired_weights.groupBy(*pair_key).agg(
        F.sum(F.col("weight") * F.col("peer_weight")).alias("similarity")
    )


def _assign_to_leaders(leaders: pa.Table, stores: pa.Table, fan_out: int) -> pa.Table:
    stores = stores.sort_by("store_id")
    leaders = leaders.sort_by("store_id")
    similarity = _compute_cosine_similarities(stores["vector"], leaders["vector"])
    if fan_out == 1:
        # Centre the scores so that a leader similar to every store isn't assigned the whole cell.
        similarity -= similarity.mean(axis=0)
    # Break ties between equally similar leaders with jitter, so that cells of identical profiles still split.
    similarity += np.random.default_rng(0).random(similarity.shape) * 1e-9
    store_idx, leader_idx = _top_k_per_row(similarity, fan_out)
    return (
        stores.select(["cell", "store_id"])
        .take(store_idx)
        .append_column("leader", leaders["store_id"].take(leader_idx))
    )


def _find_nearest_neighbours(
    stores: pa.Table, others: pa.Table, peers: int
) -> pa.Table:
    others = others.sort_by("store_id")
    store_ids = stores["store_id"].to_numpy()
    other_ids = others["store_id"].to_numpy()
    similarity = _compute_cosine_similarities(stores["vector"], others["vector"])
    similarity[store_ids[:, None] == other_ids] = 0
    store_idx, peer_idx = _top_k_per_row(similarity, peers)
    pairs = pa.table(
        {
            "store_id": store_ids[store_idx],
            "peer_store_id": other_ids[peer_idx],
            "similarity": similarity[store_idx, peer_idx],
        }
    )
    return pairs.filter(similarity[store_idx, peer_idx] > 0)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    limit = min(k, scores.shape[1])
    return (
        np.repeat(np.arange(len(scores)), limit),
        np.argpartition(-scores, limit - 1, axis=1)[:, :limit].ravel(),
    )


def _compute_cosine_similarities(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise dot products of sparse vectors, densifying one block of shared departments at a time."""
    left_entries = _entries(left)
    right_entries = _entries(right)
    shared_depts = np.intersect1d(left_entries[1], right_entries[1])
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_depts), DEPARTMENT_BLOCK_SIZE):
        to_dense = partial(
            _to_dense_matrix, shared_depts[start : start + DEPARTMENT_BLOCK_SIZE]
        )
        products += (
            to_dense(len(left), *left_entries) @ to_dense(len(right), *right_entries).T
        )
    return products


def _entries(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    list_array = vectors.combine_chunks()
    departments, weights = list_array.flatten().flatten()
    return (
        list_array.value_parent_indices().to_numpy(),
        departments.to_numpy(),
        weights.to_numpy(),
    )


def _to_dense_matrix(
    band: np.ndarray,
    height: int,
    rows: np.ndarray,
    departments: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    in_band = np.isin(departments, band)
    matrix = np.zeros((height, len(band)))
    matrix[rows[in_band], np.searchsorted(band, departments[in_band])] = weights[
        in_band
    ]
    return matrix
