"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents.

1. Each shard looks up the document frequency of its shingles. With shingles ordered rarest first, two similar sets
   must share a shingle among the first few of each, their *prefix*. Documents whose prefix contains only unique
   shingles are pruned immediately.
2. Documents with the same similarity to all others, such as exact duplicates, form an equivalence class represented
   by its smallest id.
3. A shingle's *cell* is the smallest id of the documents that have it in their prefix, and each document is assigned
   to the cells of its prefix. Near duplicates share most of their cells, which keeps replication low.
4. Within a cell, each member probes an inverted index of the others. Large cells are split into blocks, and each pair
   of blocks, a *tile*, is one unit of work. A link is counted only in the first cell that contains both documents.
5. Each tile returns link counts and a spanning forest instead of the matching pairs. The forests are merged into
   connected components.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    valid_window_mask,
    offsets_to_part_ids,
    part_sums,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.frames import (
    Store,
    columns_to_batch,
    deduplicate_by_doc_id,
    scratch_tables,
    get_shuffle_partitions,
    materialise,
)
from tallyhouse.llm.shards import (
    SHARD_BYTES,
    Arrays,
    TotalsLookup,
    read_texts,
    build_text_shards,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.joins import lookup

BYTES_PER_WORD = 6
BLOCK_SETS = 96
# Sets with more shingles than this take up proportionally more of their block's capacity.
SET_SHINGLES = 2048

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)
LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "linked_to": pa.int64(), "n_links": pa.int64()}
)


def find_jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Shingles are identified by 64-bit fingerprints; a text
    with fewer than ``shingle_words`` words is a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the connected component) and ``n_links`` (the number of directly linked documents). Other
    columns are ignored. Matches per document are not capped. Exact duplicates add no comparisons; a cluster of distinct
    but mutually similar texts takes quadratic work, distributed over tiles of ``block_sets`` by ``block_sets`` sets.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated, and the threshold
    is inclusive. Rows with a null id are dropped, and duplicate ids keep the text that sorts last. Empty input returns
    an empty result.
    """
    spark = docs.sparkSession
    least = _as_fraction(threshold)
    with scratch_tables(spark) as store:
        profiles = _build_profiles(
            deduplicate_by_doc_id(docs.select("doc_id", "text")),
            shingle_words,
            least,
            shard_bytes,
            store,
        )
        classes, cells = _build_classes_and_cells(profiles, store)
        links = store(
            TilePartitioner(profiles, least, block_sets).search(
                _explode_cell_members(cells).withColumn("is_open", F.lit(True))
            )
        )
        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        class_results = _with_roots(classes, links, store).join(
            degrees, "doc_id", "left"
        )
        class_results = class_results.selectExpr(
            "digest", "root", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        candidates = lookup(
            profiles.select("doc_id", "n_shingles", "digest"),
            class_results,
            ["digest"],
            how="inner",
        )
        singletons = profiles.where(F.col("digest").isNull()).selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        return materialise(
            candidates.selectExpr(
                "doc_id", "n_shingles", "root AS component_id", "n_links"
            ).union(singletons)
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_jaccard_components` component, with all its columns.

    Links are not counted, so pairs already known to be connected can be skipped. The first pass compares all members
    of a cell with one of its blocks. The second compares only the members outside the cell's largest component with
    all others. This finds the same components, but a cluster of mutually similar texts takes only linear work.
    """
    docs = deduplicate_by_doc_id(docs)
    least = _as_fraction(threshold)
    with scratch_tables(docs.sparkSession) as store:
        profiles = _build_profiles(docs, shingle_words, least, SHARD_BYTES, store)
        classes, cells = _build_classes_and_cells(profiles, store)
        partitioner = TilePartitioner(profiles, least, block_sets)
        members = _explode_cell_members(cells)
        with_cell_size = lookup(
            members,
            store(
                members.groupBy("cell").agg(
                    partitioner.blocks(F.lit(True)).alias("size")
                )
            ),
            ["cell"],
        )
        first_pass = with_cell_size.withColumn(
            "is_open", F.pmod(F.hash("doc_id"), F.col("size")) == 0
        )
        first_pass_links = store(partitioner.search(first_pass))

        large_cell_members = store(
            _with_roots(with_cell_size.where("size > 1"), first_pass_links, store)
        )
        component_sizes = (
            large_cell_members.groupBy("cell", "root").count().groupBy("cell")
        )
        largest_roots = component_sizes.agg(
            F.max(F.struct("count", "root")).root.alias("largest")
        )
        second_pass = lookup(large_cell_members, largest_roots, ["cell"]).withColumn(
            "is_open", F.col("root") != F.col("largest")
        )
        roots = _with_roots(
            classes,
            first_pass_links.union(store(partitioner.search(second_pass))),
            store,
        ).select("digest", "root")
        candidates = lookup(
            profiles.select("doc_id", "digest"), roots, ["digest"], how="inner"
        )
        return docs.join(
            materialise(candidates.where("doc_id <> root").select("doc_id")),
            "doc_id",
            "anti",
        )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _with_roots(df: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add a ``root`` column with the smallest id in each ``doc_id``'s connected component."""
    roots = connected_components(
        links.select("doc_id", "linked_to"), store
    ).withColumnRenamed("node", "doc_id")
    return df.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )


def _build_profiles(
    docs: DataFrame, width: int, least: Fraction, shard_bytes: int, store: Store
) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")

    def count_document_frequencies(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, shingle_ids, _ = _build_shingle_sets(read_texts(arrays)[1], width)
        return fingerprints, np.bincount(shingle_ids)

    with scratch_tables(docs.sparkSession) as temp_store:
        shards = build_text_shards(docs, temp_store, shard_bytes)
        counts = shards.count(count_document_frequencies, shards.size // BYTES_PER_WORD)
        return store(
            shards.map(partial(_profile_shard, width, least), PROFILE_SCHEMA, counts)
        )


def _build_shingle_sets(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle fingerprints, and each text's set as a ragged array of indexes into them."""
    words = texts.lowered().words()
    hashes = words.hashes()
    is_full_window = valid_window_mask(words.offsets, width)
    shingles = [window_hashes(hashes, width)[is_full_window]]
    text_ids = [offsets_to_part_ids(words.offsets)[is_full_window]]
    for length in range(1, width):
        short_text_ids = np.flatnonzero(words.counts() == length)
        word_hashes = hashes[
            concat_ranges(
                words.offsets[short_text_ids], np.full(len(short_text_ids), length)
            )
        ]
        shingles.append(window_hashes(word_hashes, length)[::length])
        text_ids.append(short_text_ids)
    shingle_ids, fingerprints = pd.factorize(np.concatenate(shingles))
    pairs = np.sort(np.concatenate(text_ids) << 32 | shingle_ids)
    pairs = pairs[run_start_mask(pairs)]
    return (
        fingerprints,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _min_overlap(size, least: Fraction):
    """Return the minimum overlap a set needs to reach similarity ``least`` with any other, even one of its subsets."""
    return -(-size * least.numerator // least.denominator)


def _is_similar(overlap, size, other_size, least: Fraction):
    return (
        overlap * least.denominator >= (size + other_size - overlap) * least.numerator
    )


def _profile_shard(
    width: int, least: Fraction, arrays: Arrays, totals_of: TotalsLookup
) -> list:
    """Return each document's set size and, unless it is pruned, its class digest, prefix and shared shingles."""
    doc_ids, texts = read_texts(arrays)
    fingerprints, shingle_ids, offsets = _build_shingle_sets(texts, width)
    doc_frequency = totals_of(fingerprints)[shingle_ids]
    sizes = np.diff(offsets)
    n_shared = part_sums(doc_frequency > 1, offsets)
    prefix_lengths = n_shared - _min_overlap(sizes, least) + 1
    # Sets with the same size and shared shingles have the same matches. They form a class if they also match each other.
    class_tags = np.where(_is_similar(n_shared, sizes, sizes, least), 0, doc_ids)
    digests, prefixes, shared = ([None] * len(texts) for _ in range(3))
    for doc_idx in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        positions = offsets[doc_idx] + np.flatnonzero(
            doc_frequency[offsets[doc_idx] : offsets[doc_idx + 1]] > 1
        )
        positions = positions[np.argsort(fingerprints[shingle_ids[positions]])]
        shingles = fingerprints[shingle_ids[positions]]
        shared[doc_idx] = shingles.tobytes()
        digests[doc_idx] = xxhash.xxh3_128_digest(
            shared[doc_idx] + sizes[doc_idx].tobytes() + class_tags[doc_idx].tobytes()
        )
        prefixes[doc_idx] = shingles[
            np.argsort(doc_frequency[positions], kind="stable")[
                : prefix_lengths[doc_idx]
            ]
        ].view(np.int64)
    return [doc_ids, sizes, digests, prefixes, shared]


def _build_classes_and_cells(
    profiles: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each class with its representative, and the ``cells`` of representatives whose prefixes overlap."""
    candidates = profiles.where(F.col("digest").isNotNull())
    classes = store(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    representatives = candidates.select("doc_id", "n_shingles", "prefix").join(
        classes.drop("digest"), "doc_id"
    )
    postings = representatives.select(
        "doc_id", "n_shingles", "copies", F.explode("prefix").alias("shingle")
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("holders")
    )
    assignments = lookup(
        postings, shingle_cells.where("holders > 1"), ["shingle"], how="inner"
    )
    return classes, store(
        assignments.groupBy("doc_id", "n_shingles", "copies").agg(
            F.collect_set("cell").alias("cells")
        )
    )


def _explode_cell_members(cells: DataFrame) -> DataFrame:
    """Explode to one row per representative and ``cell``, listing its lower-numbered cells in ``earlier_cells``."""
    earlier_cells = F.filter("cells", lambda other_cell: other_cell < F.col("cell"))
    return (
        cells.withColumn("cell", F.explode("cells"))
        .withColumn("earlier_cells", earlier_cells)
        .drop("cells")
    )


@dataclass
class TilePartitioner:
    """Partitions cell members, joined with their shingle sets from ``profiles``, into tiles of bounded size."""

    profiles: DataFrame
    least: Fraction
    block_sets: int

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the cell members that satisfy ``condition``."""
        total_weight = F.sum(
            F.when(condition, F.greatest("n_shingles", F.lit(SET_SHINGLES))).otherwise(
                0
            )
        )
        return F.least(
            F.count_if(condition),
            F.ceil(total_weight / (SET_SHINGLES * self.block_sets)),
        )

    def search(self, members: DataFrame) -> DataFrame:
        """Find the links within each cell, comparing only pairs where at least one member has ``is_open`` set."""
        is_open = F.col("is_open")
        doc_hash = F.xxhash64("doc_id")
        least = self.least
        block_counts = members.groupBy("cell").agg(
            self.blocks(is_open).alias("open"), self.blocks(~is_open).alias("rest")
        )
        n_open, n_rest = F.col("open"), F.col("rest")
        block_members = lookup(
            members, block_counts.where(n_open > 0), ["cell"], how="inner"
        ).withColumn(
            "block",
            F.when(is_open, F.pmod(doc_hash, n_open)).otherwise(
                n_open + F.pmod(doc_hash, n_rest)
            ),
        )
        other_blocks = F.sequence(
            F.lit(0), n_open + F.when(is_open, n_rest).otherwise(0) - 1
        )
        shingle_sets = self.profiles.where(F.col("digest").isNotNull()).select(
            "doc_id", "shared"
        )
        replicated = block_members.join(shingle_sets, "doc_id").withColumn(
            "other", F.explode(other_blocks)
        )
        tiles = replicated.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        # A cell's tiles go to consecutive partitions. Tiles are small but CPU-heavy, so partitions must not be coalesced.
        n_partitions = get_shuffle_partitions(members.sparkSession)
        tile_idx = F.expr("low * (open + rest) - low * (low + 1) DIV 2 + high")

        def search_tile(tile: pa.Table) -> pa.Table:
            return pa.table(
                columns_to_batch(_find_tile_links(tile, least), LINKS_SCHEMA)
            )

        assigned_tiles = tiles.withColumn(
            "task", F.pmod(F.hash("cell") + tile_idx, F.lit(n_partitions)).cast("int")
        )
        grouped = assigned_tiles.repartitionById(n_partitions, "task").groupBy(
            "task", "cell", "low", "high"
        )
        return grouped.applyInArrow(search_tile, from_arrow_schema(LINKS_SCHEMA))


def _find_tile_links(tile: pa.Table, least: Fraction) -> list:
    """Probe an inverted index of the tile's high block with each set in its low block."""
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    doc_ids, sizes, copies, block = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "block")
    )
    n_queries = np.searchsorted(block, tile["low"][0].as_py(), "right")
    index_start = max(1, np.searchsorted(block, tile["high"][0].as_py()))
    shingle_sets = Texts.of(tile["shared"])
    earlier_cells = tile["earlier_cells"].to_pylist()
    fingerprints = shingle_sets.data.view(np.uint64)
    offsets = shingle_sets.offsets // 8
    index = InvertedIndex(
        fingerprints[offsets[index_start] :],
        offsets[index_start:] - offsets[index_start],
    )
    indexed_rows = np.arange(index_start, len(tile))
    positions_by_cell = defaultdict(list)
    for position, cells in enumerate(earlier_cells[index_start:]):
        for cell in cells:
            positions_by_cell[cell].append(position)

    roots = doc_ids.copy()
    n_links = np.zeros(len(tile), np.int64)
    for query, size in enumerate(sizes[:n_queries].tolist()):
        eligible = (indexed_rows > query) & _is_similar(
            np.minimum(size, sizes[index_start:]), size, sizes[index_start:], least
        )
        for cell in earlier_cells[query]:
            eligible[positions_by_cell[cell]] = False
        if not eligible.any():
            continue
        shingles = fingerprints[offsets[query] : offsets[query + 1]]
        candidates, overlap = index.search(
            shingles, _min_overlap(size, least), eligible
        )
        matches = indexed_rows[
            candidates[
                _is_similar(overlap, size, sizes[index_start + candidates], least)
            ]
        ]
        n_links[query] += copies[matches].sum()
        n_links[matches] += copies[query]
        roots_to_merge = np.unique(roots[np.append(matches, query)])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return [values[n_links > 0] for values in (doc_ids, roots, n_links)]
