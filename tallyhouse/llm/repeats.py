"""Find duplicate windows across a corpus without comparing every pair of shards.

The *minimiser* of a window is the minimum hash of the short n-grams inside it. Identical windows have the same
minimiser, and adjacent windows usually share one, so they are shuffled together as a single string, a *segment*.

1. Count minimisers across the corpus. A window whose minimiser occurs only once cannot have a duplicate.
2. Deduplicate the remaining windows within each shard, so that no shard emits the same window twice.
3. Shuffle the first occurrences into buckets by minimiser to compare them across shards. To avoid skew, windows with a
   hot minimiser are partitioned by content hash instead. With multiple relays (groups of shards), each relay first
   deduplicates its segments, so a passage that occurs in every shard reaches its bucket once per relay.

Hashes only determine routing. Windows are compared by their bytes, so the result is exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    encode_varints,
    valid_window_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_part_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    sliding_min_or_max,
    sort_with_indices,
)
from tallyhouse.llm.frames import (
    compute_bucket_count,
    deduplicate_by_doc_id,
    map_buckets,
    scratch_tables,
    materialise,
)
from tallyhouse.llm.shards import Arrays, TotalsLookup, read_texts, build_text_shards
from tallyhouse.llm.texts import Texts

WINDOWS_PER_BUCKET = 1 << 20
MIN_HOT_KEY_COUNT = 64
LANE_BITS = 24

# A segment without ``packed`` text represents windows already identified as duplicates within their shard. A ``lane``
# is a sub-bucket derived from extra bits of the partition key, and ``ranks`` holds each window's sort position within
# its shard, bucket and lane.
SEGMENT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
        "packed": pa.binary(),
        "lane": pa.int32(),
        "ranks": pa.binary(),
    }
)
SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()})


@dataclass
class MinimiserRuns:
    """Runs of consecutive windows that share a minimiser, plus the hash of every n-gram that minimises a window."""

    starts: np.ndarray
    lengths: np.ndarray
    minimisers: np.ndarray
    occurrences: np.ndarray


def find_minimiser_runs(
    ngram_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int, width: int
) -> MinimiserRuns:
    """Find minimiser runs over windows of ``width`` units, given the hash of the n-gram at each position."""
    hashes = np.maximum(ngram_hashes, 1)
    ngrams_per_window = width - ngram_size + 1
    valid = valid_window_mask(offsets, width)
    minimisers = np.where(
        valid, sliding_min_or_max(np.minimum, hashes, ngrams_per_window), 0
    )
    max_covering_minimiser = sliding_min_or_max(
        np.maximum,
        np.concatenate([np.zeros(ngrams_per_window - 1, np.uint64), minimisers]),
        ngrams_per_window,
    )
    is_run_start = np.append(run_start_mask(minimisers), True)
    is_run_start[offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    is_valid_run = valid[boundaries[:-1]]
    starts = boundaries[:-1][is_valid_run]
    return MinimiserRuns(
        starts,
        np.diff(boundaries)[is_valid_run],
        minimisers[starts],
        hashes[hashes == max_covering_minimiser[: len(hashes)]],
    )


class ShardWindows(ABC):
    """Sliding windows over one shard. Subclasses define the unit and comparison; ``offsets`` marks text boundaries."""

    BYTES_PER_UNIT: int
    SENDS_RANKS: bool
    offsets: np.ndarray

    @abstractmethod
    def __init__(self, texts: Texts, width: int):
        """Split the texts into units."""

    @abstractmethod
    def runs(self) -> MinimiserRuns:
        """Return all windows, grouped into runs by minimiser."""

    @abstractmethod
    def packed(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Serialise ranges of units to byte strings that are equal if and only if the units are equal."""

    @abstractmethod
    def sorted_firsts(self, positions: np.ndarray) -> np.ndarray:
        """Return the index in ``positions`` of each distinct window's first occurrence, in window sort order.

        ``positions`` must be in ascending order.
        """

    @staticmethod
    @abstractmethod
    def repeats(segments: pa.Table, width: int) -> np.ndarray:
        """Return a mask of a bucket's windows that duplicate an earlier one. Segments must be in corpus order."""


def with_repeated_spans(
    docs: DataFrame, windows_cls: type[ShardWindows], width: int, shard_bytes: int
) -> DataFrame:
    """Return one row per non-null ``doc_id``, with the ``spans`` of windows that also occur earlier in the corpus.

    Spans are not merged, and the column is null for documents with no duplicate windows.
    """
    if width < 1:
        raise ValueError("a window needs a width of at least 1")
    docs, spark = deduplicate_by_doc_id(docs), docs.sparkSession

    def count_minimisers(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            windows_cls(read_texts(arrays)[1], width).runs().occurrences,
            return_counts=True,
        )

    with scratch_tables(spark) as store:
        shards = build_text_shards(docs, store, shard_bytes)
        run_length = width // 3 + 1
        counts = shards.count(
            count_minimisers, shards.size // (windows_cls.BYTES_PER_UNIT * run_length)
        )
        n_buckets = compute_bucket_count(
            spark, counts.repeated * run_length, WINDOWS_PER_BUCKET
        )
        hot_key_threshold = max(MIN_HOT_KEY_COUNT, counts.repeated // (2 * n_buckets))

        def build_shard_segments(arrays: Arrays, lookup_totals: TotalsLookup) -> list:
            doc_ids, texts = read_texts(arrays)
            return _build_segments(
                windows_cls(texts, width),
                width,
                doc_ids,
                lookup_totals,
                n_buckets,
                hot_key_threshold,
            )

        segments = shards.map(build_shard_segments, SEGMENT_SCHEMA, counts)
        if shards.n_relays > 1:
            segments = deduplicate_segments(segments, shards.relay(), n_buckets)
        repeated_spans = map_buckets(
            segments,
            n_buckets,
            lambda rows: _find_repeated_spans(rows, windows_cls, width),
            SPAN_SCHEMA,
        )
        spans = (
            materialise(repeated_spans)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    return docs.drop("spans").join(spans, "doc_id", "left")


def deduplicate_segments(
    segments: DataFrame, relay: Column, n_buckets: int
) -> DataFrame:
    """Keep ``packed`` only on a segment's first occurrence per relay, and rebucket the duplicates by ``doc_id``."""
    has_text = F.octet_length("packed") > 0
    dedup_window = Window.partitionBy(relay, "bucket", "packed").orderBy(
        "doc_id", "start"
    )
    flagged = segments.withColumn(
        "settled", has_text & (F.row_number().over(dedup_window) > 1)
    )
    is_duplicate = F.col("settled")
    bucket = F.when(is_duplicate, F.pmod(F.hash("doc_id"), F.lit(n_buckets))).otherwise(
        F.col("bucket")
    )
    return flagged.withColumns(
        {"bucket": bucket, "packed": F.when(~is_duplicate, F.col("packed"))}
    ).drop("settled")


def _build_segments(
    windows: ShardWindows,
    width: int,
    doc_ids: np.ndarray,
    lookup_totals: TotalsLookup,
    n_buckets: int,
    hot_key_threshold: int,
) -> list:
    runs = windows.runs()
    minimisers = np.unique(runs.occurrences, return_counts=True)[0]
    totals = lookup_totals(minimisers)[np.searchsorted(minimisers, runs.minimisers)]
    lengths = runs.lengths * (totals > 1)
    positions = concat_ranges(runs.starts, lengths)
    partition_keys = np.repeat(runs.minimisers, lengths)
    text_idx = offsets_to_part_ids(np.searchsorted(positions, windows.offsets))

    first_indices = windows.sorted_firsts(positions)
    is_first = np.zeros(len(positions), bool)
    is_first[first_indices] = True
    is_hot = is_first & np.repeat(totals > hot_key_threshold, lengths)
    hot_windows = windows.packed(positions[is_hot], positions[is_hot] + width)
    partition_keys[is_hot] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, hot_windows), np.uint64
    )
    partition_keys[~is_first] = mix64(doc_ids.view(np.uint64))[text_idx[~is_first]]

    boundaries = run_offsets(
        partition_keys, is_first, text_idx, positions - np.arange(len(positions))
    )
    run_starts = boundaries[:-1]
    n_windows = np.diff(boundaries)
    starts = positions[run_starts]
    bucket = (partition_keys[run_starts] % n_buckets).astype(np.int32)
    packed = windows.packed(
        starts, starts + is_first[run_starts] * (n_windows + width - 1)
    )
    lane = ranks = pa.nulls(len(run_starts))
    if windows.SENDS_RANKS:
        lane = (partition_keys[run_starts] // n_buckets % (1 << LANE_BITS)).astype(
            np.int64
        )
        groups = np.repeat(bucket.astype(np.int64) << LANE_BITS | lane, n_windows)
        data, offsets = encode_varints(
            _rank_within_groups(first_indices, groups)[is_first]
        )
        ranks = Texts(
            data, offsets[lengths_to_offsets(n_windows * is_first[run_starts])]
        ).to_arrow()
    relative_starts = starts - windows.offsets[text_idx[run_starts]]
    return [
        bucket,
        np.full(len(run_starts), doc_ids[0]),
        doc_ids[text_idx[run_starts]],
        relative_starts,
        n_windows,
        packed,
        lane,
        ranks,
    ]


def _rank_within_groups(first_indices: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the sort rank of each first occurrence within its group."""
    sorted_groups, order = sort_with_indices(groups[first_indices])
    sizes = np.diff(run_offsets(sorted_groups))
    ranks = np.zeros(len(groups), np.int32)
    ranks[first_indices[order]] = concat_ranges(np.zeros_like(sizes), sizes)
    return ranks


def _find_repeated_spans(
    segments: pa.Table, windows_cls: type[ShardWindows], width: int
) -> list:
    """Return the spans covered by the duplicate windows in one bucket."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids, starts, n_windows = (
        segments[name].to_numpy() for name in ("doc_id", "start", "n_windows")
    )
    has_text = np.diff(Texts.of(segments["packed"]).offsets) > 0
    candidates = np.flatnonzero(has_text)
    known_duplicates = np.flatnonzero(~has_text)

    offsets = lengths_to_offsets(n_windows[candidates])
    repeats = np.flatnonzero(windows_cls.repeats(segments.take(candidates), width))
    candidate_idx = offsets_to_part_ids(np.searchsorted(repeats, offsets))
    boundaries = run_offsets(candidate_idx, repeats - np.arange(len(repeats)))
    run_starts = boundaries[:-1]

    segment_idx = np.concatenate(
        [known_duplicates, candidates[candidate_idx[run_starts]]]
    )
    span_starts = starts[segment_idx] + np.concatenate(
        [
            np.zeros_like(known_duplicates),
            repeats[run_starts] - offsets[candidate_idx[run_starts]],
        ]
    )
    return [
        doc_ids[segment_idx],
        span_starts,
        span_starts
        + np.concatenate([n_windows[known_duplicates], np.diff(boundaries)])
        + width
        - 1,
    ]
