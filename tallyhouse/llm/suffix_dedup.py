"""Deduplicate byte-level substrings across a corpus using suffix arrays."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    decode_varints,
    uint64_windows,
    mix64,
    concat_ranges,
    run_start_mask,
    run_offsets,
    sort_with_indices,
    window_hashes,
    window_strings,
)
from tallyhouse.llm.repeats import (
    MinimiserRuns,
    ShardWindows,
    find_minimiser_runs,
    with_repeated_spans,
)
from tallyhouse.llm.shards import SHARD_BYTES
from tallyhouse.llm.spans import Spans, remove_byte_spans
from tallyhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tallyhouse.llm.texts import LOW_BYTE_MASKS, Texts

# Hashing produces eight bytes per input byte; this block size keeps the hashes in the CPU cache.
HASH_BLOCK_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. They may overlap, never cross document boundaries,
    and are matched against the original input. Each shard builds a suffix array over its candidate text, finds local
    duplicates from the LCP array, and shuffles the remaining suffixes with their ranks to be merged across shards by
    binary search. See :mod:`tallyhouse.llm.repeats` for the partitioning scheme.

    Returns ``docs`` with these columns added or replaced: ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    ``kept`` bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null text has no bytes and stays null. Texts are never truncated, so task memory scales with ``shard_bytes`` or the
    longest text. Rows with a null id are dropped, and duplicate ids resolve to the row with the maximum ``text``
    value. Empty input returns an empty result.
    """
    return remove_byte_spans(
        with_repeated_spans(docs, Suffixes, min_bytes, shard_bytes)
    )


class Suffixes(ShardWindows):
    """Byte windows, compared as prefixes of sorted suffixes."""

    BYTES_PER_UNIT = 1
    SENDS_RANKS = True

    def __init__(self, texts: Texts, width: int):
        self.texts = texts
        self.offsets = texts.offsets
        self.width = width

    def runs(self) -> MinimiserRuns:
        ngram_size = min(32, -(-self.width // 4))
        chunk_bytes, block_runs = min(ngram_size, 8), []
        for row_slice, block in self.texts.blocks(HASH_BLOCK_BYTES):
            ngram_hashes = window_hashes(
                mix64(uint64_windows(block.data)[:-1] & LOW_BYTE_MASKS[chunk_bytes]),
                ngram_size,
                chunk_bytes,
            )
            runs = find_minimiser_runs(
                ngram_hashes, block.offsets, ngram_size, self.width
            )
            block_runs.append(
                (
                    runs.starts + self.offsets[row_slice.start],
                    runs.lengths,
                    runs.minimisers,
                    runs.occurrences,
                )
            )
        return MinimiserRuns(*map(np.concatenate, zip(*block_runs)))

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return self.texts.slices(starts, ends)

    def sorted_firsts(self, positions: np.ndarray) -> np.ndarray:
        boundaries = run_offsets(positions - np.arange(len(positions)))
        covered = Spans.merged(
            positions[boundaries[:-1]],
            positions[boundaries[1:] - 1] + self.width,
            self.offsets,
        ).mask()
        window_idx = np.full(len(covered), -1, np.int32)
        window_idx[positions] = np.arange(len(positions))
        data = self.texts.data[covered]

        suffix_array = build_suffix_array(data, self.width)
        group_ids = np.cumsum(
            compute_lcp_array(data, suffix_array, self.width) < self.width
        )
        window_idx = window_idx[covered][suffix_array]
        is_window = window_idx >= 0
        return np.minimum.reduceat(
            window_idx[is_window], run_offsets(group_ids[is_window])[:-1]
        )

    @staticmethod
    def repeats(segments: pa.Table, width: int) -> np.ndarray:
        packed = Texts.of(segments["packed"])
        n_windows = segments["n_windows"].to_numpy()
        # Skip exact duplicates of earlier segments, since the merge would discard all their suffixes.
        is_first = run_start_mask(
            np.maximum.accumulate(
                packed.to_arrow().dictionary_encode().indices.to_numpy()
            )
        )
        is_duplicate = np.repeat(~is_first, n_windows)
        # Equal suffixes share a lane (sub-bucket), so lanes with a single segment need no merge.
        lane = np.unique(segments["lane"].to_numpy(), return_inverse=True)[1]
        needs_merge = is_first & (np.bincount(lane, is_first)[lane] > 1)
        merge_indices = np.flatnonzero(np.repeat(needs_merge, n_windows))
        lengths = n_windows * needs_merge

        keys = np.empty(len(merge_indices), [("lane", ">u4"), ("suffix", f"S{width}")])
        keys["lane"] = np.repeat(lane, lengths)
        keys["suffix"] = window_strings(packed.data, width)[
            concat_ranges(packed.offsets[:-1], lengths)
        ]
        shard = np.repeat(
            np.unique(segments["shard"].to_numpy(), return_inverse=True)[1], lengths
        )
        ranks = decode_varints(Texts.of(segments["ranks"].filter(needs_merge)).data)
        _, order = sort_with_indices(
            (shard * len(lane) + keys["lane"]) * (ranks.max(initial=0) + 1) + ranks
        )
        merge_queue = deque(np.split(order, run_offsets(shard[order])[1:-1]))
        while len(merge_queue) > 1:
            merge_queue.append(
                _merge_sorted_suffixes(
                    merge_queue.popleft(),
                    merge_queue.popleft(),
                    keys.view(f"S{keys.itemsize}"),
                )
            )
        is_duplicate[merge_indices] = True
        is_duplicate[merge_indices[merge_queue[0]]] = False
        return is_duplicate


def _merge_sorted_suffixes(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Merge two sorted arrays of distinct suffixes by binary search, keeping the earlier occurrence on equal keys."""
    shorter, longer = sorted((left, right), key=len)
    shorter_keys = keys.take(shorter)
    longer_keys = keys.take(longer)
    insert_idx = np.searchsorted(longer_keys, shorter_keys)
    is_match = longer_keys.take(insert_idx, mode="clip") == shorter_keys
    longer[insert_idx[is_match]] = np.minimum(
        longer[insert_idx[is_match]], shorter[is_match]
    )
    return np.insert(longer, insert_idx[~is_match], shorter[~is_match])
