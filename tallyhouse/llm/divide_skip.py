"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_part_ids,
    part_sums,
    concat_ranges,
    run_offsets,
)

# Cost of a binary search step relative to a heap step. Probes are vectorised in NumPy; heap operations are not.
PROBE_COST = 0.002
EMPTY_RESULT = np.empty(0, np.int64), np.empty(0, np.int64)


class InvertedIndex:
    """Index mapping each token in a ragged array of sets to a sorted posting list of the sets containing it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self._n_sets = len(offsets) - 1
        self._postings = offsets_to_part_ids(offsets)[order]
        self._offsets = run_offsets(tokens[order])
        self._tokens = tokens[order[self._offsets[:-1]]]
        self._probe_keys = (
            offsets_to_part_ids(self._offsets) * self._n_sets + self._postings
        )

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets with at least ``threshold`` of the query's distinct tokens, and their match counts.

        Posting lists are split by length. The short lists are merged with a heap to find candidates that can still
        reach the threshold; only those candidates are looked up in the long lists.
        """
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return EMPTY_RESULT
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short, long = np.split(
            np.argsort(lengths, kind="stable"), [len(list_ids) - n_long]
        )

        postings = self._postings[
            concat_ranges(self._offsets[list_ids[short]], lengths[short])
        ]
        posting_mask = eligible[postings]
        offsets = lengths_to_offsets(
            part_sums(posting_mask, lengths_to_offsets(lengths[short]))
        )
        merged = list(
            merge_skip(
                postings[posting_mask].tolist(), offsets.tolist(), threshold - n_long
            )
        )
        if not merged:
            return EMPTY_RESULT

        candidates, counts = np.array(merged).T
        probes = np.sort(list_ids[long])[:, None] * self._n_sets + candidates
        found = (
            self._probe_keys.take(
                np.searchsorted(self._probe_keys, probes), mode="clip"
            )
            == probes
        )
        counts = counts + found.sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]


def merge_skip(
    postings: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values found in at least ``threshold`` of a ragged array's ascending lists.

    When the smallest value misses the threshold, ``threshold - 1`` lists are popped and advanced to the new heap
    minimum, because no smaller value can occur in enough lists.
    """
    heap = [
        (postings[start], start, end)
        for start, end in zip(offsets, offsets[1:])
        if start < end
    ]
    heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, cursor, end in popped:
            cursor = bisect_left(postings, target, cursor, end)
            if cursor < end:
                heappush(heap, (postings[cursor], cursor, end))
