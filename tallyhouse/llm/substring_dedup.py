"""Deduplicate word-level passages across a corpus using super-k-mer partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    valid_window_mask,
    run_start_mask,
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
from tallyhouse.llm.spans import remove_word_spans
from tallyhouse.llm.texts import WHITE_SPACE, Texts, Words


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by ``doc_id``, then
    by start position, and are matched against the original input. Consecutive windows that share a minimiser are
    shuffled to that minimiser's bucket as one packed string (a super-k-mer), then sorted to find duplicates. See
    :mod:`tallyhouse.llm.repeats` for shard-local filtering and hot minimiser handling.

    Returns ``docs`` with these columns added or replaced: ``n_words``, ``n_removed``, the removed word ``spans`` and
    the ``kept`` text, which preserves the spacing and line breaks of the remaining words.

    Null text has no words and stays null. Texts are never truncated, so task memory scales with ``shard_bytes`` or the
    longest text. Rows with a null id are dropped, and duplicate ids resolve to the row with the maximum ``text``
    value. Empty input returns an empty result.
    """
    return remove_word_spans(
        with_repeated_spans(docs, SuperKmers, min_words, shard_bytes), WHITE_SPACE
    )


class SuperKmers(ShardWindows):
    """Word windows, compared by sorting their sequences of vocabulary ids."""

    BYTES_PER_UNIT = 6
    SENDS_RANKS = False

    def __init__(self, texts: Texts, width: int):
        self.words, self.width = texts.words(), width
        self.offsets = self.words.offsets

    def runs(self) -> MinimiserRuns:
        ngram_size = -(-self.width // 4)
        return find_minimiser_runs(
            window_hashes(self.words.hashes(), ngram_size),
            self.offsets,
            ngram_size,
            self.width,
        )

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        byte_ends = np.where(ends > starts, self.words.ends[ends - 1], 0)
        passages = self.words.texts.slices(self.words.starts[starts], byte_ends)
        return [b" ".join(passage.split()) for passage in passages]

    def sorted_firsts(self, positions: np.ndarray) -> np.ndarray:
        return _deduplicate_windows(self.words, positions, self.width)

    @staticmethod
    def repeats(segments: pa.Table, width: int) -> np.ndarray:
        words = Texts.of(segments["packed"]).words()
        positions = np.flatnonzero(valid_window_mask(words.offsets, width))
        is_duplicate = np.ones(len(positions), bool)
        is_duplicate[_deduplicate_windows(words, positions, width)] = False
        return is_duplicate


def _deduplicate_windows(words: Words, positions: np.ndarray, width: int) -> np.ndarray:
    windows = window_strings(words.numbered()[0], width)[positions]
    order = np.argsort(windows, kind="stable")
    return order[run_start_mask(windows[order])]
