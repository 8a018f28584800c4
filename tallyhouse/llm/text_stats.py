"""Per-text word, symbol and repetition statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    valid_window_mask,
    lengths_to_offsets,
    offsets_to_part_ids,
    part_sums,
    run_start_mask,
    window_hashes,
)
from tallyhouse.llm.texts import WHITE_SPACE, Texts, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


class TextStats(NamedTuple):
    """Per-text counts of words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line,
    and words covered by a trigram that occurs more than once in the text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def compute_text_stats(words: Words, hashes: np.ndarray) -> TextStats:
    """Compute statistics for each text in a block from its words and their hashes."""
    texts = words.texts
    is_char_start = texts.data & 0xC0 != 0x80
    return TextStats(
        words.counts(),
        part_sums(words.inside & is_char_start, texts.offsets),
        part_sums(texts.is_one_of(SYMBOLS), texts.offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(hashes, words.offsets),
    )


def count_occurrences_per_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each hash in a ragged array occurs within its own text."""
    codes, _ = pd.factorize(hashes + offsets_to_part_ids(offsets).view(np.uint64))
    return np.bincount(codes)[codes]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    line_lists = pc.split_pattern(texts.to_arrow(), "\n")
    lines = Texts.of(line_lists.flatten())
    has_word = part_sums(~lines.is_one_of(WHITE_SPACE), lines.offsets, bool)
    line_codes = lines.to_arrow().dictionary_encode().indices.to_numpy()
    text_line_keys = np.sort(
        (offsets_to_part_ids(line_lists.offsets.to_numpy()) << 32 | line_codes)[
            has_word
        ]
    )
    return np.bincount(
        text_line_keys[~run_start_mask(text_line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(valid_window_mask(offsets, REPEAT_WINDOW))
    window_offsets = lengths_to_offsets(
        np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    )
    repeat_starts = starts[
        count_occurrences_per_text(
            window_hashes(hashes, REPEAT_WINDOW)[starts], window_offsets
        )
        > 1
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return part_sums(is_repeated, offsets)
