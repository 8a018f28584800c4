"""An FM-index over the symbols of one shard."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from tallyhouse.llm.suffix_array import build_suffix_array

SAMPLE_RATE = 16
BITS_BELOW = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & (BITS_BELOW[positions & 63] + 1) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & BITS_BELOW[positions & 63]
        )


class WaveletTree:
    """A symbol sequence that answers rank queries in one step per bit of the alphabet.

    The nodes of a level share one bit vector, with all left children before all right ones (wavelet matrix layout).
    """

    def __init__(self, symbols: np.ndarray):
        self._leaf_start = np.zeros(int(symbols.max()) + 1, np.int64)
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << bit) != 0
            left = symbols.compress(~is_right)
            right = symbols.compress(is_right)
            self._levels.append((bit, BitVector(is_right), len(left)))
            symbols = np.concatenate([left, right])
        leaf_starts = run_offsets(symbols)[:-1]
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for bit, bits, n_left in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols & (1 << bit), n_left + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            is_right = bits[positions]
            n_ones = bits.rank(positions)
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """An index of positive symbols: their Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        with_sentinel = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(with_sentinel)
        self._first_row = lengths_to_offsets(np.bincount(with_sentinel))
        self._transform = WaveletTree(with_sentinel[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every match. Each row of ``phrases`` holds indexed symbols."""
        active = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._first_row[-1]]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            bounds = self._first_row[symbols] + self._transform.rank(symbols, bounds)
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        low, high = bounds
        return np.repeat(active, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row to a text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
