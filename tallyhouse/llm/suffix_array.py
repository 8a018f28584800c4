"""Suffix array and longest common prefix (LCP) array construction for the text of one shard."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import uint64_windows, run_start_mask, sort_with_indices


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start positions in lexicographic order. With ``depth``, sort by at least that many leading symbols.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share their first ``h`` symbols form a group, which is refined
    by the group ranks ``h`` positions ahead. Singleton groups are fully sorted and are skipped in later rounds.
    """
    size = len(symbols)
    keys, sorted_depth = _pack_prefix_keys(symbols)
    order = np.empty(size, np.int64)
    group_ranks = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    while True:
        keys, key_order = sort_with_indices(keys)
        order[indices] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied) or sorted_depth >= (depth or size):
            return order
        group_ranks[suffixes] = np.maximum.accumulate(indices * is_group_start) + 1
        indices, suffixes = indices[tied], suffixes[tied]
        keys = (
            np.cumsum(is_group_start[tied]) * (size + 1)
            + group_ranks[suffixes + sorted_depth]
        )
        sorted_depth *= 2


def _pack_prefix_keys(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into one sort key.

    Returns the keys and the number of symbols per key. End of input sorts before any symbol.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    symbols_per_key = max(1, (63 - size.bit_length()) // bits_per_symbol)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(symbols_per_key, np.int64)]
    )
    keys = padded[:size].copy()
    for offset in range(1, symbols_per_key):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]
    return keys, symbols_per_key


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in ``suffix_array``, capped at ``limit``.

    Kasai's algorithm visits suffixes in text order: if a suffix and its predecessor remain adjacent after dropping a
    shared first byte, their LCP decreases by exactly one. Each such chain therefore needs one comparison, at its end.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    continues_chain = np.zeros(size, bool)
    continues_chain[:-1] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(~continues_chain)
    match_ends = chain_ends + _count_matching_bytes(
        data, chain_ends, predecessor[chain_ends], limit
    )
    permuted_lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(
        size
    )
    return np.minimum(permuted_lcp, limit).astype(np.int32)[suffix_array]


def _count_matching_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    chunks = uint64_windows(data)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    match_lengths = _count_trailing_zero_bytes(chunks[left] ^ chunks[right]).astype(
        np.int64
    )
    active = np.flatnonzero(match_lengths == 8)
    for offset in range(8, limit, 8):
        active = active[max_lengths[active] > offset]
        n_matching = _count_trailing_zero_bytes(
            chunks[left[active] + offset] ^ chunks[right[active] + offset]
        )
        match_lengths[active] += n_matching
        active = active[n_matching == 8]
    return np.minimum(match_lengths, max_lengths)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~values & (values - 1)) >> 3
