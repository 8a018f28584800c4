"""NumPy utilities for processing data within a single task.

A *ragged* array is a flat array with ``offsets``: its part ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert part lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_part_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the part index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def part_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each part of a ragged array. Empty parts sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` values fits within its part."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run in which all keys are constant."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers in ascending order, returning the values and their original indices.

    When key and index fit in one machine word they are packed and sorted together, several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative integer keys, and the index of each key among them."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    ids = np.empty(len(keys), np.int64)
    ids[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash the window of ``width`` units starting at each position, given well-mixed hashes of ``current_width`` units.

    Results are undefined for windows that extend past the end of the array.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes * GOLDEN
        combined[:-step] += hashes[step:]
        combined ^= combined >> 32
        combined *= MIX_FIRST
        hashes = combined
        current_width = current_width + step
    return hashes


def sliding_min_or_max(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the min or max of the ``width`` values starting at each position, truncating windows at the array end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = np.empty_like(values)
        combined[-step:] = values[-step:]
        ufunc(values[:-step], values[step:], out=combined[:-step])
        values = combined
        current_width = current_width + step
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def window_strings(values: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view of each window of ``width`` values as a sortable, comparable byte string."""
    n_windows = max(len(values) - width + 1, 0)
    return np.ndarray(
        n_windows, f"S{width * values.itemsize}", values, strides=(values.itemsize,)
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as a ragged array of varint bytes: seven data bits and a high continuation bit."""
    values = values.astype(np.int64, copy=False)
    lengths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode integers encoded by :func:`encode_varints`."""
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_positions - 1] > 127)
    positions = last_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
