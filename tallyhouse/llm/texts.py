"""Text blocks stored as flat byte arrays, with vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import GOLDEN, uint64_windows, mix64, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
LONG_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass
class Texts:
    """A ragged array of byte strings, usually UTF-8 text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            *(
                pa.py_buffer(np.ascontiguousarray(array))
                for array in (self.offsets, self.data)
            ),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range, relative to the start of the block."""
        raw = self.data.tobytes()
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def blocks(self, block_bytes: int) -> Iterator[tuple[slice, Texts]]:
        """Yield row ranges and balanced blocks of whole texts. A block exceeds ``block_bytes`` by at most one text."""
        target_offsets = np.linspace(
            0, len(self.data), -(-len(self.data) // block_bytes), endpoint=False
        )
        for start, end in pairwise(
            sorted(
                {0, *np.searchsorted(self.offsets, target_offsets).tolist(), len(self)}
            )
        ):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def is_one_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = np.zeros(256, bool)
        table[list(byte_values)] = True
        return np.frombuffer(self.data.tobytes().translate(table.tobytes()), bool)

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        in_word = ~self.is_one_of(separators)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Words(self, in_word, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Word spans in a block. ``inside`` marks word bytes, and ``offsets`` delimits the words of each text."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self) -> Texts:
        """Return a ``Texts`` with one element per word."""
        return Texts(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words by exact byte match, returning their indices and the block's vocabulary."""
        encoded = self.spelled().to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word that is stable across blocks."""
        chunks = uint64_windows(self.texts.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN
            ^ chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
