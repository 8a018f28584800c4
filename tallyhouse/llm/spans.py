"""Merge half-open byte or word spans and remove them from texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_part_ids,
    part_sums,
    run_start_mask,
    sort_with_indices,
)
from tallyhouse.llm.frames import with_text_columns
from tallyhouse.llm.texts import Texts

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
BYTE_REMOVAL_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "kept": pa.binary(),
    }
)
WORD_REMOVAL_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "kept": pa.binary(),
    }
)


@dataclass
class Spans:
    """Sorted, disjoint spans relative to the start of a block. ``text_offsets`` marks the block's text boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def merged(
        cls, starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
    ) -> Spans:
        """Merge overlapping or adjacent spans within each text. Spans must be non-empty."""
        starts, order = sort_with_indices(starts)
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = run_start_mask(np.searchsorted(text_offsets, starts, "right"))
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(
            starts[is_span_start], max_ends[np.roll(is_span_start, -1)], text_offsets
        )

    def sizes(self) -> np.ndarray:
        """Return the number of units covered by spans in each text."""
        return part_sums(
            self.ends - self.starts, np.searchsorted(self.starts, self.text_offsets)
        )

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the units in the block that are covered by a span."""
        boundaries = np.concatenate(
            [
                [0],
                np.stack([self.starts, self.ends], axis=1).ravel(),
                self.text_offsets[-1:],
            ]
        )
        return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))

    def to_arrow(self) -> pa.Array:
        """Return an Arrow list array of each text's spans, relative to the start of that text."""
        offsets = np.searchsorted(self.starts, self.text_offsets)
        base = self.text_offsets[offsets_to_part_ids(offsets)]
        pairs = pa.StructArray.from_arrays(
            [self.starts - base, self.ends - base], ["start", "end"]
        )
        return pa.ListArray.from_arrays(offsets, pairs)


def get_block_span_offsets(
    span_lists: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of span lists into block-relative starts and ends. Null lists are treated as empty."""
    base = np.repeat(
        text_offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
    )
    pairs = span_lists.flatten()
    return base + pairs.field("start").to_numpy(), base + pairs.field("end").to_numpy()


def remove_byte_spans(docs: DataFrame) -> DataFrame:
    """Merge the byte ``spans`` and remove them from ``text``. Adds ``n_bytes``, ``n_removed`` and ``kept`` (binary)."""

    def remove_spans(texts: Texts, span_lists: pa.Array) -> list:
        spans = Spans.merged(
            *get_block_span_offsets(span_lists, texts.offsets), texts.offsets
        )
        return [
            np.diff(texts.offsets),
            spans.sizes(),
            spans.to_arrow(),
            _get_modified_texts(texts, spans),
        ]

    result = with_text_columns(docs, remove_spans, BYTE_REMOVAL_SCHEMA, F.col("spans"))
    return result.withColumn("kept", F.coalesce("kept", F.col("text").cast("binary")))


def remove_word_spans(docs: DataFrame, separators: bytes) -> DataFrame:
    """Merge the word ``spans`` and remove them from ``text``. Adds ``n_words``, ``n_removed`` and ``kept`` (string).

    Each word is removed along with its trailing separators. All other bytes are preserved, and null text stays null.
    """

    def remove_spans(texts: Texts, span_lists: pa.Array) -> list:
        words = texts.words(separators)
        spans = Spans.merged(
            *get_block_span_offsets(span_lists, words.offsets), words.offsets
        )
        text_ends = texts.offsets[np.searchsorted(words.offsets, spans.starts, "right")]
        next_word_starts = np.append(words.starts, len(texts.data))[spans.ends]
        byte_spans = Spans(
            words.starts[spans.starts],
            np.minimum(next_word_starts, text_ends),
            texts.offsets,
        )
        return [
            words.counts(),
            spans.sizes(),
            spans.to_arrow(),
            _get_modified_texts(texts, byte_spans),
        ]

    result = with_text_columns(docs, remove_spans, WORD_REMOVAL_SCHEMA, F.col("spans"))
    return result.withColumn("kept", F.coalesce(F.col("kept").cast("string"), "text"))


def _get_modified_texts(texts: Texts, spans: Spans) -> pa.Array:
    """Return each text with its spans removed, or null if unchanged to avoid sending it back to the JVM."""
    n_removed = spans.sizes()
    remaining = Texts(
        texts.data[~spans.mask()],
        lengths_to_offsets(np.diff(texts.offsets) - n_removed),
    )
    return pc.if_else(n_removed > 0, remaining.to_arrow(), None)
