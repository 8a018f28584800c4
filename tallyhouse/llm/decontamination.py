"""Detect benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import concat_ranges, run_offsets, window_strings
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.frames import WorkerCachedBroadcast, materialise, with_text_columns
from tallyhouse.llm.spans import (
    SPANS_TYPE,
    Spans,
    get_block_span_offsets,
    remove_word_spans,
)
from tallyhouse.llm.texts import Texts

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
INDEX_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 32 << 20

HITS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    index_bytes: int = INDEX_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` covered by a ``window``-word phrase from a ``benchmark`` (item_id, text) item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than ``window``
    is matched as one phrase. An FM-index is built per ``index_bytes`` of documents within each partition, so documents
    are never shuffled. The benchmark is sized and broadcast in blocks of about ``benchmark_block_bytes``, one per pass.

    Returns every row of ``docs``, adding or replacing ``n_words``, ``n_hit``, the merged word ``spans``, the sorted
    matching ``item_ids`` (as strings), and ``contaminated``: whether at least one word, and at least ``min_percent``
    percent of all words, matched.

    Null and empty texts have no words in either input, and long texts are searched in full. Rows are evaluated
    independently of their ids, so duplicates are preserved. Items that share an id count once; items with a null id
    still match but are not listed. Empty ``docs`` returns an empty result; an empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .where("text <> ''")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = -(-total_bytes // benchmark_block_bytes)
    array_fields = map(HITS_SCHEMA.field, ["spans", "item_ids"])
    result = docs.withColumns(
        {
            field.name: F.array().cast(from_arrow_type(field.type))
            for field in array_fields
        }
    )
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        phrases = WorkerCachedBroadcast(
            docs.sparkSession, PhraseIndex(block_items.toArrow(), window)
        )
        prior_hits = F.col("spans"), F.col("item_ids")
        result = with_text_columns(
            result,
            partial(_match_phrases, phrases),
            HITS_SCHEMA,
            *prior_hits,
            block_bytes=index_bytes,
        )
        if block + 1 < n_blocks:
            result = materialise(result)
            phrases.broadcast.unpersist()
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Add a ``kept`` column to the output of :func:`find_contamination`: the text with matched words removed."""
    return remove_word_spans(annotated_docs, SEPARATORS).drop("n_removed")


class PhraseIndex:
    """Index of the distinct phrases in a block of benchmark items, encoded as ids in the block's vocabulary.

    ``by_length`` maps each phrase length to the phrases' start positions in ``words`` and a ragged array of the items
    containing each phrase.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Texts.of(items["text"]).lowered().words(SEPARATORS)
        self.words, self.vocabulary = words.numbered()
        self.item_ids = items["item_id"].to_pylist()
        self.by_length = {}
        lengths = np.minimum(words.counts(), window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_phrases = words.counts()[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], n_phrases)
            phrase_keys = window_strings(self.words, length)[starts]
            order = np.argsort(phrase_keys)
            offsets = run_offsets(phrase_keys[order])
            self.by_length[length] = (
                starts[order[offsets[:-1]]],
                np.repeat(item_indices, n_phrases)[order],
                offsets,
            )


def _match_phrases(
    shared: WorkerCachedBroadcast,
    texts: Texts,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> list:
    phrases = shared.value
    words = texts.lowered().words(SEPARATORS)
    word_ids, vocabulary = words.numbered()
    index = FMIndex(word_ids + 1)
    symbols = (
        pc.index_in(phrases.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )[phrases.words]
    oov_prefix_sums = np.concatenate([[0], np.cumsum(symbols == 0)])

    spans = [get_block_span_offsets(earlier_spans, words.offsets)]
    item_ids = list(map(set, earlier_items.to_pylist()))
    for length, (starts, items, offsets) in phrases.by_length.items():
        candidates = np.flatnonzero(
            oov_prefix_sums[starts + length] == oov_prefix_sums[starts]
        )
        match_rows, match_starts = index.find(
            symbols[starts[candidates, None] + np.arange(length)]
        )
        doc_indices = np.searchsorted(words.offsets, match_starts, "right") - 1
        within_doc = match_starts + length <= words.offsets[doc_indices + 1]
        spans.append((match_starts[within_doc], match_starts[within_doc] + length))
        for doc, phrase in set(
            zip(
                doc_indices[within_doc].tolist(),
                candidates[match_rows[within_doc]].tolist(),
            )
        ):
            item_ids[doc].update(
                phrases.item_ids[item]
                for item in items[offsets[phrase] : offsets[phrase + 1]]
            )
    merged = Spans.merged(*map(np.concatenate, zip(*spans)), words.offsets)
    return [
        words.counts(),
        merged.sizes(),
        merged.to_arrow(),
        [sorted(ids - {None}) for ids in item_ids],
    ]
