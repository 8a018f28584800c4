"""Pack tokenized documents into training sequences with balanced compute cost."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.frames import (
    WorkerCachedBroadcast,
    deduplicate_by_doc_id,
    map_buckets,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokens import CachingTokenizer

POOL_BYTES = 4 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"cost": pa.float64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class AttentionCost:
    """The training cost of a piece that attends only to itself, in units of one token's cost in the dense layers.

    For ``n`` tokens, a layer of width ``d`` takes about ``24 d^2 n`` dense operations and ``4 d n^2`` attention
    operations. The default assumes a width of 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length):
        return length * (self.linear + self.quadratic * length)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Documents are hash-partitioned by ``doc_id`` into buckets of about ``pool_bytes``, which mixes the sources and makes
    the result independent of the input partitioning. :func:`assign_to_sequences` packs each bucket into the fewest
    sequences that can hold it, so each bucket has less than one sequence of padding.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its ``cost`` and its ``ids`` as little-endian 32-bit integers.
    Other columns are ignored. A null or empty text yields only ``end_id``, and long texts are split into as many pieces
    as needed. Ties in length are broken by the smaller id. Rows with a null id are dropped, and duplicate ids keep the
    text that sorts last. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    docs = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    total_bytes = (
        docs.agg(
            F.sum(
                F.coalesce(F.octet_length("text"), F.lit(0)) + TOKEN_ID_DTYPE.itemsize
            )
        ).first()[0]
        or 1
    )
    n_buckets = -(-total_bytes // pool_bytes)
    tokenizer = WorkerCachedBroadcast(
        docs.sparkSession, CachingTokenizer(tokenizer_path)
    )

    def pack_bucket(bucket: pa.Table) -> list:
        bucket = bucket.sort_by("doc_id")
        ids, offsets = tokenizer.value.encode(Texts.of(bucket["text"]))
        ids, doc_tokens = (
            np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False),
            np.diff(offsets) + 1,
        )
        doc_idx, start, length, seq_idx, offset = np.array(
            list(assign_to_sequences(doc_tokens.tolist(), capacity, cost))
        ).T
        piece_starts = lengths_to_offsets(doc_tokens)[doc_idx] + start
        pieces = [
            ids[begin:end].tobytes()
            for begin, end in zip(piece_starts, piece_starts + length)
        ]
        doc_id = bucket["doc_id"].to_numpy()[doc_idx]
        sequence_id = seq_idx * n_buckets + bucket["bucket"][0].as_py()
        return [
            doc_id,
            start,
            length,
            doc_tokens[doc_idx],
            sequence_id,
            offset,
            cost(length),
            pieces,
        ]

    bucketed = docs.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).cast("int")
    )
    return map_buckets(bucketed, n_buckets, pack_bucket, PIECE_SCHEMA)


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough free space.

    A document that fits in no sequence is split: it fills the one with the most free space, and the remainder is
    requeued. Yields the document index, start, length, sequence index and offset of each piece.
    """
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapify(pending)
    n_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * n_sequences
    sequence_costs = [0.0] * n_sequences
    # Documents are popped longest first, so a sequence that fits one stays eligible until it is selected.
    cost_heap = []
    space_heap = [(-capacity, seq_idx) for seq_idx in range(n_sequences)]
    while pending:
        negative_length, doc_idx, start = heappop(pending)
        while space_heap and space_heap[0][0] <= negative_length:
            _, seq_idx = heappop(space_heap)
            heappush(cost_heap, (sequence_costs[seq_idx], seq_idx))
        _, seq_idx = heappop(cost_heap or space_heap)
        length = min(-negative_length, free_space[seq_idx])
        if length < -negative_length:
            heappush(pending, (negative_length + length, doc_idx, start + length))
        yield doc_idx, start, length, seq_idx, capacity - free_space[seq_idx]
        free_space[seq_idx] -= length
        sequence_costs[seq_idx] += cost(length)
        heappush(space_heap, (-free_space[seq_idx], seq_idx))


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``capacity``, ``piece_lengths`` and ``cost``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
        "cost",
    )
