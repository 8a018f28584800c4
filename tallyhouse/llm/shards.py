"""Sharded corpus storage, with a request/response exchange that gives each shard the global counts of its keys.

A shard is a few megabytes of whole documents, stored as compressed arrays in one row. The table is materialised before
use, so every pass, and every retry after executor loss, sees the same shards.

To compute global counts, a shard sends each of its distinct 64-bit keys once, with its local count, to the bucket that
owns the key, and the bucket responds with totals in request order. A hot key appears in every shard, and a large corpus
has millions of shards. To limit skew, shards are assigned to *relays*, each of which pre-aggregates the requests of a
bounded number of shards and fans the responses back out. With a single relay, pre-aggregation is skipped and requests
go directly to the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    decode_varints,
    encode_varints,
    run_offsets,
    sort_with_indices,
)
from tallyhouse.llm.frames import (
    Store,
    compute_bucket_count,
    columns_to_batch,
    map_buckets,
    get_shuffle_partitions,
)
from tallyhouse.llm.texts import Texts

Arrays = Sequence[np.ndarray]
TotalsLookup = Callable[[np.ndarray], np.ndarray]

SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 32
SHARDS_PER_RELAY = 1 << 15
KEYS_PER_BUCKET = 1 << 20
COMPRESSION_LEVEL = 2

SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "size": pa.int64(), "arrays": pa.list_(pa.binary())}
)
REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
RESPONSE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "bucket": pa.int32(), "totals": pa.binary()}
)
SUMMARY_COLUMNS = ["distinct", "total", "repeated"]
RESPONSE_WITH_SUMMARY_SCHEMA = pa.schema(
    [*RESPONSE_SCHEMA, *((name, pa.int64()) for name in SUMMARY_COLUMNS)]
)


@dataclass
class GlobalCounts:
    """Responses and summary statistics from a count exchange.

    ``distinct`` is the number of distinct keys, ``total`` is the sum of their counts, and ``repeated`` is that sum
    restricted to keys that occur more than once.
    """

    answers: DataFrame
    buckets: int
    distinct: int
    total: int
    repeated: int


class Shards:
    """Materialised shards of documents. ``doc_id`` must be unique and non-null.

    ``encode(texts, rows)`` converts one shard's documents, sorted by id, into the arrays that later passes read.
    ``size`` is the length of the first array, summed over all shards.
    """

    def __init__(
        self,
        docs: DataFrame,
        encode: Callable[[Texts, pa.RecordBatch], Arrays],
        store: Store,
        shard_bytes: int,
    ):
        def split_into_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, shard_bytes):
                for row_slice, _ in Texts.of(batch["text"]).blocks(shard_bytes):
                    rows = batch[row_slice].sort_by("doc_id")
                    arrays = encode(Texts.of(rows["text"]), rows)
                    yield columns_to_batch(
                        [
                            rows["doc_id"][:1],
                            [len(arrays[0])],
                            [list(map(_compress_array, arrays))],
                        ],
                        SHARD_SCHEMA,
                    )

        typed_docs = docs.withColumns(
            {
                "doc_id": F.col("doc_id").cast("long"),
                "text": F.col("text").cast("string"),
            }
        )
        self._store = store
        self._rows = store(
            typed_docs.mapInArrow(split_into_shards, from_arrow_schema(SHARD_SCHEMA))
        )
        self.size, self.n_shards = self._rows.agg(
            F.zeroifnull(F.sum("size")), F.count("*")
        ).first()
        self.n_relays = max(1, -(-self.n_shards // SHARDS_PER_RELAY))

    def relay(self) -> Column:
        """Return an expression that maps the ``shard`` column to its relay id."""
        return F.pmod(F.xxhash64("shard"), F.lit(self.n_relays))

    def count(
        self,
        count_keys: Callable[[Arrays], tuple[np.ndarray, np.ndarray]],
        expected_keys: int,
    ) -> GlobalCounts:
        """Compute global counts from the distinct keys and local counts that ``count_keys`` returns for each shard."""
        n_buckets = compute_bucket_count(
            self._rows.sparkSession, expected_keys, KEYS_PER_BUCKET
        )

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, arrays in zip(batch["shard"], batch["arrays"]):
                    yield _build_requests(
                        shard_id.as_py(),
                        *count_keys(_decompress_arrays(arrays)),
                        n_buckets,
                    )

        requests = self._rows.mapInArrow(
            generate_requests, from_arrow_schema(REQUEST_SCHEMA)
        )
        requests_by_relay = self._grouped(
            requests.withColumn("relay", self.relay()), "bucket", "relay"
        )
        if self.n_relays > 1:
            requests = requests_by_relay.applyInArrow(
                _merge_requests, from_arrow_schema(REQUEST_SCHEMA)
            )
        responses = self._store(
            map_buckets(
                requests, n_buckets, _process_requests, RESPONSE_WITH_SUMMARY_SCHEMA
            )
        )
        summary = responses.agg(*map(F.sum, SUMMARY_COLUMNS)).first()
        if self.n_relays > 1:
            cogrouped = requests_by_relay.cogroup(
                self._grouped(responses, "bucket", "shard")
            )
            responses = cogrouped.applyInArrow(
                _split_merged_response, from_arrow_schema(RESPONSE_SCHEMA)
            )
        return GlobalCounts(
            responses.drop(*SUMMARY_COLUMNS),
            n_buckets,
            *(value or 0 for value in summary),
        )

    def map(
        self, compute: Callable[..., Sequence], schema: pa.Schema, *counts: GlobalCounts
    ) -> DataFrame:
        """Apply ``compute(arrays, *lookups)`` to each shard and return the resulting columns as a DataFrame.

        ``compute`` receives one lookup function per exchange in ``counts``. Each returns global totals and must be
        called with exactly the keys that the shard sent, in the same order.
        """
        bucket_counts = [exchange.buckets for exchange in counts]

        def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            lookups = [
                _make_totals_lookup(
                    responses.filter(pc.equal(responses["exchange"], exchange_id)),
                    n_buckets,
                )
                for exchange_id, n_buckets in enumerate(bucket_counts)
            ]
            return pa.table(
                columns_to_batch(
                    compute(_decompress_arrays(shard["arrays"][0]), *lookups), schema
                )
            )

        tagged_responses = (
            exchange.answers.withColumn("exchange", F.lit(exchange_id))
            for exchange_id, exchange in enumerate(counts)
        )
        cogrouped = self._grouped(self._rows, "shard").cogroup(
            self._grouped(reduce(DataFrame.union, tagged_responses), "shard")
        )
        return cogrouped.applyInArrow(process_shard, from_arrow_schema(schema))

    def _grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group by ``keys``, repartitioning first if the session has too few shuffle partitions for the shard count."""
        n_partitions = self.n_shards // SHARDS_PER_TASK
        partitioned = (
            df.repartition(n_partitions, *keys)
            if n_partitions > get_shuffle_partitions(df.sparkSession)
            else df
        )
        return partitioned.groupBy(*keys)


def build_text_shards(docs: DataFrame, store: Store, shard_bytes: int) -> Shards:
    """Build shards of raw text that can be read with :func:`read_texts`."""

    def encode(texts: Texts, rows: pa.RecordBatch) -> Arrays:
        return texts.data, texts.offsets, rows["doc_id"].to_numpy()

    return Shards(docs.select("doc_id", "text"), encode, store, shard_bytes)


def read_texts(arrays: Arrays) -> tuple[np.ndarray, Texts]:
    """Return the document ids and texts of a shard created by :func:`build_text_shards`."""
    data, offsets, doc_ids = arrays
    return doc_ids, Texts(data, offsets)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches that fit in one shard, so Arrow's batch row limit doesn't cap the shard size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        if batch.nbytes >= shard_bytes:
            yield batch
        else:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _build_requests(
    shard_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    bucket, order = sort_with_indices(keys % n_buckets)
    boundaries = run_offsets(bucket)
    data, offsets = encode_varints(counts[order])
    packed = (
        Texts(keys[order].view(np.uint8), 8 * boundaries).to_arrow(),
        Texts(data, offsets[boundaries]).to_arrow(),
    )
    return columns_to_batch(
        [np.full(len(boundaries) - 1, shard_id), bucket[boundaries[:-1]], *packed],
        REQUEST_SCHEMA,
    )


def _process_requests(questions: pa.Table) -> list:
    """Sum counts by key and return one response row per request. The first row also holds the bucket's summary."""
    keys = Texts.of(questions["keys"])
    codes, _ = pd.factorize(keys.data.view(np.uint64))
    totals = np.bincount(
        codes, decode_varints(Texts.of(questions["counts"]).data)
    ).astype(np.int64)
    summary = np.zeros((len(SUMMARY_COLUMNS), len(questions)), np.int64)
    summary[:, 0] = np.count_nonzero(totals), totals.sum(), totals[totals > 1].sum()
    return [*_build_response_columns(questions, keys, totals[codes]), *summary]


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Pre-aggregate a relay's requests to one bucket into a single request with sorted keys and summed counts."""
    keys, codes = np.unique(
        Texts.of(questions["keys"]).data.view(np.uint64), return_inverse=True
    )
    counts, _ = encode_varints(
        np.bincount(codes, decode_varints(Texts.of(questions["counts"]).data))
    )
    group_columns = ([questions[name][0].as_py()] for name in ("relay", "bucket"))
    return pa.table(
        columns_to_batch(
            [*group_columns, [keys.tobytes()], [counts.tobytes()]], REQUEST_SCHEMA
        )
    )


def _split_merged_response(questions: pa.Table, pooled_answer: pa.Table) -> pa.Table:
    keys = Texts.of(questions["keys"])
    totals = decode_varints(Texts.of(pooled_answer["totals"]).data)
    _, codes = np.unique(keys.data.view(np.uint64), return_inverse=True)
    return pa.table(
        columns_to_batch(
            _build_response_columns(questions, keys, totals[codes]), RESPONSE_SCHEMA
        )
    )


def _build_response_columns(
    questions: pa.Table, keys: Texts, totals: np.ndarray
) -> list:
    data, offsets = encode_varints(totals)
    packed = Texts(data, offsets[keys.offsets // 8]).to_arrow()
    return [questions["shard"].to_numpy(), questions["bucket"].to_numpy(), packed]


def _make_totals_lookup(responses: pa.Table, n_buckets: int) -> TotalsLookup:
    def lookup_totals(keys: np.ndarray) -> np.ndarray:
        totals = np.empty(len(keys), np.int64)
        totals[sort_with_indices(keys % n_buckets)[1]] = decode_varints(
            Texts.of(responses.sort_by("bucket")["totals"]).data
        )
        return totals

    return lookup_totals


def _compress_array(values: np.ndarray) -> bytes:
    """Serialise an array as its dtype character plus zstd data, byte-shuffled so unused high bytes compress away."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return values.dtype.char.encode() + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), COMPRESSION_LEVEL
    )


def _decompress_arrays(compressed: pa.ListScalar) -> Arrays:
    arrays = []
    for blob in compressed.as_py():
        dtype = np.dtype(chr(blob[0]))
        byte_planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
            dtype.itemsize, -1
        )
        arrays.append(np.stack(byte_planes, axis=1).reshape(-1).view(dtype))
    return arrays
