"""Test document sharding and cross-shard count aggregation, with and without relay pre-aggregation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.arrays import decode_varints
from tallyhouse.llm.frames import scratch_tables, get_shuffle_partitions
from tallyhouse.llm.shards import _merge_requests, _build_requests, build_text_shards
from tallyhouse.llm.texts import Texts
from tests.llm.corpus import make_corpus_df, rows_with_duplicates


@pytest.mark.parametrize(
    ("shard_bytes", "n_shards"), [(1 << 20, 1), (6000, 2), (500, 20)]
)
def test_shard_size_is_independent_of_arrow_batch_size(spark, shard_bytes, n_shards):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    docs = make_corpus_df(
        session, [(doc_id, "x" * 100) for doc_id in range(100)], partitions=1
    )
    with scratch_tables(session) as store:
        shards = build_text_shards(docs, store, shard_bytes)
        assert (shards.n_shards, shards.size) == (n_shards, 100 * 100)


@pytest.mark.parametrize(
    ("shards_per_relay", "shards_per_task"), [(1, 32), (5, 1), (1000, 1)]
)
def test_every_shard_receives_global_counts(
    spark, monkeypatch, shards_per_relay, shards_per_task
):
    monkeypatch.setattr("tallyhouse.llm.shards.SHARDS_PER_TASK", shards_per_task)
    monkeypatch.setattr("tallyhouse.llm.shards.SHARDS_PER_RELAY", shards_per_relay)
    rows = rows_with_duplicates()

    def count_bytes(arrays):
        return np.unique(arrays[0].astype(np.uint64), return_counts=True)

    def lookup_global_counts(arrays, get_totals):
        keys, _ = count_bytes(arrays)
        return [keys, get_totals(keys)]

    with scratch_tables(spark) as store:
        shards = build_text_shards(make_corpus_df(spark, rows), store, 3000)
        counts = shards.count(count_bytes, shards.size)
        totals = shards.map(
            lookup_global_counts,
            pa.schema({"key": pa.int64(), "total": pa.int64()}),
            counts,
        )
        actual = totals.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = Counter(byte for _, text in rows for byte in text.encode())
    assert (shards.n_relays > 1) == (shards_per_relay < 1000)
    assert (len({row.task for row in actual}) > get_shuffle_partitions(spark)) == (
        shards_per_task == 1
    )
    assert {(row.key, row.total) for row in actual} == set(expected.items())
    assert (counts.distinct, counts.total) == (len(expected), expected.total())


def test_relay_merges_shard_requests_by_key():
    requests = [
        _build_requests(
            shard, np.array([7, 100 + shard], np.uint64), np.array([300, 1]), 1
        )
        for shard in range(50)
    ]
    merged = _merge_requests(
        pa.Table.from_batches(requests).append_column("relay", pa.array([3] * 50))
    )
    keys = Texts.of(merged["keys"]).data.view(np.uint64)
    counts = decode_varints(Texts.of(merged["counts"]).data)
    assert merged["shard"].to_pylist() == [3]
    assert list(zip(keys.tolist(), counts.tolist())) == [
        (7, 50 * 300),
        *((100 + shard, 1) for shard in range(50)),
    ]
