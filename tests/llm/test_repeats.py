"""Test byte-level and word-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.repeats import _build_segments, deduplicate_segments
from tallyhouse.llm.substring_dedup import SuperKmers, remove_repeated_passages
from tallyhouse.llm.suffix_dedup import Suffixes, remove_repeated_bytes
from tallyhouse.llm.texts import Texts
from tests.llm.corpus import (
    collect_by_id,
    make_corpus_df,
    edge_case_rows,
    prose,
    rows_with_duplicates,
    runs,
    max_text_by_id,
    with_conflicting_columns,
    words_of,
)


def expected_removed_positions(
    sequences: dict[int, tuple | bytes], width: int
) -> dict[int, set[int]]:
    seen_windows = set()
    removed_positions = {doc_id: set() for doc_id in sequences}
    for doc_id, sequence in sequences.items():
        for start in range(len(sequence) - width + 1):
            if sequence[start : start + width] in seen_windows:
                removed_positions[doc_id].update(range(start, start + width))
            seen_windows.add(sequence[start : start + width])
    return removed_positions


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 3000), (100, 1 << 22), (17, 20_000), (1, 20_000)]
)
def test_byte_deduplication_matches_reference(spark, width, shard_bytes):
    rows = rows_with_duplicates() + edge_case_rows()
    texts = {
        doc_id: (text or "").encode() for doc_id, text in max_text_by_id(rows).items()
    }
    result = remove_repeated_bytes(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        width,
        shard_bytes=shard_bytes,
    )
    actual = collect_by_id(result, "n_bytes", "n_removed", "spans", "kept", "bucket")
    assert actual.keys() == texts.keys()
    for doc_id, removed_positions in expected_removed_positions(texts, width).items():
        expected_bytes = (
            None
            if doc_id == 9001
            else bytes(
                byte
                for i, byte in enumerate(texts[doc_id])
                if i not in removed_positions
            )
        )
        assert actual[doc_id] == (
            len(texts[doc_id]),
            len(removed_positions),
            runs(removed_positions),
            expected_bytes,
            "extra",
        )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(20, 3000), (20, 1 << 22), (3, 20_000), (1, 20_000)]
)
def test_passage_deduplication_matches_reference(spark, width, shard_bytes):
    rows = rows_with_duplicates() + edge_case_rows()
    texts = {
        doc_id: tuple(words_of(text)) for doc_id, text in max_text_by_id(rows).items()
    }
    result = remove_repeated_passages(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        width,
        shard_bytes=shard_bytes,
    )
    actual = collect_by_id(
        result, "kept", "text", "n_words", "n_removed", "spans", "bucket"
    )
    assert actual.keys() == texts.keys()
    for doc_id, removed_positions in expected_removed_positions(texts, width).items():
        deduplicated_text, text, *other_fields = actual[doc_id]
        assert other_fields == [
            len(texts[doc_id]),
            len(removed_positions),
            runs(removed_positions),
            "extra",
        ]
        assert words_of(deduplicated_text) == [
            word for i, word in enumerate(texts[doc_id]) if i not in removed_positions
        ]
        assert removed_positions or deduplicated_text == text


@pytest.mark.parametrize(
    ("remove", "width", "units_of"),
    [
        (remove_repeated_bytes, 100, str.encode),
        (remove_repeated_passages, 20, words_of),
    ],
)
def test_relay_pre_aggregation_preserves_spans(
    spark, monkeypatch, remove, width, units_of
):
    monkeypatch.setattr("tallyhouse.llm.shards.SHARDS_PER_RELAY", 8)
    rows = rows_with_duplicates() + edge_case_rows()
    texts = {
        doc_id: tuple(units_of(text or ""))
        for doc_id, text in max_text_by_id(rows).items()
    }
    actual = collect_by_id(
        remove(make_corpus_df(spark, rows), width, shard_bytes=3000), "spans"
    )
    assert actual == {
        doc_id: (runs(removed_positions),)
        for doc_id, removed_positions in expected_removed_positions(
            texts, width
        ).items()
    }


def test_passage_in_every_shard_is_sent_to_its_bucket_once_per_relay(spark):
    segments = spark.sql(
        "SELECT id AS shard, id AS doc_id, 0 AS start, 5 AS bucket, X'61' AS packed FROM range(800)"
    )
    rows = deduplicate_segments(segments, F.col("shard") % 4, 8).collect()
    assert sorted((row.doc_id, row.bucket) for row in rows if row.packed) == [
        (doc_id, 5) for doc_id in range(4)
    ]
    assert (
        len(rows) == 800
        and max(Counter(row.bucket for row in rows).values()) < 2 * 800 / 8
    )


def test_preserves_whitespace_of_retained_words(spark):
    docs = make_corpus_df(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n z "), (3, "q a b c\n")]
    )
    assert collect_by_id(remove_repeated_passages(docs, 3), "kept") == {
        1: ("a b c",),
        2: (" x\n\ny\n z ",),
        3: ("q ",),
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_windows_do_not_cross_document_boundaries(spark, remove):
    docs = make_corpus_df(
        spark, [(1, "a "), (2, "b "), (3, "c d"), (4, "a b c")], partitions=1
    )
    assert set(collect_by_id(remove(docs, 3), "n_removed").values()) == {(0,)}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, remove, rows):
    result = remove(make_corpus_df(spark, rows)).selectExpr(
        "doc_id", "n_removed", "string(kept) AS kept"
    )
    assert collect_by_id(result, "n_removed", "kept") == {
        doc_id: (0, text) for doc_id, text in rows
    }


@pytest.mark.parametrize(("method", "width"), [(Suffixes, 100), (SuperKmers, 20)])
def test_boilerplate_line_does_not_skew_buckets(method, width):
    rng = random.Random(0)
    boilerplate = prose(rng, 12)
    windows = method(
        Texts.of(
            pa.array(
                [f"{prose(rng, 25)} {boilerplate} {prose(rng, 25)}" for _ in range(500)]
            )
        ),
        width,
    )
    totals = np.unique(windows.runs().occurrences, return_counts=True)[1]
    bucket_ids, _, _, _, n_windows, *_ = _build_segments(
        windows, width, np.arange(500), lambda _: totals, 16, 32
    )
    windows_per_bucket = Counter(np.repeat(bucket_ids, n_windows).tolist())
    assert (
        len(windows_per_bucket) == 16
        and max(windows_per_bucket.values()) < 2 * windows_per_bucket.total() / 16
    )
