"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.decontamination import find_contamination, remove_contaminated_spans
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_corpus_df,
    lowered,
    edge_case_rows,
    prose,
    runs,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


def expected_matches(rows, items) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    results = Counter()
    for item_id, text in items:
        words = tokenize_words(text)
        for pos in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[pos : pos + 13]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids_by_ngram[words[pos : pos + length]]
        ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(runs(hit_positions)),
            ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return results


@pytest.mark.parametrize(
    "sizes", [{}, {"index_bytes": 2000, "benchmark_block_bytes": 1500}]
)
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    items = [(item_id, prose(rng, rng.randint(8, 40))) for item_id in range(20)]
    excerpts = [
        " ".join(
            rng.choice(items)[1].split()[rng.choice([0, 0, 3]) : rng.randint(10, 40)]
        )
        for _ in range(80)
    ]
    rows = [
        (doc_id, f"{prose(rng, rng.randint(0, 400))} {text.title()}!{prose(rng, 9)}")
        for doc_id, text in enumerate(excerpts)
    ]
    rows += edge_case_rows() + [
        (100, items[0][1] + "\n" + items[1][1]),
        (101, "not_listed at all"),
    ]
    items += [
        items[0],
        (100, items[0][1]),
        (3, "one"),
        (21, None),
        (22, "?!"),
        (23, "la " * 20),
        (None, "not listed"),
    ]
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    result = find_contamination(
        with_conflicting_columns(make_corpus_df(spark, rows)), benchmark, **sizes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.spans),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result
    ]
    assert Counter(actual) == expected_matches(rows, items)


def test_threshold_document_boundaries_and_span_removal(spark):
    rows = [
        (1, "w " * 38 + "Red, fox!"),
        (2, "Red fox, " + "w " * 39),
        (3, "w red"),
        (4, "fox w"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    result = find_contamination(
        docs, spark.createDataFrame([(7, "red fox")], ITEMS_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(result)
    assert collect_by_id(remove_contaminated_spans(result), "contaminated", "kept") == {
        1: (True, "w " * 38),
        2: (False, "w " * 39),
        3: (False, "w red"),
        4: (False, "fox w"),
    }


def test_empty_inputs(spark):
    benchmark = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_contamination(make_corpus_df(spark, []), benchmark).isEmpty()
    assert collect_by_id(
        find_contamination(make_corpus_df(spark, [(1, "a b")]), empty_benchmark),
        "n_words",
        "contaminated",
    ) == {1: (2, False)}
    assert collect_by_id(
        find_contamination(make_corpus_df(spark, [(1, None)]), benchmark),
        "n_words",
        "contaminated",
    ) == {1: (0, False)}
