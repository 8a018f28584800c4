"""Test both quality models on held-out rows, and the text metrics against a reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality_classifier import (
    fit_quality_classifier,
    minimise_pu_risk,
    score_quality,
)
from tallyhouse.llm.quality_rules import (
    fit_ngram_model,
    evaluate_quality,
    platt_scaling,
)
from tallyhouse.llm.text_stats import TextStats
from tallyhouse.llm.training import get_quality_labels, sample_texts, sigmoid
from tests.llm.corpus import (
    collect_by_id,
    make_corpus_df,
    junk,
    edge_case_rows,
    prose,
    rows_with_duplicates,
    with_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"
N_DOCS, N_TRAIN = 1600, 1200


def is_good(doc_id: int) -> bool:
    return doc_id % 4 != 0


@pytest.fixture(scope="module")
def mixed_rows():
    rng = random.Random(0)
    return [
        (doc_id, (prose if is_good(doc_id) else junk)(rng, rng.randint(50, 150)))
        for doc_id in range(N_DOCS)
    ]


def expected_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
        not failed,
    )


def test_falls_back_to_heuristic_rules_without_labels(spark, mixed_rows):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    rows = (
        rows_with_duplicates()
        + edge_case_rows()
        + mixed_rows[:20]
        + [(1, half_repeated), (2, "x " + half_repeated)]
    )
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    result = evaluate_quality(
        docs, fit_ngram_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    actual = result.select(
        "doc_id", *TextStats._fields, "base_failed", "kept"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )


def test_ngram_model_is_accurate_and_calibrated_with_noisy_labels(spark, mixed_rows):
    rng = random.Random(1)
    docs = make_corpus_df(spark, mixed_rows + edge_case_rows())
    labels = [
        (doc_id, int(is_good(doc_id) != (rng.random() < 0.1)))
        for doc_id in range(N_TRAIN)
    ]
    labels += [
        (None, 1),
        (5, None),
        (9001, 0),
        (9009, 1),
        (9012, 1),
        (9012, 1),
        (777_777, 0),
    ]
    model = fit_ngram_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    held_out = collect_by_id(
        evaluate_quality(make_corpus_df(spark, mixed_rows[N_TRAIN:]), model),
        "kept",
        "probability",
    )
    assert (
        np.mean(
            [is_kept == is_good(doc_id) for doc_id, (is_kept, _) in held_out.items()]
        )
        >= 0.98
    )
    for label, expected in ((True, 0.9), (False, 0.1)):
        probabilities = [
            probability
            for doc_id, (_, probability) in held_out.items()
            if is_good(doc_id) == label
        ]
        assert np.mean(probabilities) == pytest.approx(expected, abs=0.07)


def test_platt_scaling_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, 20_000)
    assert platt_scaling(
        logits, rng.random(20_000) < sigmoid(0.5 * logits - 1)
    ) == pytest.approx((0.5, -1), abs=0.05)


def test_samples_are_bounded_and_independent_of_partitioning(spark, mixed_rows):
    single_partition_sample, multi_partition_sample = (
        sorted(
            sample_texts(
                make_corpus_df(spark, mixed_rows, n_partitions), 25, seed=3
            ).collect()
        )
        for n_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 25
        and single_partition_sample == multi_partition_sample
    )


def test_conflicting_labels_resolve_to_minimum(spark):
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 1), (2, None), (3, None), (None, 1)], LABELS_SCHEMA
    )
    assert collect_by_id(get_quality_labels(labels), "good") == {
        1: (False,),
        2: (True,),
    }


def test_classifier_detects_low_quality_text_without_negative_labels(spark, mixed_rows):
    positives = spark.createDataFrame(
        [(doc_id,) for doc_id in range(N_TRAIN // 2) if is_good(doc_id)], "doc_id long"
    )
    classifier = fit_quality_classifier(
        make_corpus_df(spark, mixed_rows[:N_TRAIN]), positives
    )
    held_out = collect_by_id(
        score_quality(make_corpus_df(spark, mixed_rows[N_TRAIN:]), classifier), "score"
    )
    assert classifier.prior == pytest.approx(0.75, abs=0.05)
    assert (
        np.mean(
            [(score >= 0.3) == is_good(doc_id) for doc_id, (score,) in held_out.items()]
        )
        >= 0.98
    )


def test_estimated_negative_class_risk_is_non_negative():
    positive, unlabelled = (
        np.random.default_rng(0).normal(size=(2, 30, 200)).astype(np.float32)
    )
    weights = minimise_pu_risk(positive, unlabelled, 0.6)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.6 * sigmoid(positive @ weights).mean()
        > -0.05
    )


def test_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(make_corpus_df(spark, edge_case_rows()))
    scored = score_quality(docs, fit_quality_classifier(docs, docs)).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(
        edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )


def test_handles_empty_tables(spark):
    empty_docs = make_corpus_df(spark, [])
    docs = make_corpus_df(spark, [(1, "a text")])
    assert evaluate_quality(
        empty_docs,
        fit_ngram_model(
            empty_docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
        ),
    ).isEmpty()
    assert score_quality(empty_docs, fit_quality_classifier(empty_docs, docs)).isEmpty()
    assert collect_by_id(
        score_quality(docs, fit_quality_classifier(docs, empty_docs)), "score"
    ) == {1: (0.5,)}
