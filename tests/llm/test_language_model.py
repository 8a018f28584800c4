"""Test the n-gram automaton's scores against a per-token reference implementation of the smoothing formula."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_model import Smoothing, score_texts
from tests.llm.corpus import (
    collect_by_id,
    make_corpus_df,
    lowered,
    edge_case_rows,
    rows_with_duplicates,
    max_text_by_id,
    with_conflicting_columns,
    words_of,
)

END_TOKEN = " "


def extract_ngrams(text: str | None, order: int) -> list[tuple[str, ...]]:
    tokens = (END_TOKEN, *words_of(lowered(text)), END_TOKEN)
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts, order: int):
        ngrams = (
            window[start:]
            for text in texts
            for window in extract_ngrams(text, order)
            for start in range(len(window))
        )
        self.counts = Counter(ngrams)
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_distinct = len(unigram_counts)

    def probability(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + self.n_distinct + 1)
        context_count = self.counts[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        weight = Smoothing.strength * context_count**Smoothing.growth
        return (
            (self.counts[ngram] + weight * lower_order_prob) / (context_count + weight)
            if context_count
            else lower_order_prob
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(3, 5000), (1, 1 << 22), (2, 50_000), (5, 50_000)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = rows_with_duplicates() + edge_case_rows()
    texts = max_text_by_id(rows)
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id % 4 > 1], order
    )
    is_train = F.nullif(F.pmod("doc_id", F.lit(4)), F.lit(1)) > 1
    result = score_texts(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        is_train,
        order=order,
        shard_bytes=shard_bytes,
    )
    actual = collect_by_id(
        result, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        ngrams = extract_ngrams(text, order)
        n_known = sum(ngram[-1:] in model.counts for ngram in ngrams)
        expected_scores = [
            sum(log10(model.probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        ]
        assert actual[doc_id][:4] == (
            doc_id % 4 <= 1,
            len(ngrams),
            n_known,
            model.n_tokens,
        )
        assert list(actual[doc_id][4:]) == pytest.approx(expected_scores, rel=1e-10)


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel(["a b a c", "b b a", ""], 3)
    for context in [
        (),
        (END_TOKEN,),
        ("a",),
        ("b", "a"),
        (END_TOKEN, "b"),
        ("c", "c"),
        ("unknown",),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in ("a", "b", "c", END_TOKEN, "unknown")
        ) == pytest.approx(1)


def test_in_distribution_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    walks = [[0] for _ in range(300)]
    for walk in walks:
        for _ in range(200):
            walk.append((3 * walk[-1] + rng.randint(1, 2)) % 31)
    rng.shuffle(walks[1])
    docs = make_corpus_df(
        spark, [(doc_id, " ".join(map(str, walk))) for doc_id, walk in enumerate(walks)]
    )
    scores = collect_by_id(
        score_texts(docs, F.col("doc_id") > 1), "perplexity", "score", "base_score"
    )
    assert 5 * scores[0][0] < scores[1][0]
    assert scores[0][1] > scores[0][2] and scores[1][1] < scores[1][2]


def test_handles_empty_training_set(spark):
    assert score_texts(make_corpus_df(spark, [])).isEmpty()
    result = score_texts(make_corpus_df(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert collect_by_id(result, "n_tokens", "n_known", "train_tokens", "score") == {
        1: (3, 0, 0, 0.0),
        2: (1, 0, 0, 0.0),
    }
