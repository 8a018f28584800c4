"""Score texts with a backoff n-gram automaton trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never loaded on a single machine. Each shard looks up the
corpus-wide counts of its own n-grams and builds only the part of the automaton that its texts can reach. Traversing
that part gives the same scores as traversing the full automaton.

A word's unigram probability is ``(c + 1) / (N + V + 1)``, which reserves one count for unknown words. After a context
``h`` that occurs ``c(h)`` times, it is ``(c(h w) + a * P(w | shorter h)) / (c(h) + a)``. As in Witten-Bell smoothing,
the weight ``a`` of the shorter context represents the number of distinct words that follow ``h``. It is approximated
as a power of ``c(h)``, so the continuations of a frequent word never have to be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import GOLDEN, factorize, mix64, part_sums
from tallyhouse.llm.frames import deduplicate_by_doc_id, scratch_tables, materialise
from tallyhouse.llm.shards import SHARD_BYTES, Arrays, Shards, TotalsLookup
from tallyhouse.llm.texts import Texts

# The EOS token of one text also serves as the context for the next text's first word.
EOS_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 128

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the lower-order estimate gets a pseudo-count of ``strength * c(h) ** growth``."""

    strength: float = 10.0
    growth: float = 0.75


def score_texts(
    docs: DataFrame,
    train: Column | None = None,
    *,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Fit n-grams up to ``order`` on the rows where ``train`` is true (all by default) and score every ``text``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an EOS token is appended. N-grams are identified by
    64-bit fingerprints. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the text's log10 probability under the unigram model (``base_score``) and the backoff model
    (``score``), and its ``perplexity``. Other input columns are used only to evaluate ``train``.

    A null or empty text is scored as a single EOS token, and long texts are not truncated. Rows where ``train`` is null
    are held out; without training rows, all scores are 0. Rows with a null id are dropped, and duplicate ids keep the
    text that sorts last. Empty input returns an empty result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    is_train = F.lit(True) if train is None else F.coalesce(train, F.lit(False))
    rows = deduplicate_by_doc_id(docs.select("doc_id", "text", is_train.alias("train")))
    with scratch_tables(docs.sparkSession) as store:
        shards = Shards(rows, _tokenize_shard, store, shard_bytes)
        counts = [
            shards.count(partial(_training_counts, length), shards.size)
            for length in range(1, order + 1)
        ]
        score_shard = partial(
            _score_shard, smoothing, counts[0].total, counts[0].distinct
        )
        scores = materialise(shards.map(score_shard, SCORES_SCHEMA, *counts))
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def _tokenize_shard(texts: Texts, rows: pa.RecordBatch) -> Arrays:
    words = texts.lowered().words()
    word_ids, fingerprints = pd.factorize(words.hashes())
    tokens = np.insert(word_ids.astype(np.int32) + 1, words.offsets[1:], EOS_TOKEN)
    offsets = words.offsets + np.arange(len(words.offsets))
    is_train = rows["train"].to_numpy(zero_copy_only=False)
    return (
        tokens,
        np.insert(fingerprints, EOS_TOKEN, 1),
        offsets,
        is_train,
        rows["doc_id"].to_numpy(),
    )


@dataclass
class Ngrams:
    """A shard's distinct n-grams of one length. ``ending_at`` is the id of the n-gram ending at each token, or -1.

    Each n-gram is its ``context`` followed by its ``word``; its ``suffix`` omits the first word. Contexts and suffixes
    are stored as ids of (n-1)-grams.
    """

    fingerprints: np.ndarray
    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


def _iter_ngrams(
    tokens: np.ndarray, vocabulary: np.ndarray, order: int
) -> Iterator[Ngrams]:
    vocab_size = len(vocabulary)
    ngrams = Ngrams(
        vocabulary,
        np.zeros(vocab_size, np.int64),
        np.arange(vocab_size),
        np.zeros(vocab_size, np.int64),
        tokens,
    )
    yield ngrams
    for length in range(2, order + 1):
        previous_ids = np.roll(ngrams.ending_at, 1).astype(np.int64)
        if length > 2:
            previous_ids[np.roll(tokens, 1) == EOS_TOKEN] = -1
        positions = np.flatnonzero(previous_ids >= 0)
        keys, ngram_ids = factorize(
            previous_ids[positions] * vocab_size + tokens[positions]
        )
        context, word = np.divmod(keys, vocab_size)
        ending_at = np.full(len(tokens), -1, np.int32)
        suffix = np.empty(len(keys), np.int32)
        ending_at[positions], suffix[ngram_ids] = ngram_ids, ngrams.ending_at[positions]
        ngrams = Ngrams(
            mix64(ngrams.fingerprints[context] * GOLDEN + vocabulary[word]),
            context,
            word,
            suffix,
            ending_at,
        )
        yield ngrams


def _training_counts(length: int, arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
    tokens, vocabulary, offsets, is_train, _ = arrays
    *_, ngrams = _iter_ngrams(tokens, vocabulary, length)
    train_ngram_ids = ngrams.ending_at[
        np.repeat(is_train, np.diff(offsets)) & (ngrams.ending_at >= 0)
    ]
    return ngrams.fingerprints, np.bincount(
        train_ngram_ids, minlength=len(ngrams.fingerprints)
    )


def _score_shard(
    smoothing: Smoothing,
    n_train: int,
    n_distinct: int,
    arrays: Arrays,
    *totals: TotalsLookup,
) -> list:
    tokens, vocabulary, offsets, is_train, doc_ids = arrays
    ngrams_by_order = list(_iter_ngrams(tokens, vocabulary, len(totals)))
    counts = [
        totals_of(ngrams.fingerprints)
        for ngrams, totals_of in zip(ngrams_by_order, totals)
    ]
    unigram_probs = (counts[0] + 1) / (n_train + n_distinct + 1)
    log_probs = BackoffAutomaton(
        ngrams_by_order, counts, unigram_probs, smoothing
    ).traverse(tokens)
    scores = (
        part_sums(values, offsets, np.float64)
        for values in (np.log10(unigram_probs)[tokens], log_probs)
    )
    n_known = part_sums((counts[0] > 0)[tokens], offsets)
    return [
        doc_ids,
        ~is_train,
        np.diff(offsets),
        n_known,
        np.full(len(doc_ids), n_train),
        *scores,
    ]


class BackoffAutomaton:
    """A weighted automaton whose states are n-gram contexts and whose weights are log10 probabilities.

    An arc consumes a word observed after its context; a failure arc backs off by dropping the context's oldest word.
    The root state, the empty context, has an arc for every word.
    """

    def __init__(
        self,
        ngrams_by_order: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self.n_words = len(unigram_probs)
        self.memory = len(ngrams_by_order) - 1
        arcs = []
        failure_arcs = [(np.array([ROOT_STATE]), np.zeros(1))]
        lower_order_states = np.array([ROOT_STATE])
        n_states = 1
        probability = unigram_probs
        pseudo_counts = None
        for depth, (ngrams, count) in enumerate(zip(ngrams_by_order, counts)):
            seen = np.flatnonzero(count) if depth else ngrams.word
            if depth:
                weight = pseudo_counts[ngrams.context]
                context_count = counts[depth - 1][ngrams.context]
                probability = (count + weight * probability[ngrams.suffix]) / (
                    context_count + weight
                )
            states = lower_order_states[ngrams.suffix]
            if depth + 1 < len(ngrams_by_order):
                pseudo_counts = (
                    smoothing.strength * np.maximum(count, 1) ** smoothing.growth
                )
                failure_arcs.append(
                    (states, np.log10(pseudo_counts / (count + pseudo_counts)))
                )
                is_context = (ngrams.word != EOS_TOKEN) | (depth == 0)
                states = np.where(
                    is_context & (count > 0), n_states + np.arange(len(count)), states
                )
                n_states += len(count)
            arc_keys = (
                lower_order_states[ngrams.context[seen]] * self.n_words
                + ngrams.word[seen]
            )
            arcs.append((arc_keys, np.log10(probability[seen]), states[seen]))
            lower_order_states = states
        arc_keys, self.arc_weight, self.arc_target = map(np.concatenate, zip(*arcs))
        self.failure_target, self.failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )
        self.arcs = pd.Index(arc_keys)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off until an arc matches, and return the next states and weights."""
        weights = np.zeros(len(words))
        arcs = self.arcs.get_indexer(states * self.n_words + words)
        unmatched = np.flatnonzero(arcs < 0)
        states = states[unmatched]
        while len(unmatched):
            weights[unmatched] += self.failure_weight[states]
            states = self.failure_target[states]
            arcs[unmatched] = arc_ids = self.arcs.get_indexer(
                states * self.n_words + words[unmatched]
            )
            unmatched = unmatched[arc_ids < 0]
            states = states[arc_ids < 0]
        return self.arc_target[arcs], weights + self.arc_weight[arcs]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a left-to-right pass.

        The token stream is split into lanes that are vectorised together. Each lane first consumes the ``memory``
        tokens that precede it, so it starts in the same state that a sequential pass would reach.
        """
        n_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self.memory, n_lanes * LANE_TOKENS - len(tokens)),
            constant_values=EOS_TOKEN,
        )
        states = np.full(n_lanes, ROOT_STATE)
        weights = np.empty((self.memory + LANE_TOKENS, n_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[position::LANE_TOKENS][:n_lanes]
            )
        return weights[self.memory :].T.ravel()[: len(tokens)]
