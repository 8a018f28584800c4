"""A quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Unlabelled text is a mixture: a fraction ``prior`` is positive (high quality) and the rest is negative. The loss on
negatives can therefore be estimated as the loss on unlabelled text minus ``prior`` times the loss on positives. The
model minimises this unbiased risk while keeping that estimate non-negative to prevent overfitting (Kiryo et al., 2017).
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import offsets_to_part_ids, part_sums
from tallyhouse.llm.frames import with_text_columns
from tallyhouse.llm.text_stats import count_occurrences_per_text, compute_text_stats
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.training import sample_texts, sigmoid

# Byte classes whose relative frequencies are used as features. All other bytes fall into one extra class.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(code) in chars),
        len(BYTE_CLASSES),
    )
    for code in range(256)
)
WORD_HASH_BUCKETS = 128
N_SHAPE_FEATURES = 6
N_FEATURES = len(BYTE_CLASSES) + 1 + WORD_HASH_BUCKETS + N_SHAPE_FEATURES + 1
BLOCK_BYTES = 1 << 18

TRAINING_STEPS = 400
LEARNING_RATE = 0.2
L2_PENALTY = 1e-5
PRIOR_RISK = 0.1

FEATURES_SCHEMA = pa.schema({"features": pa.binary()})
SCORE_SCHEMA = pa.schema({"score": pa.float64()})


@dataclass
class QualityClassifier:
    """Linear ``weights`` for :func:`extract_text_features`, and the positive class ``prior`` used to fit them."""

    weights: np.ndarray
    prior: float


def fit_quality_classifier(
    docs: DataFrame,
    positive_ids: DataFrame,
    *,
    prior: float | None = None,
    max_rows: int = 10_000,
    seed: int = 0,
) -> QualityClassifier:
    """Fit on the ``docs`` whose ``doc_id`` is in ``positive_ids`` as positives, and on all ``docs`` as unlabelled data.

    Each set is a random sample of at most ``max_rows`` untruncated texts, converted to fixed-length feature vectors on
    the executors. If not given, ``prior`` is estimated from the samples. Rows with a null id are excluded, duplicate
    ids are sampled at most once, and null texts are treated as empty. Without any positives, every text scores 0.5.
    """
    positive = _collect_sample_features(
        sample_texts(docs, max_rows, seed, positive_ids.select("doc_id").distinct())
    )
    unlabelled = _collect_sample_features(sample_texts(docs, max_rows, seed + 1))
    if not len(positive):
        return QualityClassifier(np.zeros(N_FEATURES), 0.5)
    # Centring speeds up convergence. The last feature is the intercept, which absorbs the shift after fitting.
    feature_means = np.append(unlabelled[:, :-1].mean(axis=0), np.float32(0))
    positive = positive - feature_means
    unlabelled = unlabelled - feature_means
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    weights = minimise_pu_risk(positive, unlabelled, prior).astype(np.float64)
    weights[-1] -= weights @ feature_means
    return QualityClassifier(weights, prior)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 for how likely each ``text`` is to be in the positive class.

    The score depends only on the text and needs no shuffle. Null texts are treated as empty, and long texts are not
    truncated. Rows are scored independently of their ids, so identical texts get the same score and duplicate rows are
    preserved. Empty input returns an empty result.
    """

    def score_batch(texts: Texts) -> list:
        return [
            sigmoid((extract_text_features(texts) * classifier.weights).sum(axis=1))
        ]

    return with_text_columns(docs, score_batch, SCORE_SCHEMA, block_bytes=BLOCK_BYTES)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return a row per text: byte class and hashed word frequencies, repetition and length features, and an intercept."""
    words = texts.words()
    hashes = words.hashes()
    stats = compute_text_stats(words, hashes)
    n_words = np.maximum(words.counts(), 1)
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(BYTE_TO_CLASS), np.uint8
    )
    occurrences = count_occurrences_per_text(hashes, words.offsets)
    columns = [
        np.sqrt(
            _relative_frequencies(byte_classes, texts.offsets, len(BYTE_CLASSES) + 1)
        ),
        _relative_frequencies(
            (hashes % WORD_HASH_BUCKETS).view(np.int64),
            words.offsets,
            WORD_HASH_BUCKETS,
        ),
        stats.n_repeat_words / n_words,
        np.sqrt(stats.n_dup_lines / n_words),
        part_sums(1 / occurrences, words.offsets, np.float64) / n_words,
        np.sqrt(part_sums(occurrences - 1, words.offsets)) / n_words,
        np.log1p(stats.word_chars / n_words) / 3,
        np.log1p(stats.n_words) / 10,
        np.ones(len(texts)),
    ]
    return np.column_stack(columns).astype(np.float32)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data using best-bin estimation (Garg et al., 2021).

    A positive-versus-unlabelled classifier produces out-of-fold scores. For a threshold that only true positives reach,
    the prior is the fraction of unlabelled rows above it divided by the fraction of positive rows above it. The
    threshold that minimises the upper confidence bound of this ratio is used.
    """
    features = np.concatenate([positive, unlabelled])
    is_positive = np.arange(len(features)) < len(positive)
    fold_mask = np.arange(len(features)) % 2 == 0
    scores = np.empty(len(features))
    for is_train in (fold_mask, ~fold_mask):
        scores[~is_train] = features[~is_train] @ _fit_logistic_regression(
            features[is_train], is_positive[is_train]
        )
    thresholds = np.unique(scores[is_positive])
    positive_above, unlabelled_above = (
        1 - np.searchsorted(np.sort(sample), thresholds) / len(sample)
        for sample in (scores[is_positive], scores[~is_positive])
    )
    margin = sum(
        np.sqrt(np.log(4 / PRIOR_RISK) / (2 * len(sample)))
        for sample in (positive, unlabelled)
    )
    best_idx = np.argmin((unlabelled_above + margin) / positive_above)
    return float(min(unlabelled_above[best_idx] / positive_above[best_idx], 1))


def minimise_pu_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative positive-unlabelled risk.

    The convex logistic loss provides a warm start. The sigmoid loss then refines the decision boundary: it is bounded,
    so a slightly wrong prior can't outweigh the negatives. Whenever the estimated risk on negatives falls below zero,
    which indicates overfitting, the update performs gradient ascent on that term instead.
    """

    def compute_gradient(
        loss: Callable, loss_derivative: Callable, weights: np.ndarray
    ) -> np.ndarray:
        positive_logits = positive @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk_grad = loss_derivative(unlabelled_logits) @ unlabelled / len(
            unlabelled
        ) - prior * loss_derivative(positive_logits) @ positive / len(positive)
        if loss(unlabelled_logits).mean() < prior * loss(positive_logits).mean():
            return -negative_risk_grad
        return negative_risk_grad - prior * loss_derivative(
            -positive_logits
        ) @ positive / len(positive)

    initial_weights = _minimise_with_adam(
        partial(compute_gradient, partial(np.logaddexp, 0), sigmoid),
        np.zeros(positive.shape[1]),
    )
    return _minimise_with_adam(
        partial(
            compute_gradient, sigmoid, lambda logits: sigmoid(logits) * sigmoid(-logits)
        ),
        initial_weights,
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return _minimise_with_adam(
        lambda weights: (sigmoid(features @ weights) - labels)
        @ features
        / len(features),
        np.zeros(features.shape[1]),
    )


def _minimise_with_adam(
    compute_gradient: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with an L2 penalty and a learning rate that decays linearly to zero."""
    weights = initial_weights.astype(np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(weights) + L2_PENALTY * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return weights


def _relative_frequencies(
    categories: np.ndarray, offsets: np.ndarray, n_categories: int
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_part_ids(offsets) * n_categories + categories,
        minlength=(len(offsets) - 1) * n_categories,
    )
    return counts.reshape(-1, n_categories) / np.maximum(np.diff(offsets), 1)[:, None]


def _collect_sample_features(sample: DataFrame) -> np.ndarray:
    def encode_features(texts: Texts) -> list:
        return [[row.tobytes() for row in extract_text_features(texts)]]

    table = (
        with_text_columns(
            sample, encode_features, FEATURES_SCHEMA, block_bytes=BLOCK_BYTES
        )
        .select("draw", "features")
        .toArrow()
    )
    return (
        Texts.of(table.sort_by("draw")["features"])
        .data.view(np.float32)
        .reshape(-1, N_FEATURES)
    )
