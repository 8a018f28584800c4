"""Filter documents with heuristic quality rules and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    valid_window_mask,
    lengths_to_offsets,
    offsets_to_part_ids,
    part_sums,
    run_offsets,
    window_hashes,
)
from tallyhouse.llm.frames import WorkerCachedBroadcast, with_text_columns
from tallyhouse.llm.text_stats import TextStats, compute_text_stats
from tallyhouse.llm.texts import Texts, Words
from tallyhouse.llm.training import get_quality_labels, sample_texts, sigmoid

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
N_NGRAM_FAMILIES = len(WORD_NGRAMS) + len(CHARACTER_NGRAMS)
FEATURE_HASH_BITS = 17
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
BLOCK_BYTES = 1 << 18

EPOCHS = 4
LEARNING_RATE = 0.5
# Keeps the first, tiny gradient of a rare n-gram from causing a full-size update.
ADAGRAD_INITIAL_ACCUMULATOR = 1e-6
CALIBRATION_FOLDS = 5

METRICS_SCHEMA = pa.schema(
    dict.fromkeys(TextStats._fields, pa.int64()) | {"probability": pa.float64()}
)

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    """Word count, repetition and model probability thresholds that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass
class NgramModel:
    """Logistic regression with a fixed-size weight vector per n-gram family.

    A text's logit is the bias plus the sum of each family's mean n-gram weight.
    """

    weights: np.ndarray
    bias: float

    def probabilities(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Predict the probability of a positive quality label for each text in a block."""
        logits = np.full(len(words.texts), self.bias)
        for weights, (indices, offsets) in zip(
            self.weights, _hash_ngram_features(words, hashes)
        ):
            logits += part_sums(weights[indices], offsets, np.float64) / np.maximum(
                np.diff(offsets), 1
            )
        return sigmoid(logits)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> NgramModel:
    """Fit the model on the ``quality`` labels (0 or 1) in ``labels``, keyed by ``doc_id``.

    Uses a random sample of untruncated labelled texts, capped at ``max_rows`` rows and ``max_bytes`` in total. Texts
    larger than an eighth of ``max_bytes`` are excluded. 80% of the sample is used for training, and the rest is held
    out for calibration by Platt scaling.

    Null labels and ids are ignored, conflicting labels resolve to the minimum, and null text is treated as empty. If
    only one class is present, the model predicts the smoothed positive rate; with no labels, it predicts 0.5.
    """
    text_bytes = F.octet_length("text")
    sample = sample_texts(docs, max_rows, seed, get_quality_labels(labels)).where(
        text_bytes <= max_bytes // 8
    )
    sample = sample.withColumn(
        "bytes_so_far", F.sum(text_bytes).over(Window.orderBy("draw", "doc_id"))
    )
    table = sample.where(F.col("bytes_so_far") <= max_bytes).toArrow().sort_by("draw")
    is_positive = table["good"].to_numpy().astype(bool)
    if is_positive.all() or not is_positive.any():
        prior = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        return NgramModel(
            np.zeros((N_NGRAM_FAMILIES, 1 << FEATURE_HASH_BITS), np.float32),
            float(prior),
        )

    rows = [
        row
        for _, texts in Texts.of(table["text"]).blocks(BLOCK_BYTES)
        for row in _iter_sparse_rows(texts)
    ]
    is_holdout = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % CALIBRATION_FOLDS
        == 0
    )
    weights, bias = _train(
        [rows[i] for i in np.flatnonzero(~is_holdout)], is_positive[~is_holdout]
    )
    logits = np.array(
        [bias + weights[indices] @ frequencies for indices, frequencies in rows]
    )
    slope, intercept = platt_scaling(logits[is_holdout], is_positive[is_holdout])
    return NgramModel(
        (slope * weights).reshape(N_NGRAM_FAMILIES, -1), slope * bias + intercept
    )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a model score for each ``text`` in Arrow batches, without a shuffle.

    Returns every row of ``docs`` with these columns added or replaced: the :class:`TextStats` counts, the model's
    ``probability``, ``base_failed`` (too few words or too much repetition) and ``kept`` (passes both rules and the
    probability threshold).

    Null and empty texts have no words and therefore fail. Long texts are not truncated, and thresholds are inclusive.
    Rows are evaluated independently of their ids, so duplicates are preserved. Empty input returns an empty result.
    """
    broadcast_model = WorkerCachedBroadcast(docs.sparkSession, model)

    def compute_metrics(texts: Texts) -> list:
        words = texts.words()
        hashes = words.hashes()
        return [
            *compute_text_stats(words, hashes),
            broadcast_model.value.probabilities(words, hashes),
        ]

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    return with_text_columns(
        docs, compute_metrics, METRICS_SCHEMA, block_bytes=BLOCK_BYTES
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("probability") >= thresholds.min_probability),
        }
    )


def _hash_ngram_features(
    words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram family, yield the hashed feature indices of each text as a ragged array."""

    def select_valid_ngrams(
        indices: np.ndarray, offsets: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return indices[valid_window_mask(offsets, length)].astype(
            np.int64
        ), lengths_to_offsets(np.maximum(np.diff(offsets) - length + 1, 0))

    for length in WORD_NGRAMS:
        yield select_valid_ngrams(
            window_hashes(hashes, length) >> 64 - FEATURE_HASH_BITS,
            words.offsets,
            length,
        )

    texts = words.texts
    decoded = [
        text.decode(errors="replace")
        for text in texts.slices(texts.offsets[:-1], texts.offsets[1:])
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    rolling_hashes = code_points * GOLDEN_RATIO_32
    offsets = lengths_to_offsets(list(map(len, decoded)))
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        rolling_hashes[: 1 - length] ^= code_points[length - 1 :]
        rolling_hashes *= GOLDEN_RATIO_32
        if length in CHARACTER_NGRAMS:
            yield select_valid_ngrams(
                rolling_hashes >> 32 - FEATURE_HASH_BITS, offsets, length
            )


def _iter_sparse_rows(texts: Texts) -> Iterator[SparseRow]:
    """Yield each text's indices into the flattened weights and its n-gram frequencies, normalised per family."""
    words, rows_by_family = texts.words(), []
    for family, (indices, offsets) in enumerate(
        _hash_ngram_features(words, words.hashes())
    ):
        pairs = np.sort(offsets_to_part_ids(offsets) << FEATURE_HASH_BITS | indices)
        runs = run_offsets(pairs)
        text_idx, feature_idx = np.divmod(pairs[runs[:-1]], 1 << FEATURE_HASH_BITS)
        boundaries = np.searchsorted(text_idx, np.arange(1, len(texts)))
        frequencies = (np.diff(runs) / np.diff(offsets)[text_idx]).astype(np.float32)
        rows_by_family.append(
            zip(
                np.split(
                    (feature_idx + (family << FEATURE_HASH_BITS)).astype(np.int32),
                    boundaries,
                ),
                np.split(frequencies, boundaries),
            )
        )
    for family_rows in zip(*rows_by_family):
        yield tuple(map(np.concatenate, zip(*family_rows)))


def _train(rows: list[SparseRow], is_positive: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss with AdaGrad. Rows must already be in random order."""
    weights = np.zeros(N_NGRAM_FAMILIES << FEATURE_HASH_BITS, np.float32)
    accumulator = np.full_like(weights, ADAGRAD_INITIAL_ACCUMULATOR)
    bias = float(np.log(is_positive.sum() / (~is_positive).sum()))
    for _ in range(EPOCHS):
        for (indices, frequencies), label in zip(rows, is_positive.tolist()):
            indices = indices.astype(np.intp)
            active_weights = weights[indices]
            gradient = (
                sigmoid(bias + active_weights @ frequencies) - label
            ) * frequencies
            accumulator[indices] = squared_grad_sum = (
                accumulator[indices] + gradient * gradient
            )
            weights[indices] = active_weights - LEARNING_RATE * gradient / np.sqrt(
                squared_grad_sum
            )
    return weights, bias


def platt_scaling(logits: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit a calibration slope and intercept on holdout logits, or return the identity if either class is missing.

    Targets are smoothed by the class sizes, so separable classes give a finite slope. Each step minimises a quadratic
    upper bound of the loss, and so can't overshoot.
    """
    if is_positive.all() or not is_positive.any():
        return 1.0, 0.0
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    design_matrix = np.stack([logits, np.ones(len(logits))], axis=1)
    scaled_pinv = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    while True:
        step = scaled_pinv @ (targets - sigmoid(design_matrix @ coefficients))
        coefficients += step
        if np.abs(design_matrix @ step).max() < 1e-6:
            return float(coefficients[0]), float(coefficients[1])
