"""Training helpers shared by the two quality models: bounded sampling, labels and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(
    docs: DataFrame, max_rows: int, seed: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` documents, independently of how the table is partitioned or ordered.

    Returns ``doc_id``, ``text`` and the random sort key ``draw``. If ``candidates`` (one row per ``doc_id``) is given,
    only its ids are sampled and its columns are included. Ids are selected first, so only sampled texts are shuffled.
    Null ids are excluded, and duplicate ids keep the lexicographically greatest text.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    ids = ids if candidates is None else ids.join(candidates, "doc_id")
    sampled_ids = (
        ids.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy(*sampled_ids.columns).agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )


def get_quality_labels(labels: DataFrame) -> DataFrame:
    """Return a boolean ``good`` label per ``doc_id`` from its minimum ``quality``, ignoring nulls."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        (F.min(F.col("quality").cast("int")) > 0).alias("good")
    )


def sigmoid(logits):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
