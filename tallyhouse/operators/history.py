"""Slowly changing dimensions: upserts (SCD type 1) and versions with validity intervals (SCD type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.schemas import UPSERT_TIMES


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update existing keys, insert new keys and retain keys that are absent from the batch.

    Each key keeps its earliest ``insert_date`` and the attributes of its latest ``update_date``. The batch takes
    precedence on ties. Batches can therefore be applied out of order, and replaying them is idempotent.
    """
    attributes = [name for name in target.columns if name not in [*keys, *UPSERT_TIMES]]
    combined = target.withColumn("_in_batch", F.lit(False)).unionByName(
        batch.withColumn("_in_batch", F.lit(True))
    )
    merged = combined.groupBy(*keys).agg(
        F.max_by(F.struct(*attributes), F.struct("update_date", "_in_batch")).alias(
            "_newest"
        ),
        F.min("insert_date").alias("insert_date"),
        F.max("update_date").alias("update_date"),
    )
    return merged.select(*keys, "_newest.*", *UPSERT_TIMES)


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether a row is the first in its window or differs from the previous row, using null-safe equality."""
    values = F.struct(*columns)
    return ~values.eqNullSafe(F.lag(values).over(window))


def build_scd2_versions(
    observations: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD type 2 versions with a ``valid_to`` from observations timestamped by ``valid_from``.

    An observation starts a version if it is the key's first or any of ``tracked_cols`` differs from the previous one.
    Stored versions count as observations too, so one pass merges any number of loads into a history. Each window
    partition holds one row per load for a single key, provided that the input was deduplicated first.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    version_starts = observations.withColumn(
        "_starts", differs_from_previous(tracked_cols, window)
    ).where("_starts")
    return version_starts.drop("_starts").withColumn(
        "valid_to", F.lead("valid_from").over(window)
    )
