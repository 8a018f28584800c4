"""Bucketing by quarter and store. A bucket (the ``lot`` column) holds a group of stores and is sized for one task.

The fact table is partitioned by quarter, so a task can join, merge and write a bucket without another shuffle. The
weeks of a series also stay co-located, so they compress well and can be pre-aggregated before any later shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import QUARTER_OF_DATE_ID
from tallyhouse.functions.rows import complex_literal
from tallyhouse.operators import placement
from tallyhouse.operators.placement import Partitioning, estimate_task_count
from tallyhouse.schemas import STORE_WEEK_KEY

BUCKET_COLUMN = "lot"
MIN_STORES_PER_BUCKET = 8

_QUARTER = f"coalesce({QUARTER_OF_DATE_ID}, 0)"
_STORE_HASH = "hash(store_id)"
_SPANS_TYPE = "map<bigint, array<double>>"
# Fibonacci hashing: golden-ratio steps, taken modulo 1, distribute any range of weeks evenly.
_WEEK_OFFSET = "(date_id div 100 * 30.4D + date_id % 100) / 7 * 0.618034D"


@dataclass(frozen=True)
class StoreWeekBuckets(Partitioning):
    """A partitioning that co-locates the rows of each store and week. Rows carry their bucket ID in ``lot``.

    ``spans`` maps each quarter to its starting task and task count. Both are fractional, so small quarters can share
    a task. ``large_stores`` holds the hashes of the stores whose weeks are spread across their quarter's tasks.
    """

    spans: dict[int, list[float]] = field(default_factory=dict)
    large_stores: Sequence[int] = ()

    @classmethod
    def sized_for(cls, *dfs: DataFrame) -> StoreWeekBuckets:
        """Size the buckets for the combined rows of ``dfs``. Collects one count per quarter and at most a few per task.

        If a store-week key is skewed, partitioning is left to Spark, as in :meth:`Partitioning.of`.
        """
        spark = dfs[0].sparkSession
        keys_df = reduce(DataFrame.union, (df.select(*STORE_WEEK_KEY) for df in dfs))
        store_counts_df = keys_df.groupBy(
            F.expr(_QUARTER).alias("quarter"), F.expr(_STORE_HASH).alias("store")
        ).count()
        large_store_hash = F.when(
            F.col("count") > placement.ROWS_PER_TASK // MIN_STORES_PER_BUCKET,
            F.col("store"),
        )
        quarter_counts = Counter()
        large_store_counts = Counter()
        for quarter, store_hash, count in (
            store_counts_df.groupBy("quarter", large_store_hash).sum("count").collect()
        ):
            quarter_counts[quarter] += count
            if store_hash is not None:
                large_store_counts[store_hash] = max(
                    large_store_counts[store_hash], count
                )
        may_be_skewed = placement.is_hot(
            spark, max(large_store_counts.values(), default=0), quarter_counts.total()
        )
        if may_be_skewed and not Partitioning.of(STORE_WEEK_KEY, keys_df).tasks:
            return cls([BUCKET_COLUMN])
        num_tasks = estimate_task_count(spark, quarter_counts.total())
        widths = {
            quarter: quarter_counts[quarter] * num_tasks / quarter_counts.total()
            for quarter in sorted(quarter_counts)
        }
        offsets = accumulate(widths.values(), initial=0.0)
        spans = {
            quarter: [offset, widths[quarter]]
            for quarter, offset in zip(widths, offsets)
        }
        return cls([BUCKET_COLUMN], num_tasks, spans, sorted(large_store_counts))

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``lot`` bucket column without repartitioning."""
        span = F.try_element_at(
            complex_literal(self.spans, "map<string, array<double>>").cast(_SPANS_TYPE),
            F.expr(_QUARTER),
        )
        store_hash = F.expr(_STORE_HASH)
        position = store_hash / float(1 << 32) + F.when(
            store_hash.isin(*self.large_stores), F.expr(_WEEK_OFFSET)
        ).otherwise(0.0)
        bucket = span[0] + (position - F.floor(position)) * span[1]
        return df.select(
            F.coalesce(bucket.cast("int"), F.lit(0)).alias(BUCKET_COLUMN), "*"
        )

    def place(self, df: DataFrame) -> DataFrame:
        if not self.tasks:
            return df.withColumn(BUCKET_COLUMN, F.lit(0))
        return (df if BUCKET_COLUMN in df.columns else self.label(df)).repartitionById(
            self.tasks, BUCKET_COLUMN
        )

    def lookup(
        self,
        facts_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        hint: str = "shuffle_hash",
    ) -> DataFrame:
        """Join co-partitioned DataFrames within buckets. With ``hint="merge"``, ``lookup_df`` need not fit in memory."""
        if not self.tasks:
            return super().lookup(facts_df, lookup_df.drop(BUCKET_COLUMN), keys, how)
        return facts_df.join(lookup_df.hint(hint), with_bucket_key(keys), how)

    def lookup_coarser(
        self,
        facts_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        source_df: DataFrame,
    ) -> DataFrame:
        if not self.tasks:
            return Partitioning(STORE_WEEK_KEY).lookup_coarser(
                facts_df, lookup_df, keys, source_df
            )
        return super().lookup_coarser(facts_df, lookup_df, keys, self.label(source_df))


def with_bucket_key(keys: Sequence[str]) -> list[str]:
    """Add the bucket column to ``keys`` so that a grouping or window over bucketed rows needs no shuffle."""
    return list(dict.fromkeys([*keys, BUCKET_COLUMN]))
