"""Size-bounded partitioning that lets aggregations, joins and windows on common keys share one shuffle.

By default Spark shuffles before each such step and sizes partitions by compressed bytes. A sales row takes five bytes
on disk but hundreds in memory, so those partitions exceed task memory and spill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_broadcastable, lookup

ROWS_PER_TASK = 800_000
MIN_ROWS_PER_TASK = 50_000
COUNTERS_PER_CORE = 16


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks for ``ROWS_PER_TASK`` rows each, using full shuffle parallelism if there are enough rows."""
    return max(
        2,
        -(-row_count // ROWS_PER_TASK),
        min(get_shuffle_parallelism(spark), row_count // MIN_ROWS_PER_TASK),
    )


def is_hot(spark: SparkSession, row_count: int, total_rows: int) -> bool:
    """Return whether ``row_count`` exceeds both ``ROWS_PER_TASK`` and one core's share of ``total_rows``."""
    return row_count > max(
        ROWS_PER_TASK, total_rows / max(spark.sparkContext.defaultParallelism, 2)
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning by ``keys`` into ``tasks`` partitions. If ``tasks`` is ``None``, Spark plans each step."""

    keys: Sequence[str]
    tasks: int | None = None

    @classmethod
    def of(cls, keys: Sequence[str], *dfs: DataFrame) -> Partitioning:
        """Choose a partitioning for the combined rows of ``dfs``, using one pass over their keys.

        A hot key with more than one core's share of the rows would cause a straggler task. In that case planning is
        left to Spark, which partially aggregates before each shuffle and splits skewed joins.
        """
        spark = dfs[0].sparkSession
        keys_df = reduce(DataFrame.union, (df.select(*keys) for df in dfs))
        num_cores = spark.sparkContext.defaultParallelism
        histogram = keys_df.groupBy(
            F.pmod(F.hash(*keys), F.lit(COUNTERS_PER_CORE * num_cores))
        ).count()
        counts = [count for _, count in histogram.collect()]
        has_hot_key = is_hot(spark, max(counts, default=0), sum(counts))
        return cls(
            keys, None if has_hot_key else estimate_task_count(spark, sum(counts))
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Apply this partitioning to ``df``. It is preserved by any grouping or window that includes the keys."""
        return df.repartition(self.tasks, *self.keys) if self.tasks else df

    def lookup(
        self,
        facts: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Shuffle-free :func:`joins.lookup` for co-partitioned tables. ``keys`` must include the partition keys."""
        if not self.tasks:
            return lookup(facts, lookup_df, keys, how=how)
        key_aliases = {name: f"_their_{name}" for name in keys}
        # An equality on any other join key would make Spark reshuffle both sides, so use range predicates for those.
        join_conditions = [
            (
                F.col(name) == F.col(alias)
                if name in self.keys
                else F.col(name).between(F.col(alias), F.col(alias))
            )
            for name, alias in key_aliases.items()
        ]
        return facts.join(
            lookup_df.withColumnsRenamed(key_aliases).hint("shuffle_hash"),
            join_conditions,
            how,
        ).drop(*key_aliases.values())

    def lookup_coarser(
        self,
        facts: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        source: DataFrame,
    ) -> DataFrame:
        """Left join partitioned ``facts`` on ``keys`` that omit some partition keys, without shuffling the facts.

        A table too large to broadcast is replicated to the partitions that need it, based on the facts' ``source``.
        """
        if is_broadcastable(lookup_df):
            return lookup(facts, lookup_df, keys)
        missing_keys = [name for name in self.keys if name not in keys]
        replicated = lookup(
            source.select(*keys, *missing_keys).distinct(), lookup_df, keys, how="inner"
        )
        return self.lookup(facts, self.place(replicated), [*keys, *missing_keys])


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a :class:`Partitioning` sized for ``df``. The rows are counted first, so they should be cheap to read."""
    return Partitioning.of(keys, df).place(df)
