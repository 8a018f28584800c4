"""Joins from a large, possibly skewed table to a smaller one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALTS = 16
BYTES_PER_FIELD = 8
NUM_FILTERS = 16
WORDS_PER_FILTER = 1 << 16


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    salt_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup_df`` (left, inner, semi or anti) without letting a hot key overload one task.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Its size is derived from ``row_count``
    if given, otherwise from Spark's estimate. That estimate ignores exploded arrays, so pass the count for those.
    Larger tables use a salted join:

    * With ``salt_by``, each lookup row is replicated ``NUM_SALTS`` times and facts are distributed across the replicas
      by the hash of those columns. Use it for a table much smaller than the facts, such as one row per store.
    * Otherwise, the salt is a hash of the join keys and no rows are replicated.

    In both cases the salt forces a shuffle directly below the join on both sides. Adaptive query execution only splits
    skewed partitions in that plan shape, which a table just aggregated on the join keys would otherwise lack.
    """
    if row_count is None:
        can_broadcast = is_broadcastable(lookup_df)
    else:
        can_broadcast = fits_broadcast(
            lookup_df.sparkSession, row_count, len(lookup_df.columns)
        )
        lookup_df = lookup_df if can_broadcast else lookup_df.hint("merge")
    if can_broadcast:
        return facts.join(F.broadcast(lookup_df), list(keys), how)
    if salt_by:
        fact_salt = F.pmod(F.hash(*salt_by), F.lit(NUM_SALTS))
        lookup_salt = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    else:
        fact_salt = lookup_salt = F.xxhash64(*keys)
    salted_facts = facts.withColumn("_salt", fact_salt)
    salted_lookup = lookup_df.withColumn("_salt", lookup_salt)
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_calendar(
    facts: DataFrame, calendar: DataFrame, key: str = "dt", how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per date or run. It grows only with time, so it is always broadcast."""
    return facts.join(F.broadcast(calendar), key, how)


@dataclass(frozen=True)
class BloomFilter:
    """Tests whether each row's ``keys`` may exist in another table, without shuffling the rows.

    The filter has a fixed size, so the broadcast is bounded regardless of the number of keys. ``group`` is a numeric
    SQL expression derived from the key, and up to ``NUM_FILTERS`` consecutive values each get their own filter. This
    keeps millions of keys in the latest quarter from raising the false positive rate for corrections to older ones.
    """

    keys: Sequence[str]
    group: str
    bits_per_key: int = 1

    def sift(self, rows: DataFrame, members: DataFrame, how: str = "semi") -> DataFrame:
        """Return the rows that may match ``members`` (semi), or all remaining rows (anti)."""
        words = members.groupBy(F.expr(self._word).alias("_word")).agg(
            F.bit_or(F.expr(self._bits)).alias("_bits")
        )
        return rows.join(F.broadcast(words), F.expr(self._is_set), how)

    def sift_query(self, rows: str, members: str, how: str = "semi") -> str:
        """Return the SQL equivalent of :meth:`sift`."""
        words_sql = f"(SELECT {self._word} AS _word, bit_or({self._bits}) AS _bits FROM {members} GROUP BY {self._word})"
        join_sql = (
            f"{rows} sifted {how.upper()} JOIN {words_sql} words ON {self._is_set}"
        )
        return f"(SELECT /*+ broadcast(words) */ * FROM {join_sql})"

    @property
    def _word(self) -> str:
        word_offset = f"pmod({self.group}, {NUM_FILTERS}) * {WORDS_PER_FILTER}"
        return (
            f"pmod({self._hash(self.bits_per_key)}, {WORDS_PER_FILTER}) + {word_offset}"
        )

    @property
    def _bits(self) -> str:
        return " | ".join(
            f"shiftleft(1L, int({self._hash(i)} & 63))"
            for i in range(self.bits_per_key)
        )

    @property
    def _is_set(self) -> str:
        return f"{self._word} = _word AND (({self._bits}) & ~_bits) = 0"

    def _hash(self, hash_index: int) -> str:
        return f"shiftright(xxhash64({', '.join(self.keys)}), {6 * hash_index})"


def possibly_among(
    rows: DataFrame, keys: DataFrame, group: Column | None = None
) -> DataFrame:
    """Return the rows whose key is in ``keys``, plus possible false positives; see :class:`BloomFilter`."""
    sides = (
        side.withColumn("_group", F.lit(0) if group is None else group)
        for side in (rows, keys)
    )
    return BloomFilter(keys.columns, "_group").sift(*sides).drop("_group")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(spark: SparkSession, row_count: int, field_count: int) -> bool:
    """Return whether ``row_count`` rows of fixed-width fields fit within the session's broadcast threshold."""
    return row_count * (1 + field_count) * BYTES_PER_FIELD <= _get_broadcast_threshold(
        spark
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
