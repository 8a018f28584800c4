"""Date and store/department dimensions. Both are SCD Type 1: updates overwrite rows and keep no history."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key, date_from_key
from tallyhouse.functions.rows import all_not_null
from tallyhouse.operators.dedup import deduplicate_per_load
from tallyhouse.operators.history import upsert
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import SERIES_KEY, STORE_KEY, UPSERT_TIMES
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, compact_table
from tallyhouse.sources.tables import CommitCallback, Table, TableVersion
from tallyhouse.sources.views import PublishedTable, Selection

# The store dimension is partitioned by store ID range, with a cap on the number of partitions.
STORES_PER_RANGE = 1024
STORE_PARTITIONS = 256


class Dimension(PublishedTable):
    """A dimension table with one row per key. If ``partition`` is set, upserts rewrite only the affected partitions."""

    def __init__(self, table: Table, keys: list[str], partition: Column | None = None):
        self.table = table
        self.keys = keys
        self.partition = partition

    @classmethod
    def of_dates(cls, spark: SparkSession, path: str) -> Dimension:
        return cls(Table(spark, path, schemas.DATE_DIM), ["date_id"])

    @classmethod
    def of_stores(cls, spark: SparkSession, path: str) -> Dimension:
        partition = F.expr(
            f"concat('stores-', pmod(store_id div {STORES_PER_RANGE}, {STORE_PARTITIONS}))"
        )
        return cls(Table(spark, path, schemas.STORE_DIM), SERIES_KEY, partition)

    def selections(self, version: TableVersion) -> list[Selection]:
        return [Selection(self.table, version.folders(), self.table.schema.names)]

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, batch: DataFrame, **marks: Any) -> None:
        """Insert new keys and update existing ones, preserving their insert date. The first batch creates the table."""
        commit = self.prepare_upsert(batch, **marks)
        commit()

    def prepare_upsert(self, batch: DataFrame, **marks: Any) -> CommitCallback:
        """Stage the result of :meth:`upsert` and return a callback that commits it."""
        version = self.table.current()
        affected_partitions = list(version.partitions)
        if len(affected_partitions) > 1:
            affected_partitions = [
                name for (name,) in batch.select(self.partition).distinct().collect()
            ]
        staged = self.table.stage(
            upsert(version.read(affected_partitions), batch, self.keys),
            self.partition,
            order=self.keys,
        )
        return partial(self.commit, version, staged, drop=affected_partitions, **marks)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files without changing any rows."""
        compact_table(self, self.table.current(), target_bytes, self.keys)


def build_date_rows(sales: DataFrame, *, per_load: bool = False) -> DataFrame:
    """Build date dimension rows across all given loads, or separately for each if ``per_load`` is set.

    A date is a holiday if any row in its latest load is flagged as one.
    """
    last_holiday_load_time = F.max(F.when(F.col("isholiday"), F.col("loaded_at")))
    dates = _group_by_key(sales, ["dt"], per_load).agg(
        last_holiday_load_time.eqNullSafe(F.max("loaded_at")).alias("isholiday"),
        *_first_and_last_load(),
    )
    return dates.select(
        date_key("dt").alias("date_id"),
        F.col("dt").alias("date"),
        "isholiday",
        *UPSERT_TIMES,
    )


def build_store_rows(
    sales: DataFrame, stores: DataFrame, *, per_load: bool = False
) -> DataFrame:
    """Build store dimension rows across all given loads, or separately for each if ``per_load`` is set.

    Each (store, department) pair gets its store attributes from the latest load with sales for that pair.
    """
    attributes = deduplicate_per_load(stores, STORE_KEY).withColumnRenamed(
        "loaded_at", "update_date"
    )
    store_keys = build_store_keys(sales, per_load=per_load)
    return lookup(
        store_keys, attributes, [*STORE_KEY, "update_date"], salt_by=["dept_id"]
    ).select(*schemas.STORE_DIM.names)


def build_store_keys(sales: DataFrame, *, per_load: bool = False) -> DataFrame:
    """Build the keys and timestamps of :func:`build_store_rows`, without the store attributes."""
    return (
        _group_by_key(sales, SERIES_KEY, per_load)
        .agg(*_first_and_last_load())
        .drop("loaded_at")
    )


def build_date_rows_from_joined(joined: DataFrame) -> DataFrame:
    """Build date dimension rows from the joined rows of a single load."""
    return build_date_rows(joined.withColumn("dt", date_from_key("date_id")))


def build_store_rows_from_joined(joined: DataFrame) -> DataFrame:
    """Build store dimension rows from the joined rows of a single load."""
    max_attributes = [F.max(name).alias(name) for name in ("store_type", "store_size")]
    return (
        joined.where(all_not_null(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(*max_attributes, *_first_and_last_load())
    )


def _group_by_key(sales: DataFrame, keys: list[str], per_load: bool) -> GroupedData:
    return sales.where(all_not_null(keys)).groupBy(
        [*keys, "loaded_at"] if per_load else keys
    )


def _first_and_last_load() -> list[Column]:
    return [
        F.min("loaded_at").alias("insert_date"),
        F.max("loaded_at").alias("update_date"),
    ]
