"""Streaming updates to the versioned fact table and the store dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.rows import all_not_null
from tallyhouse.plans.dimensions import Dimension, build_store_rows
from tallyhouse.plans.fact import VersionedFact
from tallyhouse.plans.versions import FactBatch, select_measure_history
from tallyhouse.schemas import SALES_KEY, SALES_LOADS
from tallyhouse.sources.loads import LoadBatch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import TableStream, append_batch_idempotent, is_new_batch


class FactStream(TableStream):
    """Merges a sales stream into the versioned fact table, using static economics and store data.

    Versions are timestamped with ``loaded_at``, never with processing time. Rows with a null key column go to
    ``rejects``. Loads must arrive complete and in order; an out-of-order load fails the query to avoid corrupting
    the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, economics: DataFrame, stores: DataFrame
    ):
        super().__init__(spark, folder)
        self.economics = economics
        self.stores = stores
        self.fact = VersionedFact(spark, f"{folder}/fact")
        self.rejects = Table(spark, f"{folder}/rejects", SALES_LOADS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        has_key = all_not_null(SALES_KEY)
        append_batch_idempotent(
            self.rejects, batch.where(~has_key).hint("rebalance"), batch_id
        )
        if is_new_batch(self.fact.table.current(), batch_id):
            loads = LoadBatch(batch.where(has_key), self.economics, self.stores)
            self.fact.merge(FactBatch.of_loads(loads), batch_id=batch_id)

    def read(self) -> DataFrame:
        return select_measure_history(self.fact.read())


class StoreDimensionStream(TableStream):
    """Upserts into the store dimension from a sales stream and static store data. Sales may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str, stores: DataFrame):
        super().__init__(spark, folder)
        self.stores = stores
        self.dimension = Dimension.of_stores(spark, f"{folder}/store_dim")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.dimension.upsert(build_store_rows(batch, self.stores))

    def read(self) -> DataFrame:
        return self.dimension.read()
