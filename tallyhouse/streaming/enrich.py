"""Stream-stream left join that enriches sales with store economics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, time_label
from tallyhouse.operators.joins import possibly_among
from tallyhouse.operators.placement import Partitioning, repartition_by_keys
from tallyhouse.schemas import (
    ECONOMIC_MEASURES,
    ECONOMICS_KEY,
    ECONOMICS_LOADS,
    SALES_KEY,
    SALES_LOADS,
    schema_of,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import TableStream, append_batch_idempotent, is_new_batch

JOIN_KEY = [*ECONOMICS_KEY, "loaded_at"]
SCHEMAS_BY_SIDE = {"sales": SALES_LOADS, "economics": ECONOMICS_LOADS}
ENRICHED_SCHEMA = schema_of(
    *SALES_KEY, "loaded_at", "weekly_sales", "isholiday", *ECONOMIC_MEASURES, "matched"
)


def union_streams(sales_df: DataFrame, economics_df: DataFrame) -> DataFrame:
    """Union both streams into the input for :class:`EnrichedSalesStream`, tagging each row with its ``side``."""
    tagged_economics_df = economics_df.withColumn("side", F.lit("economics"))
    return sales_df.withColumn("side", F.lit("sales")).unionByName(
        tagged_economics_df, allowMissingColumns=True
    )


class EnrichedSalesStream(TableStream):
    """Deduplicates sales and economics rows and joins them on store, date and load.

    Each stream must arrive in load order, but either may run ahead and a load may span micro-batches. A match is
    appended as soon as both rows have arrived. Rows are buffered in ``pending`` tables until both streams have moved
    past their load; the load is then *closed*, its unmatched sales are appended and its rows are evicted. The latest
    load has no successor to close it, so call :meth:`close` once it is fully delivered. Late rows for a closed load
    can no longer be joined and are written to their side's ``rejects`` table.

    A batch is joined only to buffered rows that may share a key with it, so its cost doesn't grow with earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = Table(spark, f"{folder}/enriched_sales", ENRICHED_SCHEMA)
        self.pending = {
            side: Table(spark, f"{folder}/pending_{side}", schema)
            for side, schema in SCHEMAS_BY_SIDE.items()
        }
        self.rejects = {
            side: Table(spark, f"{folder}/late_{side}", schema)
            for side, schema in SCHEMAS_BY_SIDE.items()
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.output.current(), batch_id):
            watermark = min(
                run_concurrently(
                    self.spark,
                    [
                        partial(self._hold, side, batch_df, batch_id)
                        for side in SCHEMAS_BY_SIDE
                    ],
                )
            )
            self._emit(
                [load for load in self._pending_loads() if load < watermark],
                batch_id=batch_id,
            )

    def close(self) -> None:
        """Mark all loads seen so far as complete. Only call this while the query is stopped."""
        if loads := self._pending_loads():
            self._emit(loads)

    def read(self) -> DataFrame:
        return self.output.read()

    def _hold(self, side: str, batch_df: DataFrame, batch_id: int) -> datetime:
        """Buffer one side's new, deduplicated rows in ``<load>_<batch>`` partitions and return its latest load time."""
        version = self.pending[side].current()
        columns = SCHEMAS_BY_SIDE[side].names
        if is_new_batch(version, batch_id):
            side_df = batch_df.where(F.col("side") == side).select(*columns)
            is_late = F.col("loaded_at") <= timestamp_literal(self._closed_through())
            if not side_df.where(is_late).isEmpty():
                append_batch_idempotent(
                    self.rejects[side],
                    side_df.where(is_late).hint("rebalance"),
                    batch_id,
                )
            on_time_df = side_df.where(~is_late)
            pending_df = possibly_among(version.read(), side_df)
            combined_df = on_time_df.withColumn("is_new", F.lit(True)).union(
                pending_df.withColumn("is_new", F.lit(False))
            )
            grouped = repartition_by_keys(combined_df, ECONOMICS_KEY).groupBy(*columns)
            new_df = grouped.agg(F.min("is_new").alias("is_new")).where("is_new")
            partition = F.concat(time_label(F.col("loaded_at")), F.lit(f"_{batch_id}"))
            sort_columns = [
                *ECONOMICS_KEY,
                *(name for name in columns if name not in ECONOMICS_KEY),
            ]
            staged = version.table.stage(
                new_df, partition, clustered=True, order=sort_columns
            )
            version = version.commit(staged, batch_id=batch_id)
        return max(map(_parse_load_time, version.partitions), default=datetime.min)

    def _emit(self, loads_to_close: list[datetime], **marks: int) -> None:
        """Append newly matched rows and the unmatched sales of ``loads_to_close`` in a single commit."""
        version = self.output.current()
        prev_closed_through = self._closed_through()
        closed_through = max([prev_closed_through, *loads_to_close])

        def read_pending(partition_filter: Callable[[str], bool]) -> list[DataFrame]:
            snapshots = [self.pending[side].current() for side in SCHEMAS_BY_SIDE]
            return [
                snapshot.read(
                    name
                    for name in snapshot.partitions
                    if _parse_load_time(name) > prev_closed_through
                    and partition_filter(name)
                )
                for snapshot in snapshots
            ]

        new_sales_df, new_economics_df = read_pending(
            lambda name: is_new_batch(version, _parse_batch_id(name))
        )
        old_sales_df, old_economics_df = read_pending(
            lambda name: not is_new_batch(version, _parse_batch_id(name))
        )
        candidate_economics_df = new_economics_df.union(
            possibly_among(old_economics_df, new_sales_df.select(*JOIN_KEY))
        )
        candidate_sales_df = possibly_among(
            old_sales_df, new_economics_df.select(*JOIN_KEY)
        )
        should_emit = F.col("matched") | (
            F.col("loaded_at") <= timestamp_literal(closed_through)
        )
        joined_new_df = (
            _join_economics(new_sales_df, candidate_economics_df, "left")
            .fillna(False, ["matched"])
            .where(should_emit)
        )
        joined_old_df = _join_economics(candidate_sales_df, new_economics_df, "inner")

        sales_df, _ = read_pending(
            lambda name: _parse_load_time(name) <= closed_through
            and not is_new_batch(version, _parse_batch_id(name))
        )
        _, economics_df = read_pending(
            lambda name: _parse_load_time(name) <= closed_through
        )
        unmatched_df = _join_economics(
            sales_df, economics_df.select(*JOIN_KEY), "anti"
        ).withColumn("matched", F.lit(False))
        output_df = joined_new_df.unionByName(joined_old_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )
        version.append(output_df, closed_through=closed_through.isoformat(), **marks)
        for table in self.pending.values():
            pending_version = table.current()
            if closed_partitions := [
                name
                for name in pending_version.partitions
                if _parse_load_time(name) <= closed_through
            ]:
                pending_version.commit({}, drop=closed_partitions)

    def _pending_loads(self) -> list[datetime]:
        return [
            _parse_load_time(name)
            for table in self.pending.values()
            for name in table.current().partitions
        ]

    def _closed_through(self) -> datetime:
        return datetime.fromisoformat(
            self.output.current().marks.get("closed_through", datetime.min.isoformat())
        )


def _join_economics(
    sales_df: DataFrame, economics_df: DataFrame, how: str
) -> DataFrame:
    partitioning = Partitioning.of(ECONOMICS_KEY, sales_df, economics_df)
    lookup_df = partitioning.place(economics_df.drop("isholiday")).withColumn(
        "matched", F.lit(True)
    )
    return partitioning.lookup(partitioning.place(sales_df), lookup_df, JOIN_KEY, how)


def _parse_load_time(partition: str) -> datetime:
    return datetime.fromisoformat(partition.partition("_")[0])


def _parse_batch_id(partition: str) -> int:
    return int(partition.partition("_")[2])
