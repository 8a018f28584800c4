"""An incrementally maintained table of monthly store totals that reflects corrections.

Totals are not recomputed. Each load contributes only the delta between the versions it opened and those it closed,
so the cost of an update scales with the number of changes rather than the size of the history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, sales_month
from tallyhouse.functions.money import total
from tallyhouse.functions.rows import explode_structs, make_struct
from tallyhouse.plans.fact import VersionedFact, get_repair_count
from tallyhouse.plans.versions import as_amount_versions
from tallyhouse.schemas import UPSERT_TIMES, schema_of
from tallyhouse.session import materialized
from tallyhouse.sources.loads import loaded_at
from tallyhouse.sources.tables import Table, TableVersion

MART_KEY = ["store_id", "sales_month"]
MONTHLY_TOTALS_SCHEMA = schema_of(*MART_KEY, "key_count", "total_sales", *UPSERT_TIMES)


def compute_monthly_deltas(amount_versions_df: DataFrame) -> DataFrame:
    """Compute the ``key_count`` and ``total_sales`` deltas per load, store and month, omitting all-zero rows."""
    amount = F.col("weekly_sales")
    addition = make_struct(loaded_at=F.col("valid_from"), keys=1, sales=amount)
    retraction = make_struct(loaded_at=F.col("valid_to"), keys=-1, sales=-amount)
    return (
        amount_versions_df.select(
            "store_id", sales_month(), explode_structs([addition, retraction])
        )
        .where(F.col("loaded_at").isNotNull())
        .groupBy(*MART_KEY, "loaded_at")
        .agg(F.sum("keys").alias("key_count"), total("sales").alias("total_sales"))
        .where("key_count != 0 OR total_sales != 0")
    )


class MonthlyMart:
    """Totals per store and month, stored under ``path`` and partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, MONTHLY_TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def catch_up(self, amount_versions_df: DataFrame) -> None:
        """Apply the loads after the ``applied_through`` watermark in order, with one commit per load.

        Only the months that a load changes are rewritten. The operation is idempotent.
        """
        version = self.table.current()
        watermark = datetime.fromisoformat(
            version.marks.get("applied_through") or datetime.min.isoformat()
        )
        pending_df = compute_monthly_deltas(amount_versions_df).where(
            F.col("loaded_at") > timestamp_literal(watermark)
        )
        deltas_df = materialized(pending_df, "loaded_at")
        affected_months_df = deltas_df.groupBy("loaded_at").agg(
            F.collect_set(F.col("sales_month").cast("string"))
        )
        for load_time, months in sorted(affected_months_df.collect()):
            version = self._apply(
                version, deltas_df.where(loaded_at(load_time)), load_time, months
            )

    def follow(self, fact: VersionedFact) -> None:
        """Sync incrementally from the fact table, reading only what was written since the last sync.

        The mart is rebuilt from scratch if a rollback or backfill has since rewritten the fact's history.
        """
        metadata = self.table.current().marks
        current_version = fact.table.current()
        synced_version = fact.table.version(metadata.get("fact_version", 0))
        if metadata.get("repairs", 0) != get_repair_count(current_version):
            self.table.current().replace(
                {},
                applied_through=None,
                fact_version=0,
                repairs=get_repair_count(current_version),
            )
            synced_version = fact.table.version(0)
        if synced_version.number != current_version.number:
            self.catch_up(
                as_amount_versions(fact.read_changes(synced_version, current_version))
            )
            self.table.current().commit({}, fact_version=current_version.number)

    def _apply(
        self,
        version: TableVersion,
        deltas_df: DataFrame,
        load_time: datetime,
        months: list[str],
    ) -> TableVersion:
        timestamped_df = deltas_df.withColumns(
            dict.fromkeys(UPSERT_TIMES, F.col("loaded_at"))
        ).drop("loaded_at")
        totals_df = (
            version.read(months)
            .unionByName(timestamped_df)
            .groupBy(*MART_KEY)
            .agg(
                F.sum("key_count").alias("key_count"),
                total("total_sales").alias("total_sales"),
                F.min("insert_date").alias("insert_date"),
                F.max("update_date").alias("update_date"),
            )
        )
        staged = self.table.stage(totals_df, F.col("sales_month").cast("string"))
        return version.commit(
            staged, drop=months, applied_through=load_time.isoformat()
        )
