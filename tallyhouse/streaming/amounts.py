"""Stateful streams that track the previous amount for each key: the live sales series and restatement alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.totals import sum_counters
from tallyhouse.schemas import SALES_KEY, TOTAL_TYPE, schema_of
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import TableStream, append_batch_idempotent, is_new_batch
from tallyhouse.streaming.ledger import AmountLedger

ALERT_THRESHOLD_PERCENT = 10

SERIES_SCHEMA = schema_of("sales_date", "key_count", "amount_count", "total_sales")
ALERTS_SCHEMA = schema_of(*SALES_KEY, "loaded_at", "old_sales", "new_sales", "kind")


class SalesTrendStream(TableStream):
    """Maintains sales aggregates per date. Rows may arrive out of order; corrections replace earlier amounts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = AmountLedger(spark, f"{folder}/amounts")
        self.series = Table(spark, f"{folder}/series", SERIES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.series.current()
        with self.ledger.adding(batch_df) as history_df:
            if is_new_batch(version, batch_id):
                series_df = sum_counters(
                    [version.read(), _compute_series_deltas(history_df)], ["sales_date"]
                )
                typed_df = series_df.withColumn(
                    "total_sales", F.col("total_sales").cast(TOTAL_TYPE)
                )
                version.replace(self.series.stage(typed_df), batch_id=batch_id)

    def read(self) -> DataFrame:
        average = safe_divide(F.col("total_sales"), F.col("amount_count"))
        return (
            self.series.read()
            .withColumn("avg_weekly_sales", average)
            .drop("amount_count")
        )


def _compute_series_deltas(history_df: DataFrame) -> DataFrame:
    """Compute the per-key deltas that new records contribute to each date's aggregates."""
    record = F.struct("loaded_at", "weekly_sales")
    latest_df = history_df.groupBy(*SALES_KEY).agg(
        F.max(F.when(~F.col("is_new"), record)).alias("before"),
        F.max(record).alias("after"),
    )
    old_sales = F.col("before.weekly_sales")
    new_sales = F.col("after.weekly_sales")
    return latest_df.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.col("dt").alias("sales_date"),
        F.isnull("before").cast("int").alias("key_count"),
        (old_sales.isNull().cast("int") - new_sales.isNull().cast("int")).alias(
            "amount_count"
        ),
        (F.zeroifnull(new_sales) - F.zeroifnull(old_sales)).alias("total_sales"),
    )


class RestatementAlertStream(TableStream):
    """Appends an alert when a load significantly restates an amount. Loads must arrive complete and in order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = AmountLedger(spark, f"{folder}/amounts")
        self.alerts = Table(spark, f"{folder}/alerts", ALERTS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.ledger.adding(batch_df) as history_df:
            append_batch_idempotent(
                self.alerts, detect_restatements(history_df).where("is_new"), batch_id
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


def detect_restatements(
    history_df: DataFrame, threshold_percent: int = ALERT_THRESHOLD_PERCENT
) -> DataFrame:
    """Return rows where a load filled or cleared a key's amount, or changed it by more than ``threshold_percent``."""
    old_sales = F.col("old_sales")
    new_sales = F.col("new_sales")
    tolerance = F.abs(old_sales) * threshold_percent
    change_type = (
        F.when(old_sales.isNull() & new_sales.isNotNull(), "filled")
        .when(old_sales.isNotNull() & new_sales.isNull(), "cleared")
        .when((new_sales - old_sales) * 100 > tolerance, "raised")
        .when((old_sales - new_sales) * 100 > tolerance, "lowered")
    )
    window = Window.partitionBy(*SALES_KEY).orderBy("loaded_at")
    return (
        history_df.withColumnRenamed("weekly_sales", "new_sales")
        .withColumns(
            {
                "old_sales": F.lag(new_sales).over(window),
                "reported_at": F.lag("loaded_at").over(window),
            }
        )
        .withColumn("kind", change_type)
        .where(F.col("reported_at").isNotNull() & F.col("kind").isNotNull())
        .drop("reported_at")
    )
