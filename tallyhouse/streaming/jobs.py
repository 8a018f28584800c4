"""Streaming jobs over a data folder.

Each job replays the folder's loads or uploads as two batches of files. The query stops after the first batch and
resumes from its checkpoint for the second, as a scheduled run would.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.schemas import ECONOMICS_LOADS, SALES_LOADS
from tallyhouse.session import create_work_folder
from tallyhouse.sources.archive import restore_uploads
from tallyhouse.sources.landing import SALES_FILE
from tallyhouse.sources.loads import (
    read_economics,
    read_landing_lines,
    read_sales,
    read_stores,
    get_run_times,
)
from tallyhouse.streaming.amounts import RestatementAlertStream, SalesTrendStream
from tallyhouse.streaming.base import TableStream, read_inbox
from tallyhouse.streaming.enrich import EnrichedSalesStream, union_streams
from tallyhouse.streaming.gold import FactStream, StoreDimensionStream
from tallyhouse.streaming.ingest import LandingIngest


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales CSV files as they land, appending typed rows exactly once and quarantining invalid lines.

    Returns one row per valid data line. Unlike in a refresh, an invalid line doesn't block the rest of its upload.
    """
    lines = read_landing_lines(spark, data_dir)
    landing_root = create_work_folder(spark, "landing")
    ingest = LandingIngest(spark, landing_root, create_work_folder(spark, "ingest"))
    for batch_filter in _build_time_split_filters(lines, "uploaded_at"):
        restore_uploads(lines.where(batch_filter), landing_root, [SALES_FILE])
        ingest.start().awaitTermination()
    return ingest.read()


def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sales loads into the versioned fact table as they arrive.

    Loads must arrive complete and in order. Returns one row per version; rows with a null key column go to a
    reject table.
    """
    job = FactStream(
        spark,
        create_work_folder(spark, "fact"),
        read_economics(spark, data_dir),
        read_stores(spark, data_dir),
    )
    return _replay_sales(job, data_dir)


def stream_store_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the store dimension from an out-of-order sales stream.

    A late-arriving row can backdate ``insert_date``, but never overwrites newer attributes.
    """
    job = StoreDimensionStream(
        spark, create_work_folder(spark, "store_dim"), read_stores(spark, data_dir)
    )
    return _replay_sales(job, data_dir, newest_first=True)


def stream_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's sales time series, replacing earlier amounts with their corrections.

    Returns one row per date. Tolerates out-of-order and duplicate rows.
    """
    return _replay_sales(
        SalesTrendStream(spark, create_work_folder(spark, "trend")), data_dir
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a load changes a reported amount by more than ten percent.

    Returns one row per affected key and load, including changes to or from null. Loads must arrive complete and
    in order.
    """
    return _replay_sales(
        RestatementAlertStream(spark, create_work_folder(spark, "alerts")), data_dir
    )


def stream_sales_economics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join a sales stream to an economics stream, dropping duplicate rows.

    Rows only match within the same load. Either stream may run ahead of the other.
    """
    sales = read_sales(spark, data_dir)
    economics = read_economics(spark, data_dir)
    sales_inbox = create_work_folder(spark, "sales_inbox")
    economics_inbox = create_work_folder(spark, "economics_inbox")
    stream = union_streams(
        read_inbox(spark, sales_inbox, SALES_LOADS),
        read_inbox(spark, economics_inbox, ECONOMICS_LOADS),
    )
    job = EnrichedSalesStream(spark, create_work_folder(spark, "enriched_sales"))
    for batch_filter in _build_time_split_filters(sales):
        _write_to_inbox(sales.where(batch_filter), sales_inbox)
        _write_to_inbox(economics.where(batch_filter), economics_inbox)
        job.start(stream).awaitTermination()
    job.close()
    return job.read()


def _replay_sales(
    job: TableStream, data_dir: str, *, newest_first: bool = False
) -> DataFrame:
    sales = read_sales(job.spark, data_dir)
    inbox = create_work_folder(job.spark, "sales_inbox")
    batch_filters = _build_time_split_filters(sales)
    for batch_filter in reversed(batch_filters) if newest_first else batch_filters:
        _write_to_inbox(sales.where(batch_filter), inbox)
        job.start(read_inbox(job.spark, inbox, SALES_LOADS)).awaitTermination()
    return job.read()


def _build_time_split_filters(rows: DataFrame, time: str = "loaded_at") -> list[Column]:
    """Return two filters that split the rows at the median run timestamp, earlier half first."""
    run_times = get_run_times(rows, time) or [datetime.min]
    is_older = F.col(time) < timestamp_literal(run_times[len(run_times) // 2])
    return [is_older, ~is_older]


def _write_to_inbox(rows: DataFrame, inbox: str) -> None:
    rows.write.mode("append").parquet(inbox)
