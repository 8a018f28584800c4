"""Tests for streaming jobs with irregular batches and crashes between the table write and the checkpoint commit."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.definitions import load_definition
from tallyhouse.functions.dates import format_time_label
from tallyhouse.sources.loads import INPUT_TABLES
from tallyhouse.streaming.amounts import RestatementAlertStream, SalesTrendStream
from tallyhouse.streaming.base import TableStream, read_inbox
from tallyhouse.streaming.enrich import EnrichedSalesStream, union_streams
from tallyhouse.streaming.gold import FactStream, StoreDimensionStream
from tallyhouse.streaming.ingest import LandingIngest
from tests.builders import (
    make_arrow_table,
    economics_row,
    make_input_df,
    write_landing_files,
    store_row,
    load,
    make_large_sales_df,
    collect_sorted,
    sales_row,
    week,
    write_data_folder,
)
from tests.compare import assert_same_rows, row_counts, run_sql
from tests.random_loads import LOAD_TIMES, of_loads, random_sales

NULL_KEY_SALES = [
    sales_row(None, 1, week(0), 5, LOAD_TIMES[0]),
    sales_row(1, 9, None, 6, LOAD_TIMES[-1]),
]
SALES = sorted(
    [*random_sales(seed=5), *NULL_KEY_SALES], key=lambda row: row["loaded_at"]
)
SHUFFLED_SALES = random.Random(6).sample(SALES, len(SALES))
ECONOMICS = [
    economics_row(store, week(0), load_time, cpi=cpi)
    for load_time in LOAD_TIMES
    for cpi in (1, load_time.day // 2, 1)
    for store in (1, 2)
]
STORES = [
    store_row(store, f"type {load_time.day}", 10, load_time)
    for load_time in LOAD_TIMES[:-1]
    for store in (1, 3)
]


class Inboxes:
    """Manage a streaming source directory for each input table."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.delivered = defaultdict(int)

    def stream(self, table: str = "dept_sales") -> DataFrame:
        (self.root / table).mkdir(exist_ok=True)
        return read_inbox(self.spark, str(self.root / table), INPUT_TABLES[table])

    def deliver(self, rows: list[dict], table: str = "dept_sales") -> None:
        self.delivered[table] += 1
        pq.write_table(
            make_arrow_table(table, rows),
            self.root / table / f"{self.delivered[table]}.parquet",
        )


@pytest.fixture
def inboxes(spark, tmp_path) -> Inboxes:
    return Inboxes(spark, tmp_path)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    tables = {"dept_sales": SALES, "store_economics": ECONOMICS, "store_master": STORES}
    data_dir = write_data_folder(tmp_path_factory.mktemp("at_rest"), tables)
    return lambda job_name: run_sql(data_dir, load_definition(job_name))


def run_and_crash_before_checkpoint(job: TableStream, stream_df: DataFrame) -> None:
    """Crash after writing a batch but before the checkpoint commit, so the next run replays that batch."""

    def process_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        type(job).process(job, batch_df, batch_id)
        raise ConnectionError("the application was lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="application was lost"
    ):
        patch.setattr(job, "process", process_and_fail)
        job.start(stream_df).awaitTermination()


def replay(
    job: TableStream,
    inboxes: Inboxes,
    first_batch: list[dict],
    second_batch: list[dict],
    third_batch: list[dict],
) -> DataFrame:
    stream_df = inboxes.stream()
    inboxes.deliver(first_batch)
    job.start(stream_df).awaitTermination()
    inboxes.deliver(second_batch)
    run_and_crash_before_checkpoint(job, stream_df)
    inboxes.deliver(third_batch)
    job.start(stream_df).awaitTermination()
    return job.read()


def complete_load_batches() -> list[list[dict]]:
    return [
        of_loads(SALES, load_times)
        for load_times in (LOAD_TIMES[:1], LOAD_TIMES[1:4], LOAD_TIMES[4:])
    ]


def overlapping_batches() -> list[list[dict]]:
    return [SHUFFLED_SALES[:20], SHUFFLED_SALES[10:140], SHUFFLED_SALES[130:]]


def test_fact_stream_is_idempotent_and_fails_on_out_of_order_load(
    spark, inboxes, folder, expected
):
    job = FactStream(
        spark,
        folder,
        make_input_df(spark, "store_economics", ECONOMICS),
        make_input_df(spark, "store_master", STORES),
    )

    assert_same_rows(
        replay(job, inboxes, *complete_load_batches()),
        expected("stream_snapshot_merge"),
    )
    assert job.rejects.read().count() == len(NULL_KEY_SALES)

    inboxes.deliver(of_loads(SALES, LOAD_TIMES[1:2]))
    with pytest.raises(StreamingQueryException, match="isn't later"):
        job.start(inboxes.stream()).awaitTermination()


def test_store_dimension_stream_handles_out_of_order_rows(
    spark, inboxes, folder, expected
):
    job = StoreDimensionStream(
        spark, folder, make_input_df(spark, "store_master", STORES)
    )
    assert_same_rows(
        replay(job, inboxes, *overlapping_batches()),
        expected("stream_store_dim_upsert"),
    )


def test_trend_stream_handles_out_of_order_rows_across_compactions(
    spark, inboxes, folder, expected
):
    job = SalesTrendStream(spark, folder)
    job.ledger.max_entries = 1
    assert_same_rows(
        replay(job, inboxes, *overlapping_batches()), expected("stream_sales_trend")
    )
    assert {
        len(entries) for entries in job.ledger.table.current().partitions.values()
    } == {1}


@pytest.mark.parametrize("max_entries", [1, 100])
def test_alerts_are_emitted_exactly_once(spark, inboxes, folder, expected, max_entries):
    job = RestatementAlertStream(spark, folder)
    job.ledger.max_entries = max_entries
    assert_same_rows(
        replay(job, inboxes, *complete_load_batches()),
        expected("stream_restatement_alerts"),
    )


def test_join_waits_for_lagging_stream(spark, inboxes, folder, expected):
    job = EnrichedSalesStream(spark, folder)
    stream_df = union_streams(inboxes.stream(), inboxes.stream("store_economics"))

    inboxes.deliver(SALES[:75])
    inboxes.deliver(ECONOMICS[:1], "store_economics")
    job.start(stream_df).awaitTermination()
    assert job.read().where("NOT matched").isEmpty()
    inboxes.deliver(ECONOMICS[1:27], "store_economics")
    run_and_crash_before_checkpoint(job, stream_df)
    inboxes.deliver(SALES[75:])
    inboxes.deliver(ECONOMICS[27:], "store_economics")
    job.start(stream_df).awaitTermination()
    job.close()

    assert_same_rows(job.read(), expected("stream_sales_economics_join"))
    assert all(not table.current().partitions for table in job.pending.values())

    inboxes.deliver([sales_row(7, 7, week(0), 1, LOAD_TIMES[-1])])
    run_and_crash_before_checkpoint(job, stream_df)
    job.start(stream_df).awaitTermination()
    assert collect_sorted(job.rejects["sales"].read(), "store_id") == [(7,)]


@pytest.mark.parametrize(
    "job_class", [SalesTrendStream, RestatementAlertStream, StoreDimensionStream]
)
def test_small_batch_writes_and_shuffles_few_rows_with_large_state(
    large_scale_spark, folder, job_class
):
    spark = large_scale_spark
    static_dfs = (
        [make_input_df(spark, "store_master", STORES)]
        if job_class is StoreDimensionStream
        else []
    )
    job = job_class(spark, folder, *static_dfs)
    job.process(make_large_sales_df(spark, load(1)), 0)

    with row_counts(spark) as metrics:
        job.process(
            make_large_sales_df(spark, load(2), amount=2, step=111).where(
                "store_id = 0"
            ),
            1,
        )

    assert 0 < metrics["written"] < 200 and metrics["shuffled"] < 400


def test_join_does_not_reprocess_all_earlier_batches_of_same_load(
    large_scale_spark, folder
):
    spark = large_scale_spark
    job = EnrichedSalesStream(large_scale_spark, folder)
    job.process(
        union_streams(
            make_large_sales_df(spark, load(1)),
            make_input_df(spark, "store_economics", [economics_row(0, week(0))]),
        ),
        0,
    )
    sales = [sales_row(0, 99, week(0), 1), sales_row(0, 1, week(0), 1)]
    economics = [economics_row(0, week(1))]

    with row_counts(spark) as metrics:
        job.process(
            union_streams(
                make_input_df(spark, "dept_sales", sales),
                make_input_df(spark, "store_economics", economics),
            ),
            1,
        )

    assert metrics["written"] == 2 + 21 and metrics["shuffled"] < 100
    assert job.read().count() == 20 + 21


def test_landing_ingest_loads_each_file_once_and_quarantines_invalid_rows(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "landing"
    # Synthetic files with one intentionally malformed line.
    for upload_time, lines in {
        load(2): ["1,1,1/5/2024,1", "1,1,1/5/2024,one"],
        load(1): ["2,1,1/5/2024,2"] * 2,
    }.items():
        write_landing_files(
            landing_dir / f"upload={format_time_label(upload_time)}" / "north",
            sales=lines,
            stores=["9,A,1"],
        )
        ingest = LandingIngest(spark, str(landing_dir), folder)
        ingest.start().awaitTermination()

    assert collect_sorted(ingest.read(), "store_id", "uploaded_at") == [
        (1, load(2)),
        (2, load(1)),
        (2, load(1)),
    ]
    assert collect_sorted(ingest.read_quarantine().selectExpr("inline(failures)")) == [
        ("weekly_sales", "one", "not_a_number")
    ]
