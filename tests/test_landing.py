"""Tests for ingesting landed CSV files into raw tables. The files are synthetic, with deliberately malformed lines."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.quality.landed_files import list_files
from tallyhouse.sources.landing import CSV_DIALECT, STORES_FILE, list_landed_files
from tallyhouse.streaming.ingest import LandingIngest
from tests.builders import (
    archived_file_rows,
    make_input_df,
    write_landing_files,
    load,
    collect_sorted,
)
from tests.compare import row_counts


def test_spreadsheet_export_fields_are_mapped_by_position(spark, tmp_path):
    lines = [
        "﻿Size,Type,Store",
        '1,"A, ""flagship""",1e3,extra',
        "2, b ",
        "",
        '"3","NA",NULL',
    ]
    (tmp_path / "stores.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "old_stores.csv").write_text("header\nnot,loaded,at all\n")

    stores = STORES_FILE.read(spark, str(tmp_path))

    expected = [(1, 'A, "flagship"', 1000), (2, " b ", None), (3, None, None)]
    assert collect_sorted(stores, *STORES_FILE.schema.names) == expected
    assert list_landed_files(spark, str(tmp_path)).count() == 2


@pytest.fixture
def awkward_landing(tmp_path) -> Path:
    content_by_sender = {
        "plain": "\n1,1,1/5/2024,1\n\n",
        "_x": "\ufeff\n2,1,1/5/2024,2,TRUE" + "," * 300_000,
        "a/.b,{c}/_d": "3,1,1/5/2024,3\n3,1,1/5/2024,3\n",
        "_sender=e": "  \n4,1,1/5/2024,4\n",
        "_temporary/0": "header\n5,1,1/5/20",
    }
    for sender, content in content_by_sender.items():
        (tmp_path / "landing" / sender).mkdir(parents=True)
        (tmp_path / "landing" / sender / "department.csv").write_text(
            content, encoding="utf-8"
        )
    return tmp_path / "landing"


def test_streamed_lines_are_loaded_or_quarantined(spark, awkward_landing, tmp_path):
    ingest = LandingIngest(spark, str(awkward_landing), str(tmp_path / "stream"))
    ingest.start().awaitTermination()
    late_upload_dir = Path(
        write_landing_files(awkward_landing / "_late", sales=["   ", "6,1,1/5/2024,6"])
    )
    os.utime(late_upload_dir / "department.csv", (1e9, 1e9))
    ingest.start().awaitTermination()

    assert collect_sorted(ingest.read(), "store_id") == [(1,), (2,), (3,), (4,), (6,)]
    assert collect_sorted(ingest.read_quarantine(), "text.store_id") == [("   ",)]


def test_file_read_in_multiple_splits_skips_only_the_header(
    large_scale_spark, tmp_path
):
    large_scale_spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    large_scale_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    upload_dir = write_landing_files(
        tmp_path / "upload", stores=[f"{store_id},A,1" for store_id in range(100)]
    )
    assert collect_sorted(
        STORES_FILE.read(large_scale_spark, upload_dir), "store_id"
    ) == [(store_id,) for store_id in range(100)]


def test_stream_does_not_launch_one_task_per_sender(spark, tmp_path):
    session = spark.newSession()
    num_senders = 2 * spark.sparkContext.defaultParallelism + 2
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 1)
    for sender in range(num_senders):
        write_landing_files(
            tmp_path / "landing" / str(sender), sales=[f"{sender},1,1/5/2024,1"]
        )
    ingest = LandingIngest(session, str(tmp_path / "landing"), str(tmp_path / "stream"))

    with row_counts(session) as metrics:
        ingest.start().awaitTermination()
        assert ingest.read().count() == num_senders

    assert metrics["most_tasks"] < num_senders


def test_splitting_unquoted_lines_matches_csv_parser(spark):
    raw_lines = [
        " ",
        ",",
        ",,,,,",
        "#1,A",
        " 1 , ,2 ",
        "1,\\,NULL,4,5",
        "1,'A,B'",
        "1,A,",
    ]
    parsed_df = STORES_FILE.parse_lines(
        make_input_df(
            spark,
            "landing_lines",
            archived_file_rows(load(1), "a", "stores.csv", raw_lines, 2),
        )
    )
    csv_fields = F.from_csv(
        "line_text",
        "store_id string, store_type string, store_size string",
        CSV_DIALECT,
    )
    assert [
        actual == expected
        for actual, expected in parsed_df.select("text", csv_fields).collect()
    ] == [True] * len(raw_lines)
