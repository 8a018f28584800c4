"""Folder names are treated literally, even where Spark's readers would interpret them as glob patterns."""

from __future__ import annotations
from decimal import Decimal
from pathlib import Path
from tallyhouse.session import materialized
from tallyhouse.sources.landing import SALES_FILE, list_landed_files
from tallyhouse.streaming.base import read_inbox, start_query
from tallyhouse.streaming.ingest import LandingIngest


def write_landing_folder(folder: Path, amount: int) -> str:
    folder.mkdir()
    (folder / "stores.csv").write_text("header\n1,A,100\n")
    (folder / "department.csv").write_text(f"header\n1,1,1/5/2024,{amount},FALSE\n")
    (folder / "fact.csv").write_text("header\n1,1/5/2024,40\n")
    return str(folder)


def test_batch_read_does_not_expand_upload_path_as_glob(spark, tmp_path):
    write_landing_folder(tmp_path / "week2", 99)
    upload_dir = write_landing_folder(tmp_path / "week[2]", 10)
    assert [
        row.weekly_sales for row in SALES_FILE.read(spark, upload_dir).collect()
    ] == [Decimal(10)]
    file_paths = [
        row.file_path for row in list_landed_files(spark, upload_dir).collect()
    ]
    assert len(file_paths) == 3 and not any("/week2/" in path for path in file_paths)


def test_stream_does_not_expand_landing_path_as_glob(spark, tmp_path):
    write_landing_folder(tmp_path / "week2", 99)
    ingest = LandingIngest(
        spark, write_landing_folder(tmp_path / "week[2]", 10), str(tmp_path / "stream")
    )
    ingest.start().awaitTermination()
    assert [row.weekly_sales for row in ingest.read().collect()] == [Decimal(10)]


def test_read_inbox_does_not_expand_path_as_glob(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "inbox[1]" / "first"))
    spark.range(5).write.parquet(str(tmp_path / "inbox1" / "first"))
    counts = []
    stream = read_inbox(spark, str(tmp_path / "inbox[1]"), spark.range(0).schema)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: counts.append(batch_df.count())
    )
    start_query(writer, str(tmp_path / "stream"), None).awaitTermination()
    assert counts == [1]


def test_shared_folder_name_may_contain_brackets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.session.shared_folder", lambda _: str(tmp_path / "shared[1]")
    )
    assert (
        materialized(spark.range(4).selectExpr("id", "id % 2 AS half"), "half")
        .where("half = 1")
        .count()
        == 2
    )
