"""Test the corpus jobs on the sample tables against their SQL definitions and the labels."""

from __future__ import annotations

import shutil
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import main
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, max_text_by_id

JOBS_BY_SQL_DEFINITION = {
    "text_measures": jobs.quality_verdicts,
    "unigram_scores": jobs.language_model_scores,
    "repeated_bytes": jobs.repeated_bytes,
    "url_rule_matches": jobs.url_verdicts,
    "near_copy_groups": jobs.near_copy_groups,
    "benchmark_overlap": jobs.benchmark_overlap,
    "repeated_passages": jobs.repeated_passages,
}


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case documents and CRC32 checksums of the IDs, which DuckDB can't compute."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_docs = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_case_docs = [
        dict(doc_id=doc_id, text=text)
        for doc_id, text in max_text_by_id(edge_case_rows()).items()
        if len(text or "") < 9000
    ]
    documents = pa.concat_tables(
        [sample_docs, pa.Table.from_pylist(edge_case_docs, sample_docs.schema)]
    )
    doc_ids = documents["doc_id"].to_pylist()
    pq.write_table(documents, corpus_dir / "documents.parquet")
    checksums = pa.table({"doc_id": doc_ids, "crc32": list(map(checksum, doc_ids))})
    pq.write_table(checksums, corpus_dir / "id_checksums.parquet")
    for table in ("labels", "benchmark", "pages"):
        shutil.copy(f"{sample_dir}/{table}.parquet", corpus_dir)
    return str(corpus_dir)


@pytest.mark.parametrize("name", JOBS_BY_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "id_checksums"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_definition(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(
        JOBS_BY_SQL_DEFINITION[name](spark, data_dir).select(expected.column_names),
        expected,
    )


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(["benchmark_overlap", sample_dir, str(tmp_path / "result")], spark)
    assert_same_rows(
        jobs.benchmark_overlap(spark, sample_dir), pq.read_table(tmp_path / "result")
    )


def test_quality_scores_are_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    flipped_labels = [
        row | {"quality": row["quality"] ^ (checksum(row["doc_id"]) % 5 == 0)}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = jobs.quality_scores(spark, sample_dir)

    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores.toArrow())
    held_out = scores.where("held_out").join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert held_out.agg(F.avg(F.expr("int(predicted = quality)"))).first()[0] >= 0.9


def test_packing_and_chat_formatting_preserve_all_input(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).toPandas()
    assert (
        pieces.doc_id.nunique()
        == jobs.read_table(spark, sample_dir, "documents").count()
    )
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 4096)

    rendered = "".join(
        row.text for row in jobs.chat_transcripts(spark, sample_dir).collect()
    )
    assert all(
        turn.text in rendered
        for turn in jobs.read_table(spark, sample_dir, "conversations")
        .dropna()
        .collect()
    )
