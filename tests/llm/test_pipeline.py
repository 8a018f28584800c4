"""Per-stage and end-to-end tests for the corpus pipeline. All documents are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.session import CHECKPOINT_SETTING
from tests.llm.corpus import (
    replace_random_words,
    junk,
    edge_case_rows,
    prose,
    max_text_by_id,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.PIPELINE_STAGES)

RNG = random.Random(7)
ITEM, PASSAGE = prose(RNG, 30), prose(RNG, 60)
CLEAN_DOCS = {doc_id: prose(RNG, 120) for doc_id in range(100)}
JUNK_DOCS = {doc_id: junk(RNG, 80) for doc_id in range(100, 140)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(RNG, CLEAN_DOCS[2], 1)}
UNIQUE_PASSAGES = {300: prose(RNG, 70), 301: prose(RNG, 70)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{PASSAGE}\n{text}" for doc_id, text in UNIQUE_PASSAGES.items()
}
SHARED_PASSAGE_ONLY_DOCS = {302: PASSAGE}
CONTAMINATED_DOCS = {400: f"{prose(RNG, 70)} {ITEM}"}
ALL_DOCS = (
    CLEAN_DOCS
    | JUNK_DOCS
    | DUPLICATE_DOCS
    | SHARED_PASSAGE_DOCS
    | SHARED_PASSAGE_ONLY_DOCS
    | CONTAMINATED_DOCS
)


def make_documents_df(spark, rows):
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | JUNK_DOCS
        if doc_id % 4
    ]
    make_documents_df(spark, ALL_DOCS.items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, data_dir):
    trimmed_docs = SHARED_PASSAGE_DOCS | {301: UNIQUE_PASSAGES[301]}
    expected_by_stage = {
        "quality_rules": CLEAN_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | SHARED_PASSAGE_ONLY_DOCS
        | CONTAMINATED_DOCS,
        "jaccard_join": CLEAN_DOCS
        | SHARED_PASSAGE_DOCS
        | SHARED_PASSAGE_ONLY_DOCS
        | CONTAMINATED_DOCS,
        "substring_dedup": CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        "decontamination": CLEAN_DOCS | trimmed_docs,
    }
    docs = make_documents_df(spark, ALL_DOCS.items())
    for name, expected_docs in expected_by_stage.items():
        result = STAGES[name](spark, docs, data_dir)
        docs = make_documents_df(spark, expected_docs.items())
        assert result.dtypes == docs.dtypes and sorted(result.collect()) == sorted(
            docs.collect()
        ), name


def test_pipeline_packs_retained_docs_and_cleans_up_intermediate_checkpoints(
    spark, data_dir
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {*CLEAN_DOCS, *SHARED_PASSAGE_DOCS}
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) <= 3


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        (
            "quality_rules",
            [None, -(2**63), 2**63 - 1, 9009, 9010, 9012, 9012, 9013, 9013],
        ),
        (
            "jaccard_join",
            max_text_by_id(edge_case_rows()).keys() - {2**63 - 1, 9005, 9010},
        ),
        (
            "substring_dedup",
            max_text_by_id(edge_case_rows()).keys() - {2**63 - 1, 9010},
        ),
        ("decontamination", [doc_id for doc_id, _ in edge_case_rows()]),
        ("packing", max_text_by_id(edge_case_rows())),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, data_dir, name, kept_ids):
    result = STAGES[name](
        spark,
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())),
        data_dir,
    )
    rows = (result.where("start = 0") if name == "packing" else result).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, kept_ids))
    assert name == "packing" or result.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
    assert STAGES[name](spark, make_documents_df(spark, []), data_dir).isEmpty()
