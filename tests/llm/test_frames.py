"""Tests for deduplicating by document id and materialising intermediate results."""

from __future__ import annotations

import pytest

from tallyhouse.llm.frames import deduplicate_by_doc_id, materialise

SCHEMA = "doc_id long, text string, source string, `tags.v1` map<string, int>"
ROWS = [
    (1, "same", "books", {"year": 1}),
    (1, "same", "web", {"year": 1}),
    (1, "same", "web", {"year": 2}),
    (1, "less", "wiki", None),
    (2, None, "books", None),
    (2, None, "web", None),
    (None, "no id", "web", None),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[::-1]], ids=["forward", "backward"])
def test_deduplication_is_independent_of_input_order(spark, rows):
    deduplicated_df = deduplicate_by_doc_id(
        spark.createDataFrame(rows, SCHEMA).coalesce(1)
    ).orderBy("doc_id")
    assert list(map(tuple, deduplicated_df.collect())) == [
        (1, "same", "web", {"year": 2}),
        (2, None, "web", None),
    ]


def test_materialise_supports_brackets_in_shared_folder_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.session.shared_folder", lambda _: str(tmp_path / "shared[1]")
    )
    assert materialise(spark.range(4)).count() == 4
