"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, islice

import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import scratch_tables
from tallyhouse.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.compare import row_counts
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    make_corpus_df,
    lowered,
    edge_case_rows,
    prose,
    rows_with_duplicates,
    max_text_by_id,
    with_conflicting_columns,
    words_of,
)


def brute_force_jaccard_join(rows, width: int, threshold: str) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in max_text_by_id(rows).items():
        words = words_of(lowered(text))
        shingles[doc_id] = {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        } - {()}
    component_ids, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and Fraction(
            overlap, len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ) >= Fraction(threshold):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], n_links[doc_id])
        for doc_id in shingles
    }


def clustered_rows():
    """Generate a large near-duplicate cluster, numbered template texts, a chain of edits and many exact duplicates."""
    rng = random.Random(3)
    base = prose(rng, 120)
    template = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(60)]
        + chain
        + [base] * 40
    )
    texts += [
        f"{template} no{i} " + f"x{i} y{i} z{i} w{i}" * (i % 2) for i in range(20)
    ]
    return list(zip(rng.sample(range(1000, 2000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(3, "0.9", 8), (5, "0.8", 256), (1, "0.5", 32)],
)
def test_components_and_links_match_brute_force(
    large_scale_spark, width, threshold, block_sets
):
    rows = rows_with_duplicates() + clustered_rows() + edge_case_rows()
    docs = with_conflicting_columns(make_corpus_df(large_scale_spark, rows))
    settings = dict(
        shingle_words=width, threshold=float(threshold), block_sets=block_sets
    )
    expected = brute_force_jaccard_join(rows, width, threshold)
    result = find_jaccard_components(docs, shard_bytes=20_000, **settings)
    assert collect_by_id(result, "n_shingles", "component_id", "n_links") == expected
    assert collect_by_id(drop_near_duplicates(docs, **settings)).keys() == {
        root for _, root, _ in expected.values()
    }


def test_deduplicating_large_cluster_avoids_quadratic_shuffle(large_scale_spark):
    spark = large_scale_spark
    words = prose(random.Random(0), 300).split()

    def count_shuffled_rows(n_docs: int) -> int:
        edit_positions = islice(combinations(range(len(words)), 2), 0, None, 25)
        texts = [
            " ".join(word + "!" * (pos in pair) for pos, word in enumerate(words))
            for pair in islice(edit_positions, n_docs)
        ]
        with row_counts(spark) as metrics:
            assert collect_by_id(
                drop_near_duplicates(
                    make_corpus_df(spark, list(enumerate(texts))), block_sets=4
                )
            ) == {0: ()}
        return metrics["shuffled"]

    assert count_shuffled_rows(1600) < 6 * count_shuffled_rows(400)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        shingle_words=1,
        threshold=0.9,
    )
    assert collect_by_id(deduplicated_df, "cell") == dict.fromkeys(
        [1, 3, 4], ("extra",)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_empty_input_and_empty_documents(spark, rows):
    result = find_jaccard_components(make_corpus_df(spark, rows))
    assert collect_by_id(result, "n_shingles", "component_id", "n_links") == {
        doc_id: (0, doc_id, 0) for doc_id, _ in rows
    }


def test_connected_components_labels_paths_and_hubs_with_min_id(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 700),
    ]
    with scratch_tables(spark) as store:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
