"""Property-based tests comparing the task-local algorithms with naive reference implementations."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    decode_varints,
    encode_varints,
    lengths_to_offsets,
    sort_with_indices,
)
from tallyhouse.llm.divide_skip import InvertedIndex, merge_skip
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tallyhouse.llm.texts import Texts

thorough_settings = settings(max_examples=150, deadline=None, database=None)
naturals = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))
repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"a" * 11]), max_size=40
).map(b"".join)
small_sets = st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=1, max_size=12)


@thorough_settings
@given(naturals)
def test_varints_round_trip(values):
    data, offsets = encode_varints(np.array(values, np.int64))
    assert decode_varints(data).tolist() == values
    assert (
        decode_varints(data[offsets[len(values) // 2] :]).tolist()
        == values[len(values) // 2 :]
    )


@thorough_settings
@given(naturals)
def test_sorting_is_stable_for_narrow_and_wide_keys(values):
    sorted_values, indices = sort_with_indices(np.array(values, np.int64))
    assert list(zip(sorted_values.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@thorough_settings
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "é", " ", "\n", "\x00", "b" * 31])).map(
            "".join
        )
    )
)
def test_word_tokenization_and_hashing(texts):
    words = Texts.of(pa.array(["before", *texts], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    tokens = words.spelled().to_arrow().to_pylist()
    assert (tokens, words.counts().tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@thorough_settings
@given(repetitive_bytes)
def test_suffix_array_sorts_all_suffixes(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@thorough_settings
@given(repetitive_bytes, st.integers(1, 40))
def test_lcp_array_of_depth_limited_suffix_array(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


@thorough_settings
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.integers(1, 4),
    st.randoms(use_true_random=False),
)
def test_fm_index_locates_every_occurrence(text, length, rng):
    patterns = [rng.choices(text, k=length) for _ in range(5)]
    pattern_indices, starts = FMIndex(np.array(text)).find(np.array(patterns))
    expected = [
        (i, pos)
        for i in range(5)
        for pos in range(len(text))
        if text[pos : pos + length] == patterns[i]
    ]
    assert sorted(zip(pattern_indices.tolist(), starts.tolist())) == expected


@thorough_settings
@given(small_sets, st.integers(1, 8))
def test_merge_skip_finds_all_values_meeting_min_count(posting_lists, min_count):
    postings = [value for values in posting_lists for value in sorted(values)]
    actual = merge_skip(
        postings, lengths_to_offsets(list(map(len, posting_lists))).tolist(), min_count
    )
    assert list(actual) == sorted(
        pair for pair in Counter(postings).items() if pair[1] >= min_count
    )


@thorough_settings
@given(small_sets, st.sets(st.integers(0, 20), min_size=1), st.integers(1, 10))
def test_inverted_index_finds_eligible_sets_meeting_min_overlap(
    sets, query, min_overlap
):
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(list(map(len, sets))),
    )
    set_ids, overlaps = index.search(
        np.array(sorted(query)), min_overlap, np.arange(len(sets)) != 1
    )
    expected_overlaps = (len(tokens & query) for tokens in sets)
    expected = [
        (set_id, count)
        for set_id, count in enumerate(expected_overlaps)
        if set_id != 1 and count >= min_overlap
    ]
    assert list(zip(set_ids.tolist(), overlaps.tolist())) == expected
