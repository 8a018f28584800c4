"""Test that sequence packing round-trips token IDs, fills sequences and balances attention cost."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.jobs import resolve_tokenizer_path
from tallyhouse.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from tallyhouse.llm.texts import Texts
from tests.llm.corpus import (
    make_corpus_df,
    edge_case_rows,
    rows_with_duplicates,
    max_text_by_id,
    with_conflicting_columns,
)

EDGE_CASE_TEXT = "ΟΔΟΣ Σ İI e\u0301 \u0301x it's 'll <|endoftext|>a<|startoftext|> 12,5\u0085b\x1cc\u2028d 漢字"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_reconstruct_every_document(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = rows_with_duplicates() + edge_case_rows() + [(-5, EDGE_CASE_TEXT)]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    pieces = pack_documents(
        docs, tokenizer_path, end_id=2, capacity=256, pool_bytes=100_000
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(token_ids_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in max_text_by_id(rows).items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) == 256
        and 256 * len(sequence_lengths) - sum(sequence_lengths.values()) < 4 * 256
    )


def test_token_ids_are_unchanged_when_cache_fills_up(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_TOKENS", 500)
    encoder = tokens.CachingTokenizer(resolve_tokenizer_path())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    assert encoder.by_word
    for _, text in [(0, ""), *rows_with_duplicates(n_docs=40)]:
        assert (
            encoder.encode(Texts.of(pa.array([text])))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_token_ids_match_reference_when_normalisation_resizes_or_drops_words():
    rng = random.Random(0)
    encoder = tokens.CachingTokenizer(resolve_tokenizer_path())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    alphabet = [
        *"aeJ1'.İΣ漢😀   \u0301\u0323\u030c\u0344\u0958\u0f73\u1100\u1161\u11a8\u212b\u2000\u00a0",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(2000)]
    token_ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [tokenizer.encode(text).ids for text in texts]


def test_assigns_each_document_to_lowest_cost_sequence_with_capacity():
    # After assigning lengths 6 and then 4 + 3, the second sequence has more tokens but a lower cost (25 vs. 36).
    pieces = assign_to_sequences(
        [3, 6, 2, 4, 2], 10, AttentionCost(linear=0, quadratic=1)
    )
    assert list(pieces) == [
        (1, 0, 6, 0, 0),
        (3, 0, 4, 1, 0),
        (0, 0, 3, 1, 4),
        (2, 0, 2, 1, 7),
        (4, 0, 2, 0, 6),
    ]


def test_costs_are_more_balanced_than_sequential_packing():
    rng, cost = random.Random(0), AttentionCost()
    doc_lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 1500) for _ in range(3000)]
    _, _, piece_lengths, sequence_ids, _ = np.array(
        list(assign_to_sequences(doc_lengths, 4096, cost))
    ).T
    boundaries = np.union1d(
        np.cumsum(doc_lengths), np.arange(0, sum(doc_lengths), 4096)
    )
    sequential_costs = np.bincount(boundaries[:-1] // 4096, cost(np.diff(boundaries)))[
        :-1
    ]
    assert (
        np.bincount(sequence_ids, cost(piece_lengths)).std()
        < sequential_costs.std() / 2
    )


def test_sequences_are_padded_and_independent_of_partitioning(spark):
    def collect_sequences(n_partitions: int) -> list:
        docs = make_corpus_df(spark, rows_with_duplicates(n_docs=40), n_partitions)
        pieces = pack_documents(
            docs, resolve_tokenizer_path(), end_id=2, capacity=512, pool_bytes=8000
        )
        return sorted(assemble_sequences(pieces, pad_id=49407, capacity=512).collect())

    sequences = collect_sequences(1)
    assert sequences == collect_sequences(5)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4")
        unpadded_length = sum(row.piece_lengths)
        assert (
            len(token_ids) == 512
            and 49407 not in token_ids[:unpadded_length]
            and set(token_ids[unpadded_length:]) <= {49407}
        )


def test_handles_empty_table(spark):
    assert pack_documents(
        make_corpus_df(spark, []), resolve_tokenizer_path(), end_id=2
    ).isEmpty()
