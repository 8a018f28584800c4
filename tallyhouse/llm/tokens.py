"""Encode text blocks as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.texts import Texts

BLOCK_BYTES = 3 << 19
MEMO_TOKENS = 1 << 23
WORDS_PER_CALL = 32
SPACING_PROBE = " It's  12\tsmall,\nodd \r\n\nwords\v- of\fa   text. "


class CachingTokenizer:
    """A tokenizer that caches token ids per word.

    Many tokenizers discard whitespace and encode words independently. For those, each word is encoded once and then
    looked up by its 64-bit fingerprint, which is several times faster. Other tokenizers encode whole texts. With a
    shared instance, each Python worker reuses its cache across tasks. The cache resets once it exceeds ``MEMO_TOKENS``.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = SPACING_PROBE.encode()
        self.by_word = np.array_equal(
            self._encode([probe])[0], self._encode(probe.split())[0]
        )
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        encoded_blocks = [
            self._encode_block(block) for _, block in texts.blocks(BLOCK_BYTES)
        ]
        lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded_blocks])
        return np.concatenate(
            [ids for ids, _ in encoded_blocks], dtype=np.uint32
        ), lengths_to_offsets(lengths)

    def _encode_block(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            return self._encode(texts.slices(texts.offsets[:-1], texts.offsets[1:]))
        if len(self._ids) > MEMO_TOKENS:
            self._forget()
        words = texts.words()
        codes, fingerprints = pd.factorize(words.hashes(), sort=True)
        positions = np.searchsorted(self._fingerprints, fingerprints)
        is_cached = positions < len(self._fingerprints)
        is_cached[is_cached] = (
            self._fingerprints[positions[is_cached]] == fingerprints[is_cached]
        )
        misses = np.flatnonzero(~is_cached)

        word_idx = np.empty(len(fingerprints), np.int64)
        word_idx[codes] = np.arange(len(codes))
        entries = np.empty(len(fingerprints), np.int32)
        entries[is_cached] = self._entries[positions[is_cached]]
        entries[misses] = self._append(
            texts.slices(words.starts[word_idx[misses]], words.ends[word_idx[misses]])
        )
        self._fingerprints = np.insert(
            self._fingerprints, positions[misses], fingerprints[misses]
        )
        self._entries = np.insert(self._entries, positions[misses], entries[misses])

        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        """Reset the cache: a ragged array of token ids, plus sorted word fingerprints and their indices into it."""
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids, self._offsets = np.empty(0, id_dtype), np.zeros(1, np.int32)
        self._fingerprints, self._entries = np.empty(0, np.uint64), np.empty(
            0, np.int32
        )

    def _append(self, words: list[bytes]) -> np.ndarray:
        """Encode and cache new words, returning their entry indices.

        Tokenizer calls have a high fixed cost, so words are batched and tokens are mapped back by character offset.
        """
        decoded = [word.decode(errors="replace") for word in words]
        token_ids = []
        token_ends = []
        word_starts = lengths_to_offsets([len(word) + 1 for word in decoded])
        for batch_start, char_offset in zip(
            range(0, len(words), WORDS_PER_CALL), word_starts[::WORDS_PER_CALL].tolist()
        ):
            batch_text = " ".join(decoded[batch_start : batch_start + WORDS_PER_CALL])
            encoded = self._tokenizer.encode(batch_text, add_special_tokens=False)
            token_ids += encoded.ids
            token_ends += [char_offset + end for _, end in encoded.offsets]
        ids = np.array(token_ids, self._ids.dtype)
        offsets = np.searchsorted(token_ends, word_starts)
        entries = len(self._offsets) - 1 + np.arange(len(words))
        self._offsets = np.concatenate(
            [self._offsets, offsets[1:] + len(self._ids)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            list(map(len, encoded))
        )
