"""Tokenize texts into blocks of encoded words and partition each block's n-grams by shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelflow.llm import varints
from parcelflow.llm.ngram_trie import RARE_WORD_FLAG
from parcelflow.llm.row_keys import RowKeys, run_starts

_TEXTS_PER_BATCH = 16
# Fibonacci hashing multiplier (2**64 / golden ratio), which spreads consecutive integers evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenBlock(NamedTuple):
    """Complete documents concatenated into one dictionary-encoded token sequence.

    Each document starts with a boundary token, which also terminates the previous document.
    `words` holds the code of each distinct word, and `tokens` holds indices into `words`.
    """

    doc_ids: list
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def iter_hashed_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[TokenBlock]:
    """Tokenize rows of `doc_id` and binary `text` into blocks of about `block_tokens` tokens."""
    doc_ids, texts, num_tokens = [], [], 0
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            chunk = batch.slice(start, _TEXTS_PER_BATCH)
            doc_ids += chunk["doc_id"].to_pylist()
            texts.append(_split_words(chunk["text"]))
            num_tokens += len(texts[-1].values)
            if num_tokens >= block_tokens:
                yield _build_hashed_block(doc_ids, pa.concat_arrays(texts))
                doc_ids, texts, num_tokens = [], [], 0
    if texts:
        yield _build_hashed_block(doc_ids, pa.concat_arrays(texts))


def _split_words(texts: pa.Array) -> pa.Array:
    """Split texts into lowercase words, prepending a space to produce an empty boundary token."""
    padded = pc.binary_replace_slice(texts, 0, 0, b" ").cast(pa.string(), safe=False)
    return pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(pc.ascii_lower(padded)))


def _build_hashed_block(doc_ids: list, texts: pa.Array) -> TokenBlock:
    words = texts.values.view(pa.binary()).dictionary_encode()
    hashes = np.array(
        list(map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False))), "u8"
    )
    lengths = texts.value_lengths().to_numpy().astype(np.int64)
    codes = (hashes >> np.uint64(2)).view(np.int64) | RARE_WORD_FLAG
    return TokenBlock(doc_ids, lengths, codes, words.indices.to_numpy())


@dataclass(frozen=True)
class ShardLayout:
    """Word encoding and n-gram sharding settings for a model. Only `order` affects scores.

    N-grams are sharded by their first word. To avoid skew, n-grams that start with one of the
    `spread_words` most frequent words are sharded by their first two words instead.
    """

    order: int
    shard_count: int
    spread_words: int
    sorted_hashes: np.ndarray
    ranks: np.ndarray

    @property
    def word_columns(self) -> list[str]:
        return [f"word_{i}" for i in range(self.order)]

    def coded(self, block: TokenBlock) -> TokenBlock:
        """Replace frequent words' hashes with their more compact ranks, and sort words by code."""
        hash_order = np.argsort(block.words)
        codes = block.words[hash_order]
        if len(self.ranks):
            indices = np.minimum(
                np.searchsorted(self.sorted_hashes, codes), len(self.ranks) - 1
            )
            codes = np.where(
                self.sorted_hashes[indices] == codes, self.ranks[indices], codes
            )
        code_order = np.argsort(codes)
        new_indices = np.empty(len(codes), np.int32)
        new_indices[hash_order[code_order]] = np.arange(len(codes))
        return block._replace(
            words=codes[code_order], tokens=new_indices.take(block.tokens)
        )

    def without_ranks(self) -> ShardLayout:
        """Return a copy without the large rank lookup table, which encoded blocks do not need."""
        return replace(self, sorted_hashes=self.sorted_hashes[:0], ranks=self.ranks[:0])

    def messages(
        self, block: TokenBlock, with_counts: bool = False
    ) -> dict[str, pa.Array]:
        """Pack distinct n-grams into one row per shard, with a varint column per word position."""
        (shards, *columns), counts = self.ngrams(block).counted()
        offsets = np.append(np.flatnonzero(run_starts(shards)), len(shards))
        codes = varints.VarintTable(block.words)
        packed = {
            name: codes.pack(column, offsets)
            for name, column in zip(self.word_columns, columns)
        }
        if with_counts:
            packed["counts"] = varints.pack(counts, offsets)
        return {"shard": pa.array(shards[offsets[:-1]], pa.int64()), **packed}

    def ngrams(self, block: TokenBlock) -> RowKeys:
        """Return a (shard, n-gram) key for each token position.

        N-grams that run past the end of a document are padded with boundary tokens.
        """
        boundary = block.tokens[0]
        columns = [block.tokens, np.roll(block.tokens, -1)]
        while len(columns) < self.order:
            columns.append(
                np.where(columns[-1] == boundary, boundary, np.roll(columns[-1], -1))
            )

        hashes = (block.words.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(24)
        base_shards = (hashes % self.shard_count).astype(np.int32).take(block.tokens)
        shards = (
            base_shards + np.roll(base_shards, -1) * self.is_spread(block)
        ) % self.shard_count
        return RowKeys([shards, *columns])

    def is_spread(self, block: TokenBlock) -> np.ndarray:
        return block.tokens < int(np.searchsorted(block.words, self.spread_words))
