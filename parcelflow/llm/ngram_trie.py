"""One shard of an n-gram model, stored as a trie whose levels are Elias-Fano sequences.

Each level stores a pointer to each context's first child, and the children's word ids. Offsetting
each id by the last value of the previous context makes the whole level monotonic, so a child
lookup takes a single successor search. See Pibiri and Venturini, "Efficient data structures for
massive n-gram datasets", SIGIR 2017.

Smoothing is interpolated absolute discounting: P(w | h) = share(h w) + backoff(h) * P(w | shorter
h), where share is the discounted probability. Discounted probabilities and backoff weights are
quantised to one byte each.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from parcelflow.llm import elias_fano
from parcelflow.llm.elias_fano import EliasFano
from parcelflow.llm.row_keys import RowKeys, run_numbers, run_starts

# Frequent words are encoded by rank, and rare words by a hash with this bit set.
RARE_WORD_FLAG = 1 << 62

# Discounts for n-grams with a count of 1, 2 or 3+, in twentieths of a count. Each discount is less
# than the count, so every observed n-gram has a node and a positive discounted probability.
DISCOUNT_UNIT = 20
_BIGRAM_DISCOUNTS = np.array([0, 15, 22, 28])
_HIGHER_ORDER_DISCOUNTS = np.array([0, 16, 22, 28])

# Byte b decodes to 2 ** ((1 - b) / 8). Zero marks a missing node: probability 0, backoff weight 1.
_STEPS_PER_BIT = 8
SHARES = np.concatenate([[0], 2.0 ** (-np.arange(255) / _STEPS_PER_BIT)])
BACKOFFS = np.concatenate([[1], SHARES[1:]])


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        1 - np.round(_STEPS_PER_BIT * np.log2(probabilities)), 255
    ).astype(np.uint8)


def build(
    words: Sequence[np.ndarray],
    counts: np.ndarray,
    num_ranked_words: int,
    hot_word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a serialised trie of the n-gram counts, and the total bigram discount per hot word.

    `words` has one column of word codes per n-gram position. The lowest codes belong to hot words,
    whose n-grams are spread across all shards, so `hot_word_counts` supplies their global counts.
    """
    rare_words = np.sort(
        np.concatenate([column[column >= RARE_WORD_FLAG] for column in words])
    )
    rare_words = rare_words[run_starts(rare_words)]
    ids = [_word_ids(column, num_ranked_words, rare_words) for column in words]
    words, counts = RowKeys(ids).counted(counts)

    is_new_node = run_starts(words[0])
    rows = np.flatnonzero(is_new_node)
    first_words = words[0][rows].astype(np.int64)
    node_counts = np.add.reduceat(counts, rows)
    hot_codes = first_words[first_words <= len(hot_word_counts)] - 1
    arrays = [
        np.array([num_ranked_words]),
        rare_words,
        elias_fano.encode(first_words),
        elias_fano.encode(np.concatenate([[0], np.cumsum(node_counts)])),
    ]
    node_counts[: len(hot_codes)] = hot_word_counts[hot_codes]
    hot_word_discounts = np.zeros(len(hot_word_counts), np.int64)

    for order, column in enumerate(words[1:], start=2):
        context_rows, context_counts = rows, node_counts
        row_contexts = run_numbers(is_new_node)
        is_new_node |= run_starts(column)
        rows = np.flatnonzero(is_new_node)
        node_counts = np.add.reduceat(counts, rows)
        contexts = row_contexts[rows]

        discount_table = _BIGRAM_DISCOUNTS if order == 2 else _HIGHER_ORDER_DISCOUNTS
        discounts = discount_table[np.minimum(node_counts, len(discount_table) - 1)]
        context_discounts = np.bincount(contexts + 1, discounts, 1 + len(context_rows))[
            1:
        ]
        if order == 2:
            hot_word_discounts[hot_codes] = context_discounts[: len(hot_codes)]
        discounted_counts = node_counts - discounts / DISCOUNT_UNIT
        arrays += [
            *_encode_children(contexts, len(context_rows), column[rows]),
            quantise(context_discounts / DISCOUNT_UNIT / context_counts),
            quantise(discounted_counts / context_counts[contexts]),
        ]
    return elias_fano.serialise_arrays(arrays), hot_word_discounts


def _encode_children(
    contexts: np.ndarray, num_contexts: int, ids: np.ndarray
) -> list[np.ndarray]:
    """Encode a level's pointers and word ids, offsetting ids by the previous context's last value."""
    pointers = np.concatenate(
        [[0], np.cumsum(np.bincount(contexts, minlength=num_contexts))]
    )
    deltas = np.where(run_starts(contexts), ids, np.diff(ids, prepend=0))
    return [elias_fano.encode(pointers), elias_fano.encode(np.cumsum(deltas))]


def _word_ids(
    codes: np.ndarray, num_ranked_words: int, rare_words: np.ndarray
) -> np.ndarray:
    """Map codes to 1-based ids: ranked words, the shard's rare words, then one out-of-vocabulary id."""
    ids = codes.astype(np.int32) + 1
    rare_rows = np.flatnonzero(codes >= RARE_WORD_FLAG)
    positions = np.searchsorted(rare_words, codes[rare_rows])
    if len(rare_words):
        positions[rare_words.take(positions, mode="clip") != codes[rare_rows]] = len(
            rare_words
        )
    ids[rare_rows] = 1 + num_ranked_words + positions
    return ids


class _TrieLevel(NamedTuple):
    pointers: EliasFano
    ids: EliasFano
    context_backoffs: np.ndarray
    shares: np.ndarray

    def children(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each context's child node for the given word id, or -1 if there is none."""
        nodes = np.full(len(contexts), -1)
        is_run_start = run_starts(contexts)
        run_contexts = contexts[is_run_start]
        run_ids = run_numbers(is_run_start)
        start = self.pointers[run_contexts]
        end = self.pointers[run_contexts + 1]
        offsets = np.zeros(len(run_contexts), np.int64)
        needs_offset = (0 < start) & (start < end)
        offsets[needs_offset] = self.ids[start[needs_offset] - 1]

        query_rows = np.flatnonzero((start < end)[run_ids])
        positions, found = self.ids.successors(
            offsets[run_ids[query_rows]] + ids[query_rows]
        )
        nodes[query_rows] = np.where(
            found & (positions < end[run_ids[query_rows]]), positions, -1
        )
        return nodes


class Trie:
    """A view over a serialised trie."""

    def __init__(self, image: np.ndarray) -> None:
        header, rare_words, first_words, count_sums, *arrays = (
            elias_fano.deserialise_arrays(image)
        )
        self._vocabulary = int(header.view(np.int64)[0]), rare_words.view(np.int64)
        self._first_words = EliasFano(first_words)
        self._count_sums = EliasFano(count_sums)
        self._levels = [
            _TrieLevel(
                EliasFano(arrays[i]),
                EliasFano(arrays[i + 1]),
                arrays[i + 2],
                arrays[i + 3],
            )
            for i in range(0, len(arrays), 4)
        ]

    @classmethod
    def mapped(cls, image: bytes, temp_dir: str) -> Trie:
        """Memory-map a serialised trie via a file in `temp_dir` that is released with the trie."""
        with tempfile.TemporaryFile(dir=temp_dir) as file:
            file.write(image)
            file.flush()
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return cls(np.frombuffer(buffer, np.uint8))

    def look_up(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return first-word counts, then quantised backoffs and probabilities per later position.

        Adjacent n-grams with a common prefix share a traversal, so sorted input is fastest.
        """
        is_run_start = run_starts(words[0])
        first_ids = _word_ids(words[0][is_run_start], *self._vocabulary)
        positions, found = self._first_words.successors(first_ids)
        counts = np.zeros(len(positions), np.int64)
        counts[found] = (
            self._count_sums[positions[found] + 1] - self._count_sums[positions[found]]
        )
        nodes = np.where(found, positions, -1)
        run_ids = run_numbers(is_run_start)
        results = [counts[run_ids]]

        for level, column in zip(self._levels, words[1:]):
            results.append(_values_at(level.context_backoffs, nodes)[run_ids])
            is_run_start |= run_starts(column)
            rows = np.flatnonzero(is_run_start)
            nodes = nodes[run_ids[rows]]
            run_ids = run_numbers(is_run_start)
            matched = np.flatnonzero(nodes >= 0)
            ids = _word_ids(column[rows[matched]], *self._vocabulary)
            nodes[matched] = level.children(nodes[matched], ids)
            results.append(_values_at(level.shares, nodes)[run_ids])
        return results


def _values_at(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        values[nodes] * (nodes >= 0) if len(values) else np.zeros(len(nodes), np.uint8)
    )
