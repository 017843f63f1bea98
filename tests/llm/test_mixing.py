"""Test source mixing: targets against iterative redistribution, block sizes and interleaving."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from parcelflow.llm import queries
from parcelflow.llm.mixing import mix_sources
from parcelflow.sources.storage import create_local_dataframe
from tests.llm.support import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, low_size_limits

SCHEMA = "doc_id long, text string, source string"


def redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        for name in capped_sources or list(weights):
            targets[name] = min(words_per_weight * weights.pop(name), 3 * sizes[name])
    return targets


def assert_meets_targets(usage, rows):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    sizes, sampled_words = Counter(), Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    targets = redistributed_targets(sizes)
    for row in usage.collect():
        assert (row.size, row.source_size) == (
            word_counts.pop(row.doc_id),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert not word_counts and all(
        abs(sampled_words[name] - targets[name]) <= 0.5 for name in targets
    )


def test_sample_mix_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_meets_targets(queries.source_mix(spark, data_folder("sf0.001")), rows)


def test_handles_skewed_tiny_null_and_empty_sources(spark):
    rows = [(i, prose(40, i), "hot") for i in range(60)] + [
        (60, prose(9000, 0), "Long"),
        (61, "tiny", "é"),
        (62, None, "empty"),
        (63, " ", "hot"),
        (None, prose(900, 1), None),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows + rows[:3], SCHEMA),
        "size",
        "target",
        "weight",
    )
    with low_size_limits(spark, rows=20):
        assert_meets_targets(mix_sources(docs, (1, 2, 3), block_words=64).usage(), rows)
    empty_mix = mix_sources(docs.limit(0), (1, 2, 3))
    assert empty_mix.usage().count() == empty_mix.documents().count() == 0


def test_includes_distinct_documents_with_null_or_duplicate_ids(spark):
    rows = [(doc_id, prose(10, seed), "a") for doc_id in (None, 1) for seed in range(3)]
    rows += [(1, prose(10, 0), "b"), (2, prose(50, 4), "b")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "variant"
    )
    mix = mix_sources(docs.union(docs.where("source = 'a'")), (1, 1))
    expected = [
        (doc_id, len(text.split()), 60, source) for doc_id, text, source in rows
    ]
    assert_same_rows(
        mix.usage().select("doc_id", "taken", "source_size", "source"), expected
    )
    assert Counter(mix.documents().collect()) == Counter(docs.collect())


def test_interleaves_fixed_size_blocks_evenly_and_deterministically(spark):
    rows = [(i, prose(10 + i % 50, i), "abcd"[i % 4]) for i in range(400)]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "turn", "slot"
    )
    shares = {"a": 0.1, "b": 0.3, "c": 0.6}
    weights = create_local_dataframe(
        spark, shares.items(), "source string, weight double"
    )
    mix = mix_sources(docs, weights, block_words=16)
    pieces = mix.pieces.orderBy("slot", "place").collect()
    assert_same_rows(
        mix_sources(docs.repartition(7), weights, block_words=16).pieces, pieces
    )

    block_sizes = defaultdict(int)
    for piece in pieces:
        assert piece.place == block_sizes[piece.slot, piece.source]
        assert 0 <= piece.first_word < piece.first_word + piece.n_words <= piece.size
        block_sizes[piece.slot, piece.source] += piece.n_words
    assert sum(num_words != 16 for num_words in block_sizes.values()) <= len(shares)
    block_counts = Counter()
    for num_blocks, (_, source) in enumerate(block_sizes, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * num_blocks) < 5
            for name, share in shares.items()
        )

    mixed_docs = mix.documents()
    assert mixed_docs.columns == docs.columns and mixed_docs.subtract(docs).count() == 0
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()}
    )
    assert Counter(row.doc_id for row in mixed_docs.collect()) == expected_copies
