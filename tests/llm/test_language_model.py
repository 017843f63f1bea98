"""Test the sharded, compressed n-gram model against a dict-based reference implementation."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.llm import elias_fano, queries, varints
from parcelflow.llm.language_model import train_language_model
from parcelflow.llm.row_keys import RowKeys
from parcelflow.sources.storage import shared_folder, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, data_folder, recorded_plans

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**50), max_size=300
)


def quantise(probability):
    return 2 ** (round(8 * math.log2(probability)) / 8) if probability > 0 else 0


def reference_scores(train_texts, texts, order):
    def iter_ngrams(text):
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    def get_discount(ngram):
        return (0, 0.75 if len(ngram) == 2 else 0.8, 1.1, 1.4)[min(counts[ngram], 3)]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    context_totals = Counter()
    discount_totals = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        discount_totals[ngram[:-1]] += get_discount(ngram)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    for text in texts:
        in_vocab, base_score, score = [], 0.0, 0.0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            in_vocab.append(counts[unigram] > 0)
            probability = (counts[unigram] + 0.5) / (
                context_totals[()] + 0.5 * (vocab_size + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                if total := context_totals[ngram[:-1]]:
                    discounted_prob = quantise(
                        (counts[ngram] - get_discount(ngram)) / total
                    )
                    backoff = quantise(discount_totals[ngram[:-1]] / total)
                    probability = min(discounted_prob + backoff * probability, 1)
            score += math.log10(probability)
        yield len(in_vocab), sum(in_vocab), base_score, score


def temp_file_sizes(spark):
    """Return the sizes of the session's shuffle and scratch table files, keyed by path."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for root in (
        *disk_manager.localDirsString(),
        shared_folder(spark).removeprefix("file:"),
    ):
        for folder, _, names in os.walk(root):
            for name in names:
                with suppress(FileNotFoundError):
                    sizes[folder, name] = os.path.getsize(os.path.join(folder, name))
    return sizes


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successors(numbers, probes):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + probes, np.int64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_match = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < 12.1


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = np.cumsum([0, *map(len, sequences)])
    packed = varints.pack(values, offsets)
    assert [
        varints.unpack(packed[i : i + 1]).tolist() for i in range(len(sequences))
    ] == sequences
    assert varints.get_value_offsets(packed).tolist() == offsets.tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**30])] * 5), min_size=1))
def test_counts_rows_that_overflow_a_single_key(rows):
    keys = RowKeys(np.array(rows).T)
    distinct_rows = sorted(set(rows))
    columns, counts = keys.counted(np.full(len(rows), 2))
    assert list(zip(*columns)) == distinct_rows
    assert counts.tolist() == [2 * rows.count(row) for row in distinct_rows]
    assert keys.numbers().tolist() == list(map(distinct_rows.index, rows))


@pytest.mark.parametrize(
    ("order", "task_tokens", "ranked_words"),
    [(3, 2**20, 2**20), (3, 400, 30), (2, 900, 0), (4, 700, 99)],
)
def test_scores_are_independent_of_sharding(spark, order, task_tokens, ranked_words):
    skewed_texts = [" the ".join(prose(60, seed).split()) for seed in range(20)]
    train_texts = [
        *EDGE_CASE_TEXTS,
        *skewed_texts,
        *skewed_texts[:5],
        *(prose(100, seed % 15) for seed in range(20)),
    ]
    texts = [
        *train_texts,
        *(prose(80, seed) for seed in range(50, 60)),
        prose(15_000, 7),
    ]
    model = train_language_model(
        documents(spark, train_texts),
        order=order,
        task_tokens=task_tokens,
        ranked_words=ranked_words,
    )
    expected = [
        (i, *row) for i, row in enumerate(reference_scores(train_texts, texts, order))
    ]
    assert_same_rows(model.score(documents(spark, texts)), expected)


def test_handles_empty_inputs_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b"]), "block", "shard", "score", "tokens"
    )
    model = train_language_model(docs.limit(0))
    assert_same_rows(model.score(docs.union(docs)), [(0, 3, 0, 0.0, 0.0)] * 2)
    assert model.score(docs.limit(0)).count() == 0


def test_sample_scores_match_reference_with_holdout_split(spark):
    rows = read_sample_rows("documents")
    holdout_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows]
    train_texts = [
        row["text"] for row, is_held_out in zip(rows, holdout_mask) if not is_held_out
    ]
    num_train_tokens = sum(len(text.encode().split()) + 1 for text in train_texts)
    scores = reference_scores(train_texts, [row["text"] for row in rows], 3)
    expected = [
        (
            row["doc_id"],
            is_held_out,
            num_tokens,
            num_in_vocab,
            num_train_tokens,
            base_score,
            score,
        )
        for row, is_held_out, (num_tokens, num_in_vocab, base_score, score) in zip(
            rows, holdout_mask, scores
        )
    ]
    assert_same_rows(
        queries.language_model_scores(spark, data_folder("sf0.001")), expected
    )


def test_word_order_affects_score_of_unseen_text(spark):
    phrases = [prose(6, seed) for seed in range(30)]
    train_texts = [" ".join(phrases[i::3]) for i in range(3)] * 3
    model = train_language_model(documents(spark, train_texts))
    unseen = " ".join(phrases[::-1])
    scored = model.score(documents(spark, [unseen, " ".join(sorted(unseen.split()))]))
    original, reordered = scored.orderBy("doc_id").collect()
    assert original.score > original.base_score > reordered.score


def test_singleton_trigram_scores_higher_than_bigram_backoff(spark):
    model = train_language_model(documents(spark, ["a b c", "d b e"]))
    seen, unseen = (
        model.score(documents(spark, ["a b c", "a b e"])).orderBy("doc_id").collect()
    )
    assert seen.base_score == unseen.base_score and seen.score > unseen.score


def test_scoring_does_not_shuffle_model_or_texts(spark):
    docs = documents(spark, [prose(100, seed) for seed in range(40)])
    model = train_language_model(docs, task_tokens=400)
    with recorded_plans(spark) as plans:
        model.score(docs)
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput.*", "".join(plans)))
    assert "word_0#" in shuffle_inputs and "share_1#" in shuffle_inputs
    assert "image#" not in shuffle_inputs and "tokens#" not in shuffle_inputs
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "changed",
    [
        {"spark.sql.shuffle.partitions": 1},
        {"spark.sql.shuffle.partitions": 13},
        {"spark.sql.sources.bucketing.enabled": "false"},
    ],
)
def test_scores_null_and_duplicate_ids_after_config_change(spark, changed):
    texts = [*EDGE_CASE_TEXTS, *(prose(60, seed % 4) for seed in range(8))]
    ids = [None, 1, 1] * 5
    docs = create_local_dataframe(
        spark, zip(ids, texts, strict=True), "doc_id long, text string"
    )
    model = train_language_model(docs, task_tokens=100)
    expected = [
        (doc_id, *row) for doc_id, row in zip(ids, reference_scores(texts, texts, 3))
    ]
    with configured(spark, changed):
        assert_same_rows(model.score(docs), expected)


def test_scoring_bounds_disk_usage_and_removes_intermediate_files(spark):
    docs = documents(spark, [prose(500, seed) for seed in range(1600)]).coalesce(4)
    model = train_language_model(docs, task_tokens=2**15)
    model_bytes = model.shards.selectExpr("sum(length(image))").first()[0]
    existing_files = temp_file_sizes(spark)

    def measure_added_bytes():
        return sum(
            size
            for path, size in temp_file_sizes(spark).items()
            if path not in existing_files
        )

    with ThreadPoolExecutor(1) as pool:
        future, peak_bytes = pool.submit(lambda: model.score(docs).collect()), 0
        while wait([future], timeout=0.01).not_done:
            peak_bytes = max(peak_bytes, measure_added_bytes())
    assert sorted(row[:2] for row in future.result()) == [(i, 501) for i in range(1600)]
    assert peak_bytes < 1.8 * model_bytes
    assert measure_added_bytes() < model_bytes / 10
