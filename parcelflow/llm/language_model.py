"""Train a distributed word n-gram language model that scales with its corpus, and score texts.

The model is a table of trie shards (see `ngram_trie`), so no machine ever holds all of it. Tasks
split their texts into blocks and send each shard one packed message with the block's distinct
n-grams that it owns: with counts for training, or as lookup requests for scoring. Responses are
grouped by block and interpolated into a probability for every token. Shards and blocks are
bucketed by id, so only the messages are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_type

from parcelflow.llm import ngram_trie, varints
from parcelflow.llm.ngram_trie import BACKOFFS, DISCOUNT_UNIT, SHARES, Trie
from parcelflow.llm.row_keys import RowKeys
from parcelflow.llm.rows import to_utf8_bytes
from parcelflow.llm.token_blocks import TokenBlock, ShardLayout, iter_hashed_blocks
from parcelflow.operators.staging import spread, stage
from parcelflow.settings import eager_shuffle_cleanup, shuffle_partitions
from parcelflow.sources.storage import BucketedTable, materialise

# Added to every word's count. All out-of-vocabulary words share a single pseudocount.
_SMOOTHING_PSEUDOCOUNT = 0.5
# A word is a hot key, split across shards, if it would fill more than this fraction of one shard.
_HOT_WORD_FRACTION = 1 / 8
_NGRAMS_PER_BATCH = 2**15
# Used for inputs at least as large as the model. Each pass scans the model, so more save little.
_MAX_PASSES = 3


class _GlobalStats(NamedTuple):
    """Cross-shard statistics: corpus and vocabulary size, and hot-word counts and backoffs."""

    tokens: int
    distinct_tokens: int
    spread_counts: np.ndarray
    spread_backoffs: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `shards` holds each `shard`'s serialised trie (`image`) in shared storage."""

    layout: ShardLayout
    totals: _GlobalStats
    shards: DataFrame
    task_tokens: int

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary), `base_score` and `score`.

        Both scores are log10 probabilities of the text and its end token, under the unigram and
        n-gram models respectively. A null or blank text has only the end token, and texts are never
        truncated. Every row produces a result, including duplicates. Other columns are ignored.

        Lookup requests and responses are larger than their source texts, so blocks are processed in
        a few passes, each of which leaves only its scores on disk.
        """
        spark = docs.sparkSession
        layout = self.layout
        task_tokens = self.task_tokens
        texts_df = _select_texts(docs, id_column, text_column)
        id_type = texts_df.schema["doc_id"].dataType
        staged_blocks = stage(
            texts_df.mapInArrow(
                lambda batches: _store_blocks(
                    batches, layout, task_tokens, to_arrow_type(id_type)
                ),
                f"doc_ids array<{id_type.simpleString()}>, "
                "lengths binary, words binary, tokens binary, size long",
            ).withColumn("block", monotonically_increasing_id()),
            into=BucketedTable(spark, "block", shuffle_partitions(spark)),
            tokens=F.sum("size"),
        )
        load_factor = (staged_blocks.figures["tokens"] or 1) / (
            layout.shard_count * task_tokens
        )
        num_passes = math.ceil(min(load_factor, 1) * _MAX_PASSES)
        # Replicate shards when the input is much larger than the model, to limit requests per task.
        num_replicas = math.ceil(load_factor / num_passes / 2)
        # Summing the id's partition (high bits) and row offset (low bits) distributes blocks evenly.
        pass_number = (shiftright("block", 33) + col("block") % 2**33) % num_passes
        with eager_shuffle_cleanup(spark):
            score_dfs = [
                materialise(
                    self._score_blocks(
                        staged_blocks.rows.where(pass_number == i), num_replicas
                    )
                )
                for i in range(num_passes)
            ]
        staged_blocks.release()
        return reduce(DataFrame.union, score_dfs)

    def _score_blocks(self, blocks_df: DataFrame, num_replicas: int) -> DataFrame:
        # The closures below are shipped again on every pass and kept on each executor's disk.
        layout = self.layout.without_ranks()
        stats = self.totals
        id_type = blocks_df.schema["doc_ids"].dataType.elementType
        requests_df = blocks_df.drop("doc_ids").mapInArrow(
            lambda batches: _build_lookup_requests(batches, layout),
            _message_schema(layout.word_columns, "block"),
        )
        responses_df = self._with_shards(requests_df, num_replicas).applyInArrow(
            lambda requests, shard: _serve_lookup_requests(
                requests, shard, layout.word_columns
            ),
            _message_schema(_response_columns(layout.order), "block"),
        )
        return _cogroup(blocks_df, responses_df, "block").applyInArrow(
            lambda block, responses: _interpolate(block, responses, layout, stats),
            f"doc_id {id_type.simpleString()}, n_tokens long, n_known long, "
            "base_score double, score double",
        )

    def _with_shards(self, requests_df: DataFrame, num_replicas: int):
        """Cogroup lookup requests with their shard. Shards are shuffled only when replicated."""
        if num_replicas == 1:
            return _cogroup(requests_df, self.shards, "shard")
        keys = ("shard", "copy")
        salted_df = requests_df.withColumn(
            "copy", pmod(F.hash("block"), lit(num_replicas))
        )
        replicas_df = self.shards.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return _cogroup(spread(salted_df, *keys), spread(replicas_df, *keys), *keys)


def train_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 3,
    task_tokens: int = 2**20,
    ranked_words: int = 2**20,
) -> LanguageModel:
    """Train a language model on all n-grams of up to `order` tokens in the texts.

    Each text is tokenised into words (ASCII-lowercased and identified by a 62-bit hash) plus an end
    token. A block or shard holds about `task_tokens` tokens. At most `ranked_words` of the most
    frequent words are sent to every task for compact encoding; all other words are still counted.

    A null or blank text has only the end token, and duplicate rows are counted each time. A model
    trained on an empty corpus assigns probability 1 to every text.
    """
    if order < 2:
        raise ValueError("An n-gram model needs an order of two or more")
    spark = docs.sparkSession
    texts_df = _select_texts(docs, id_column, text_column)
    with eager_shuffle_cleanup(spark):
        partial_counts_df = texts_df.mapInArrow(
            lambda batches: _count_words(batches, task_tokens), "word long, n long"
        )
        word_counts = stage(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")),
            tokens=F.sum("n"),
        )
        hashes, counts = _get_most_frequent_words(word_counts.rows, ranked_words)
        word_counts.release()
        total_tokens = word_counts.figures["tokens"] or 0
        hash_order = np.argsort(hashes)
        hot_word_counts = counts[counts > _HOT_WORD_FRACTION * task_tokens]
        shard_count = max(1, math.ceil(total_tokens / task_tokens))
        ranks = hash_order.astype(np.int32)
        layout = ShardLayout(
            order, shard_count, len(hot_word_counts), hashes[hash_order], ranks
        )

        ngram_counts_df = texts_df.mapInArrow(
            lambda batches: _count_ngrams(batches, layout, task_tokens),
            _message_schema([*layout.word_columns, "counts"]),
        )
        table = BucketedTable(
            spark, "shard", max(shard_count, shuffle_partitions(spark))
        )
        shards_df = table.fill(
            ngram_counts_df.repartition(table.buckets, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda messages: _build_shard(messages, layout, hot_word_counts),
                "shard long, image binary, spread_discounts array<long>",
            )
        )
    stats = _GlobalStats(
        total_tokens,
        word_counts.row_count,
        hot_word_counts,
        _compute_backoffs(shards_df, hot_word_counts),
    )
    return LanguageModel(layout, stats, shards_df.select("shard", "image"), task_tokens)


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        col(id_column).alias("doc_id"), to_utf8_bytes(text_column).alias("text")
    )


def _message_schema(packed_columns: Sequence[str], *keys: str) -> str:
    columns = ["shard long", *(f"{name} binary" for name in packed_columns)]
    return ", ".join([*columns, *(f"{key} long" for key in keys)])


def _response_columns(order: int) -> list[str]:
    return [
        "count",
        *(
            f"{kind}_{length}"
            for length in range(1, order)
            for kind in ("backoff", "share")
        ),
    ]


def _cogroup(left: DataFrame, right: DataFrame, *keys: str):
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _get_most_frequent_words(
    word_counts_df: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranked hashes and counts, using the lowest power-of-two cutoff that fits `max_words`."""
    count_bits = F.length(F.bin("n"))
    min_bits, running_total = 65, 0
    for bits, num_words in sorted(
        word_counts_df.groupBy(count_bits).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) <= max_words:
            min_bits = bits
    top_words = word_counts_df.where(count_bits >= min_bits).toArrow()
    hashes = top_words["word"].to_numpy()
    counts = top_words["n"].to_numpy()
    rank_order = np.lexsort((hashes, -counts))
    return hashes[rank_order], counts[rank_order]


def _compute_backoffs(shards_df: DataFrame, hot_word_counts: np.ndarray) -> np.ndarray:
    """Compute each hot word's quantised backoff weight from its discounts across all shards."""
    discounts_df = (
        shards_df.select(posexplode("spread_discounts"))
        .groupBy("pos")
        .agg(F.sum("col"))
    )
    discounts = discounts_df.toArrow().sort_by("pos")[1].to_numpy()
    return ngram_trie.quantise(discounts / DISCOUNT_UNIT / hot_word_counts)


def _count_words(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_hashed_blocks(batches, block_size):
        yield pa.record_batch({"word": block.words, "n": np.bincount(block.tokens)})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, block_size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_hashed_blocks(batches, block_size):
        yield pa.record_batch(layout.messages(layout.coded(block), with_counts=True))


def _build_shard(
    messages: pa.Table, layout: ShardLayout, hot_word_counts: np.ndarray
) -> pa.Table:
    *words, counts = (
        varints.unpack(messages[name]) for name in (*layout.word_columns, "counts")
    )
    image, discounts = ngram_trie.build(
        words, counts, len(layout.ranks), hot_word_counts
    )
    return pa.table(
        {
            "shard": messages["shard"][:1],
            "image": [image.tobytes()],
            "spread_discounts": pa.array([discounts], pa.list_(pa.int64())),
        }
    )


def _store_blocks(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    block_size: int,
    id_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    for block in map(layout.coded, iter_hashed_blocks(batches, block_size)):
        deltas = np.diff(block.words, prepend=0)
        arrays = {"lengths": block.lengths, "words": deltas, "tokens": block.tokens}
        yield pa.record_batch(
            {
                "doc_ids": pa.array([block.doc_ids], pa.list_(id_type)),
                **{
                    name: varints.pack(array, np.array([0, len(array)]))
                    for name, array in arrays.items()
                },
                "size": [len(block.tokens)],
            }
        )


def _load_block(row: pa.RecordBatch | pa.Table) -> TokenBlock:
    lengths, deltas, tokens = (
        varints.unpack(row[name]) for name in ("lengths", "words", "tokens")
    )
    return TokenBlock([], lengths, np.cumsum(deltas), tokens.astype(np.int32))


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            requests = layout.messages(_load_block(batch.slice(i, 1)))
            yield pa.record_batch(
                requests | {"block": [block_id] * len(requests["shard"])}
            )


def _serve_lookup_requests(
    requests: pa.Table, shard: pa.Table, word_columns: Sequence[str]
) -> pa.Table:
    """Return one response per request. `shard` is empty if it received no n-grams in training."""
    words = [varints.unpack(requests[name]) for name in word_columns]
    offsets = varints.get_value_offsets(requests[word_columns[0]])
    results = {
        name: np.zeros(offsets[-1], np.int64 if name == "count" else np.uint8)
        for name in _response_columns(len(words))
    }
    if len(shard) and len(requests):
        trie = Trie.mapped(shard["image"][0].as_buffer(), SparkFiles.getRootDirectory())
        sort_order = _argsort_by_prefix(words)
        for start in range(0, offsets[-1], _NGRAMS_PER_BATCH):
            rows = sort_order[start : start + _NGRAMS_PER_BATCH]
            for column, values in zip(
                results.values(), trie.look_up([codes[rows] for codes in words])
            ):
                column[rows] = values
    packed = {"count": varints.pack(results.pop("count"), offsets)}
    packed |= {
        name: varints.split_bytes(offsets, column) for name, column in results.items()
    }
    return pa.table({"shard": requests["shard"], **packed, "block": requests["block"]})


def _argsort_by_prefix(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return indices that sort n-grams from all blocks by prefix, so they share trie traversals.

    The order only affects performance, so sorting by the low bits of each code is sufficient.
    """
    prefix_columns = [column & (2**20 - 1) for column in words[:2]]
    (*_, indices), _ = RowKeys([*prefix_columns, np.arange(len(words[0]))]).counted()
    return indices


def _interpolate(
    block_row: pa.Table, responses: pa.Table, layout: ShardLayout, stats: _GlobalStats
) -> pa.Table:
    """Score a block's documents, recomputing its n-gram sharding to align responses with tokens."""
    block, responses = _load_block(block_row), responses.sort_by("shard")
    ngram_idx = layout.ngrams(block).numbers()
    doc_starts = block.starts

    # A word's count and backoff are identical in all its lookup results, so any one can be used.
    word_result_idx = np.empty(len(block.words), np.int32)
    word_result_idx[block.tokens] = ngram_idx
    counts = varints.unpack(responses["count"])[word_result_idx]
    word_backoffs = varints.concat_bytes(responses["backoff_1"])[word_result_idx]
    hot_words = block.words[block.words < layout.spread_words]
    counts[: len(hot_words)] = stats.spread_counts[hot_words]
    word_backoffs[: len(hot_words)] = stats.spread_backoffs[hot_words]
    unigram_probs = (counts + _SMOOTHING_PSEUDOCOUNT) / (
        stats.tokens + _SMOOTHING_PSEUDOCOUNT * (stats.distinct_tokens + 1)
    )

    # Each position predicts the next token from the contexts ending at that position.
    next_tokens = np.roll(block.tokens, -1)
    probs = unigram_probs[next_tokens]
    positions = np.arange(len(ngram_idx)) - doc_starts.repeat(block.lengths)
    for length in range(1, layout.order):
        context_idx = np.roll(ngram_idx, length - 1)
        prob_codes, backoff_codes = (
            varints.concat_bytes(responses[f"{kind}_{length}"])[context_idx]
            for kind in ("share", "backoff")
        )
        backoff_codes = word_backoffs[block.tokens] if length == 1 else backoff_codes
        interpolated_probs = (
            SHARES.take(prob_codes) + BACKOFFS.take(backoff_codes) * probs
        )
        np.minimum(interpolated_probs, 1, out=probs, where=positions >= length - 1)
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[next_tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[next_tokens], doc_starts
            ),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
