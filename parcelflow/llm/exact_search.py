"""Exact top-k search by inner product, with columnar branch and bound.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one unit of work.
Candidates are stored in columnar layout, one row per dimension, and scores accumulate a few
dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the
two residual norms, so a pair that can no longer reach its query's k-th best score is pruned and
the remaining pairs are compacted. See de Vries et al., "Efficient k-NN search on vertically
decomposed data", SIGMOD 2002.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from parcelflow.functions.columns import as_column
from parcelflow.llm.vectors import (
    all_finite,
    as_matrix,
    top_k_per_query,
    get_max_dimensions,
    merge_top_k,
    stage_vectors,
)
from parcelflow.operators.staging import spread

_DIMENSIONS_PER_STEP = 8
_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 2048
# Below this fraction of active pairs, scoring a sparse list is cheaper than dense matrix products.
_SPARSE_DENSITY_THRESHOLD = 0.02
# Bounds are widened by this fraction of the norms' product, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LONG_MAX = 2**63 - 1


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any is null or non-finite."""
    vector = as_column(vector)
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(all_finite(vector), quantised)


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top k inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have integer ids and integer vectors (see `quantise`). A task holds about
    `block_values` components from each input at a time.

    Ties are broken by the smaller id, and self-matches by id are excluded. Rows with a null id,
    vector or component are dropped, and duplicate ids keep only their smallest vector. Short
    vectors are zero-padded. Scores are clamped to the range of a long. An empty input returns no
    rows, and other columns are ignored.
    """
    columns = col(id_column).cast("long"), col(vector_column).cast("array<long>")
    staged_queries, staged_candidates = (
        stage_vectors(df.select(*columns).toDF("id", "vector"), lit(True))
        for df in (queries, candidates)
    )
    dimensions = get_max_dimensions(staged_queries, staged_candidates)
    block_counts = {
        key: max(1, math.ceil(staged.row_count * dimensions / block_values))
        for key, staged in (
            ("query_block", staged_queries),
            ("candidate_block", staged_candidates),
        )
    }

    def group_by_block_pair(rows: DataFrame, block_key: str, other_key: str):
        keyed_df = rows.withColumn(
            block_key, pmod(F.hash("id"), lit(block_counts[block_key]))
        )
        replicated_df = keyed_df.withColumn(
            other_key, explode(sequence(lit(0), lit(block_counts[other_key] - 1)))
        )
        return spread(replicated_df, *block_counts).groupBy(*block_counts)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(
            _VectorBlock(query_rows, dimensions),
            _VectorBlock(candidate_rows, dimensions),
            k,
        )

    block_top_k_df = (
        group_by_block_pair(staged_queries.rows, "query_block", "candidate_block")
        .cogroup(
            group_by_block_pair(
                staged_candidates.rows, "candidate_block", "query_block"
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    return merge_top_k(block_top_k_df, k)


class _VectorBlock:
    """Vectors in columnar layout, with each vector's residual norm before every step."""

    def __init__(self, rows: pa.Table, dimensions: int) -> None:
        num_steps = math.ceil(dimensions / _DIMENSIONS_PER_STEP)
        self.ids = rows["id"].to_numpy()
        self.integers = as_matrix(
            rows["vector"], num_steps * _DIMENSIONS_PER_STEP, np.int64
        )
        columnar = np.ascontiguousarray(self.integers.T, np.float64)
        self.steps = columnar.reshape(num_steps, _DIMENSIONS_PER_STEP, len(rows))
        squared_norms = np.vstack(
            [np.square(self.steps).sum(axis=1), np.zeros(len(rows))]
        )
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_blocks(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    empty_result = (np.empty(0, np.int64),) * 3
    results = [empty_result]
    kth_scores = np.full(len(queries.ids), -np.inf)
    for rows in _growing_ranges(
        len(queries.ids), _QUERIES_PER_BATCH, _QUERIES_PER_BATCH
    ):
        top_k = empty_result
        # Start with small batches, because nothing can be pruned until k scores are known.
        for columns in _growing_ranges(
            len(candidates.ids), 4 * k, _CANDIDATES_PER_BATCH
        ):
            scored_pairs = _branch_and_bound(
                queries, rows, candidates, columns, kth_scores
            )
            top_k = top_k_per_query(*map(np.concatenate, zip(top_k, scored_pairs)), k)
            query_idx, _, scores = top_k
            is_kth = (
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                == k - 1
            )
            is_kth &= scores > -_LONG_MAX
            kth_scores[query_idx[is_kth]] = scores[is_kth]
        results.append(top_k)
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )


def _growing_ranges(
    count: int, initial_size: int, max_size: int
) -> Iterator[np.ndarray]:
    start, size = 0, max(initial_size, 1)
    while start < count:
        yield np.arange(start, min(start + size, count))
        start = start + size
        size = min(2 * size, max_size)


def _branch_and_bound(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    kth_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and scores of the `rows` x `columns` pairs that may reach `kth_scores`."""
    max_scores = queries.remaining[0] * candidates.remaining[0, columns].max()
    thresholds = kth_scores - _ROUNDING_TOLERANCE * max_scores
    steps = iter(range(len(queries.steps)))

    partial_scores = np.zeros((len(rows), len(columns)))
    for step in steps:
        partial_scores += (
            queries.steps[step][:, rows].T @ candidates.steps[step][:, columns]
        )
        residual_norms = (
            queries.remaining[step + 1, rows],
            candidates.remaining[step + 1, columns],
        )
        active = partial_scores + np.outer(*residual_norms) >= thresholds[rows, None]
        column_mask = active.any(axis=0)
        if not column_mask.all():
            columns = columns[column_mask]
            partial_scores = partial_scores[:, column_mask]
            active = active[:, column_mask]
        if np.count_nonzero(active) <= _SPARSE_DENSITY_THRESHOLD * active.size:
            break

    row_idx, column_idx = np.nonzero(active)
    query_idx = rows[row_idx]
    candidate_idx = columns[column_idx]
    scores = partial_scores[active]
    for step in steps:
        scores += (
            queries.steps[step][:, query_idx] * candidates.steps[step][:, candidate_idx]
        ).sum(axis=0)
        max_gain = (
            queries.remaining[step + 1, query_idx]
            * candidates.remaining[step + 1, candidate_idx]
        )
        active = scores + max_gain >= thresholds[query_idx]
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]

    not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
    query_idx = query_idx[not_self]
    candidate_idx = candidate_idx[not_self]
    scores = scores[not_self]
    return (
        query_idx,
        candidate_idx,
        _exact_scores(queries, query_idx, candidates, candidate_idx, scores),
    )


def _exact_scores(
    queries: _VectorBlock,
    query_idx: np.ndarray,
    candidates: _VectorBlock,
    candidate_idx: np.ndarray,
    float_scores: np.ndarray,
) -> np.ndarray:
    """Convert scores to int64, recomputing any that may exceed 2**53, where doubles lose precision."""
    needs_recompute = (
        queries.remaining[0, query_idx] * candidates.remaining[0, candidate_idx]
        >= 2.0**52
    )
    scores = np.where(needs_recompute, 0, float_scores).astype(np.int64)
    for i in np.flatnonzero(needs_recompute):
        vectors = (
            queries.integers[query_idx[i]].tolist(),
            candidates.integers[candidate_idx[i]].tolist(),
        )
        scores[i] = max(-_LONG_MAX, min(sum(map(operator.mul, *vectors)), _LONG_MAX))
    return scores
