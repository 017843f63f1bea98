"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Each vector is assigned a key on several Hilbert curves, and the keys are range-partitioned and
sorted. A query is compared with the candidates in a window around its position on each curve, and
the results are merged and ranked by exact cosine similarity. See Liao, Lopez and
Leutenegger, "High dimensional similarity search with space filling curves", ICDE 2001.

The required window size depends on the data: small when neighbours are well separated from other
vectors, and a sizeable fraction of the table when vectors are close to noise. It is therefore
estimated from the distance along the curves between sampled queries and their true neighbours.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from parcelflow.llm.hilbert import HilbertCurve
from parcelflow.llm.vectors import (
    as_matrix,
    top_k_per_query,
    get_max_dimensions,
    merge_top_k,
    stage_vectors,
)
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.ordered import OrderedGroups, running_sum
from parcelflow.operators.staging import StagedTable, spread, stage
from parcelflow.sources.storage import materialise, create_local_dataframe

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_WINDOW_SIZE = 32
# Maximum number of queries, and of candidates, that a task compares at a time.
_TILE_ROWS = 4096
_QUERIES_PER_BATCH = 64
# Matrix products are only used for shortlisting. This tolerance far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-11


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    curves: int = 16,
    target_recall: float = 0.96,
    window: int | None = None,
    sample_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the cosine similarity `score`.

    All candidates are indexed, and the curves are centred on a sample of at most `sample_rows`.
    Each query is compared with `window` candidates on either side of it on each curve. By default,
    the window is tuned on at most `sample_rows` queries to reach `target_recall` against
    brute-force search.

    Ties are broken by lowest id, and a query never matches its own id. Rows with a null id or a
    null, zero or non-finite vector are dropped. Rows are deduplicated by id, keeping the minimum
    vector. Short vectors are zero-padded. An empty input returns no rows, and other columns
    are ignored.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    staged_queries, staged_candidates = (
        stage_vectors(
            df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector"),
            (squared_norm > 0) & (squared_norm < math.inf),
        )
        for df in (queries, candidates)
    )
    if staged_queries.row_count == 0 or staged_candidates.row_count == 0:
        return merge_top_k(
            create_local_dataframe(queries.sparkSession, [], _RESULT_SCHEMA), k
        )

    dimensions = get_max_dimensions(staged_queries, staged_candidates)
    rng = np.random.default_rng(seed)
    sample_vectors = _to_unit_vectors(
        _sample(staged_candidates, sample_rows, seed)["vector"], dimensions
    )
    positions_df = _compute_curve_positions(
        staged_queries,
        staged_candidates,
        [HilbertCurve.fit(sample_vectors, rng) for _ in range(curves)],
        dimensions,
    )
    if window is None:
        ground_truth_df = _find_exact_neighbours(
            _sample(staged_queries, sample_rows, seed), staged_candidates, k, dimensions
        )
        window = max(
            _window_for_recall(positions_df, ground_truth_df, target_recall),
            _MIN_WINDOW_SIZE,
        )
        log.info(
            "Windows reach %d of %d candidates to either side",
            window,
            staged_candidates.row_count,
        )
    matches_df = _search_windows(
        staged_queries,
        staged_candidates,
        positions_df,
        max(window, k + 1),
        k,
        dimensions,
    )
    return merge_top_k(matches_df.distinct(), k)


def _sample(table: StagedTable, num_rows: int, seed: int) -> pa.Table:
    return table.rows.orderBy(xxhash64("id", lit(seed)), "id").limit(num_rows).toArrow()


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = as_matrix(column, dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_curve_positions(
    queries: StagedTable,
    candidates: StagedTable,
    curves: Sequence[HilbertCurve],
    dimensions: int,
) -> DataFrame:
    """Compute running counts of candidates (`place`) and queries (`turn`) along each curve.

    Queries sort before candidates with the same key, so their windows cover the lowest ids.
    """

    @arrow_udf("array<long>")
    def compute_curve_keys(column: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(column, dimensions)
        flat_keys = np.column_stack(
            [curve.keys(unit_vectors) for curve in curves]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_keys) + 1, len(curves)), flat_keys
        )

    combined_df = queries.rows.withColumn("is_query", lit(1)).unionByName(
        candidates.rows.withColumn("is_query", lit(0))
    )
    keyed_df = combined_df.select(
        "id", "is_query", posexplode(compute_curve_keys("vector")).alias("curve", "key")
    )
    ordered_groups = OrderedGroups.by_ranges(
        materialise(keyed_df), ["curve"], ["key", desc("is_query"), "id"]
    ).scan(place=running_sum(1 - col("is_query")), turn=running_sum("is_query"))
    return materialise(ordered_groups.rows.drop("key"))


def _find_exact_neighbours(
    query_sample: pa.Table, candidates: StagedTable, k: int, dimensions: int
) -> DataFrame:
    """Run a brute-force search for a small query sample, serialised in the task closure."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_cosine(
                query_sample, pa.table(batch), k, dimensions, None
            ).to_batches()

    return merge_top_k(candidates.rows.mapInArrow(search_partition, _RESULT_SCHEMA), k)


def _window_for_recall(
    positions_df: DataFrame, ground_truth_df: DataFrame, target_recall: float
) -> int:
    """Return the smallest window that reaches `target_recall`, counting matches on any curve."""
    pairs_df = stage(ground_truth_df.select("query_id", "vec_id")).rows
    pair_lookup = Lookup.of(
        pairs_df.withColumns({"id": col("query_id"), "is_query": lit(1)}).unionByName(
            pairs_df.withColumns({"id": col("vec_id"), "is_query": lit(0)})
        )
    )
    min_distances_df = (
        pair_lookup.join_unskewed(positions_df, ["id", "is_query"], "inner")
        .groupBy("query_id", "vec_id", "curve")
        .agg((F.max("place") - F.min("place")).alias("apart"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("apart").alias("apart"))
    )
    distances = sorted(row.apart for row in min_distances_df.collect())
    return distances[math.ceil(target_recall * len(distances)) - 1] if distances else 0


def _search_windows(
    queries: StagedTable,
    candidates: StagedTable,
    positions_df: DataFrame,
    window: int,
    k: int,
    dimensions: int,
) -> DataFrame:
    """Cogroup and score each page of consecutive candidates with queries whose windows overlap it.

    A page with many queries is replicated once per query batch to keep the tile size bounded.
    """
    page_size = min(2 * window, _TILE_ROWS)
    tile_keys = ("curve", "page", "batch")
    first_page, current_page, last_page = (
        floor(greatest(col("place") + offset, lit(0)) / page_size)
        for offset in (-window, 0, window)
    )
    query_tiles_df = positions_df.where("is_query = 1").select(
        "id",
        "curve",
        "place",
        floor(col("turn") / _TILE_ROWS).alias("batch"),
        explode(sequence(first_page, last_page)).alias("page"),
    )
    tile_lookup = Lookup.of(query_tiles_df.select(*tile_keys).distinct())
    candidate_pages_df = positions_df.where("is_query = 0").select(
        "id", "curve", "place", current_page.alias("page")
    )
    candidate_tiles_df = tile_lookup.join_unskewed(
        candidate_pages_df, ["curve", "page"], "inner"
    )

    def group_vectors_by_tile(tiles_df: DataFrame, vectors: StagedTable):
        # Both sides derive from `positions_df`. Re-alias the columns to avoid self-join ambiguity.
        joined_df = tiles_df.join(vectors.rows.hint("merge"), "id")
        return spread(joined_df.toDF(*joined_df.columns), *tile_keys).groupBy(
            *tile_keys
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _top_k_cosine(query_rows, candidate_rows, k, dimensions, window)

    return (
        group_vectors_by_tile(query_tiles_df, queries)
        .cogroup(group_vectors_by_tile(candidate_tiles_df, candidates))
        .applyInArrow(search_tile, _RESULT_SCHEMA)
    )


def _top_k_cosine(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int, window: int | None
) -> pa.Table:
    """Return each query's top k by cosine similarity, within `window` positions if given."""
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = (
        as_matrix(table["vector"], dimensions) for table in (queries, candidates)
    )
    query_norms, candidate_norms = (
        np.sqrt(sum(np.square(matrix.T))) for matrix in (query_matrix, candidate_matrix)
    )
    results = [(query_ids[:0], candidate_ids[:0], query_norms[:0])]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, _QUERIES_PER_BATCH
    ):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        valid_mask = query_ids[batch_slice, None] != candidate_ids
        if window is not None:
            offsets = (
                queries["place"].to_numpy()[batch_slice, None]
                - candidates["place"].to_numpy()
            )
            valid_mask &= np.abs(offsets) <= window
        approx_scores = (
            query_matrix[batch_slice]
            @ candidate_matrix.T
            / np.outer(query_norms[batch_slice], candidate_norms)
        )
        approx_scores[~valid_mask] = -np.inf
        kth = max(len(candidate_matrix) - k, 0)
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(
            valid_mask & (approx_scores >= thresholds)
        )
        query_idx += start
        # Sum in a fixed order so a pair scores the same in every tile and duplicate vectors tie.
        dot_products = sum(
            query_matrix[query_idx, dim] * candidate_matrix[candidate_idx, dim]
            for dim in range(dimensions)
        )
        scores = dot_products / (
            query_norms[query_idx] * candidate_norms[candidate_idx]
        )
        results.append(
            top_k_per_query(
                query_ids[query_idx], candidate_ids[candidate_idx], scores, k
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
