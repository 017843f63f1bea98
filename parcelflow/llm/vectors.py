"""Helpers shared by both vector searches: validation, matrix conversion and top-k merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, row_number, size

from parcelflow.llm.rows import deduplicate_by_id
from parcelflow.operators.staging import StagedTable, stage


def all_finite(vector: Column) -> Column:
    """Return true if no component is null, NaN or infinite, and false or null otherwise."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def stage_vectors(df: DataFrame, is_valid: Column) -> StagedTable:
    """Stage valid (`id`, `vector`) rows, deduplicated by id, and record the max `dimensions`."""
    valid_df = df.where(col("id").isNotNull() & all_finite(col("vector")) & is_valid)
    return stage(
        deduplicate_by_id(valid_df, "id", "vector"), dimensions=F.max(size("vector"))
    )


def get_max_dimensions(*tables: StagedTable) -> int:
    return max(table.figures["dimensions"] or 1 for table in tables)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype=np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dimensions), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def top_k_per_query(
    queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top k scored pairs per query, sorted by query and then by descending score."""
    order = np.lexsort((candidates, -scores, queries))
    sorted_queries = queries[order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
    return queries[top_indices], candidates[top_indices], scores[top_indices]


def merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge partial results into the top k per query. Spark applies the limit before shuffling."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = partial_results.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
