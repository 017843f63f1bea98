"""Test exact and approximate nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import product

import duckdb
import numpy as np
import pytest

from parcelflow.llm import queries, specs
from parcelflow.llm.curve_search import find_approximate_neighbours
from parcelflow.llm.exact_search import quantise, top_k_inner_product
from parcelflow.llm.hilbert import hilbert_keys
from parcelflow.sources.storage import create_local_dataframe
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, low_size_limits, to_tuples


def table(spark, rows, element_type="float"):
    return create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def dot(left, right):
    return sum(x * y for x, y in zip(left, right))


def cosine(left, right):
    return dot(left, right) / (
        math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    )


def brute_force_neighbours(query_rows, corpus_rows, k, similarity_fn):
    neighbours = []
    for query_id, query in query_rows:
        scores = sorted(
            (-similarity_fn(query, vector), id_)
            for id_, vector in corpus_rows
            if id_ != query_id
        )
        neighbours += [
            (query_id, i + 1, id_, -score) for i, (score, id_) in enumerate(scores[:k])
        ]
    return neighbours


def recall(actual, expected):
    pairs = [
        {(row[0], row[2]) for row in to_tuples(rows)} for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_exact_neighbours_match_sql_spec(spark):
    folder = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(specs.EXACT_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(queries.exact_neighbours(spark, folder), expected)


@pytest.mark.parametrize("spread", [2, 300])
def test_pruning_across_blocks_preserves_results_and_ties(spark, spread):
    rng = np.random.default_rng(spread)
    decaying_vectors = rng.integers(-spread, spread, (900, 27)) * (
        np.arange(27, 0, -1) // 7
    )
    rows = list(
        enumerate(decaying_vectors.tolist() + [decaying_vectors[0].tolist()] * 400)
    )
    neighbours_df = top_k_inner_product(
        table(spark, rows[::4], "long"),
        table(spark, rows, "long"),
        4,
        block_values=8000,
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(rows[::4], rows, 4, dot))


def test_exact_search_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [2.0**22, 1 / 256]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        table(spark, valid_rows + valid_rows[:2] + invalid_rows),
        "id",
        "vector",
        "score",
        "rank",
    )
    quantised_df = df.withColumn("embedding", quantise("embedding"))
    quantised_rows = [
        (id_, [math.floor(256 * x) for x in vector]) for id_, vector in valid_rows
    ]
    neighbours_df = top_k_inner_product(quantised_df, quantised_df, 5)
    assert_same_rows(
        neighbours_df, brute_force_neighbours(quantised_rows, quantised_rows, 5, dot)
    )
    assert top_k_inner_product(quantised_df, quantised_df.limit(0), 5).count() == 0


def test_scores_are_exact_beyond_double_precision_and_saturate_at_long_max(spark):
    df = table(
        spark, [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [2**62])], "long"
    )
    assert to_tuples(
        top_k_inner_product(df.where("vec_id = 0"), df, 3).orderBy("rank")
    ) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 3),
        (0, 3, 1, 2**60 + 2),
    ]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_neighbours_meet_recall_target_with_exact_cosine_scores(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows("embeddings", "sf0.1")
    ]
    actual = to_tuples(queries.curve_neighbours(spark, data_folder("sf0.1")))
    vectors = dict(rows)
    expected = brute_force_neighbours(
        [row for row in rows if row[0] % 50 == 0], rows, 5, cosine
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_recall_meets_target_with_out_of_sample_queries_and_skew(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12))
    clustered_vectors = centroids.repeat(20, axis=0) + rng.normal(size=(800, 12))
    rows = list(
        enumerate(clustered_vectors.tolist() + [clustered_vectors[0].tolist()] * 400)
    )
    query_df = table(spark, rows[::6], "double")
    corpus_df = table(spark, rows, "double")
    with low_size_limits(spark, rows=500):
        actual = find_approximate_neighbours(
            query_df, corpus_df, 5, curves=6, sample_rows=50
        ).collect()
    assert recall(actual, brute_force_neighbours(rows[::6], rows, 5, cosine)) >= 0.9


def test_curve_search_handles_edge_cases(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.5]), (4, [-1.0, 0.25, 3.0])]
    invalid_rows = [
        (5, [0.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, []),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        table(spark, valid_rows + valid_rows[:1] + invalid_rows),
        "id",
        "vector",
        "key",
        "place",
    )
    assert_same_rows(
        find_approximate_neighbours(df, df, 5),
        brute_force_neighbours(valid_rows, valid_rows, 5, cosine),
    )
    assert find_approximate_neighbours(df.limit(0), df, 5).count() == 0
    single_row_df = df.where("vec_id = 3")
    assert find_approximate_neighbours(single_row_df, single_row_df, 5).count() == 0
