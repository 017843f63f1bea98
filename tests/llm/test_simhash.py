"""Test SimHash fingerprints and clusters against a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from parcelflow.llm import queries
from parcelflow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from parcelflow.sources.storage import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, low_size_limits, to_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_clusters(texts):
    fingerprints = {id_: reference_fingerprint(text) for id_, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return [
        (id_, fingerprints[id_], min_id)
        for id_, min_id in reference_components(fingerprints, edges).items()
    ]


def test_sample_groups_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    expected = [
        (id_, f"{fingerprint:016x}", min_id)
        for id_, fingerprint, min_id in brute_force_clusters(texts)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_folder("sf0.001")), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_star_edges_yield_same_components_as_all_pairs_within_radius(spark, radius):
    rng = random.Random(radius)
    hashes = {0, -1, -(2**63)}
    while len(hashes) < 150:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        hashes.add(rng.choice(sorted(hashes)) ^ flip_mask)
    edges = to_tuples(
        link_similar_fingerprints(
            create_local_dataframe(spark, zip(hashes), "fingerprint long"), radius
        )
    )
    similar_pairs = [
        pair for pair in combinations(hashes, 2) if distance(*pair) <= radius
    ]
    assert all(distance(*edge) <= radius for edge in edges)
    assert reference_components(hashes, edges) == reference_components(
        hashes, similar_pairs
    )


def test_grouping_handles_edge_cases_long_texts_and_skew(spark):
    near_duplicates = [f"{prose(400, 1)} {prose(1, seed)}" for seed in range(25)]
    texts = [*EDGE_CASE_TEXTS, prose(70_000, 2), *near_duplicates, *[prose(30, 3)] * 20]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "label"
    )
    with low_size_limits(spark, rows=10):
        actual = to_tuples(
            near_duplicate_groups(docs_df.union(docs_df.where("doc_id = 3")))
        )
    expected = brute_force_clusters(dict(enumerate(texts)))
    actual_unsigned = [
        (id_, fingerprint % 2**64, min_id) for id_, fingerprint, min_id in actual
    ]
    assert_same_rows(actual_unsigned, [*expected, expected[3]])
    assert near_duplicate_groups(docs_df.limit(0)).count() == 0


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = [prose(50, 1), prose(50, 2), prose(50, 1).upper(), None, ""]
    docs_df = with_conflicting_columns(documents(spark, texts), "whole_row", "place")
    deduped_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, docs_df.where("doc_id IN (0, 1, 3)"))


def test_texts_with_null_or_duplicate_ids_are_dropped_only_if_near_duplicates(spark):
    originals = [
        (id_, prose(50, seed)) for seed, id_ in enumerate([None, None, 7, 7, 8])
    ]
    duplicates = [
        (id_, originals[i][1].upper()) for id_, i in ((None, 0), (7, 2), (None, 4))
    ]
    deduped_df = drop_near_duplicates(
        create_local_dataframe(
            spark, originals + duplicates, "doc_id long, text string"
        )
    )
    assert_same_rows(
        [(id_, text.lower()) for id_, text in to_tuples(deduped_df)], originals
    )
