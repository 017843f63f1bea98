"""Connected components by iterative graph contraction.

Each pass maps every node to the lowest-ranked node among itself and its neighbours, then rewrites
the edges to connect the merged nodes. Ranks are periodically reseeded hashes, so even a long chain
shrinks by a constant fraction each time. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import StagedTable, stage, superseding


def connected_components(edges: DataFrame) -> StagedTable:
    """Label each non-isolated `node` with a representative node of its `component`.

    `edges` must have two columns of non-null node IDs. Edges are treated as undirected.
    """
    spark = edges.sparkSession
    remaining_edges = stage(_drop_self_loops(edges.toDF("node", "other")))
    merge_history: list[Lookup] = []
    while remaining_edges.row_count or not merge_history:
        merges = Lookup.of(
            _select_merge_targets(remaining_edges.rows, pass_no=len(merge_history))
        )
        merge_history.append(merges)
        with superseding(spark, remaining_edges) as table:
            contracted = _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(remaining_edges, merges), merges
            )
            remaining_edges = stage(_drop_self_loops(contracted), table)
    remaining_edges.release()

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        members = merges.staged.narrowed(lambda df: df.toDF("member", "node"))
        with superseding(spark, labels.staged, members) as table:
            propagated = labels.join(members, ["node"])
            propagated = propagated.select("member", coalesce("component", "node"))
            labels = Lookup.of(propagated.toDF("node", "component"), table)
    return labels.staged


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _relabel_and_reverse_edges(
    edges: DataFrame | StagedTable, merges: Lookup
) -> DataFrame:
    """Replace each edge's source node with its merge target, then swap the endpoints."""
    return (
        merges.join(edges, ["node"]).select("other", "component").toDF("node", "other")
    )


def _select_merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Each ranking is used for two passes, the number needed to collapse a star graph of any size.
    The first ranking is by node ID, which immediately collapses stars centred on their lowest ID.
    """
    rank_seed = pass_no // 2
    ranked_endpoints = (
        struct(
            (xxhash64(lit(rank_seed), endpoint) if rank_seed else lit(0)).alias("rank"),
            col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    return (
        edges.select(
            least(*ranked_endpoints).alias("lower"),
            array("node", "other").alias("ends"),
        )
        .select("lower", explode("ends").alias("node"))
        .groupBy("node")
        .agg(F.min("lower")["name"].alias("component"))
    )
