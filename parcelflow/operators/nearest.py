"""Exact nearest-neighbour search using an adaptive spatial tree to handle dense regions.

Items with the same keys form a root node. Overfull nodes are recursively split into a grid of
children, so the tree is deep only where the data is dense. Probes (query points) traverse it with
one join per level. At each level, a probe prunes nodes beyond the upper bound on its k-th nearest
neighbour distance. It is then joined only to the items in the remaining leaves.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    least,
    lit,
    nth_value,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcelflow.functions.columns import evaluate_once
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import spread, stage

logger = logging.getLogger(__name__)

# A node ID encodes its path from the root in base 64, so ten levels fit in a long.
_ROOT = 1
_MAX_CHILDREN = 64
_MAX_LEVELS = 10

_TIME_BOUNDS = ("earliest", "latest")


class TimeRangeFilter(NamedTuple):
    """Restricts a probe to items whose `moment` is between its `first` and `last`, inclusive.

    Choose keys so that the timestamps for any one key span no more than a probe's time range.
    This guarantees that a node overlapping the range has its earliest or latest item within it.
    """

    moment: str
    first: str
    last: str


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """A search for each probe's `count` nearest items by Euclidean distance.

    For each axis, a probe stores its coordinate in the column of that name, and an item stores
    its bounding box in `<axis>_low` and `<axis>_high`. A probe is identified by `probe_id` and
    has one row for each combination of `keys` to search. A node with more than `leaf_size` items
    is split, unless they all have the same centre.
    """

    axes: Sequence[str]
    probe_id: Sequence[str]
    keys: Sequence[str] = ()
    count: int = 1
    radius: float = math.inf
    tolerance: float = 0.0
    period: TimeRangeFilter | None = None
    leaf_size: int = 64

    def candidates(self, probes_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return candidate probe-item pairs for the caller to rank by distance.

        The result includes every item within `radius` that is at most `tolerance` farther away
        than the probe's `count`-th nearest neighbour.
        """
        root_id = lit(_ROOT).cast("long")
        leaves, levels = self._grow_tree(
            Lookup.of(items_df.withColumn("node", root_id))
        )
        frontier_df = probes_df.withColumns(
            {
                # A probe with a null coordinate gets a null node ID, so it matches no items.
                "node": when(sum(map(col, self.axes)).isNotNull(), root_id),
                "probe_hash": xxhash64(*self.probe_id),
                "near": lit(0.0),
                "far": lit(math.inf),
                "sure_within": lit(float(self.radius)),
            }
        )
        if levels:
            frontier_df = spread(frontier_df, "probe_hash")
        for level in levels:
            frontier_df = self._descend(frontier_df, level)

        is_candidate = self._is_promising(self._least_distance())
        if self.period:
            is_candidate &= self._in_period(col(self.period.moment))
        pairs_df = leaves.join(frontier_df, [*self.keys, "node"], "inner", is_candidate)
        return pairs_df.drop("node", "probe_hash", "near", "far", "sure_within")

    def _grow_tree(self, roots: Lookup) -> tuple[Lookup, list[Lookup]]:
        """Build the tree. Return items with their leaf IDs and the nodes of each non-root level."""
        items = roots.staged
        leaf_dfs = []
        levels = []
        bbox_columns = self._sides("box_")
        nodes = self._describe_nodes(items.rows)
        intermediate_tables = [items, nodes.staged]
        while nodes.staged.figures["crowded"] and len(levels) < _MAX_LEVELS:
            overfull = nodes.where(col("is_crowded")).select(
                *self.keys, "node", *bbox_columns
            )
            joined_df = overfull.join(items, [*self.keys, "node"])
            leaf_dfs.append(
                joined_df.where(col(bbox_columns[0]).isNull()).drop(*bbox_columns)
            )
            to_split_df = joined_df.where(col(bbox_columns[0]).isNotNull())
            items = stage(
                to_split_df.withColumn("node", self._child_node()).drop(*bbox_columns)
            )
            nodes = self._describe_nodes(items.rows)
            levels.append(nodes)
            intermediate_tables.append(items)
        if not levels:
            return roots, levels
        if overfull := nodes.staged.figures["crowded"]:
            logger.warning(
                "%d nodes are still crowded after %d levels", overfull, len(levels)
            )
        leaves = Lookup.of(reduce(DataFrame.unionByName, leaf_dfs, items.rows))
        for table in intermediate_tables:
            table.release()
        return leaves, levels

    def _describe_nodes(self, items_df: DataFrame) -> Lookup:
        """Compute each node's bounding box, split flag and two representative items."""
        bbox_columns = self._sides()
        sort_key = col(self.period.moment) if self.period else xxhash64(*bbox_columns)
        representative = struct(sort_key.alias("moment"), *bbox_columns)
        extent = sum(
            F.max(self._centre(axis)) - F.min(self._centre(axis)) for axis in self.axes
        )
        nodes_df = items_df.groupBy(*self.keys, "node").agg(
            ((F.count("*") > self.leaf_size) & (extent > 0)).alias("is_crowded"),
            *(F.min(f"{axis}_low").alias(f"box_{axis}_low") for axis in self.axes),
            *(F.max(f"{axis}_high").alias(f"box_{axis}_high") for axis in self.axes),
            F.min(representative).alias("earliest"),
            F.max(representative).alias("latest"),
        )
        for name in _TIME_BOUNDS:
            flattened = {
                f"{name}_{field}": col(f"{name}.{field}")
                for field in ("moment", *bbox_columns)
            }
            nodes_df = nodes_df.withColumns(flattened).drop(name)
        return Lookup.of(nodes_df, crowded=count_if("is_crowded"))

    def _sides(self, prefix: str = "") -> list[str]:
        return [
            f"{prefix}{axis}_{bound}" for axis in self.axes for bound in ("low", "high")
        ]

    @staticmethod
    def _centre(axis: str) -> Column:
        return (col(f"{axis}_low") + col(f"{axis}_high")) / 2

    def _child_node(self) -> Column:
        """Return the ID of the child node whose grid cell contains the item's centre."""
        cells_per_axis = 2 ** (int(math.log2(_MAX_CHILDREN)) // len(self.axes))
        cell_index = lit(0)
        for axis in self.axes:
            low = col(f"box_{axis}_low")
            high = col(f"box_{axis}_high")
            fraction = try_divide(self._centre(axis) - low, high - low)
            cell_index = cell_index * cells_per_axis + least(
                floor(fraction * cells_per_axis), lit(cells_per_axis - 1)
            )
        return col("node") * _MAX_CHILDREN + cell_index

    def _descend(self, frontier_df: DataFrame, level: Lookup) -> DataFrame:
        """Expand split nodes into their children and prune nodes beyond the search bound.

        `near` is a lower bound on the distance to any item in a node, and `far` is an upper bound
        on the distance to its representative item.
        """
        representative = {
            field: col(f"earliest_{field}") for field in ("moment", *self._sides())
        }
        if self.period:
            earliest_in_range = self._in_period(representative["moment"])
            representative = {
                field: when(earliest_in_range, value).otherwise(col(f"latest_{field}"))
                for field, value in representative.items()
            }
        parent_child_ids = {
            "child": col("node"),
            "node": expr(f"node div {_MAX_CHILDREN}"),
        }
        children = level.narrowed(
            lambda nodes_df: nodes_df.withColumns(parent_child_ids)
        )
        expanded_df = children.join(frontier_df, [*self.keys, "node"]).withColumns(
            representative
        )
        if self.period:
            expanded_df = expanded_df.where(
                col("child").isNull() | self._in_period(col("moment"))
            )

        child_values = {
            "node": col("child"),
            "near": self._least_distance("box_"),
            "far": self._greatest_distance(),
        }
        updates = {
            name: when(col("child").isNull(), col(name)).otherwise(value)
            for name, value in child_values.items()
        }
        distance_window = Window.partitionBy("probe_hash", *self.probe_id).orderBy(
            "far"
        )
        unbounded_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        search_bound = least(
            nth_value("far", self.count).over(unbounded_window), "sure_within"
        )
        return (
            expanded_df.select(
                *frontier_df.drop(*updates).columns, evaluate_once(updates)
            )
            .where(self._is_promising(col("near")))
            .withColumn("sure_within", search_bound)
            .where(self._is_promising(col("near")))
        )

    def _least_distance(self, prefix: str = "") -> Column:
        """Return the minimum distance to an item's bounding box, or the one named by `prefix`."""
        return _euclidean_norm(
            f"greatest({prefix}{a}_low - {a}, {a} - {prefix}{a}_high, 0)"
            for a in self.axes
        )

    def _greatest_distance(self) -> Column:
        """Return the distance to the farthest corner of an item's bounding box."""
        return _euclidean_norm(
            f"greatest({a} - {a}_low, {a}_high - {a})" for a in self.axes
        )

    def _is_promising(self, distance: Column) -> Column:
        return distance <= col("sure_within") + self.tolerance

    def _in_period(self, timestamp: Column) -> Column:
        return timestamp.between(col(self.period.first), col(self.period.last))


def _euclidean_norm(components: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))
