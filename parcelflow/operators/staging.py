"""Staging tables with known row counts, which operators use to choose a partitioning strategy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from parcelflow.settings import group_row_limit, shuffle_partitions
from parcelflow.sources.storage import ScratchTable, observe_metrics, scratch_scope


@dataclass(frozen=True)
class StagedTable:
    """Rows materialised in shared storage for cheap reuse, with metrics collected on write."""

    rows: DataFrame
    row_count: int
    figures: Mapping[str, Any]
    table: ScratchTable

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> StagedTable:
        """Apply a cheap transformation that adds no rows. Metrics are retained as upper bounds."""
        return replace(self, rows=transform(self.rows))

    def multiplied(
        self, transform: Callable[[DataFrame], DataFrame], max_fanout: int
    ) -> StagedTable:
        """Apply a cheap transformation with a fan-out of at most `max_fanout`, without restaging."""
        return replace(
            self, rows=transform(self.rows), row_count=self.row_count * max_fanout
        )

    def where(self, condition: Column) -> StagedTable:
        return self.narrowed(lambda rows: rows.where(condition))

    def fits_one_task(self) -> bool:
        return self.row_count <= group_row_limit(self.rows.sparkSession)

    def large_groups(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys and `group_rows` counts of groups too large for a single task."""
        group_sizes = self.rows.groupBy(*keys).agg(count("*").alias("group_rows"))
        return group_sizes.where(
            col("group_rows") > group_row_limit(self.rows.sparkSession)
        )

    def release(self) -> None:
        """Free the table's storage. Call this only after its last read."""
        self.table.release()


def stage(
    rows: DataFrame, into: ScratchTable | None = None, **metrics: Column
) -> StagedTable:
    """Write rows to shared storage, collecting the row count and `metrics` during the write."""
    observed_df, observation = observe_metrics(
        rows, {"row_count": count("*"), **metrics}
    )
    table = into or ScratchTable(rows.sparkSession)
    staged_df = table.fill(observed_df)
    metric_values = observation.get
    return StagedTable(staged_df, metric_values.pop("row_count"), metric_values, table)


@contextmanager
def superseding(spark: SparkSession, *old: StagedTable) -> Iterator[ScratchTable]:
    """Yield a scratch table for the output of one loop iteration.

    Afterwards, release the `old` tables and any other tables created during the iteration.
    """
    table = ScratchTable(spark)
    with scratch_scope():
        yield table
    for staged in old:
        staged.release()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with a fixed count so AQE does not coalesce small inputs."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def ensure_staged(rows: DataFrame | StagedTable) -> StagedTable:
    return rows if isinstance(rows, StagedTable) else stage(rows)
