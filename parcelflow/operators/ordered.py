"""Window functions over ordered groups, including groups too large for a single task.

Small groups use regular windows. Large groups are globally sorted and split into slices of
bounded size. Each slice is scanned independently, and the carry-over between slices is computed
from one summary row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import stage
from parcelflow.settings import group_row_limit
from parcelflow.sources.storage import materialise

_SORT_POSITION = "sorted_place"
_SLICE = "sorted_slice"


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to carry its state across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _add_carry_over(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def lag_scan(*columns: str) -> Scan:
    """Build a scan for the previous row's `columns` as a struct, null in a group's first row."""
    value = struct(*columns)
    return Scan(
        lambda window: lag(value).over(window),
        max_by(value, _SORT_POSITION),
        lambda summary, summary_window: lag(summary).over(summary_window),
    )


def lead_scan(*columns: str) -> Scan:
    """Build a scan for the next row's `columns` as a struct, null in a group's last row."""
    value = struct(*columns)
    return Scan(
        lambda window: lead(value).over(window),
        min_by(value, _SORT_POSITION),
        lambda summary, summary_window: lead(summary).over(summary_window),
    )


def forward_fill(value: Column) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""
    return Scan(
        lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        max_by(value, when(value.isNotNull(), col(_SORT_POSITION))),
        lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        ),
    )


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        F.sum(value),
        lambda summary, summary_window: F.sum(summary).over(
            _cumulative_window(summary_window, -1)
        ),
        _add_carry_over,
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return Scan(
        lambda window: F.row_number().over(window),
        count("*"),
        lambda summary, summary_window: F.sum(summary)
        .over(_cumulative_window(summary_window, -1))
        .cast("int"),
        _add_carry_over,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must have no ties within a group."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        staged = stage(df)
        if staged.fits_one_task():
            return cls(keys, order, staged.rows)
        if not keys:
            return cls.by_ranges(staged.rows, keys, order)
        large_group_keys = Lookup.of(staged.large_groups(keys).select(*keys))
        if large_group_keys.staged.row_count == 0:
            return cls(keys, order, staged.rows)
        small_groups_df = large_group_keys.join_unskewed(staged.rows, keys, "left_anti")
        large_groups_df = large_group_keys.join_unskewed(staged.rows, keys, "left_semi")
        return cls(
            keys,
            order,
            small_groups_df,
            _assign_slices(large_groups_df, [*keys, *order]),
        )

    @classmethod
    def by_ranges(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Treat every group as large and sort all rows globally using range partitioning.

        `df` is read twice, first to sample the range boundaries, so it should be cheap to compute.
        """
        return cls(keys, order, df.limit(0), _assign_slices(df, [*keys, *order]))

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SORT_POSITION, _SLICE))

    def where(self, condition: Column) -> OrderedGroups:
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def split_by(self, *columns: str) -> OrderedGroups:
        return replace(self, keys=(*self.keys, *columns))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a column for each scan."""
        unsliced_df = _scan_with_window(
            self.whole, Window.partitionBy(*self.keys).orderBy(*self.order), scans
        )
        sliced_df = (
            None
            if self.sliced is None
            else _scan_across_slices(self.sliced, self.keys, scans)
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df)


def _assign_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.orderBy(*order).withColumn(
        _SORT_POSITION, monotonically_increasing_id()
    )
    return sorted_df.withColumn(
        _SLICE, expr(f"{_SORT_POSITION} div {group_row_limit(df.sparkSession)}")
    )


def _scan_with_window(
    df: DataFrame, window: WindowSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    return df.withColumns(
        {name: scan.within_slice(window) for name, scan in scans.items()}
    )


def _scan_across_slices(
    df: DataFrame, keys: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    # Materialise the input because it is read twice and both reads must see the same slices.
    df, slice_keys = materialise(df), (*keys, _SLICE)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_over_exprs, combined_exprs = {}, {}
    for name, scan in scans.items():
        carry_over_exprs[f"carried_{name}"] = scan.carried(col(name), summary_window)
        combined_exprs[name] = scan.combine(col(name), col(f"carried_{name}"))
    carry_over_df = (
        df.groupBy(*slice_keys)
        .agg(*(scan.slice_summary.alias(name) for name, scan in scans.items()))
        .withColumns(carry_over_exprs)
        .drop(*scans)
        .dropna("all", subset=list(carry_over_exprs))
    )
    scanned_df = _scan_with_window(
        df, Window.partitionBy(*slice_keys).orderBy(_SORT_POSITION), scans
    )
    joined_df = Lookup.of(carry_over_df).join_unskewed(scanned_df, slice_keys, "left")
    return joined_df.withColumns(combined_exprs).drop(*carry_over_exprs)
