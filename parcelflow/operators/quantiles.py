"""Grouped summaries with exact quantiles, for groups of any size.

Spark's `percentile` holds the values of every group in a task in memory. This module does so only
when the table's row count is known to be small. Otherwise, small groups are ranked with Spark's
sort, which can spill to disk. For large groups, target ranks are found by histogram refinement:
each pass counts the values per bucket and subdivides the bucket containing the rank, until it
holds a single distinct value. Only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    row_number,
    signum,
    sort_array,
    when,
)

from parcelflow.functions.columns import quoted
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import StagedTable, ensure_staged
from parcelflow.settings import group_row_limit

_BUCKETS_PER_DOUBLING = 256
_BUCKETS_PER_SPLIT = 4096

# SQL functions that round a fractional position to its lower and upper ranks.
_ROUNDING_FUNCTIONS = ("floor", "ceil")


class Quantile(NamedTuple):
    """The value at 0-based position `fraction * (n - 1)` of a column's n sorted non-null values.

    Fractional positions are linearly interpolated. The result is null if there are no values.
    """

    column: str
    fraction: float


Measures = Mapping[str, Column | Quantile]


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def median_measures(*columns: str) -> dict[str, Quantile]:
    """Return a measure named `median_<column>` for each column."""
    return {f"median_{column}": median(column) for column in columns}


def summarise(
    table: DataFrame | StagedTable, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Group by `keys` and compute the measures, each an aggregate expression or a `Quantile`.

    Null keys form their own groups, and empty `keys` yields exactly one row. The input is staged
    first, so it should contain only the required columns.
    """
    staged = ensure_staged(table)
    if staged.fits_one_task():
        return _summarise_in_memory(staged.rows, keys, measures)
    if not keys:
        single_group_df = staged.rows.withColumn("large_group", lit(0))
        return _summarise_by_histograms(single_group_df, keys, measures)

    group_ids_df = staged.large_groups(keys).withColumn(
        "large_group", monotonically_increasing_id()
    )
    group_id_lookup = Lookup.of(group_ids_df.drop("group_rows"))
    if group_id_lookup.staged.row_count == 0:
        return _summarise_by_sorting(staged.rows, keys, measures)
    small_groups_df, large_groups_df = (
        group_id_lookup.join(staged, keys, how) for how in ("left_anti", "inner")
    )
    return _summarise_by_sorting(small_groups_df, keys, measures).union(
        _summarise_by_histograms(large_groups_df, keys, measures)
    )


def _split_measures(measures: Measures) -> tuple[list[Column], dict[str, Quantile]]:
    """Split measures into aliased aggregate expressions and quantiles."""
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    aggregates = [
        measure.alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    ]
    return aggregates, quantiles


def _quantile_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def _quantile_position_sql(count_sql: str, fraction: float) -> str:
    return f"(({count_sql} - 1) * double({fraction}))"


def _interpolate(lower: str, upper: str, position: str) -> Column:
    """Linearly interpolate between two adjacent values. All arguments are SQL expressions."""
    weight = f"({position} - floor({position}))"
    interpolated = f"nanvl({lower} * (1 - {weight}) + {upper} * {weight}, NULL)"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def _summarise_in_memory(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    def build_quantile_expr(quantile: Quantile) -> Column:
        values = quoted(f"sorted_{quantile.column}")
        position = _quantile_position_sql(f"size({values})", quantile.fraction)
        lower, upper = (
            f"get({values}, int({round_fn}({position})))"
            for round_fn in _ROUNDING_FUNCTIONS
        )
        return _interpolate(lower, upper, position)

    aggregates, quantiles = _split_measures(measures)
    for column in _quantile_columns(quantiles):
        values = collect_list(col(column).cast("double"))
        aggregates.append(sort_array(values).alias(f"sorted_{column}"))
    quantile_exprs = {
        name: build_quantile_expr(quantile) for name, quantile in quantiles.items()
    }
    return (
        df.groupBy(*keys)
        .agg(*aggregates)
        .withColumns(quantile_exprs)
        .select(*keys, *measures)
    )


def _summarise_by_sorting(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Summarise by ranking values within each group. All sorts and aggregates share one shuffle."""

    def build_quantile_expr(quantile: Quantile) -> Column:
        value, rank, count = (
            quoted(prefix + quantile.column) for prefix in ("", "place_", "count_")
        )
        position = _quantile_position_sql(count, quantile.fraction)
        lower, upper = (
            f"max(if({rank} = {round_fn}({position}), double({value}), NULL))"
            for round_fn in _ROUNDING_FUNCTIONS
        )
        return _interpolate(lower, upper, f"max({position})")

    aggregates, quantiles = _split_measures(measures)
    window_exprs = {}
    for column in _quantile_columns(quantiles):
        rank_window = Window.partitionBy(*keys).orderBy(
            col(column).cast("double").asc_nulls_last()
        )
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs[f"place_{column}"] = row_number().over(rank_window) - 1
        window_exprs[f"count_{column}"] = F.count(column).over(unbounded_window)
    quantile_exprs = [
        build_quantile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    summary_df = (
        df.withColumns(window_exprs).groupBy(*keys).agg(*aggregates, *quantile_exprs)
    )
    return summary_df.select(*keys, *measures)


def _summarise_by_histograms(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Summarise groups identified by the `large_group` column using histogram refinement."""
    aggregates, quantiles = _split_measures(measures)
    quantiles_df = _compute_quantiles(df, quantiles)
    aggregated_df = df.groupBy(*keys).agg(
        F.max("large_group").alias("large_group"), *aggregates
    )
    if keys:
        return (
            Lookup.of(quantiles_df)
            .join(aggregated_df, ["large_group"])
            .select(*keys, *measures)
        )
    row = quantiles_df.first()
    quantile_literals = {
        name: lit(row and row[name]).cast("double") for name in quantiles
    }
    return aggregated_df.withColumns(quantile_literals).select(*measures)


def _compute_quantiles(df: DataFrame, quantiles: Mapping[str, Quantile]) -> DataFrame:
    """Return one row per `large_group`, with a column for each quantile."""
    columns = _quantile_columns(quantiles)
    exploded = posexplode(array(*(col(column).cast("double") for column in columns)))
    values_df = df.select("large_group", exploded.alias("column_no", "value")).dropna()
    ranked_df = _find_values_at_ranks(
        values_df, sorted({quantile.fraction for quantile in quantiles.values()})
    )

    def build_quantile_expr(quantile: Quantile) -> Column:
        matches_column = f"column_no = {columns.index(quantile.column)}"
        position = f"if({matches_column}, {_quantile_position_sql('total', quantile.fraction)}, NULL)"
        lower, upper = (
            f"max(if(rank = {round_fn}({position}), low, NULL))"
            for round_fn in _ROUNDING_FUNCTIONS
        )
        return _interpolate(lower, upper, f"max({position})")

    quantile_exprs = [
        build_quantile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked_df.groupBy("large_group").agg(*quantile_exprs)


def _find_values_at_ranks(
    values_df: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """Find the value at the floor and ceiling `rank` of each quantile position, returned as `low`.

    Each rank is tracked by a bucket of `size` values from `low` to `high`, with `below` values
    preceding it.
    """
    group_keys = ["large_group", "column_no"]
    value = col("value")
    low = col("low")
    high = col("high")
    contains_rank = col("rank").between(col("below"), col("below") + col("size") - 1)

    log_bucket_exprs = [signum(value), rint(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)]
    ranks = [
        expr(f"{round_fn}({_quantile_position_sql('total', fraction)})")
        for fraction in fractions
        for round_fn in _ROUNDING_FUNCTIONS
    ]
    buckets_df = (
        _build_histogram(values_df, group_keys, log_bucket_exprs)
        .withColumn("total", F.sum("size").over(Window.partitionBy(*group_keys)))
        .withColumn("rank", explode(array_distinct(array(*ranks))))
        .where(contains_rank)
    )

    is_small = col("size") <= group_row_limit(values_df.sparkSession)
    sub_bucket = when(is_small, value).otherwise(
        rint((value - low) / (high - low) * _BUCKETS_PER_SPLIT)
    )
    resolved_dfs = []
    while True:
        bucket_lookup = Lookup.of(
            buckets_df, still_large=count_if((low < high) & ~is_small)
        )
        resolved_dfs.append(bucket_lookup.table.where(low == high))
        candidates_df = bucket_lookup.where(low < high).join(
            values_df, group_keys, "inner", value.between(low, high)
        )
        candidates_df = candidates_df.withColumnRenamed("below", "skipped")
        buckets_df = (
            _build_histogram(
                candidates_df, [*group_keys, "total", "rank", "skipped"], [sub_bucket]
            )
            .withColumn("below", col("below") + col("skipped"))
            .drop("skipped")
            .where(contains_rank)
        )
        if not bucket_lookup.staged.figures["still_large"]:
            return reduce(DataFrame.unionByName, resolved_dfs, buckets_df)


def _build_histogram(
    values_df: DataFrame, group_keys: Sequence[str], bucket_exprs: Sequence[Column]
) -> DataFrame:
    """Count the values per group and bucket. Each bucket must cover a contiguous value range."""
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_count = F.sum("size").over(cumulative_window) - col("size")
    return (
        values_df.groupBy(*group_keys, *bucket_exprs)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(*group_keys, "size", "low", "high", preceding_count.alias("below"))
    )
