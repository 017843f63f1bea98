"""Column profiling: null counts and value distributions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from parcelflow.feeds import KEY_MEASURES
from parcelflow.functions.arithmetic import rounded_percent
from parcelflow.functions.columns import null_to_false, quoted
from parcelflow.operators.quantiles import Quantile, median, summarise

# Columns whose null percentage exceeds this threshold are flagged as `high_null`.
HIGH_NULL_PCT = 90.0


def null_count_aggregates(columns: Iterable[str]) -> dict[str, Column]:
    """Return aggregate expressions that count the nulls in each column."""
    return {name: F.expr(f"count(1) - count({quoted(name)})") for name in columns}


def null_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and `column_name`, with its `row_count` and `null_count`."""
    aggregates = (
        expr.alias(name) for name, expr in null_count_aggregates(columns).items()
    )
    wide_df = df.groupBy(*keys).agg(count("*").alias("row_count"), *aggregates)
    return wide_df.unpivot([*keys, "row_count"], None, "column_name", "null_count")


def build_null_report(
    df: DataFrame, columns: Sequence[str], high_null_pct: float = HIGH_NULL_PCT
) -> DataFrame:
    """Report nulls per column, with `report_order` ranking by descending null percentage."""
    return rank_null_counts(null_counts(df, columns), high_null_pct)


def rank_null_counts(
    counts_df: DataFrame, high_null_pct: float = HIGH_NULL_PCT
) -> DataFrame:
    """Convert the output of `null_counts` to the report returned by `build_null_report`."""
    null_pct_window = Window.orderBy(desc("null_pct"), "column_name")
    return (
        counts_df.withColumn("null_pct", rounded_percent("null_count", "row_count"))
        .withColumn("high_null", null_to_false(col("null_pct") > high_null_pct))
        .withColumn("report_order", row_number().over(null_pct_window))
        .drop("row_count")
    )


def unpivot_numeric_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Unpivot numeric columns into `field_name` and `field_value`, dropping null values."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "field_name", "field_value")
    return unpivoted_df.where(col("field_value").isNotNull())


def distributions(
    df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Compute count, range, mean and exact quantiles per numeric column, skipping all-null ones."""
    value_column = "field_value"
    measures = {
        "value_count": count(value_column),
        "min_value": F.min(value_column),
        "max_value": F.max(value_column),
        "mean_value": avg(value_column),
        "p25": Quantile(value_column, 0.25),
        "median_value": median(value_column),
        "p75": Quantile(value_column, 0.75),
        "p99": Quantile(value_column, 0.99),
    }
    return summarise(
        unpivot_numeric_columns(df, keys, columns), [*keys, "field_name"], measures
    )


def build_aggregate_report(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate a table in a single pass into a report with one row per entry in `metrics`.

    Each entry's key goes in `label_column`, and its aggregates form the remaining columns.
    """
    report_rows = [
        struct(
            lit(label).alias(label_column),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        for label, aggregates in metrics.items()
    ]
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))
