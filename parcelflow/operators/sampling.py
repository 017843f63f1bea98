"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from parcelflow.operators.lookup import Lookup

# Each stratum's rows are counted in 2**14 hash-range buckets. Only the cutoff bucket is sorted.
_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / one_in) of each stratum's n rows, with a `sample_weight` that sums to n.

    Rows with the lowest hashes of their unique IDs are selected, so the sample does not
    depend on input order or partitioning.
    """
    row_hash = xxhash64(lit(seed), id_column)
    bucketed = df.withColumn("ticket_range", shiftright(row_hash, 64 - _RANGE_BITS))
    keys = [*strata, "ticket_range"]

    stratum_window = Window.partitionBy(*strata)
    bucket_size = col("range_rows")
    stratum_size = F.sum("range_rows").over(stratum_window)
    sample_size = ceil(stratum_size / one_in)
    preceding_count = (
        F.sum(bucket_size).over(stratum_window.orderBy("ticket_range")) - bucket_size
    )
    selected_buckets = (
        bucketed.groupBy(*keys)
        .agg(count("*").alias("range_rows"))
        .withColumns(
            {
                "places_left": sample_size - preceding_count,
                "sample_weight": stratum_size / sample_size,
            }
        )
        .where(col("places_left") > 0)
    )

    candidates = Lookup.of(selected_buckets).join(bucketed, keys, "inner")
    is_fully_sampled = bucket_size <= col("places_left")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(row_hash, id_column))
    cutoff_sample = (
        candidates.where(~is_fully_sampled)
        .withColumn("ticket_place", rank)
        .where(col("ticket_place") <= col("places_left"))
    )
    output_columns = [*df.columns, "sample_weight"]
    return (
        candidates.where(is_fully_sampled)
        .select(*output_columns)
        .unionByName(cutoff_sample.select(*output_columns))
    )
