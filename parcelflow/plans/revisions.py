"""Revisions to monthly sales metrics caused by late-arriving and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from parcelflow.feeds import SOLD
from parcelflow.functions.dates import month_number
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange, add_months, first_day
from parcelflow.operators.quantiles import median_measures, summarise
from parcelflow.operators.records import (
    PULL_ORDER,
    has_property_type,
    latest,
    select_typed,
)
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.sources.storage import create_local_dataframe

# The as-of month and the close month, both as offsets from the first month of the range.
_MONTH_PAIR_KEY = ["as_of", "closed"]


@job
def sales_revision_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = add_months(LAST_MONTH, 1),
) -> DataFrame:
    """Reconstruct each month's sales metrics as of its own month end and every later one.

    Each listing uses its latest record at that point in time. `keys_added` and `keys_removed` count
    the sales added to and removed from the close month since the previous as-of month.
    """
    month_labels = [
        f"{month[:4]}-{month[4:]}"
        for month in MonthRange(first_month, last_month).labels()
    ]
    versions = stage(
        _build_version_history(
            inputs.records(spark, data_dir, SOLD), first_month, len(month_labels)
        )
    )

    def explode_as_of_months(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", explode(sequence("counts_from", "until")))

    sales = versions.where(expr("counts_from <= until"))
    measures = {"sale_count": count("*"), **median_measures("close_price")}
    summary = summarise(
        sales.multiplied(explode_as_of_months, len(month_labels)),
        _MONTH_PAIR_KEY,
        measures,
    )
    close_month_changed = expr("NOT closed <=> counted_in")
    added = (
        sales.rows.where(close_month_changed).groupBy("counts_from", "closed").count()
    )
    removed = (
        versions.rows.where(close_month_changed).groupBy("known", "counted_in").count()
    )

    month_pairs = [
        (as_of, closed, month_labels[as_of], month_labels[closed])
        for as_of in range(len(month_labels))
        for closed in range(as_of + 1)
    ]
    return (
        create_local_dataframe(
            spark,
            month_pairs,
            "as_of int, closed int, as_of_month string, close_yrmo string",
        )
        .join(summary, _MONTH_PAIR_KEY, "left")
        .join(added.toDF(*_MONTH_PAIR_KEY, "keys_added"), _MONTH_PAIR_KEY, "left")
        .join(removed.toDF(*_MONTH_PAIR_KEY, "keys_removed"), _MONTH_PAIR_KEY, "left")
        .fillna(0, ["sale_count", "keys_added", "keys_removed"])
        .drop(*_MONTH_PAIR_KEY)
    )


def _build_version_history(
    records: DataFrame, first_month: str, month_count: int
) -> DataFrame:
    """Return the latest record per key and load month, valid from `known` through `until`.

    For a version that is a sale, `closed` is its close month and `counts_from` its first as-of month.
    `counted_in` is the close month that included the key just before this version was loaded.
    """
    base_month = month_number(lit(first_day(first_month)))
    load_offset, close_offset = (
        month_number(column) - base_month for column in ("loaded_at", "close_date")
    )
    columns = ("listing_key", *PULL_ORDER, "close_price")
    keyed = select_typed(
        records.dropna(subset="listing_key"), *columns, "property_type", "close_date"
    )
    with_offsets = keyed.select(
        *columns,
        greatest(load_offset, lit(0)).alias("known"),
        when(has_property_type() & (close_offset >= 0), close_offset).alias("closed"),
    )
    # Deduplicating first caps each window partition at one row per month, even for skewed keys.
    monthly_versions = latest(
        with_offsets.where(col("known") < month_count), ["listing_key", "known"]
    )
    version_window = Window.partitionBy("listing_key").orderBy("known")
    previous_close_offset = lag("closed").over(version_window)
    return monthly_versions.select(
        "known",
        "closed",
        "close_price",
        (lead("known", 1, month_count).over(version_window) - 1).alias("until"),
        when(col("closed").isNotNull(), greatest("known", "closed")).alias(
            "counts_from"
        ),
        when(previous_close_offset < col("known"), previous_close_offset).alias(
            "counted_in"
        ),
    )
