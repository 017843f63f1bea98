"""Duplicate checks within the two feeds and reconciliation between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from parcelflow.feeds import CLOSED, LISTINGS, LOAD_COLUMNS, SOLD, Feed
from parcelflow.functions.columns import null_to_false, quoted
from parcelflow.functions.dates import as_date
from parcelflow.jobs import job
from parcelflow.operators.profiling import build_aggregate_report
from parcelflow.operators.records import PULL_ORDER, find_duplicate_columns
from parcelflow.plans import inputs
from parcelflow.sources.tables import read_all_columns


@job
def repeated_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing keys, distinguishing exact duplicates from changed versions.

    Rows are compared by a 128-bit hash of their fields to avoid shuffling the fields themselves.
    """

    def read_row_hashes(feed: Feed) -> DataFrame:
        df = read_all_columns(spark, data_dir, feed.table).dropna(subset="listing_key")
        # xxhash64 skips nulls, so each field is followed by a null indicator.
        names = (quoted(name) for name in df.columns if name not in LOAD_COLUMNS)
        fields = ", ".join(f"{name}, {name} IS NULL" for name in names)
        hash_exprs = (f"xxhash64({salt}, {fields}) AS digest_{salt}" for salt in (1, 2))
        return df.selectExpr("listing_key", *PULL_ORDER, *hash_exprs)

    latest_load = F.max(struct(*PULL_ORDER))
    return (
        inputs.union_datasets(read_row_hashes)
        .groupBy("dataset", "listing_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("digest_1", "digest_2").alias("distinct_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            latest_load["loaded_at"].alias("last_loaded_at"),
            latest_load["row_id"].alias("latest_row_id"),
        )
        .where("row_count > 1")
    )


@job
def repeated_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duplicate listing columns with the originals to check if dropping them loses data."""
    listings = inputs.read_residential_all_columns(spark, data_dir, LISTINGS)
    metrics = {}
    for column, duplicate in find_duplicate_columns(listings).items():
        first, second = col(column), col(duplicate)
        metrics[column] = {
            "equal_rows": count_if(first.eqNullSafe(second)),
            "only_first": count_if(first.isNotNull() & second.isNull()),
            "only_second": count_if(first.isNull() & second.isNotNull()),
            "different_rows": count_if(first != second),
        }
    return build_aggregate_report(listings, "column_name", metrics)


@job
def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest records from the two feeds for each closed sale."""

    def read_feed(feed: Feed) -> DataFrame:
        df = inputs.current(
            spark, data_dir, feed, "mls_status", "close_price", "close_date"
        )
        fields = struct(
            "mls_status", "close_price", as_date("close_date").alias("closed_on")
        )
        return df.select("listing_key", fields.alias(feed.name))

    listing = col(LISTINGS.name)
    sale = col(SOLD.name)
    is_listing_closed = null_to_false(listing["mls_status"] == CLOSED)
    same_price = listing["close_price"].eqNullSafe(sale["close_price"])
    same_day = listing["closed_on"].eqNullSafe(sale["closed_on"])
    finding = (
        when(listing.isNull(), "sold_only")
        .when(sale.isNull(), "listing_only")
        .when(~is_listing_closed, "listing_not_closed")
        .when(same_price & same_day, "agrees")
        .otherwise("differs")
    )
    joined = read_feed(LISTINGS).join(read_feed(SOLD), "listing_key", "full")
    return joined.where(sale.isNotNull() | is_listing_closed).select(
        "listing_key",
        finding.alias("finding"),
        listing["mls_status"].alias("listing_status"),
        listing["close_price"].alias("listing_close_price"),
        sale["close_price"].alias("sold_close_price"),
    )
