"""Incremental refresh, upsert and deduplication jobs for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from parcelflow.feeds import LISTINGS, SOLD
from parcelflow.functions.parsing import parse_number
from parcelflow.jobs import job
from parcelflow.months import LAST_MONTH, MonthRange
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.records import (
    PULL_ORDER,
    filter_property_type,
    latest,
    select_typed,
)
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.plans.extraction import extract_monthly_records
from parcelflow.sources import storage
from parcelflow.sources.feed_pages import parse_feed_entries, with_fields
from parcelflow.sources.output import OutputFolder, row_count_report
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.sources.tables import read_table

_FETCH_ORDER = ("fetched_at", "page_id", "record_no")


@job
def refresh_sold_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = LAST_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one monthly partition of `sold_by_month` with the sales from the feed pages.

    If the table does not exist, it is first backfilled from the residential sold records. Only the
    target partition is rewritten, so an interrupted run is safe to retry. Returns the row count,
    distinct key count and sales volume of every stored month.
    """
    output = OutputFolder(spark, output_dir)
    path = output.table_path("sold_by_month")
    history = inputs.residential(spark, data_dir, SOLD).select(
        *SOLD.columns, "file_month"
    )
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        history.write.mode("overwrite").partitionBy("file_month").parquet(path)
        storage.write_line(spark, f"{path}/_SUCCESS")

    pages = read_table(spark, data_dir, "feed_pages")
    entries, report = extract_monthly_records(
        pages, SOLD, MonthRange(month, month).labels(), output
    )
    month_sales = filter_property_type(with_fields(entries, SOLD.fields)).select(
        *SOLD.columns
    )
    month_sales.write.mode("overwrite").parquet(f"{path}/file_month={month}")
    output.report(f"sold_by_month_{month}", report)

    return (
        spark.read.schema(history.schema)
        .parquet(path)
        .groupBy("file_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("listing_key").alias("listing_keys"),
            F.sum(parse_number("close_price")).alias("volume"),
        )
    )


def merge_listing_pages(
    table: SnapshotTable, pages: DataFrame, output: OutputFolder
) -> Lookup:
    """Upsert each listing's latest fetched record if it is new or newer than the stored row.

    Returns the `listing_key` and `outcome` of the inserted and updated rows.
    """
    fetched = with_fields(
        parse_feed_entries(pages, LISTINGS).dropna(subset="record_no"), ["ListingKey"]
    )
    fetched = fetched.select("listing_key", *_FETCH_ORDER, "record")
    surrogate_key = when(col("listing_key").isNull(), struct("page_id", "record_no"))
    updates = latest(
        fetched.withColumn("keyless_record", surrogate_key),
        ["listing_key", "keyless_record"],
        _FETCH_ORDER,
    )
    updates, fetch_metrics = storage.observe_metrics(
        updates, {"keyless": count("keyless_record")}
    )
    updates = storage.materialise(updates.dropna(subset="listing_key"))

    existing = table.read()
    is_new = col("as_of").isNull()
    is_newer = col("fetched_at") > col("as_of")
    changes, change_metrics = storage.observe_metrics(
        updates.join(existing.select("listing_key", "as_of"), "listing_key", "left")
        .where(is_new | is_newer)
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated")),
        {"inserted": count_if(is_new), "updated": count_if(is_newer)},
    )
    changes = storage.materialise(changes)

    outcomes = Lookup.of(changes.select("listing_key", "outcome"))
    unchanged = outcomes.join_unskewed(existing, ["listing_key"], "left_anti")
    upserts = with_fields(
        changes.selectExpr("fetched_at AS as_of", "record"), LISTINGS.fields
    )
    table.publish(
        unchanged.unionByName(upserts.drop("record")).select(*existing.columns)
    )
    output.report(
        "listings_current",
        {
            **change_metrics.get,
            "kept": table.read().count() - sum(change_metrics.get.values()),
            "records_without_key": fetch_metrics.get["keyless"],
        },
    )
    return outcomes


@job
def upsert_listings_from_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched listing records into `listings_current`, which has one row per listing.

    If the table does not exist, it is first backfilled from the listing records. Returns every
    listing with its merge outcome: `inserted`, `updated` or `kept`.
    """
    output = OutputFolder(spark, output_dir)
    table = SnapshotTable(spark, f"{output.path}/listings_current")
    if not table.exists():
        records = inputs.records(spark, data_dir, LISTINGS).dropna(subset="listing_key")
        latest_records = latest(records.select(*LISTINGS.columns, *PULL_ORDER))
        table.publish(
            latest_records.drop("row_id").withColumnRenamed("loaded_at", "as_of")
        )

    outcomes = merge_listing_pages(
        table, read_table(spark, data_dir, "feed_pages"), output
    )
    merged = outcomes.join_unskewed(table.read(), ["listing_key"], "left")
    merged = merged.fillna({"outcome": "kept"})
    return select_typed(
        merged,
        "listing_key",
        "outcome",
        "as_of",
        "mls_status",
        "property_type",
        "list_price",
        "close_price",
        "listing_contract_date",
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Return the latest record per listing with a `rows_merged` count, keeping all null-key rows."""
    surrogate_key = when(col("listing_key").isNull(), col("row_id"))
    keyed = records.withColumn("keyless_row", surrogate_key)
    deduplicated = latest(keyed, ["listing_key", "keyless_row"], rows_merged=count("*"))
    return deduplicated.drop("keyless_row")


@job
def deduplicate_sold(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate residential sales by listing key and overwrite `sold_deduplicated`."""
    output = OutputFolder(spark, output_dir)
    sales = inputs.read_residential_all_columns(spark, data_dir, SOLD)
    deduplicated = stage(deduplicate(sales), before=F.sum("rows_merged"))
    output.write("sold_deduplicated", deduplicated.rows.drop("rows_merged"))
    output.report(
        "sold_deduplicated",
        row_count_report(deduplicated.figures["before"] or 0, deduplicated.row_count),
    )
    columns = (
        "row_id",
        "listing_key",
        "file_month",
        "close_date",
        "close_price",
        "rows_merged",
    )
    return select_typed(deduplicated.rows, *columns)
