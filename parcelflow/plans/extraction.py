"""Build monthly CSV extracts from stored feed pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    sort_array,
)

from parcelflow.concurrency import side_by_side
from parcelflow.feeds import FEEDS, LISTINGS, SOLD, Feed
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.plans.inputs import build_feed_calendar
from parcelflow.sources import storage
from parcelflow.sources.csv_files import csv_writer
from parcelflow.sources.extracts import (
    extract_path,
    list_finished_months,
    mark_finished,
    read_extracts,
)
from parcelflow.sources.feed_pages import (
    FAILED,
    UNREADABLE,
    parse_feed_entries,
    has_next_link,
    may_contain_month,
    parse_pages,
    read_page_files,
    with_fields,
    with_file_month,
)
from parcelflow.sources.output import OutputFolder, Report
from parcelflow.sources.tables import read_table


def extract_monthly_records(
    pages: DataFrame, feed: Feed, months: Sequence[str], output: OutputFolder
) -> tuple[DataFrame, Report]:
    """Return the feed's records for the given months, with a report of counts and bad pages.

    Pages stored twice are deduplicated after the month filter, so less data is shuffled.
    """
    problem = col("problem")
    page_filter = may_contain_month(months[0]) if len(months) == 1 else True
    entries_df = (
        with_file_month(parse_feed_entries(pages, feed, page_filter), feed)
        .where(col("file_month").isin(*months) | problem.isNotNull())
        .distinct()
    )
    entries_df, metrics = storage.observe_metrics(
        entries_df,
        {
            "records": count("record_no"),
            "months_with_records": sort_array(collect_set("file_month")),
            "failed_pages": count_if(problem == FAILED),
            "unreadable_pages": count_if(problem == UNREADABLE),
        },
    )
    entries_df = storage.materialise(entries_df)
    bad_pages_df = entries_df.where(problem.isNotNull()).drop(
        "record_no", "record", "file_month"
    )
    bad_pages_path = output.report_table(f"{feed.dataset}_bad_pages", bad_pages_df)
    return entries_df.where(problem.isNull()), {
        **metrics.get,
        "bad_pages": bad_pages_path,
    }


def _to_extract_schema(
    records_df: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    return records_df.select(*feed.columns, *extra_columns).toDF(
        *feed.fields, *extra_columns
    )


def extract_month(
    pages: DataFrame, feed: Feed, month: str, output: OutputFolder
) -> DataFrame:
    """Overwrite one month's extract and return its records with `page_id` and `record_no`."""
    entries_df, report = extract_monthly_records(
        pages, feed, MonthRange(month, month).labels(), output
    )
    records_df = with_fields(entries_df, feed.fields)
    csv_writer(_to_extract_schema(records_df, feed)).save(
        extract_path(output.path, feed, month)
    )
    mark_finished(output.spark, output.path, feed, month)
    output.report(f"{feed.dataset}_extract_{month}", report)
    return records_df


def _read_pages(
    spark: SparkSession, data_dir: str, feed: Feed, page_files: str | None
) -> DataFrame:
    if page_files:
        return read_page_files(spark, page_files, feed)
    return read_table(spark, data_dir, "feed_pages")


@job
def extract_listings_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = LAST_MONTH,
    page_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the CSV extract of homes listed in the given month, regardless of status."""
    pages = _read_pages(spark, data_dir, LISTINGS, page_files)
    return extract_month(
        pages, LISTINGS, month, OutputFolder(spark, output_dir)
    ).select(
        "page_id",
        "record_no",
        "listing_key",
        "close_date",
        "close_price",
        "latitude",
        "longitude",
        "unparsed_address",
        "property_type",
        "living_area",
        "list_price",
        "mls_status",
        "subdivision_name",
        "city",
        "listing_contract_date",
        "new_construction_yn",
        "postal_code",
    )


@job
def extract_sold_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = LAST_MONTH,
    page_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the CSV extract of sales that closed in the given month."""
    pages = _read_pages(spark, data_dir, SOLD, page_files)
    return extract_month(pages, SOLD, month, OutputFolder(spark, output_dir)).select(
        "page_id",
        "record_no",
        "view_yn",
        "original_list_price",
        "listing_key",
        "close_date",
        "close_price",
        "latitude",
        "longitude",
        "unparsed_address",
        "property_type",
        "living_area",
        "mls_status",
        "subdivision_name",
        "city",
        "postal_code",
        "originating_system_name",
    )


def backfill(
    pages: DataFrame, feed: Feed, months: MonthRange, output: OutputFolder
) -> None:
    """Write the extracts for all unfinished months in a single pass over the pages."""
    finished_months = list_finished_months(output.spark, output.path, feed)
    pending_months = [
        month for month in months.labels() if month not in finished_months
    ]
    if not pending_months:
        return

    entries_df, report = extract_monthly_records(pages, feed, pending_months, output)
    records_df = with_fields(entries_df.hint("rebalance", "file_month"), feed.fields)
    extracts_df = _to_extract_schema(records_df, feed, "file_month")
    writer = csv_writer(extracts_df).partitionBy("file_month")
    writer.option("partitionOverwriteMode", "dynamic").save(
        extract_path(output.path, feed)
    )
    header_only_df = extracts_df.drop("file_month").limit(0)
    for month in pending_months:
        if month not in report["months_with_records"]:
            csv_writer(header_only_df).save(extract_path(output.path, feed, month))
        mark_finished(output.spark, output.path, feed, month)
    output.report(
        f"{feed.dataset}_backfill", {"months_written": pending_months, **report}
    )


@job
def backfill_monthly_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both feeds' extracts for a range of months, skipping those already finished.

    Reads each extract back and returns its record count and distinct listing key count.
    """
    pages = read_table(spark, data_dir, "feed_pages")
    months = MonthRange(first_month, last_month)
    output = OutputFolder(spark, output_dir)
    aggregates = count("*").alias("records"), count_distinct("ListingKey").alias(
        "listing_keys"
    )
    side_by_side(
        spark, *(partial(backfill, pages, feed, months, output) for feed in FEEDS)
    )
    count_dfs = (
        read_extracts(spark, output.path, feed)
        .where(col("file_month").between(months.first, months.last))
        .groupBy(lit(feed.name).alias("feed"), "file_month")
        .agg(*aggregates)
        for feed in FEEDS
    )
    summary_df = reduce(DataFrame.unionByName, count_dfs)
    return (
        build_feed_calendar(spark, months)
        .join(summary_df, ["feed", "file_month"], "left")
        .fillna(0)
    )


@job
def bad_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed or unparseable pages so they can be fetched again."""
    parsed_df = parse_pages(read_table(spark, data_dir, "feed_pages"), wanted=False)
    return parsed_df.dropna(subset="problem").drop("body_json", "records").distinct()


@job
def feed_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page counts, record counts and completeness for each extraction run.

    A run is complete if it has no bad pages, its pages are numbered consecutively from 1, and the
    last page has no next-page link.
    """
    run_keys = ["run_id", "feed", "request_month"]
    pages = parse_pages(read_table(spark, data_dir, "feed_pages")).select(
        *run_keys,
        "page_id",
        "page_no",
        "problem",
        coalesce(array_size("records"), lit(0)).alias("records"),
        has_next_link("body_json").alias("has_next_link"),
    )
    page_count = count("*")
    bad_page_count = count("problem")
    last_page_no = F.max("page_no")
    is_contiguous = (
        (F.min("page_no") == 1)
        & (last_page_no == page_count)
        & (count_distinct("page_no") == page_count)
    )
    has_final_page = ~max_by("has_next_link", "page_no")
    return (
        pages.distinct()
        .groupBy(*run_keys)
        .agg(
            page_count.alias("pages"),
            bad_page_count.alias("bad_pages"),
            F.sum("records").alias("records"),
            last_page_no.alias("last_page_no"),
            ((bad_page_count == 0) & is_contiguous & has_final_page).alias(
                "is_complete"
            ),
        )
    )
