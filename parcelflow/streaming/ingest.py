"""Incrementally ingest feed pages and monthly files into the record tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelflow.feeds import FEEDS, Feed
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.records import filter_property_type, select_typed
from parcelflow.sources.deliveries import MonthlyFile, TableDelivery
from parcelflow.sources.feed_pages import parse_pages, explode_page_records, with_fields
from parcelflow.sources.monthly_files import (
    align_records,
    select_monthly_files,
    combined_columns,
    files_for_feed,
)
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.sources.storage import exists, create_local_dataframe, write_line
from parcelflow.streaming.runtime import read_if_exists, read_stream, route_stream

_PENDING_LINES_TABLE = "lines_waiting"


def _extract_feed_records(feed: Feed, opened: DataFrame) -> DataFrame:
    valid_df = opened.where((col("feed") == feed.name) & col("problem").isNull())
    return with_fields(explode_page_records(valid_df), feed.fields).drop(
        "http_status", "problem", "record"
    )


def _bad_pages(opened: DataFrame) -> DataFrame:
    return opened.dropna(subset="problem").drop("records")


@job
def stream_feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming feed pages into one table per feed, and quarantine invalid pages.

    Page IDs are kept in streaming state, so duplicates are dropped however late they arrive.
    """
    pages_df = read_stream(spark, data_dir, "feed_pages").dropDuplicates(["page_id"])
    routes = {
        f"{feed.dataset}_fetched": partial(_extract_feed_records, feed)
        for feed in FEEDS
    }
    listings_df, sales_df, _ = route_stream(
        OutputFolder(spark, output_dir),
        "feed_ingest",
        parse_pages(pages_df),
        {**routes, "pages_quarantined": _bad_pages},
        stateful=True,
    )
    columns = (
        "page_id",
        "record_no",
        "feed",
        "listing_key",
        "mls_status",
        "property_type",
        "listing_contract_date",
        "close_date",
        "list_price",
        "close_price",
    )
    return select_typed(listings_df, *columns).unionByName(
        select_typed(sales_df, *columns)
    )


@job
def stream_monthly_files(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    output_dir: str | None = None,
) -> DataFrame:
    """Append residential records from incoming CSV lines to per-feed tables partitioned by month.

    Lines from files outside the month range are staged in `lines_waiting` and backfilled when a
    later run's range includes their file. A run fails if it would deselect an already loaded file.
    """
    output = OutputFolder(spark, output_dir)
    months = MonthRange(first_month, last_month)
    lines_df = read_stream(spark, data_dir, "monthly_file_rows")
    selected_files = select_monthly_files(
        TableDelivery(data_dir, lines_df), months, file_prefix
    )
    _save_file_selection(output, selected_files)

    is_selected = col("file_id").isin([file.file_id for file in selected_files])
    routes = {
        _delivered_table_name(feed): partial(
            _parse_residential_records, feed, selected_files
        )
        for feed in FEEDS
    }
    *_, pending_df = route_stream(
        output,
        "monthly_files",
        lines_df,
        {**routes, _PENDING_LINES_TABLE: lambda batch_df: batch_df.where(~is_selected)},
        split_by={
            **dict.fromkeys(routes, ["file_month"]),
            _PENDING_LINES_TABLE: ["file_id"],
        },
    )
    _load_pending_lines(output, pending_df.where(is_selected), selected_files)
    listings_df, sales_df = (
        read_if_exists(spark, output.table_path(table), transform(lines_df).schema)
        for table, transform in routes.items()
    )
    columns = (
        "line_id",
        "feed",
        "file_month",
        "listing_key",
        "unparsed_address",
        "postal_code",
        "listing_contract_date",
        "purchase_contract_date",
        "close_date",
        "close_price",
    )
    return select_typed(listings_df, *columns).unionByName(
        select_typed(sales_df, *columns)
    )


def _delivered_table_name(feed: Feed) -> str:
    return f"{feed.dataset}_delivered"


def _parse_residential_records(
    feed: Feed, chosen: Sequence[MonthlyFile], lines: DataFrame
) -> DataFrame:
    files = files_for_feed(feed, chosen)
    feed_lines_df = lines.where(col("file_id").isin([file.file_id for file in files]))
    return filter_property_type(
        align_records(feed_lines_df, files, combined_columns(feed, files))
    )


def _save_file_selection(output: OutputFolder, chosen: Sequence[MonthlyFile]) -> None:
    """Save the file selection. Loaded rows cannot be rolled back, so files may only be added."""
    selection_table = SnapshotTable(output.spark, f"{output.path}/files_chosen")
    current_files = {(file.file_id, file.file_name) for file in chosen}
    previous_files = (
        set(map(tuple, selection_table.read().collect()))
        if selection_table.exists()
        else set()
    )
    if deselected_names := sorted(name for _, name in previous_files - current_files):
        raise ValueError(
            f"{deselected_names} are loaded but no longer chosen: use a new output folder"
        )
    if current_files != previous_files:
        selection_table.publish(
            create_local_dataframe(
                output.spark, current_files, "file_id long, file_name string"
            )
        )


def _load_pending_lines(
    output: OutputFolder, pending_df: DataFrame, chosen: Sequence[MonthlyFile]
) -> None:
    """Backfill lines that arrived before their file was selected, as one extra batch per file."""
    pending_file_ids = {
        row.file_id for row in pending_df.select("file_id").distinct().collect()
    }
    for feed in FEEDS:
        for file in files_for_feed(feed, chosen):
            batch_path = f"{output.table_path(_delivered_table_name(feed))}/batch=file_{file.file_id}"
            if file.file_id in pending_file_ids and not exists(
                output.spark, f"{batch_path}/_loaded"
            ):
                lines_df = pending_df.where(col("file_id") == file.file_id)
                records_df = _parse_residential_records(feed, chosen, lines_df)
                records_df.write.mode("overwrite").partitionBy("file_month").parquet(
                    batch_path
                )
                write_line(output.spark, f"{batch_path}/_loaded")
