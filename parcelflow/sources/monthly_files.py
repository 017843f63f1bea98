"""Select one file per feed and month, and align the files' columns by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    right,
    row_number,
    when,
)

from parcelflow.feeds import FEEDS, Feed
from parcelflow.functions.columns import evaluate_once, null_to_false, quoted
from parcelflow.functions.text import empty_to_null
from parcelflow.months import MonthRange
from parcelflow.sources.csv_files import (
    column_names,
    parse_header,
    split_lines,
    with_header_metadata,
)
from parcelflow.sources.deliveries import Delivery, MonthlyFile
from parcelflow.sources.storage import create_local_dataframe

# Files with this marker in their name have two trailing columns that are not part of the feed.
FILLED_MARKER = "_filled"
FILLED_EXTRA_COLUMNS = 2

_RECORD_COLUMNS = ("line_id", "feed", "file_month")


def month_from_file_name(file_name: Column | str) -> Column:
    """Extract the last six digits found in a file name, or null if it has no digits."""
    return empty_to_null(right(regexp_replace(file_name, "[^0-9]", ""), lit(6)))


def _feed_from_file_name(file_name: Column, prefix: str) -> Column:
    feed_cases = [
        when(file_name.startswith(prefix + feed.file_stem), feed.name) for feed in FEEDS
    ]
    return when(
        file_name.endswith(".csv") & ~file_name.contains("/"), coalesce(*feed_cases)
    )


def build_file_manifest(
    listing_df: DataFrame, months: MonthRange, prefix: str = ""
) -> DataFrame:
    """Add the `feed`, `file_month`, `is_filled` and `is_chosen` columns to a file listing.

    For each feed and month, regular files take priority over filled ones, and ties go to the name
    that sorts first. `prefix` is the provider's file name prefix before `Listing` and `Sold`.
    """
    file_name = col("file_name")
    manifest_df = listing_df.withColumns(
        {
            "feed": _feed_from_file_name(file_name, prefix),
            "file_month": month_from_file_name(file_name),
            "is_filled": file_name.contains(FILLED_MARKER),
        }
    )
    priority_window = Window.partitionBy("feed", "file_month").orderBy(
        "is_filled", "file_name"
    )
    is_eligible = col("feed").isNotNull() & col("file_month").between(
        months.first, months.last
    )
    is_chosen = null_to_false(is_eligible) & (row_number().over(priority_window) == 1)
    return manifest_df.withColumn("is_chosen", is_chosen)


def select_monthly_files(
    delivery: Delivery, months: MonthRange, prefix: str = ""
) -> list[MonthlyFile]:
    """Return the selected files in month order, at most one per feed and month."""
    files = []
    for row in (
        build_file_manifest(delivery.listing(), months, prefix)
        .where("is_chosen")
        .collect()
    ):
        fields = parse_header(delivery.header_line(row))
        feed_fields = fields[:-FILLED_EXTRA_COLUMNS] if row.is_filled else fields
        files.append(
            MonthlyFile(
                row.file_id, row.file_name, row.feed, row.file_month, tuple(feed_fields)
            )
        )
    return sorted(files, key=lambda file: (file.file_month, file.feed))


def files_for_feed(feed: Feed, files: Sequence[MonthlyFile]) -> list[MonthlyFile]:
    return [file for file in files if file.feed == feed.name]


def combined_columns(feed: Feed, files: Sequence[MonthlyFile]) -> dict[str, str]:
    """Map the feed's standard fields, then any extra fields in the files, to column names."""
    duplicate_fields = [f"{field}.1" for field in feed.repeated_fields]
    file_fields = [field for file in files for field in file.fields]
    return column_names(
        [*feed.fields, *duplicate_fields, *file_fields], taken=_RECORD_COLUMNS
    )


def split_records(df: DataFrame, files: Sequence[MonthlyFile]) -> DataFrame:
    """Replace `csv_line` with a `cells` array sized for the file with the most fields."""
    return split_lines(df, "csv_line", max([1, *(len(file.fields) for file in files)]))


def align_records(
    df: DataFrame, files: Sequence[MonthlyFile], columns: Mapping[str, str]
) -> DataFrame:
    """Parse the files' records into a common schema. `columns` maps fields to output column names.

    A single scan handles all file layouts: cells are parsed by position, then selected using a
    lookup table of each file's field positions. Fields missing from a file are null.
    """
    layouts_df = create_local_dataframe(
        df.sparkSession,
        [
            (file.file_id, file.feed, file.file_month, _field_positions(file, columns))
            for file in files
        ],
        "file_id bigint, feed string, file_month string, places array<int>",
    )
    field_exprs = [
        f"get(cells, get(places, {index})) AS {quoted(name)}"
        for index, name in enumerate(columns.values())
    ]
    parsed_df = split_records(df, files).select(
        "line_id", "file_id", evaluate_once({"cells": col("cells")})
    )
    aligned_df = parsed_df.join(broadcast(layouts_df), "file_id").selectExpr(
        *_RECORD_COLUMNS, *field_exprs
    )
    return with_header_metadata(aligned_df, columns)


def _field_positions(file: MonthlyFile, columns: Mapping[str, str]) -> list[int | None]:
    position_by_field = {field: position for position, field in enumerate(file.fields)}
    return [position_by_field.get(field) for field in columns]
