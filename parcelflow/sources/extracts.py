"""Storage paths and success markers for monthly CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.feeds import Feed
from parcelflow.sources import storage
from parcelflow.sources.csv_files import read_written_csv, string_schema

# Distinguishes a complete extract from a partial write. Overwriting the folder removes the marker.
_SUCCESS_MARKER = "_SUCCESS"


def extract_path(folder: str, feed: Feed, month: str | None = None) -> str:
    """Return a month's partition path, or the feed's extract root if `month` is omitted."""
    base_path = f"{folder}/{feed.dataset}_extracts"
    return f"{base_path}/file_month={month}" if month else base_path


def mark_finished(spark: SparkSession, folder: str, feed: Feed, month: str) -> None:
    storage.write_line(spark, f"{extract_path(folder, feed, month)}/{_SUCCESS_MARKER}")


def list_finished_months(spark: SparkSession, folder: str, feed: Feed) -> list[str]:
    pattern = (
        f"{extract_path(storage.escape_glob(folder), feed, '*')}/{_SUCCESS_MARKER}"
    )
    markers = storage.glob_paths(spark, pattern)
    return [
        marker.removesuffix(f"/{_SUCCESS_MARKER}").rpartition("=")[2]
        for marker in markers
    ]


def read_extracts(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's extracts with their CSV header names and the `file_month` partition column."""
    schema = string_schema([*feed.fields, "file_month"])
    return read_written_csv(spark, extract_path(folder, feed), schema)
