"""Deliveries of monthly CSV files, stored either as raw files or in two tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from parcelflow.feeds import FEEDS
from parcelflow.sources.csv_records import read_header, read_records
from parcelflow.sources.extracts import extract_path, list_finished_months
from parcelflow.sources.storage import (
    escape_glob,
    exists,
    glob_paths,
    create_local_dataframe,
)
from parcelflow.sources.tables import SCHEMAS, read_table, table_path

# A file's line IDs are offset by its month times this value, so they stay stable as files are added.
_LINE_IDS_PER_MONTH = 10**12


@dataclass(frozen=True)
class MonthlyFile:
    """The file selected for one feed and month, with the fields to read from it."""

    file_id: int
    file_name: str
    feed: str
    file_month: str
    fields: tuple[str, ...]


class Delivery(Protocol):
    def listing(self) -> DataFrame:
        """Return one row per file, with at least `file_id` and `file_name`."""

    def header_line(self, file_row: Row) -> str:
        """Return the header line of the file described by a row from `listing()`."""

    def paths(self, files: Sequence[MonthlyFile]) -> list[str]:
        """Return the storage paths that contain these files' records."""

    def records(self, files: Sequence[MonthlyFile]) -> DataFrame:
        """Return these files' records as `line_id`, `file_id` and `csv_line`."""


@dataclass(frozen=True)
class TableDelivery:
    """A delivery backed by a folder's header table and a batch or streaming `lines` DataFrame."""

    folder: str
    lines: DataFrame

    def listing(self) -> DataFrame:
        return read_table(self.lines.sparkSession, self.folder, "monthly_files")

    def header_line(self, file_row: Row) -> str:
        return file_row.header_line

    def paths(self, files: Sequence[MonthlyFile]) -> list[str]:
        return [table_path(self.folder, "monthly_file_rows")]

    def records(self, files: Sequence[MonthlyFile]) -> DataFrame:
        is_selected = col("file_id").isin([file.file_id for file in files])
        return self.lines.where(is_selected & (col("csv_line") != ""))


@dataclass(frozen=True)
class FolderDelivery:
    """A delivery of CSV files. `locations` maps each name to a file or a folder of part files."""

    spark: SparkSession
    locations: Mapping[str, str]

    def listing(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, enumerate(self.locations), "file_id long, file_name string"
        )

    def header_line(self, file_row: Row) -> str:
        return read_header(self.spark, self.locations[file_row.file_name])

    def paths(self, files: Sequence[MonthlyFile]) -> list[str]:
        return [self.locations[file.file_name] for file in files]

    def records(self, files: Sequence[MonthlyFile]) -> DataFrame:
        if not files:
            return create_local_dataframe(self.spark, [], SCHEMAS["monthly_file_rows"])
        file_ids = [file.file_id for file in files]
        month_by_file_id = map_from_arrays(
            lit(file_ids), lit([int(file.file_month) for file in files])
        )
        line_id_offset = (
            month_by_file_id[col("file_id").cast("int")] * _LINE_IDS_PER_MONTH
        )
        records_df = read_records(self.spark, dict(zip(file_ids, self.paths(files))))
        return records_df.withColumn("line_id", line_id_offset + col("line_id"))


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Open a folder's two file tables, falling back to its CSV files and completed extracts."""
    if exists(spark, table_path(folder, "monthly_files")):
        return TableDelivery(folder, read_table(spark, folder, "monthly_file_rows"))
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    csv_paths = glob_paths(spark, f"{escape_glob(folder)}/*.csv")
    locations = {path.rpartition("/")[2]: path for path in csv_paths}
    for feed in FEEDS:
        for month in list_finished_months(spark, folder, feed):
            locations[f"{feed.file_stem}{month}.csv"] = extract_path(
                folder, feed, month
            )
    return FolderDelivery(spark, locations)
