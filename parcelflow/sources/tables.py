"""Table schemas and readers. Each table is a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.feeds import FEEDS
from parcelflow.sources import storage
from parcelflow.sources.csv_files import read_csv, string_schema

_LOAD_SCHEMA = "row_id bigint, file_month string, loaded_at timestamp_ntz"

SCHEMAS = {
    **{feed.table: f"{_LOAD_SCHEMA}, {string_schema(feed.columns)}" for feed in FEEDS},
    "feed_pages": (
        "page_id bigint, run_id bigint, feed string, request_month string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body_json string"
    ),
    "monthly_files": "file_id bigint, file_name string, header_line string",
    "monthly_file_rows": "line_id bigint, file_id bigint, csv_line string",
    "mortgage_rates": "observation_date date, rate_pct double",
    "school_districts": (
        "district_id bigint, district_name string, district_type string, geometry_json string"
    ),
    "boundary_files": "file_name string, geojson string",
}


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's standard columns. The explicit schema avoids inference from file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_all_columns(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its stored schema, for jobs that pass all columns through."""
    return spark.read.parquet(table_path(folder, table))


def read_with_fallback(
    spark: SparkSession, folder: str, *tables: str
) -> tuple[DataFrame, str]:
    """Return the first of `tables` that exists as Parquet or a single CSV file, and its name."""
    for table in tables:
        if storage.exists(spark, table_path(folder, table)):
            return read_all_columns(spark, folder, table), table
        if storage.exists(spark, f"{folder}/{table}.csv"):
            return read_csv(spark, f"{folder}/{table}.csv"), table
    raise FileNotFoundError(f"{folder} holds none of these tables: {', '.join(tables)}")
