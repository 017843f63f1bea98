"""Input readers shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelflow.feeds import FEEDS, SOLD, Feed
from parcelflow.months import MonthRange
from parcelflow.operators.districts import select_districts
from parcelflow.operators.records import (
    PULL_ORDER,
    filter_property_type,
    latest,
    select_typed,
)
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.sources.boundaries import read_districts
from parcelflow.sources.rates import rate_series_path, read_rate_series
from parcelflow.sources.stage_tables import find_stage_table, read_stage_table
from parcelflow.sources.storage import exists, create_local_dataframe
from parcelflow.sources.tables import read_all_columns, read_table, table_path


def records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw records from every pull of a feed, with fields as strings."""
    return read_table(spark, data_dir, feed.table)


def residential(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_property_type(records(spark, data_dir, feed))


def read_residential_all_columns(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read residential rows with every stored column, including duplicate columns."""
    return filter_property_type(read_all_columns(spark, data_dir, feed.table))


def read_stage_input(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    previous_stage: str,
    source: str | None,
) -> DataFrame:
    """Read the input for a preparation stage that runs standalone.

    Uses the table at `source` if given, then the residential rows of the raw feed table if it
    exists in `data_dir`, and otherwise the previous stage's output table in `data_dir`.
    """
    if not source and exists(spark, table_path(data_dir, feed.table)):
        return read_residential_all_columns(spark, data_dir, feed)
    previous_table = f"{feed.dataset}_{previous_stage}"
    return read_stage_table(
        spark, source or find_stage_table(spark, data_dir, previous_table)
    )


def sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read columns of residential sales, parsing numbers and dates and retaining duplicates."""
    return select_typed(residential(spark, data_dir, SOLD), *columns)


def read_keyed_records(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    """Read `listing_key` and the given typed columns for residential rows with a non-null key."""
    keyed_df = residential(spark, data_dir, feed).dropna(subset="listing_key")
    return select_typed(keyed_df, "listing_key", *columns)


def current(spark: SparkSession, data_dir: str, feed: Feed, *columns: str) -> DataFrame:
    """Return the latest record for each listing key from `read_keyed_records`."""
    return latest(
        read_keyed_records(spark, data_dir, feed, *PULL_ORDER, *columns)
    ).drop(*PULL_ORDER)


def union_datasets(build: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of `build` for each feed, labelled with a leading `dataset` column."""
    feed_dfs = [
        build(feed).select(lit(feed.dataset).alias("dataset"), "*") for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def build_feed_calendar(spark: SparkSession, months: MonthRange) -> DataFrame:
    """Return every expected (`feed`, `file_month`) pair for the month range."""
    expected_rows = [(feed.name, month) for feed in FEEDS for month in months.labels()]
    return create_local_dataframe(
        spark, expected_rows, "feed string, file_month string"
    )


def load_rate_series(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    return read_rate_series(spark, path or rate_series_path(spark, data_dir))


def load_district_layer(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    return read_districts(spark, path or table_path(data_dir, "school_districts"))


def build_shape_index(shapes_df: DataFrame, data_dir: str, feed: Feed) -> ShapeIndex:
    """Build a spatial index of the shapes, sizing the grid by the feed's record count."""
    return ShapeIndex.of(
        shapes_df, points=records(shapes_df.sparkSession, data_dir, feed).count()
    )


def unified_districts(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Build a spatial index of unified school districts for joining to sales."""
    return build_shape_index(
        select_districts(load_district_layer(spark, data_dir)), data_dir, SOLD
    )
