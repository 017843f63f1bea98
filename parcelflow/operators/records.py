"""Common transformations for listing and sale records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import TimestampNTZType

from parcelflow.feeds import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    RESIDENTIAL,
    DUPLICATE_COLUMN_SUFFIX,
)
from parcelflow.functions.columns import evaluate_once
from parcelflow.functions.parsing import parse_number, parse_timestamp
from parcelflow.functions.text import empty_to_null, normalise_text
from parcelflow.sources.csv_files import get_header_names

# Sort key for the versions of a listing. Higher values are more recent.
PULL_ORDER = ("loaded_at", "row_id")

# Composite key that identifies a home, after normalisation by `with_home_key`.
HOME_KEY = ("postal_code", "address")


def has_property_type(property_type: str = RESIDENTIAL) -> Column:
    return col("property_type") == property_type


def filter_property_type(
    rows: DataFrame, property_type: str = RESIDENTIAL
) -> DataFrame:
    return rows.where(has_property_type(property_type))


def id_columns(rows: DataFrame) -> list[str]:
    """Return the ID columns present: `row_id` for stored extracts, `line_id` for file records."""
    return [column for column in ("row_id", "line_id") if column in rows.columns]


def select_with_ids(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the ID columns and the requested columns, skipping any that are missing."""
    return rows.select(
        *id_columns(rows), *(name for name in columns if name in rows.columns)
    )


def number_in(rows: DataFrame, column: str) -> Column:
    """Parse a column as a number, or return null if the column is missing."""
    return parse_number(column if column in rows.columns else lit(None))


def timestamp_or_null(
    rows: DataFrame, column: str, extra_formats: Sequence[str] = ()
) -> Column:
    """Parse a column as a timestamp, or return null if the column is missing."""
    if column not in rows.columns:
        return parse_timestamp(lit(None))
    if isinstance(rows.schema[column].dataType, TimestampNTZType):
        return col(column)
    return parse_timestamp(column, extra_formats)


def coerce_dates(
    rows: DataFrame,
    columns: Iterable[str] = DATE_COLUMNS,
    extra_formats: Sequence[str] = (),
) -> DataFrame:
    """Replace the given columns with parsed timestamps, skipping any that are missing."""
    existing_columns = [column for column in columns if column in rows.columns]
    return rows.withColumns(
        {
            name: timestamp_or_null(rows, name, extra_formats)
            for name in existing_columns
        }
    )


def select_typed(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, parsing known numeric and date columns."""
    numbers = {
        name: number_in(rows, name) for name in columns if name in NUMBER_COLUMNS
    }
    dates = {
        name: timestamp_or_null(rows, name) for name in columns if name in DATE_COLUMNS
    }
    parsed = numbers | dates
    if parsed:
        rows = rows.select(
            *(name for name in columns if name not in parsed), evaluate_once(parsed)
        )
    return rows.select(*columns)


def find_duplicate_columns(rows: DataFrame) -> dict[str, str]:
    """Map each column repeated in the source header to the name of its duplicate."""
    suffixed_names = {
        column: column + DUPLICATE_COLUMN_SUFFIX for column in rows.columns
    }
    return {
        column: duplicate
        for column, duplicate in suffixed_names.items()
        if duplicate in suffixed_names
    }


def drop_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Drop columns whose header ends in `.1`. Match by column name if the header is unknown."""
    duplicate_names = find_duplicate_columns(rows).values()
    return rows.drop(
        *(
            name
            for name, header in get_header_names(rows).items()
            if header.endswith(".1") or (header == name and name in duplicate_names)
        )
    )


def latest(
    rows: DataFrame,
    keys: Sequence[str] = ("listing_key",),
    order: Sequence[str] = PULL_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order`, adding or replacing columns with `aggregates`.

    Deduplicates with an aggregate instead of a window, so hot keys are reduced before the shuffle.
    """
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    latest_record = max_by(struct(*order, *value_columns), struct(*order)).alias(
        "newest"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = (
        rows.groupBy(*keys)
        .agg(latest_record, *agg_exprs)
        .select(*keys, "newest.*", *aggregates)
    )
    return deduplicated.select(*dict.fromkeys([*rows.columns, *aggregates]))


def with_home_key(rows: DataFrame) -> DataFrame:
    """Replace `unparsed_address` with a normalised `address`. Set empty `HOME_KEY` values to null."""
    key_exprs = {
        "postal_code": empty_to_null("postal_code"),
        "address": normalise_text("unparsed_address"),
    }
    return rows.withColumns(key_exprs).drop("unparsed_address")
