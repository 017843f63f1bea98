"""Data quality flags for invalid numbers, timelines and coordinates. Flagging never drops rows.

Flags are never null. A flag is false if its condition evaluates to null or if the table lacks a
column that the rule requires.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from parcelflow.feeds import DATE_COLUMNS
from parcelflow.functions.columns import null_to_false
from parcelflow.operators.records import number_in, timestamp_or_null


class QualityRule(NamedTuple):
    """A rule's input columns and the predicate that detects a violation."""

    columns: tuple[str, ...]
    is_broken: Callable[..., Column]


_LISTED = "listing_contract_date"
_AGREED = "purchase_contract_date"
_CLOSED = "close_date"
_COORDINATE_COLUMNS = ("latitude", "longitude")

RULES = {
    "invalid_close_price_flag": QualityRule(("close_price",), lambda price: price <= 0),
    "invalid_living_area_flag": QualityRule(("living_area",), lambda area: area <= 0),
    "invalid_dom_flag": QualityRule(("days_on_market",), lambda days: days < 0),
    "invalid_bedrooms_flag": QualityRule(("bedrooms_total",), lambda rooms: rooms < 0),
    "invalid_bathrooms_flag": QualityRule(
        ("bathrooms_total_integer",), lambda rooms: rooms < 0
    ),
    "listing_after_close_flag": QualityRule(
        (_LISTED, _CLOSED), lambda listing_date, close_date: listing_date > close_date
    ),
    "purchase_after_close_flag": QualityRule(
        (_AGREED, _CLOSED), lambda purchase_date, close_date: purchase_date > close_date
    ),
    "negative_timeline_flag": QualityRule(
        (_LISTED, _AGREED, _CLOSED),
        lambda listing_date, purchase_date, close_date: (listing_date > purchase_date)
        | (purchase_date > close_date)
        | (listing_date > close_date),
    ),
    "missing_coords_flag": QualityRule(
        _COORDINATE_COLUMNS, lambda lat, lon: lat.isNull() | lon.isNull()
    ),
    "zero_coords_flag": QualityRule(
        _COORDINATE_COLUMNS, lambda lat, lon: (lat == 0) | (lon == 0)
    ),
    "positive_longitude_flag": QualityRule(
        _COORDINATE_COLUMNS, lambda lat, lon: lon > 0
    ),
}
QUALITY_FLAGS = tuple(RULES)

# Violating any of these rules makes a sale invalid. The other flags are informational.
_DISQUALIFYING_FLAGS = (
    "invalid_close_price_flag",
    "invalid_living_area_flag",
    "invalid_dom_flag",
)


def flag_quality(df: DataFrame, flags: Iterable[str] = QUALITY_FLAGS) -> DataFrame:
    """Add the quality flag columns. Numeric and date inputs may still be strings."""

    def evaluate_rule(rule: QualityRule) -> Column:
        if not set(rule.columns) <= set(df.columns):
            return lit(False)
        values = (
            (
                timestamp_or_null(df, column)
                if column in DATE_COLUMNS
                else number_in(df, column)
            )
            for column in rule.columns
        )
        return null_to_false(rule.is_broken(*values))

    return df.withColumns({name: evaluate_rule(RULES[name]) for name in flags})


def invalid_reason(numeric_col: Callable[[str], Column] = col) -> Column:
    """Return the name of the first column that makes a sale invalid, or null.

    `numeric_col` resolves a column by name.
    """
    reasons = []
    for name in _DISQUALIFYING_FLAGS:
        (column,), is_violated = RULES[name]
        reasons.append(when(is_violated(numeric_col(column)), column))
    return coalesce(*reasons)


def flag_totals(flags: Iterable[str] = QUALITY_FLAGS) -> dict[str, Column]:
    """Return aggregate expressions that count the rows with each flag set."""
    return {name: count_if(name) for name in flags}
