"""Price and timeline metrics of a sale, and their medians by market segment."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc_nulls_last, month, year

from parcelflow.functions.arithmetic import ratio
from parcelflow.functions.dates import elapsed_days, month_key
from parcelflow.operators.quantiles import median_measures, summarise
from parcelflow.operators.records import number_in, timestamp_or_null
from parcelflow.operators.staging import StagedTable, ensure_staged

METRIC_TYPES = {
    "price_ratio": "double",
    "price_per_sqft": "double",
    "close_year": "long",
    "close_month": "long",
    "close_yrmo": "string",
    "listing_to_contract_days": "long",
    "contract_to_close_days": "long",
}
METRICS = tuple(METRIC_TYPES)

# Numeric input columns for a segment summary.
SEGMENT_NUMERIC_COLUMNS = (
    "close_price",
    "original_list_price",
    "living_area",
    "days_on_market",
)
BY_TYPE = ("property_type", "property_sub_type")
BY_COUNTY = ("county_or_parish",)


def price_ratio(numeric_col: Callable[[str], Column] = col) -> Column:
    """Divide close price by original list price. `numeric_col` resolves a column by name."""
    return ratio(numeric_col("close_price"), numeric_col("original_list_price"))


def price_per_sqft(numeric_col: Callable[[str], Column] = col) -> Column:
    return ratio(numeric_col("close_price"), numeric_col("living_area"))


def with_price_ratios(numbers: DataFrame) -> DataFrame:
    return numbers.withColumns(
        {"price_ratio": price_ratio(), "price_per_sqft": price_per_sqft()}
    )


def with_market_metrics(sales_df: DataFrame) -> DataFrame:
    """Add the `METRICS` columns. Numeric and date inputs may still be strings."""
    numeric_col = partial(number_in, sales_df)
    listing_date, purchase_date, close_date = (
        timestamp_or_null(sales_df, column)
        for column in ("listing_contract_date", "purchase_contract_date", "close_date")
    )
    return sales_df.withColumns(
        {
            "price_ratio": price_ratio(numeric_col),
            "price_per_sqft": price_per_sqft(numeric_col),
            "close_year": year(close_date).cast("long"),
            "close_month": month(close_date).cast("long"),
            "close_yrmo": month_key(close_date),
            "listing_to_contract_days": elapsed_days(listing_date, purchase_date),
            "contract_to_close_days": elapsed_days(purchase_date, close_date),
        }
    )


def summarise_segments(
    numbers: DataFrame | StagedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the count of sales with a close price and four exact medians per segment.

    `numbers` must contain `keys` and `SEGMENT_NUMERIC_COLUMNS`. Rows with a null key are excluded.
    """
    measures = {
        "sale_count": count("close_price"),
        **median_measures(
            "close_price", "price_per_sqft", "days_on_market", "price_ratio"
        ),
    }
    staged = ensure_staged(numbers).narrowed(lambda df: df.dropna(subset=list(keys)))
    return summarise(staged.narrowed(with_price_ratios), keys, measures)


def county_price_desc_order() -> list[Column]:
    return [desc_nulls_last("median_close_price"), asc("county_or_parish")]
