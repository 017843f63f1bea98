"""Feature engineering on raw sales columns.

Numeric values outside their valid range are treated as missing. Each numeric feature has a
missing-value indicator column, so models can learn the effect of missingness.
"""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    datediff,
    dayofyear,
    lit,
    log,
    sin,
    substring_index,
    trim,
    when,
)

from parcelflow.functions.columns import null_to_false
from parcelflow.functions.dates import as_date
from parcelflow.functions.text import empty_to_null, normalise_text

Features = dict[str, Column]


class FeatureScale(NamedTuple):
    """A numeric feature's valid range, typical value for centring, and log-transform flag."""

    least: float
    most: float
    typical: float
    logarithmic: bool = False


FEATURE_SCALES = {
    "living_area": FeatureScale(100, 20_000, 1_700, logarithmic=True),
    "lot_size_square_feet": FeatureScale(100, 10_000_000, 7_000, logarithmic=True),
    "bedrooms_total": FeatureScale(0, 15, 3),
    "bathrooms_total_integer": FeatureScale(0, 15, 2),
    "garage_spaces": FeatureScale(0, 15, 2),
    "year_built": FeatureScale(1800, 2100, 1985),
    "original_list_price": FeatureScale(10_000, 100_000_000, 800_000, logarithmic=True),
}

ROOM_AND_AGE_COLUMNS = ("bedrooms_total", "bathrooms_total_integer", "year_built")
BUILDING_COLUMNS = (
    "living_area",
    "lot_size_square_feet",
    "garage_spaces",
    *ROOM_AND_AGE_COLUMNS,
)
AMENITY_COLUMNS = (
    "pool_private_yn",
    "view_yn",
    "waterfront_yn",
    "fireplace_yn",
    "new_construction_yn",
)
CATEGORY_COLUMNS = ("property_sub_type", "county_or_parish", "city", "postal_code")

# Every column that describes the home itself.
HOME_COLUMNS = (*BUILDING_COLUMNS, *AMENITY_COLUMNS, *CATEGORY_COLUMNS)

# Dates more than this many years from the prediction month are treated as data entry errors.
_TREND_YEARS = 8


def is_in_valid_range(column: str) -> Column:
    return null_to_false(
        col(column).between(FEATURE_SCALES[column].least, FEATURE_SCALES[column].most)
    )


def _impute_with_indicator(name: str, value: Column) -> Features:
    return {
        f"x_{name}": coalesce(value, lit(0.0)),
        f"x_{name}_missing": value.isNull().cast("double"),
    }


def numbers(*columns: str) -> Features:
    features: Features = {}
    for column in columns:
        scale = FEATURE_SCALES[column]
        value = col(column)
        centred = (
            log(value / scale.typical) if scale.logarithmic else value - scale.typical
        )
        features |= _impute_with_indicator(
            column, when(is_in_valid_range(column), centred)
        )
    return features


def build_home_features() -> Features:
    """Build the size, room count, age and amenity features."""
    amenities = {
        f"x_{name}": null_to_false(col(name) == "True").cast("double")
        for name in AMENITY_COLUMNS
    }
    return numbers(*BUILDING_COLUMNS) | amenities


def build_trend_features(column: str, reference_date: date) -> Features:
    years = datediff(as_date(column), lit(reference_date)) / 365.25
    return _impute_with_indicator(
        f"{column}_years", when(F.abs(years) <= _TREND_YEARS, years)
    )


def build_seasonal_features(column: str) -> Features:
    angle = dayofyear(as_date(column)) * (2 * math.pi / 365.25)
    fourier_terms = {f"x_{column}_sine": sin(angle), f"x_{column}_cosine": cos(angle)}
    return {name: coalesce(term, lit(0.0)) for name, term in fourier_terms.items()}


def normalise_categories(sales: DataFrame) -> DataFrame:
    """Normalise the text of categorical columns and strip postal code suffixes."""
    normalised_cols = {name: normalise_text(name) for name in CATEGORY_COLUMNS}
    postal_code = empty_to_null(trim(substring_index("postal_code", "-", 1)))
    return sales.withColumns(normalised_cols | {"postal_code": postal_code})
