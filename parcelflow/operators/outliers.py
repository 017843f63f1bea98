"""Outlier detection using the interquartile range (IQR) rule."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from parcelflow.feeds import KEY_MEASURES
from parcelflow.functions.arithmetic import nan_to_null
from parcelflow.functions.columns import as_column, null_to_false
from parcelflow.operators.quality import invalid_reason
from parcelflow.operators.quantiles import Quantile, summarise
from parcelflow.operators.records import number_in
from parcelflow.operators.staging import StagedTable

# Values more than this many IQRs below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def outside(value: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """Check whether a value is strictly out of bounds. False if the value or bounds are null."""
    value = as_column(value)
    return null_to_false((value < as_column(lower)) | (value > as_column(upper)))


def bound_columns(
    q1: str = "q1", q3: str = "q3", reach: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Build `lower_bound` and `upper_bound` expressions from two quartile columns."""
    margin = reach * (col(q3) - col(q1))
    return {
        "lower_bound": nan_to_null(col(q1) - margin),
        "upper_bound": nan_to_null(col(q3) + margin),
    }


@dataclass(frozen=True)
class Bounds:
    """The quartiles and outlier bounds of a column. All are None if it has no non-null values."""

    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, reach: float = IQR_MULTIPLIER
    ) -> Bounds:
        if q1 is None or q3 is None:
            return cls(q1, q3)
        limits = q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
        return cls(q1, q3, *(None if math.isnan(limit) else limit for limit in limits))

    def narrowed_to(self, other: Bounds) -> Bounds:
        """Return the intersection of these bounds and `other`."""
        lower_bounds = [
            bounds.lower_bound
            for bounds in (self, other)
            if bounds.lower_bound is not None
        ]
        upper_bounds = [
            bounds.upper_bound
            for bounds in (self, other)
            if bounds.upper_bound is not None
        ]
        return Bounds(
            lower_bound=max(lower_bounds, default=None),
            upper_bound=min(upper_bounds, default=None),
        )

    def literals(self) -> dict[str, Column]:
        return {name: lit(value).cast("double") for name, value in vars(self).items()}

    def exclude(self, value: Column | str) -> Column:
        limits = self.literals()
        return outside(value, limits["lower_bound"], limits["upper_bound"])


def quartile_measures(columns: Sequence[str]) -> dict[str, Quantile]:
    """Return the Q1 and Q3 measures that `bounds_from_summary` needs for these columns."""
    fractions = {"q1": 0.25, "q3": 0.75}
    return {
        f"{name}_{column}": Quantile(column, fraction)
        for column in columns
        for name, fraction in fractions.items()
    }


def bounds_from_summary(
    summary: Row, columns: Sequence[str], reach: float = IQR_MULTIPLIER
) -> dict[str, Bounds]:
    return {
        column: Bounds.around(summary[f"q1_{column}"], summary[f"q3_{column}"], reach)
        for column in columns
    }


def compute_iqr_bounds(
    table: DataFrame | StagedTable,
    columns: Sequence[str] = KEY_MEASURES,
    reach: float = IQR_MULTIPLIER,
) -> dict[str, Bounds]:
    """Compute the IQR bounds of each numeric column from its exact quartiles.

    The bounds are collected to the driver, so applying them is a projection and needs no join.
    """
    summary = summarise(table, [], quartile_measures(columns)).first()
    return bounds_from_summary(summary, columns, reach)


def is_outlier(bounds: Mapping[str, Bounds]) -> Column:
    """Check whether any of the numeric columns is outside its bounds."""
    return reduce(
        operator.or_, (limits.exclude(column) for column, limits in bounds.items())
    )


def is_clean(bounds: Mapping[str, Bounds]) -> Column:
    """Check that a sale is valid and not an outlier. Numeric columns must already be parsed."""
    return invalid_reason().isNull() & ~is_outlier(bounds)


def outlier_flag(column: str) -> str:
    return f"{column}_outlier_flag"


OUTLIER_FLAGS = ("invalid_flag", *map(outlier_flag, KEY_MEASURES), "any_outlier_flag")


def flag_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Add `invalid_flag`, per-column flags and `any_outlier_flag`. Inputs may be strings."""
    numeric_col = partial(number_in, df)
    flags = {
        outlier_flag(name): limits.exclude(numeric_col(name))
        for name, limits in bounds.items()
    }
    flagged_df = df.withColumns(
        {"invalid_flag": invalid_reason(numeric_col).isNotNull(), **flags}
    )
    return flagged_df.withColumn(
        "any_outlier_flag", reduce(operator.or_, map(col, flags))
    )


def is_unflagged() -> Column:
    """Check that `flag_outliers` marked a row as neither invalid nor an outlier."""
    return ~col("invalid_flag") & ~col("any_outlier_flag")
