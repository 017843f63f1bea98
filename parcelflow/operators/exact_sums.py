"""Order-independent sums of doubles that support exact retraction of values.

Subtracting a very large or infinite value from a floating-point sum does not restore the previous
sum. Instead, each group stores one integer sum per binary exponent, so the result depends only on
the values currently in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, log2, when

# A double is an integer multiple of 2**-54 times its leading power of two, and of 2**-1074.
_FRACTION_BITS = 54
_MIN_EXPONENT = -1074
# Two to this power overflows to infinity.
_INFINITE_EXPONENT = 1024


def to_sum_terms(
    df: DataFrame, keys: Sequence[str], column: str, sign: int = 1
) -> DataFrame:
    """Convert each positive value to a sum term for its group. A `sign` of -1 retracts it."""
    value = col(column)
    is_finite = value < float("inf")
    leading_exponent = floor(log2(when(is_finite, value)))
    exponent = when(
        is_finite, greatest(leading_exponent - _FRACTION_BITS, lit(_MIN_EXPONENT))
    )
    units = coalesce((value / F.pow(2.0, exponent)).cast("long"), lit(1))
    return df.select(
        *keys,
        exponent.otherwise(_INFINITE_EXPONENT).alias("exponent"),
        lit(sign).cast("long").alias("count"),
        (sign * units).cast("decimal(38, 0)").alias("units"),
    )


def aggregate_terms(terms_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate terms by group and exponent, dropping those whose net count is zero."""
    sums = (F.sum(name).alias(name) for name in ("count", "units"))
    return terms_df.groupBy(*keys, "exponent").agg(*sums).where("count != 0")


def totals(terms_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `count` and `sum` of the values in each group."""
    value = col("units").cast("double") * F.pow(2.0, "exponent")
    return terms_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum(value).alias("sum")
    )
