"""Number and date parsing for string columns. Unparseable values become null.

Spark's casts are too permissive for this data: they accept `12d` and `NaN` as numbers, and a bare
`2024` as a date. Each value is therefore validated against a regex before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)

from parcelflow.functions.columns import as_column

_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:inf(?:inity)?)) *+\z"
)
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?Z?)?+ *+\z"
)


def parse_number(column: Column | str) -> Column:
    """Parse a decimal, scientific-notation or infinite value as a double. Never returns NaN."""
    text = as_column(column).cast("string")
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(column: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date with an optional time as a `timestamp_ntz`.

    `extra_formats` are fallback Spark datetime patterns, tried in order on non-ISO values.
    """
    text = as_column(column).cast("string")
    iso_timestamp = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return coalesce(
        iso_timestamp, *(_parse_with_format(text, pattern) for pattern in extra_formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    args = trim(text), lit(pattern)
    return when(try_to_timestamp(*args).isNotNull(), to_timestamp_ntz(*args))
