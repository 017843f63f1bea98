"""Normalisation of free-text columns for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, pandas_udf, regexp_replace, trim

from parcelflow.functions.columns import as_column


def empty_to_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def normalise_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace, returning null if the result is empty."""
    return empty_to_null(trim(regexp_replace(lower(text), r"(?U)\s+", " ")))


def normalise_nfc(text: Column | str) -> Column:
    """Normalise text to Unicode NFC. Uses a pandas UDF because Spark has no built-in for it."""
    normalise_udf = pandas_udf(lambda batch: batch.str.normalize("NFC"), "string")
    return normalise_udf(as_column(text))
