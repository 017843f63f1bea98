"""Shared operator helpers for tokenization, text UDFs and handling duplicate ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelflow.functions.columns import as_column
from parcelflow.operators.lookup import Lookup

# Words are delimited by ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(as_column(text), lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Avoids UTF-8 decoding errors in Python."""
    return text_or_empty(text).cast("binary")


def each(values: pa.Array) -> Iterator[Any]:
    """Lazily convert Arrow values to Python, to avoid holding two copies of a batch in memory."""
    return (value.as_py() for value in values)


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: str, text: Column | str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text, transferred in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(raw) for raw in each(texts)], arrow_type)

    return process_batch(to_utf8_bytes(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_id(
    df: DataFrame,
    lookup: Lookup,
    id_column: Column | str,
    how: str,
    attach_as: str | None = None,
) -> DataFrame:
    """Join a DataFrame of any schema to a lookup, using the lookup's first column as the join key.

    Returns the columns of `df`. If `attach_as` is set, the lookup's remaining columns are added
    as a struct with that name.
    """
    join_key, *value_columns = lookup.table.columns
    wrapped_df = df.select(
        as_column(id_column).alias(join_key), struct("*").alias("whole_row")
    )
    extra_columns = [struct(*value_columns).alias(attach_as)] if attach_as else []
    return lookup.join_unskewed(wrapped_df, [join_key], how).select(
        "whole_row.*", *extra_columns
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Keep the first row per id, ordered by `order_by`. Shuffles only rows with duplicate ids."""
    duplicate_ids = _find_duplicate_ids(df, id_column)
    if duplicate_ids.staged.row_count == 0:
        return df
    deduped_df = _keep_first_per_key(
        join_by_id(df, duplicate_ids, id_column, "left_semi"), [id_column], order_by
    )
    return join_by_id(df, duplicate_ids, id_column, "left_anti").union(deduped_df)


def deduplicate_documents(
    df: DataFrame, id_column: str, variant_column: str, *content_columns: Column | str
) -> DataFrame:
    """Deduplicate rows on id and `content_columns`, and add `variant_column`.

    The new column holds a content hash for rows with a duplicate id (including a repeated null
    id), and is null otherwise. Only rows with duplicate ids are shuffled.
    """
    duplicate_ids = _find_duplicate_ids(df, id_column)
    null_variant = lit(None).cast("long")
    if duplicate_ids.staged.row_count == 0:
        return df.withColumn(variant_column, null_variant)
    # xxhash64 skips nulls, so also hash a null flag for each column.
    content_hash = xxhash64(
        *content_columns, *(as_column(c).isNull() for c in content_columns)
    )
    duplicates_df = join_by_id(df, duplicate_ids, id_column, "left_semi").withColumn(
        variant_column, content_hash
    )
    unique_df = join_by_id(df, duplicate_ids, id_column, "left_anti").withColumn(
        variant_column, null_variant
    )
    return unique_df.union(
        _keep_first_per_key(
            duplicates_df, [id_column, variant_column], [variant_column]
        )
    )


def document_key(id_column: str, variant_column: str) -> Column:
    """Build a unique key for `deduplicate_documents` output. Keys sort by id, nulls last."""
    id_ = col(id_column)
    return struct(
        id_.isNull().alias("no_id"),
        id_.alias("id"),
        col(variant_column).alias("variant"),
    )


def _find_duplicate_ids(df: DataFrame, id_column: str) -> Lookup:
    id_counts_df = df.groupBy(col(id_column).alias("id")).count()
    return Lookup.of(id_counts_df.where("count > 1").select("id"))


def _keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    rank_column = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_column) == 1).drop(rank_column)
