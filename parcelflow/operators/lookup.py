"""Skew-aware joins between a large table and a lookup table of unknown size."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from parcelflow.functions.columns import quoted
from parcelflow.operators.staging import StagedTable, ensure_staged, stage
from parcelflow.settings import broadcast_byte_limit, group_row_limit
from parcelflow.sources.storage import ScratchTable

logger = logging.getLogger(__name__)

# After excluding this many of the most frequent keys, no key has more than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

_BYTES_PER_VALUE = 8
_SALT = "hot_key_salt"


def _estimated_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimated_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        content_size = " + ".join(field_sizes)
    elif isinstance(data_type, ArrayType):
        item_size = _estimated_size_sql("item", data_type.elementType)
        content_size = (
            f"aggregate({value_sql}, 0, (total, item) -> total + {item_size})"
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_size = f"octet_length({value_sql})"
    else:
        return str(_BYTES_PER_VALUE)
    return f"{_BYTES_PER_VALUE} + coalesce({content_size}, 0)"


@dataclass(frozen=True)
class Lookup:
    """A staged lookup table with few rows per key and an estimated size in bytes."""

    staged: StagedTable

    @classmethod
    def of(
        cls, df: DataFrame, scratch_table: ScratchTable | None = None, **metrics: Column
    ) -> Lookup:
        sizes = (
            _estimated_size_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
        return cls(
            stage(df, scratch_table, bytes=F.sum(F.expr(" + ".join(sizes))), **metrics)
        )

    @property
    def table(self) -> DataFrame:
        return self.staged.rows

    def fits_broadcast(self) -> bool:
        return (self.staged.figures["bytes"] or 0) <= broadcast_byte_limit(
            self.table.sparkSession
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a cheap transformation that does not increase the table's size."""
        return Lookup(self.staged.narrowed(transform))

    def where(self, condition: Column) -> Lookup:
        return self.narrowed(lambda rows: rows.where(condition))

    def select(self, *columns: str) -> Lookup:
        return self.narrowed(lambda rows: rows.select(*columns))

    def join(
        self,
        rows: DataFrame | StagedTable,
        keys: Sequence[str],
        how: str = "left",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join `rows` (the left side) to the lookup using null-safe key equality.

        A small lookup is broadcast. A large one uses a shuffle join, except for hot keys. Their
        lookup rows are broadcast to avoid a shuffle or, if still too large to broadcast, each hot
        key is salted across a number of tasks proportional to its row count.
        """
        left_df = rows.rows if isinstance(rows, StagedTable) else rows
        if self.fits_broadcast() or left_df.isStreaming:
            return self.join_unskewed(left_df, keys, how, condition)

        staged = ensure_staged(rows)
        top_keys_df = (
            staged.large_groups(keys).orderBy(desc("group_rows")).limit(_MAX_HOT_KEYS)
        )
        salt_count = ceil(col("group_rows") / group_row_limit(left_df.sparkSession))
        hot_keys = Lookup.of(top_keys_df.select(*keys, salt_count.alias(_SALT)))
        if hot_keys.staged.row_count == 0:
            return self.join_unskewed(staged.rows, keys, how, condition)
        if hot_keys.staged.row_count == _MAX_HOT_KEYS:
            logger.warning(
                "Only the %d busiest values of %s are split", _MAX_HOT_KEYS, keys
            )

        hot_lookup = Lookup.of(hot_keys.join_unskewed(self.table, keys, "inner"))
        skewed_df = hot_keys.join_unskewed(staged.rows, keys, "inner")
        unskewed_df = hot_keys.join_unskewed(staged.rows, keys, "left_anti")
        return hot_lookup._join_hot(skewed_df, keys, how, condition).unionByName(
            self.join_unskewed(unskewed_df, keys, how, condition)
        )

    def _join_hot(
        self, rows: DataFrame, keys: Sequence[str], how: str, condition: Column | None
    ) -> DataFrame:
        """Join hot-key rows. On both sides, the salt column holds each key's number of salts."""
        if self.fits_broadcast():
            unsalted_lookup = self.narrowed(lambda df: df.drop(_SALT))
            return unsalted_lookup.join_unskewed(rows.drop(_SALT), keys, how, condition)
        all_salts = explode(sequence(lit(0), col(_SALT) - 1))
        replicated_lookup = Lookup.of(self.table.withColumn(_SALT, all_salts))
        # Hash the ID so that the first rows of all partitions do not land in the same task.
        row_salt = pmod(xxhash64(monotonically_increasing_id()), _SALT)
        salted_df = rows.withColumn(_SALT, row_salt)
        return replicated_lookup.join_unskewed(
            salted_df, [*keys, _SALT], how, condition
        ).drop(_SALT)

    def join_unskewed(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join as in `join`, but without skew handling."""
        key_aliases = {key: f"lookup_{key}" for key in keys}
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        lookup_df = lookup_df.hint("broadcast" if self.fits_broadcast() else "merge")
        key_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        join_condition = reduce(
            operator.and_,
            key_conditions if condition is None else [*key_conditions, condition],
        )
        return rows.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame | StagedTable, keys: Sequence[str], **aggregates: Column
) -> StagedTable:
    """Add group-level aggregates to each row, using a window for small tables or else a join."""
    staged = ensure_staged(rows)
    if staged.fits_one_task():
        window_exprs = {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
        return staged.narrowed(lambda df: df.withColumns(window_exprs))
    aggregated_df = staged.rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return stage(Lookup.of(aggregated_df).join(staged, keys))
