"""Helpers for column references and expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expressions: Mapping[str, Column]) -> Column:
    """Wrap expensive expressions in a generator so downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into a filter once per reference.
    Spark does not inline generator output.
    """
    return inline(array(struct(*expressions.values()))).alias(*expressions)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))
