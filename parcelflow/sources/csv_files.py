"""Read and write standard CSV: doubled quotes, multiline quoted cells, no whitespace trimming."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from parcelflow.feeds import column_name, field_name
from parcelflow.functions.columns import evaluate_once, quoted
from parcelflow.sources.csv_records import (
    QUOTED_TEXT_PATTERN,
    read_header,
    read_records,
)

# Cell values treated as null in delivered files.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CSV_OPTIONS = {
    "escape": '"',
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CELL_AFTER_COMMA_PATTERN = rf',((?:"{QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_CELL_PATTERN = rf'(?s)"({QUOTED_TEXT_PATTERN})"?(.*)'
# Column metadata key that stores the original header name.
_HEADER_METADATA_KEY = "header"
_BYTE_ORDER_MARK = "\ufeff"


def string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in columns)


def parse_header(header_line: str) -> list[str]:
    """Parse a header line into field names. Duplicates of `Name` become `Name.1`, `Name.2`, etc."""
    duplicate_counts: Counter[str] = Counter()
    fields: list[str] = []
    for name in next(csv.reader([header_line.removeprefix(_BYTE_ORDER_MARK)])):
        field = name
        while field in fields:
            duplicate_counts[name] += 1
            field = f"{name}.{duplicate_counts[name]}"
        fields.append(field)
    return fields


def column_names(fields: Iterable[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """Map each field to a unique column name, avoiding collisions with the names in `taken`."""
    columns: dict[str, str] = {}
    for field in dict.fromkeys(fields):
        name = column_name(field) or "unnamed"
        while name in taken or name in columns.values():
            name += "_"
        columns[field] = name
    return columns


def with_header_metadata(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Store the original header in column metadata if it can't be derived from the column name."""
    for field, name in columns.items():
        if field_name(name) != field:
            df = df.withMetadata(name, {_HEADER_METADATA_KEY: field})
    return df


def get_header_names(df: DataFrame) -> dict[str, str]:
    """Map each column to its CSV header name."""
    return {
        field.name: field.metadata.get(_HEADER_METADATA_KEY, field_name(field.name))
        for field in df.schema
    }


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
    )
    content = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), content).otherwise(cell)


def split_lines(
    lines_df: DataFrame,
    line_column: str,
    width: int,
    null_cells: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Replace a column of CSV records with `cells`, an array of up to `width` values per record.

    Records without quotes use a plain comma split, which is twice as fast.
    """
    line = col(line_column)
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(_CELL_AFTER_COMMA_PATTERN)
    )
    cells = when(line.contains('"'), transform(raw_cells, _unquote))
    selected_cells = F.slice(cells.otherwise(split(line, ",")), 1, width)
    with_nulls = transform(
        selected_cells, lambda cell: when(~cell.isin(*null_cells), cell)
    )
    return lines_df.where(line != "").withColumn("cells", with_nulls).drop(line_column)


def read_cells(
    spark: SparkSession, path: str, width: int, null_cells: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read a CSV file or folder of part files as one positional `cells` array per record."""
    cells_df = split_lines(
        read_records(spark, {0: path}), "csv_line", width, null_cells
    )
    return cells_df.select(evaluate_once({"cells": col("cells")}))


def read_csv(
    spark: SparkSession, path: str, null_cells: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read a CSV file or folder of part files as string columns named after its header."""
    columns = column_names(parse_header(read_header(spark, path)))
    select_exprs = [
        f"get(cells, {index}) AS {quoted(name)}"
        for index, name in enumerate(columns.values())
    ]
    return with_header_metadata(
        read_cells(spark, path, len(select_exprs), null_cells).selectExpr(
            *select_exprs
        ),
        columns,
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer that includes headers and writes nulls as empty cells."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            lineSep="\n",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `csv_writer`. Only empty cells are treated as null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, lineSep="\n").csv(path)
