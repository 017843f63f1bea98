"""Split CSV files into records in parallel, using the same rules regardless of file size.

A record ends at LF, CRLF or CR outside quotes. A quote opens a quoted cell only at the start of a
cell, and is a literal anywhere else. Quoted text is preserved as is.

Spark's CSV reader infers one line ending per file and reads each file in a single task, since a
task starting mid-file cannot know whether it is inside quotes. This module reads plain lines and
computes each line's final quote state for both initial states (inside and outside quotes). A scan
over those two flags identifies fragments of multiline records, and only those lines are merged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from parcelflow.operators.lookup import Lookup
from parcelflow.operators.ordered import (
    OrderedGroups,
    forward_fill,
    lag_scan,
    running_sum,
)
from parcelflow.operators.staging import stage
from parcelflow.sources import storage

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:[\r\n]|\z)"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN}[,\r\n])*+"{QUOTED_TEXT_PATTERN}\z'

_HEADER_CELL_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_HEADER_PATTERN = re.compile(rf"{_HEADER_CELL_PATTERN}(?:,{_HEADER_CELL_PATTERN})*")
_HEADER_READ_BYTES = 2**15


def _read_leading_bytes(
    spark: SparkSession, path: str, size: int = _HEADER_READ_BYTES
) -> bytes:
    """Read the first `size` bytes of a file, or of the first non-empty part file in a folder."""
    parts = storage.glob_paths(spark, f"{storage.escape_glob(path)}/[!_.]*") or [path]
    return next(
        filter(None, (storage.read_first_bytes(spark, part, size) for part in parts)),
        b"",
    )


def read_header(spark: SparkSession, path: str, size: int = _HEADER_READ_BYTES) -> str:
    """Read the first record of a CSV file, or of a folder of part files that share a header."""
    leading_bytes = _read_leading_bytes(spark, path, size)
    text = leading_bytes.decode("utf-8-sig", "replace")
    header = _HEADER_PATTERN.match(text).group()
    return (
        read_header(spark, path, 2 * size)
        if header == text and len(leading_bytes) == size
        else header
    )


def read_records(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read each non-header record as `csv_line`, with its key in `paths` as `file_id`.

    Within a path, `line_id` increases in file order. Empty lines are skipped.
    """
    text = col("text")
    line_dfs = (_read_lines(spark, file_id, path) for file_id, path in paths.items())
    # A line holds multiple records only if it contains line endings other than the file's separator.
    staged = stage(
        reduce(DataFrame.union, line_dfs),
        breaks=F.max(_count(text, "\r", "\n")),
        openings=count_if("open_from_outside"),
    )
    lines_df = _with_line_numbers(staged.rows)
    if staged.figures["openings"]:
        lines_df = _merge_multiline_records(lines_df)

    has_line_breaks = text.contains("\r") | text.contains("\n")
    records = (
        when(~has_line_breaks, array(text))
        .when(text.contains('"'), regexp_extract_all(text, lit(_RECORD_PATTERN)))
        .otherwise(split(text, "[\r\n]"))
    )
    line_id = col("line_no") * (1 + (staged.figures["breaks"] or 0)) + col("record_no")
    return (
        lines_df.select("*", posexplode_outer(records).alias("record_no", "csv_line"))
        .where("csv_line != '' AND (line_no > header_line_no OR record_no > 0)")
        .select(line_id.alias("line_id"), "file_id", "csv_line")
    )


def _count(text: Column, *chars: str) -> Column:
    return sum(octet_length(text) - octet_length(replace(text, lit(x))) for x in chars)


def _read_lines(spark: SparkSession, file_id: int, path: str) -> DataFrame:
    """Split a file on its dominant line separator. The choice affects only line length."""
    leading_bytes = _read_leading_bytes(spark, path)
    text = col("value")
    line_sep = (
        "\r" if leading_bytes.count(b"\r") > 2 * leading_bytes.count(b"\n") else "\n"
    )
    has_quotes = text.contains('"')
    quote_prefixed = concat(lit('"'), text)
    return spark.read.text(storage.escape_glob(path), lineSep=line_sep).select(
        lit(file_id).cast("long").alias("file_id"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("scan_no"),
        text.alias("text"),
        lit(line_sep).alias("line_end"),
        (has_quotes & text.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("open_from_outside"),
        (~has_quotes | quote_prefixed.rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "open_from_inside"
        ),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no` within each path, plus the first and last line numbers of each part file."""
    block_keys = ("file_id", "part", "block")
    size = col("size")
    file_window = Window.partitionBy("file_id").orderBy("part", "block")
    part_window = Window.partitionBy("file_id", "part")
    block_offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.min("scan_no").alias("first_scan_no"), count("*").alias("size"))
        .withColumn("start", F.sum(size).over(file_window) - size)
        .select(
            *block_keys,
            (col("start") - col("first_scan_no")).alias("shift"),
            F.min("start").over(part_window).alias("header_line_no"),
            F.max(col("start") + size - 1).over(part_window).alias("last_line_no"),
        )
    )
    joined_df = Lookup.of(block_offsets_df).join_unskewed(lines_df, block_keys, "inner")
    return joined_df.withColumn("line_no", col("scan_no") + col("shift"))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge consecutive lines that end inside quotes with the line that closes the quote."""
    fragments = Lookup.of(_find_multiline_fragments(lines_df))
    join_keys = ("file_id", "line_no")
    sorted_texts = sort_array(collect_list(struct("line_no", "text")))["text"]
    merged_df = (
        fragments.join_unskewed(lines_df, join_keys, "inner")
        .groupBy("file_id", "opening_line_no", "header_line_no", "line_end")
        .agg(call_function("array_join", sorted_texts, col("line_end")).alias("text"))
        .drop("line_end")
    )
    single_line_df = fragments.join_unskewed(lines_df, join_keys, "left_anti")
    return single_line_df.select(*join_keys, "header_line_no", "text").union(merged_df)


def _find_multiline_fragments(lines_df: DataFrame) -> DataFrame:
    """Return `file_id`, `line_no` and `opening_line_no` for every line of a multiline record.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state after
    a line is the last reset value with all later toggles applied. End of file closes any open quote.
    """
    has_next_line = col("line_no") < col("last_line_no")
    open_from_outside, open_from_inside = (
        col(f"open_from_{side}") & has_next_line for side in ("outside", "inside")
    )
    transitions_df = lines_df.where(open_from_outside | ~open_from_inside).select(
        "file_id",
        "line_no",
        open_from_outside.cast("int").alias("opens"),
        (open_from_outside != open_from_inside).alias("flips"),
    )
    reset_state = when(~col("flips"), col("opens") + col("flipped"))
    is_open = expr("(coalesce(settled, 0) + flipped) % 2 = 1")
    was_open = expr(
        "(coalesce(before.settled, 0) + coalesce(before.flipped, 0)) % 2 = 1"
    )
    quote_states = (
        OrderedGroups.of(transitions_df, ["file_id"], ["line_no"])
        .scan(flipped=running_sum(col("flips").cast("int")))
        .scan(settled=forward_fill(reset_state))
        .scan(before=lag_scan("line_no", "settled", "flipped"))
        .where(is_open | was_open)
        .scan(opening_line_no=forward_fill(when(~was_open, col("line_no"))))
    )
    range_start = when(was_open, col("before.line_no") + 1).otherwise(col("line_no"))
    fragment_line_no = explode(sequence(range_start, "line_no")).alias("line_no")
    return quote_states.rows.select("file_id", fragment_line_no, "opening_line_no")
