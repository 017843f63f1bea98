"""Column expressions for finding and replacing text spans.

A span is a struct with zero-based code point offsets `start` (inclusive) and `end` (exclusive).
Every expression runs in roughly linear time in the text length, regardless of the number of
spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def run_scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers.cast("array<int>"), run_scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a `value` field."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(strides, lambda left, right: left + right),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def paginate(text: Column) -> Column:
    """Split text into fixed-size pages for `paged_substring`.

    This avoids the cost of a plain substring, which always scans from the start of the text.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring of a paginated text from `start` (inclusive) to `end` (exclusive)."""
    first_page, last_page = (
        (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, greatest(last_page - first_page + 1, lit(0))), ""
    )
    return substring(page_text, start % _PAGE_CHARS + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement(span)`. Text with no spans is returned unchanged.

    When spans overlap, the later span is trimmed to the part not covered by earlier spans, or
    skipped if it is fully covered.
    """

    def sort_spans(unsorted_spans: Column) -> Column:
        keyed_spans = transform(
            unsorted_spans,
            lambda span: struct(span["start"], -span["end"], span.alias("span")),
        )
        return sort_array(keyed_spans)["span"]

    def build_text(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            trimmed_span = span.withField("start", greatest(span["start"], prev_end))
            segment = concat(
                paged_substring(pages, prev_end, span["start"]),
                replacement(trimmed_span),
            )
            return when(span["end"] > prev_end, segment)

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_replacements(sorted_spans: Column) -> Column:
        replaced_text = let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: let(
                paginate(text), lambda pages: build_text(sorted_spans, max_ends, pages)
            ),
        )
        return when(size(sorted_spans) > 0, replaced_text).otherwise(text)

    return let(sort_spans(spans), apply_replacements)


def format_spans(spans: Column) -> Column:
    """Format spans with a `kind` field as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
