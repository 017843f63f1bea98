"""Parse stored listing service responses into records.

Pages are parsed in two steps. The first splits a response body into one JSON string per record.
The second extracts fields from those strings, so a job can filter and deduplicate on two or three
fields before incurring the cost of parsing all eighty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from parcelflow.feeds import Feed, column_name
from parcelflow.functions.columns import evaluate_once, null_to_false
from parcelflow.functions.dates import file_month_key
from parcelflow.functions.parsing import parse_timestamp
from parcelflow.sources.csv_files import string_schema

FAILED = "failed"
UNREADABLE = "unreadable"

_HTTP_OK = 200
_NEXT_LINK = "@odata.nextLink"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Numbers that a JSON parser would reformat: those with a fraction or exponent, and negative zero.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)

# In JSON, a quote after a letter always ends a string, and a following colon makes that string
# an object key, so these patterns cannot match inside a string value. They match the quote first
# and use a lookbehind for the letter, which is several times faster than starting at every letter.
_REFORMATTED_MEMBER_PATTERN = (
    rf'"(?<=[A-Za-z]")(\s*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})'
)
_BOOLEAN_MEMBER_PATTERN = '":{0}(?<=[A-Za-z]":{0})'


def read_page_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Recursively read a feed's pages from a folder with one JSON file per page."""
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    return reader.text(folder, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        lit(feed.name).alias("feed"),
        col("_metadata.file_path"),
        lit(_HTTP_OK).alias("http_status"),
        col("value").alias("body_json"),
    )


def _parse_envelope(body: Column, fields_ddl: str) -> Column:
    """Parse a body with a trailing sentinel, used to verify it is exactly one complete JSON value.

    Without the sentinel, a body with text after its closing brace would be accepted as valid.
    """
    wrapped = concat(lit('{"parts":['), body, lit(',{"end of body":true}]}'))
    schema = f"parts array<struct<{fields_ddl}`end of body`: boolean>>, fault string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _is_complete(envelope: Column) -> Column:
    parts = envelope["parts"]
    return null_to_false(
        envelope["fault"].isNull()
        & (size(parts) == 2)
        & get(parts, 0).isNotNull()
        & get(parts, 1)["end of body"]
    )


def parse_pages(pages_df: DataFrame, wanted: Column | bool = True) -> DataFrame:
    """Add `problem` (null for a valid page) and `records` (one JSON string per record).

    Pages not matching `wanted` are only validated, which is much cheaper, and yield no records.
    """
    body = col("body_json")
    envelope = col("envelope")
    succeeded = col("http_status") == _HTTP_OK
    with_quoted_numbers = regexp_replace(body, _REFORMATTED_MEMBER_PATTERN, '"$1"$2"')
    parsed = _parse_envelope(
        when(succeeded & wanted, with_quoted_numbers), "value: array<string>, "
    )
    # A non-array `value` fails the parse above, even though the page itself is valid.
    is_readable = _is_complete(envelope) | exists(
        array(_parse_envelope(body, "")), _is_complete
    )
    problem = when(~succeeded, FAILED).when(~is_readable, UNREADABLE)
    return (
        pages_df.select("*", evaluate_once({"envelope": parsed}))
        .select("*", evaluate_once({"problem": problem}))
        .withColumn(
            "records", when(_is_complete(envelope), get(envelope["parts"], 0)["value"])
        )
        .drop("envelope")
    )


def may_contain_month(month: str) -> Column:
    """Return false only for pages that cannot contain a date in `month`, even JSON-escaped."""
    body = col("body_json")
    escapes_digit_or_dash = body.contains("\\u003") | body.contains("\\u002")
    return body.contains(f"{month[:4]}-{month[4:]}") | escapes_digit_or_dash


def has_next_link(body: Column | str) -> Column:
    return null_to_false(array_contains(json_object_keys(body), _NEXT_LINK))


def explode_page_records(parsed_pages_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with `record_no` and `record`.

    A failed or unreadable page keeps one row with a null record, so a single pass yields both
    records and errors.
    """
    passthrough_columns = [
        name for name in parsed_pages_df.columns if name not in ("body_json", "records")
    ]
    return (
        parsed_pages_df.select(
            *passthrough_columns,
            posexplode_outer("records").alias("record_no", "record"),
        )
        .where(col("record_no").isNotNull() | col("problem").isNotNull())
        .withColumn("record_no", col("record_no") + 1)
    )


def with_fields(entries_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the given fields from `record` into string columns.

    Numbers keep their original formatting and booleans become `True` or `False`. Missing and
    empty fields are null.
    """
    record = col("record")
    for literal in ("true", "false"):
        record = regexp_replace(
            record, _BOOLEAN_MEMBER_PATTERN.format(literal), f'":"{literal.title()}"'
        )
    parsed_fields = inline(array(from_json(record, string_schema(fields))))
    columns = [column_name(field) for field in fields]
    return entries_df.select("*", parsed_fields.alias(*columns)).selectExpr(
        *entries_df.columns, *(f"nullif({name}, '') AS {name}" for name in columns)
    )


def with_file_month(entries_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `file_month`, the monthly extract that a record belongs in, or null if there is none."""
    month = file_month_key(parse_timestamp(feed.date_column))
    if feed.required_status:
        month = when(col("mls_status") == feed.required_status, month)
    parsed_df = with_fields(entries_df, [feed.date_field, "MlsStatus"])
    return parsed_df.select(*entries_df.columns, month.alias("file_month"))


def parse_feed_entries(
    pages_df: DataFrame, feed: Feed, wanted: Column | bool = True
) -> DataFrame:
    """Parse one feed's pages into entries. Pages stored more than once are not deduplicated."""
    return explode_page_records(
        parse_pages(pages_df.where(col("feed") == feed.name), wanted)
    )
