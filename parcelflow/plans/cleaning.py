"""Date parsing and data quality flags. No rows are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from parcelflow.feeds import DATE_COLUMNS, LISTINGS, SOLD, Feed
from parcelflow.functions.parsing import parse_timestamp
from parcelflow.jobs import job
from parcelflow.operators.profiling import null_count_aggregates, build_aggregate_report
from parcelflow.operators.quality import QUALITY_FLAGS, flag_quality, flag_totals
from parcelflow.operators.records import (
    coerce_dates,
    drop_duplicate_columns,
    select_with_ids,
)
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.storage import observe_metrics


def clean(
    df: DataFrame, feed: Feed, output: OutputFolder, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate columns, parse dates, add quality flags and overwrite `<dataset>_cleaned`."""
    table = f"{feed.dataset}_cleaned"
    string_date_columns = [
        name for name, dtype in df.dtypes if name in DATE_COLUMNS and dtype == "string"
    ]
    observed_df, input_metrics = observe_metrics(
        drop_duplicate_columns(df),
        {"rows": count("*"), **null_count_aggregates(string_date_columns)},
    )
    flagged, output_metrics = observe_metrics(
        flag_quality(coerce_dates(observed_df, extra_formats=date_formats)),
        {**flag_totals(), **null_count_aggregates(string_date_columns)},
    )
    cleaned = output.write(table, flagged)

    rows_written = cleaned.count()
    if rows_written != input_metrics.get["rows"]:
        raise RuntimeError(
            f"{table} has {rows_written} rows instead of {input_metrics.get['rows']}"
        )
    output.report(
        table,
        {
            "rows": rows_written,
            "columns_before": len(df.columns),
            "columns_after": len(cleaned.columns),
            "dropped_columns": [
                name for name in df.columns if name not in cleaned.columns
            ],
            "unreadable_dates": {
                name: output_metrics.get[name] - input_metrics.get[name]
                for name in string_date_columns
            },
            "flag_totals": {name: output_metrics.get[name] for name in QUALITY_FLAGS},
        },
    )
    return cleaned


def _clean_table(
    data_dir: str,
    feed: Feed,
    source: str | None,
    date_formats: Sequence[str],
    output: OutputFolder,
) -> DataFrame:
    df = inputs.read_stage_input(output.spark, data_dir, feed, "with_rates", source)
    with output.accounting(f"{feed.dataset}_cleaned_input", df) as observed_df:
        cleaned = clean(observed_df, feed, output, date_formats)
    return select_with_ids(cleaned, "listing_key", *DATE_COLUMNS, *QUALITY_FLAGS)


@job
def clean_sold(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse dates in residential sales and flag invalid numbers, timelines and coordinates."""
    return _clean_table(
        data_dir, SOLD, source, date_formats, OutputFolder(spark, output_dir, csv)
    )


@job
def clean_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    account: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop duplicate columns from residential listings, parse dates and flag invalid values."""
    output = OutputFolder(spark, output_dir, csv, account)
    return _clean_table(data_dir, LISTINGS, source, date_formats, output)


@job
def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values that fail to parse in each date column."""
    metrics = {}
    for column in DATE_COLUMNS:
        row_count = count("*")
        non_null_count = count(column)
        parsed_count = count(parse_timestamp(column))
        metrics[column] = {
            "nulls_before": row_count - non_null_count,
            "failures": non_null_count - parsed_count,
            "nulls_after": row_count - parsed_count,
        }
    return inputs.union_datasets(
        lambda feed: build_aggregate_report(
            inputs.residential(spark, data_dir, feed), "field_name", metrics
        )
    )


@job
def quality_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged residential rows by dataset and quality flag."""
    metrics = {name: {"flagged_rows": total} for name, total in flag_totals().items()}

    def count_flags(feed: Feed) -> DataFrame:
        flagged = flag_quality(coerce_dates(inputs.residential(spark, data_dir, feed)))
        return build_aggregate_report(flagged, "flag_name", metrics)

    return inputs.union_datasets(count_flags)
