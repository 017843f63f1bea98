"""Enrich sales and listings with the monthly average mortgage rate."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from parcelflow.feeds import LISTINGS, SOLD, Feed
from parcelflow.jobs import job
from parcelflow.operators.rates import (
    RATE_COLUMN,
    attach_monthly_rate,
    monthly_mean_rates,
)
from parcelflow.operators.records import select_with_ids
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder, preview
from parcelflow.sources.storage import observe_metrics

logger = logging.getLogger(__name__)


def enrich(
    df: DataFrame,
    rates_df: DataFrame,
    feed: Feed,
    output: OutputFolder,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Join monthly rates and overwrite `<dataset>_with_rates`.

    Rows with no matching rate are retained, and their count is logged as a warning.
    """
    table = f"{feed.dataset}_with_rates"
    date_column = feed.date_column
    df, input_metrics = observe_metrics(df, {"dated": count(date_column)})
    enriched_df, output_metrics = observe_metrics(
        attach_monthly_rate(df, rates_df, date_column, date_formats),
        {"rows": count("*"), "dated": count(date_column), "rated": count(RATE_COLUMN)},
    )
    written_df = output.write(table, enriched_df)

    unmatched_count = output_metrics.get["rows"] - output_metrics.get["rated"]
    if unmatched_count:
        logger.warning(
            "%s: %d rows have no date or a month without a rate", table, unmatched_count
        )
    output.report(
        table,
        {
            "rows": output_metrics.get["rows"],
            "rows_without_rate": unmatched_count,
            "unreadable_dates": {
                date_column: input_metrics.get["dated"] - output_metrics.get["dated"]
            },
            "preview": preview(written_df, date_column, "year_month", RATE_COLUMN),
        },
    )
    return written_df


def _enrich_table(
    data_dir: str,
    feed: Feed,
    source: str | None,
    rates: str | None,
    date_formats: Sequence[str],
    output: OutputFolder,
) -> DataFrame:
    input_df = inputs.read_stage_input(output.spark, data_dir, feed, "combined", source)
    rates_df = inputs.load_rate_series(output.spark, data_dir, rates)
    with output.accounting(f"{feed.dataset}_with_rates_input", input_df) as observed_df:
        enriched_df = enrich(observed_df, rates_df, feed, output, date_formats)
    return select_with_ids(
        enriched_df, "listing_key", feed.date_column, "year_month", RATE_COLUMN
    )


@job
def enrich_sold_with_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    rates: str | None = None,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each residential sale with the average mortgage rate for its closing month."""
    output = OutputFolder(spark, output_dir, csv)
    return _enrich_table(data_dir, SOLD, source, rates, date_formats, output)


@job
def enrich_listings_with_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    rates: str | None = None,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    account: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each residential listing with the average mortgage rate for its listing month."""
    output = OutputFolder(spark, output_dir, csv, account)
    return _enrich_table(data_dir, LISTINGS, source, rates, date_formats, output)


@job
def monthly_mortgage_rates(
    spark: SparkSession, data_dir: str, *, rates: str | None = None
) -> DataFrame:
    """Average the weekly mortgage rates by month. `rates` is an optional two-column CSV path."""
    return monthly_mean_rates(inputs.load_rate_series(spark, data_dir, rates))


@job
def unmatched_rate_report(
    spark: SparkSession, data_dir: str, *, rates: str | None = None
) -> DataFrame:
    """Count residential rows left unmatched by a missing date or a missing monthly rate."""
    rates_df = inputs.load_rate_series(spark, data_dir, rates)

    def count_unmatched(feed: Feed) -> DataFrame:
        dates_df = inputs.residential(spark, data_dir, feed).select(feed.date_column)
        row_count = count("*")
        date_count = count("year_month")
        rate_count = count(RATE_COLUMN)
        return attach_monthly_rate(dates_df, rates_df, feed.date_column).agg(
            row_count.alias("row_count"),
            (row_count - date_count).alias("no_date_rows"),
            (date_count - rate_count).alias("no_rate_rows"),
            (row_count - rate_count).alias("unmatched_rows"),
        )

    return inputs.union_datasets(count_unmatched)
