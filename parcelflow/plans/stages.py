"""Pipelines that run each preparation stage as a separate job on the previous stage's output."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length, lit, when, zeroifnull

from parcelflow.feeds import LISTINGS
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.profiling import build_aggregate_report
from parcelflow.operators.rates import RATE_COLUMN
from parcelflow.plans.cleaning import clean_listings, clean_sold
from parcelflow.plans.combining import combine, combine_sold_files
from parcelflow.plans.enrichment import (
    enrich_listings_with_rates,
    enrich_sold_with_rates,
)
from parcelflow.plans.features import sold_market_features
from parcelflow.plans.outlier_removal import remove_sold_outliers
from parcelflow.sources.csv_files import get_header_names, read_csv
from parcelflow.sources.deliveries import open_delivery
from parcelflow.sources.monthly_files import (
    select_monthly_files,
    combined_columns,
    files_for_feed,
)
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.rates import rate_series_path
from parcelflow.sources.storage import create_local_dataframe
from parcelflow.sources.tables import table_path

_SOLD_STAGES = ("combined", "with_rates", "cleaned", "with_metrics", "flagged", "clean")

# Metrics computed for each stage's table: metric name -> (source column, aggregate function).
_RECONCILIATION_METRICS = {
    "rated_rows": (RATE_COLUMN, count),
    "bad_timeline_rows": ("negative_timeline_flag", count_if),
    "district_rows": ("school_district_name", count),
    "outlier_rows": ("any_outlier_flag", count_if),
}

_COLUMN_STATS_SCHEMA = "table_name string, column_name string, row_count long, filled_cells long, code_points long"


@job
def sold_stage_by_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    rates: str | None = None,
    districts: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the five sold stages as separate jobs and return each output table's monthly row counts.

    The counts show at which stage rows were added, flagged or dropped. Every table is also exported
    as CSV.
    """
    output = OutputFolder(spark, output_dir)
    stage_dir = output.path
    output_options = {"csv": True, "output_dir": output.path}
    month_options = {"first_month": first_month, "last_month": last_month}
    rates = rates or rate_series_path(spark, data_dir)
    districts = districts or table_path(data_dir, "school_districts")

    def build_options(source_stage: str) -> dict:
        return {"source": output.table_path(f"sold_{source_stage}"), **output_options}

    combine_sold_files(
        spark, data_dir, file_prefix=file_prefix, **month_options, **output_options
    )
    enrich_sold_with_rates(spark, stage_dir, rates=rates, **build_options("combined"))
    clean_sold(spark, stage_dir, **build_options("with_rates"))
    sold_market_features(
        spark, stage_dir, districts=districts, **build_options("cleaned")
    )
    remove_sold_outliers(spark, stage_dir, **build_options("with_metrics"))
    counts = (
        _monthly_counts(stage, output.read(f"sold_{stage}")) for stage in _SOLD_STAGES
    )
    return reduce(DataFrame.unionByName, counts)


def _monthly_counts(stage: str, df: DataFrame) -> DataFrame:
    aggregates = (
        (count_fn(column) if column in df.columns else lit(None).cast("long")).alias(
            name
        )
        for name, (column, count_fn) in _RECONCILIATION_METRICS.items()
    )
    return df.groupBy(lit(stage).alias("stage"), "file_month").agg(
        count("*").alias("row_count"), *aggregates
    )


@job
def export_listing_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    rates: str | None = None,
    date_formats: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Export every listings stage as CSV and return per-column statistics for each export.

    The files contain the source columns with their original headers, then derived columns, and no
    generated IDs. Each stage collects cell counts while reading the previous stage's CSV. Character
    counts for the pass-through columns serve as a check that no text changed between stages.
    """
    output = OutputFolder(spark, output_dir)
    months = MonthRange(first_month, last_month)
    delivery = open_delivery(spark, data_dir)
    files = files_for_feed(
        LISTINGS, select_monthly_files(delivery, months, file_prefix)
    )
    source_fields = list(
        dict.fromkeys(field for file in files for field in file.fields)
    )
    columns = map(combined_columns(LISTINGS, files).get, source_fields)
    combined = combine(delivery, files, LISTINGS, months, output)
    output.deliver_csv("listings", combined.select(*columns))

    def build_options(source_table: str) -> dict:
        output_options = {"csv": True, "account": True, "output_dir": output.path}
        return {
            "source": output.csv_path(source_table),
            "date_formats": date_formats,
            **output_options,
        }

    enrich_listings_with_rates(
        spark, data_dir, rates=rates, **build_options("listings")
    )
    clean_listings(spark, data_dir, **build_options("listings_with_rates"))
    passthrough_fields = {field for field in source_fields if "Date" not in field}

    def get_column_stats(table: str, downstream_table: str) -> DataFrame:
        input_stats = output.read_report(f"{downstream_table}_input")
        # A source field named like a generated column, such as `row_id`, was not read as a string.
        if not input_stats["code_points"].keys() >= set(source_fields):
            return _compute_column_stats(output, table, passthrough_fields)
        code_points = {
            header: input_stats["code_points"][header] for header in passthrough_fields
        }
        rows = [
            (
                table,
                header,
                input_stats["rows"],
                non_null_count,
                code_points.get(header),
            )
            for header, non_null_count in input_stats["filled_cells"].items()
        ]
        return create_local_dataframe(spark, rows, _COLUMN_STATS_SCHEMA)

    return (
        get_column_stats("listings", downstream_table="listings_with_rates")
        .union(
            get_column_stats("listings_with_rates", downstream_table="listings_cleaned")
        )
        .union(_compute_column_stats(output, "listings_cleaned", passthrough_fields))
    )


def _compute_column_stats(
    output: OutputFolder, table: str, passthrough_fields: Collection[str]
) -> DataFrame:
    exported = read_csv(output.spark, output.csv_path(table), null_cells=("",))
    aggregates = {
        header: {
            "row_count": count("*"),
            "filled_cells": count(name),
            "code_points": when(
                lit(header in passthrough_fields), zeroifnull(F.sum(length(name)))
            ),
        }
        for name, header in get_header_names(exported).items()
    }
    return build_aggregate_report(exported, "column_name", aggregates).select(
        lit(table).alias("table_name"), "*"
    )
