"""Data profiling for both datasets: property types, null counts and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit, when

from parcelflow.concurrency import side_by_side
from parcelflow.feeds import KEY_MEASURES, LISTINGS, LOAD_COLUMNS, SOLD, Feed
from parcelflow.functions.arithmetic import percent
from parcelflow.functions.columns import null_to_false
from parcelflow.functions.dates import file_month_start, month_number
from parcelflow.jobs import job
from parcelflow.operators.profiling import (
    HIGH_NULL_PCT,
    distributions,
    build_null_report,
    null_counts,
    null_count_aggregates,
    rank_null_counts,
)
from parcelflow.operators.records import (
    filter_property_type,
    has_property_type,
    select_typed,
)
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder, row_count_report
from parcelflow.sources.storage import observe_metrics, create_local_dataframe
from parcelflow.sources.tables import read_with_fallback


def _field_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column not in LOAD_COLUMNS]


def validate(data_dir: str, feed: Feed, output: OutputFolder) -> DataFrame:
    """Profile a dataset, overwrite `<dataset>_validated` and return its null report.

    Reads the unfiltered records if available, and otherwise falls back to the combined table,
    which is already filtered to residential properties.
    """
    spark = output.spark
    source_df, source = read_with_fallback(
        spark, data_dir, feed.table, f"{feed.dataset}_combined"
    )
    residential_df = (
        filter_property_type(source_df) if source == feed.table else source_df
    )
    observed_df, null_metrics = observe_metrics(
        residential_df, null_count_aggregates(_field_columns(residential_df))
    )
    observed_df, output_metrics = observe_metrics(observed_df, {"rows": count("*")})
    validated_df = output.write(f"{feed.dataset}_validated", observed_df)
    output_count = output_metrics.get["rows"]
    null_count_rows = [(output_count, *metric) for metric in null_metrics.get.items()]
    null_report_df = rank_null_counts(
        create_local_dataframe(
            spark,
            null_count_rows,
            "row_count long, column_name string, null_count long",
        )
    )

    unfiltered_df = source_df if source == feed.table else validated_df
    type_counts_df = unfiltered_df.groupBy("property_type").agg(
        count("*").alias("row_count")
    )
    type_counts_df, input_metrics = observe_metrics(
        type_counts_df, {"rows": F.sum("row_count")}
    )
    types_path, null_stats, distribution_stats = side_by_side(
        spark,
        lambda: output.report_table(f"{feed.dataset}_property_types", type_counts_df),
        null_report_df.collect,
        lambda: distributions(select_typed(validated_df, *KEY_MEASURES)).collect(),
    )
    output.report(
        f"{feed.dataset}_validated",
        {
            "source": source,
            "property_types": types_path,
            **row_count_report(input_metrics.get["rows"] or 0, output_count),
            "null_counts": {row.column_name: row.null_count for row in null_stats},
            "high_null_columns": [
                row.column_name for row in null_stats if row.high_null
            ],
            "distributions": [row.asDict() for row in sorted(distribution_stats)],
        },
    )
    return create_local_dataframe(spark, null_stats, null_report_df.schema.toDDL())


@job
def validate_sold(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile and save the residential sales, and return per-column null statistics."""
    return validate(data_dir, SOLD, OutputFolder(spark, output_dir))


@job
def validate_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile and save the residential listings, and return per-column null statistics."""
    return validate(data_dir, LISTINGS, OutputFolder(spark, output_dir))


@job
def high_null_columns(
    spark: SparkSession, data_dir: str, *, above_pct: float = HIGH_NULL_PCT
) -> DataFrame:
    """List the columns of each residential dataset whose null rate is too high to chart."""

    def find_high_null_columns(feed: Feed) -> DataFrame:
        df = inputs.read_residential_all_columns(spark, data_dir, feed)
        null_report_df = build_null_report(df, _field_columns(df), above_pct)
        return null_report_df.where("high_null").select(
            "column_name", "null_count", "null_pct"
        )

    return inputs.union_datasets(find_high_null_columns)


@job
def property_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows by property type and flag types passing the residential filter."""

    def count_types(feed: Feed) -> DataFrame:
        df = inputs.records(spark, data_dir, feed)
        return df.groupBy("property_type").agg(
            count("*").alias("row_count"),
            percent(count("*"), lit(df.count())).alias("row_pct"),
            null_to_false(has_property_type()).alias("is_kept"),
        )

    return inputs.union_datasets(count_types)


@job
def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and exact quantiles of price, area and days on market."""
    measures_df = inputs.union_datasets(
        lambda feed: select_typed(
            inputs.residential(spark, data_dir, feed), *KEY_MEASURES
        )
    )
    return distributions(measures_df, ["dataset"])


@job
def completeness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's monthly null rate to detect when a feed stops or starts populating it."""
    null_counts_df = inputs.union_datasets(
        lambda feed: null_counts(
            inputs.residential(spark, data_dir, feed), feed.columns, ["file_month"]
        )
    )
    month = month_number(file_month_start("file_month"))
    column_window = Window.partitionBy("dataset", "column_name").orderBy(month)
    is_consecutive_month = lag(month).over(column_window) == month - 1
    return (
        null_counts_df.select(
            "dataset", "file_month", "column_name", "row_count", "null_count"
        )
        .withColumn("null_pct", percent("null_count", "row_count"))
        .withColumn(
            "previous_null_pct",
            when(is_consecutive_month, lag("null_pct").over(column_window)),
        )
    )
