"""Combine downloaded monthly files into one residential table per feed, and audit the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    when,
)

from parcelflow.feeds import LISTINGS, SOLD, Feed
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.records import filter_property_type, has_property_type
from parcelflow.plans.inputs import build_feed_calendar
from parcelflow.sources.deliveries import Delivery, MonthlyFile, open_delivery
from parcelflow.sources.monthly_files import (
    align_records,
    select_monthly_files,
    combined_columns,
    build_file_manifest,
    files_for_feed,
    split_records,
)
from parcelflow.sources.output import OutputFolder, row_count_report
from parcelflow.sources.storage import observe_metrics, create_local_dataframe


def require_inputs(
    feed: Feed, files: Sequence[MonthlyFile], months: MonthRange
) -> None:
    """Raise unless at least one file has the `PropertyType` column for the residential filter."""
    if not files:
        raise FileNotFoundError(
            f"No {feed.file_stem} file for {months.first} to {months.last}"
        )
    if not any("PropertyType" in file.fields for file in files):
        raise KeyError(f"None of the {feed.file_stem} files has a PropertyType column")


def combine(
    delivery: Delivery,
    files: Sequence[MonthlyFile],
    feed: Feed,
    months: MonthRange,
    output: OutputFolder,
) -> DataFrame:
    """Overwrite `<dataset>_combined` with the residential records in the feed's selected files."""
    require_inputs(feed, files, months)
    count_exprs = {
        str(file.file_id): count_if(col("file_id") == file.file_id) for file in files
    }
    records, source_metrics = observe_metrics(delivery.records(files), count_exprs)
    aligned = align_records(records, files, combined_columns(feed, files)).drop("feed")
    aligned, aligned_metrics = observe_metrics(
        aligned, {"rows": count("*"), "residential": count_if(has_property_type())}
    )
    combined = output.write(f"{feed.dataset}_combined", filter_property_type(aligned))

    row_counts = {
        file.file_name: source_metrics.get[str(file.file_id)] for file in files
    }
    if sum(row_counts.values()) != aligned_metrics.get["rows"]:
        raise RuntimeError(
            f"The files hold {sum(row_counts.values())} records, but {aligned_metrics.get['rows']} were combined"
        )
    loaded_months = {file.file_month for file in files}
    output.report(
        f"{feed.dataset}_combined",
        {
            "missing_months": [
                month for month in months.labels() if month not in loaded_months
            ],
            "rows_per_file": row_counts,
            **row_count_report(
                aligned_metrics.get["rows"], aligned_metrics.get["residential"]
            ),
        },
    )
    return combined


def combine_folder(
    data_dir: str,
    feed: Feed,
    months: MonthRange,
    file_prefix: str,
    output: OutputFolder,
) -> DataFrame:
    delivery = open_delivery(output.spark, data_dir)
    files = files_for_feed(feed, select_monthly_files(delivery, months, file_prefix))
    return combine(delivery, files, feed, months, output)


@job
def combine_listing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine the monthly listing files, aligned by column name, into one residential table."""
    months = MonthRange(first_month, last_month)
    output = OutputFolder(spark, output_dir, csv)
    return combine_folder(data_dir, LISTINGS, months, file_prefix, output).select(
        "line_id",
        "file_month",
        "listing_key",
        "latitude",
        "longitude",
        "unparsed_address",
        "property_type",
        "living_area",
        "list_price",
        "list_office_name",
        "mls_status",
        "purchase_contract_date",
        "listing_contract_date",
        "latitude_1",
        "list_price_1",
        "postal_code",
        "unparsed_address_1",
    )


@job
def combine_sold_files(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine the monthly sold files, aligned by column name, into one residential table."""
    months = MonthRange(first_month, last_month)
    output = OutputFolder(spark, output_dir, csv)
    return combine_folder(data_dir, SOLD, months, file_prefix, output).select(
        "line_id",
        "file_month",
        "buyer_agent_aor",
        "flooring",
        "listing_key",
        "close_date",
        "close_price",
        "unparsed_address",
        "property_type",
        "living_area",
        "days_on_market",
        "list_office_name",
        "county_or_parish",
        "purchase_contract_date",
        "postal_code",
        "originating_system_name",
        "originating_system_sub_name",
    )


@job
def monthly_file_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
) -> DataFrame:
    """List the downloaded files, flagging those selected for loading and their load order."""
    file_listing = (
        open_delivery(spark, data_dir).listing().select("file_id", "file_name")
    )
    manifest = build_file_manifest(
        file_listing, MonthRange(first_month, last_month), file_prefix
    )
    load_order = row_number().over(
        Window.partitionBy("feed", "is_chosen").orderBy("file_month")
    )
    return manifest.withColumn("load_order", when(col("is_chosen"), load_order))


@job
def missing_months(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
) -> DataFrame:
    """List the months for which a feed has no file."""
    months = MonthRange(first_month, last_month)
    manifest = build_file_manifest(
        open_delivery(spark, data_dir).listing(), months, file_prefix
    )
    return build_feed_calendar(spark, months).join(
        manifest, ["feed", "file_month"], "left_anti"
    )


def _build_file_table(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            (file.file_id, file.feed, file.file_month, file.file_name, file.fields)
            for file in files
        ],
        "file_id bigint, feed string, file_month string, file_name string, fields array<string>",
    )


@job
def rows_per_file(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
) -> DataFrame:
    """Count total and residential records per loaded file, along with the total for its feed."""
    delivery = open_delivery(spark, data_dir)
    files = select_monthly_files(
        delivery, MonthRange(first_month, last_month), file_prefix
    )
    counts = (
        align_records(delivery.records(files), files, {"PropertyType": "property_type"})
        .groupBy("feed", "file_month")
        .agg(
            count("*").alias("records"),
            count_if(has_property_type()).alias("residential_records"),
        )
    )
    return (
        _build_file_table(spark, files)
        .select("feed", "file_month", "file_name")
        .join(counts, ["feed", "file_month"], "left")
        .fillna(0)
        .withColumn("feed_records", F.sum("records").over(Window.partitionBy("feed")))
    )


@job
def file_column_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
) -> DataFrame:
    """Report schema drift: the months each column appears in, with its null and non-null counts."""
    delivery = open_delivery(spark, data_dir)
    files = select_monthly_files(
        delivery, MonthRange(first_month, last_month), file_prefix
    )
    # An inner explode would add a filter on the array size, which reparses every line.
    counts_by_position = (
        split_records(delivery.records(files), files)
        .select("file_id", posexplode_outer("cells").alias("place", "cell"))
        .groupBy("file_id", "place")
        .agg(
            count("cell").alias("filled"), count_if(col("place") == 0).alias("records")
        )
    )
    # Give files with no remaining columns a null placeholder so their records are still counted.
    column_names = when(size("fields") > 0, col("fields")).otherwise(array(lit(None)))
    headers = _build_file_table(spark, files).select(
        "file_id",
        "feed",
        "file_month",
        posexplode(column_names).alias("place", "column_name"),
    )
    feed_records = F.sum("records").over(Window.partitionBy("feed"))
    return (
        headers.join(counts_by_position, ["file_id", "place"], "left")
        .fillna(0)
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("file_count"),
            F.min("file_month").alias("first_month"),
            F.max("file_month").alias("last_month"),
            F.sum("filled").alias("filled_cells"),
            F.sum("records").alias("records"),
        )
        .withColumn("null_cells", feed_records - col("filled_cells"))
        .dropna(subset="column_name")
        .drop("records")
    )
