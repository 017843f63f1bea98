"""Sales exports and samples for dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.feeds import SOLD
from parcelflow.jobs import job
from parcelflow.operators.sampling import stratified_sample
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder


@job
def export_dashboard_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export residential sales to CSV and return the main columns read back from the export."""
    sales = inputs.residential(spark, data_dir, SOLD).select(
        "row_id", "file_month", *SOLD.columns
    )
    return (
        OutputFolder(spark, output_dir)
        .export_csv("sold_dashboard", sales)
        .select(
            "row_id",
            "file_month",
            "listing_key",
            "unparsed_address",
            "city",
            "county_or_parish",
            "postal_code",
            "subdivision_name",
            "list_office_name",
            "list_agent_full_name",
            "flooring",
            "close_price",
            "close_date",
        )
    )


@job
def dashboard_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of sales, stratified by county and sized for desktop tools."""
    sales = inputs.sales(spark, data_dir, "row_id", "county_or_parish", "file_month")
    return stratified_sample(sales, ["county_or_parish"], "row_id", one_in, seed)
