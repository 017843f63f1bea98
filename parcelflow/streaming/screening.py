"""Streaming data quality checks and outlier detection for sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from parcelflow.feeds import KEY_MEASURES, SOLD
from parcelflow.jobs import job
from parcelflow.months import FIRST_HOLDOUT_MONTH
from parcelflow.operators.outliers import IQR_MULTIPLIER, compute_iqr_bounds, outside
from parcelflow.operators.profiling import unpivot_numeric_columns
from parcelflow.operators.quality import flag_quality, invalid_reason
from parcelflow.operators.rates import RATE_COLUMN, attach_monthly_rate
from parcelflow.operators.records import (
    coerce_dates,
    filter_property_type,
    number_in,
    select_typed,
)
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.sources.storage import create_local_dataframe
from parcelflow.streaming.runtime import append_streams, read_stream, route_stream


@job
def stream_clean_sold(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add rates and quality flags to incoming residential sales, and quarantine invalid records."""
    sales_df = filter_property_type(
        read_stream(spark, data_dir, SOLD.table, full_width=True)
    )
    enriched_df = attach_monthly_rate(
        sales_df, inputs.load_rate_series(spark, data_dir, rates), "close_date"
    )
    reason = invalid_reason(partial(number_in, sales_df))
    flagged_df = flag_quality(coerce_dates(enriched_df)).withColumn(
        "invalid_reason", reason
    )
    is_valid = col("invalid_reason").isNull()
    accepted_df, quarantined_df = route_stream(
        OutputFolder(spark, output_dir),
        "clean_sold",
        flagged_df,
        {
            "sold_accepted": lambda df: df.where(is_valid),
            "sold_quarantined": lambda df: df.where(~is_valid),
        },
    )
    columns = (
        "row_id",
        "listing_key",
        "close_date",
        "year_month",
        RATE_COLUMN,
        "invalid_reason",
    )
    return accepted_df.select(
        *columns, lit("accepted").alias("destination")
    ).unionByName(
        quarantined_df.select(*columns, lit("quarantine").alias("destination"))
    )


@job
def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_HOLDOUT_MONTH,
    reach: float = IQR_MULTIPLIER,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each key measure of an incoming sale that falls outside its IQR bounds.

    Bounds are computed from the months before `first_month`, with `reach` as the IQR multiplier.
    They are saved on the first run and never recomputed.
    """
    output = OutputFolder(spark, output_dir)
    is_history = col("file_month") < first_month
    bounds_table = SnapshotTable(spark, f"{output.path}/alert_bounds")
    if not bounds_table.exists():
        history_df = inputs.sales(spark, data_dir, "file_month", *KEY_MEASURES).where(
            is_history
        )
        bounds_rows = [
            (column, bounds.lower_bound, bounds.upper_bound)
            for column, bounds in compute_iqr_bounds(history_df, reach=reach).items()
        ]
        schema = "field_name string, lower_bound double, upper_bound double"
        bounds_table.publish(create_local_dataframe(spark, bounds_rows, schema))

    incoming_df = filter_property_type(read_stream(spark, data_dir, SOLD.table)).where(
        ~is_history
    )
    alerts_df = (
        unpivot_numeric_columns(
            select_typed(incoming_df, "row_id", *KEY_MEASURES), ["row_id"]
        )
        .join(broadcast(bounds_table.read()), "field_name")
        .where(outside("field_value", "lower_bound", "upper_bound"))
        .select("row_id", "field_name", "field_value", "lower_bound", "upper_bound")
    )
    return append_streams(output, {"outlier_alerts": alerts_df})[0]
