"""Incremental monthly publishing of the clean sales."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from parcelflow.feeds import KEY_MEASURES, SOLD
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.districts import districts_by_row, select_districts
from parcelflow.operators.metrics import with_market_metrics
from parcelflow.operators.outliers import OUTLIER_FLAGS, Bounds, is_clean, is_unflagged
from parcelflow.operators.quality import flag_quality
from parcelflow.operators.rates import attach_monthly_rate
from parcelflow.operators.records import (
    coerce_dates,
    drop_duplicate_columns,
    filter_property_type,
    select_typed,
)
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.plans.outlier_removal import remove_outliers
from parcelflow.sources.deliveries import Delivery, MonthlyFile, open_delivery
from parcelflow.sources.monthly_files import (
    align_records,
    select_monthly_files,
    combined_columns,
    files_for_feed,
)
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.snapshots import SnapshotFolder
from parcelflow.sources.storage import materialise, create_local_dataframe

logger = logging.getLogger(__name__)

_CHANGE_COLUMN_TYPES = {
    "line_id": "long",
    "district_id": "long",
    "change": "string",
    "file_month": "string",
    "listing_key": "string",
    **dict.fromkeys(KEY_MEASURES, "double"),
}
_CHANGE_DETAIL_COLUMNS = [name for name in _CHANGE_COLUMN_TYPES if name != "change"]


@job
def publish_new_sold_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = LAST_MONTH,
    first_month: str = FIRST_MONTH,
    file_prefix: str = "",
    rates: str | None = None,
    districts: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a delivered month to the published sales and return the changes to the clean table.

    The new month shifts the outlier bounds, so besides its own `added` sales, earlier ones may be
    `readmitted` or `removed`. Earlier files are read only on the initial load. The flagged and
    clean tables in `sold_published` are updated together atomically, and republishing a month
    replaces its existing rows.
    """
    output = OutputFolder(spark, output_dir)
    delivery = open_delivery(spark, data_dir)
    files = files_for_feed(
        SOLD,
        select_monthly_files(delivery, MonthRange(first_month, month), file_prefix),
    )
    if not files or files[-1].file_month != month:
        logger.warning(
            "There is no %s file for %s, so nothing is published", SOLD.file_stem, month
        )
        output.report(f"sold_published_{month}", {"missing_months": [month]})
        return create_local_dataframe(
            spark, [], ", ".join(map(" ".join, _CHANGE_COLUMN_TYPES.items()))
        )

    snapshots = SnapshotFolder(spark, f"{output.path}/sold_published")
    rate_series = inputs.load_rate_series(spark, data_dir, rates)
    district_layer = inputs.load_district_layer(spark, data_dir, districts)
    incoming_sales = _prepare_sales(
        delivery,
        files[-1:] if snapshots.exists() else files,
        rate_series,
        district_layer,
    )
    in_month = col("file_month") == month
    if not snapshots.exists():
        _publish(snapshots, incoming_sales.where(~in_month))

    old_version = OutputFolder(spark, snapshots.current())
    other_months = old_version.read("sold_flagged").where(~in_month)
    all_sales = other_months.drop(*OUTLIER_FLAGS).unionByName(
        incoming_sales.where(in_month), allowMissingColumns=True
    )
    new_version = _publish(snapshots, all_sales)
    output.report(
        f"sold_published_{month}",
        {
            f"bounds_{label}": {
                column: vars(bounds) for column, bounds in _read_bounds(version).items()
            }
            for label, version in (("before", old_version), ("after", new_version))
        },
    )

    # Only the new bounds can affect rows from other months, so those need no row-level diff.
    is_now_clean = is_clean(_read_bounds(new_version))
    reclassified = (
        select_typed(other_months, *_CHANGE_DETAIL_COLUMNS, *OUTLIER_FLAGS)
        .where(is_now_clean != is_unflagged())
        .withColumn("change", when(is_now_clean, "readmitted").otherwise("removed"))
    )
    clean_before, clean_after = (
        select_typed(
            version.read("sold_clean").where(in_month), *_CHANGE_DETAIL_COLUMNS
        )
        for version in (old_version, new_version)
    )
    return (
        reclassified.select(*_CHANGE_COLUMN_TYPES)
        .unionByName(
            clean_after.exceptAll(clean_before).withColumn("change", lit("added"))
        )
        .unionByName(
            clean_before.exceptAll(clean_after).withColumn("change", lit("removed"))
        )
    )


def _prepare_sales(
    delivery: Delivery,
    files: Sequence[MonthlyFile],
    rate_series: DataFrame,
    district_layer: DataFrame,
) -> DataFrame:
    """Read residential sales from `files` and add rates, quality flags, metrics and districts."""
    aligned = align_records(
        delivery.records(files), files, combined_columns(SOLD, files)
    )
    sales = stage(filter_property_type(aligned.drop("feed")))
    with_rates = attach_monthly_rate(
        drop_duplicate_columns(sales.rows), rate_series, SOLD.date_column
    )
    with_metrics = with_market_metrics(flag_quality(coerce_dates(with_rates)))
    index = ShapeIndex.of(select_districts(district_layer), points=sales.row_count)
    return materialise(districts_by_row(with_metrics, index))


def _publish(snapshots: SnapshotFolder, sales: DataFrame) -> OutputFolder:
    with snapshots.next_version() as version_dir:
        version = OutputFolder(sales.sparkSession, version_dir)
        remove_outliers(sales, version)
    return version


def _read_bounds(version: OutputFolder) -> dict[str, Bounds]:
    report = version.read_report("sold_clean")
    return {
        name: Bounds.around(report[name]["q1"], report[name]["q3"])
        for name in KEY_MEASURES
    }
