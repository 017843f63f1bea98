"""End-to-end listings and sold pipelines, from monthly files to dashboard tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelflow.feeds import KEY_MEASURES, LISTINGS, SOLD, Feed
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.quality import QUALITY_FLAGS
from parcelflow.operators.rates import RATE_COLUMN
from parcelflow.operators.records import select_typed
from parcelflow.plans.cleaning import clean
from parcelflow.plans.combining import combine
from parcelflow.plans.enrichment import enrich
from parcelflow.plans.features import add_features
from parcelflow.plans.outlier_removal import remove_outliers
from parcelflow.sources import storage
from parcelflow.sources.boundaries import read_districts
from parcelflow.sources.deliveries import open_delivery
from parcelflow.sources.monthly_files import select_monthly_files, files_for_feed
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.rates import rate_series_path, read_rate_series
from parcelflow.sources.tables import table_path

logger = logging.getLogger(__name__)


class StageCheckpoints:
    """Track completed stages so a restarted pipeline can resume after the last one.

    A completed stage writes a marker file to each of its table directories, named with a hash of
    its own and all upstream inputs. Changing a file or setting changes the hash, so the stage
    reruns.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        self.tables: list[str] = []
        self._inputs_so_far = hashlib.sha256()

    def stage(
        self, tables: Sequence[str], build: Callable[[], DataFrame], *inputs: object
    ) -> DataFrame:
        """Call `build` to write the tables unless they are up to date, and return the last one."""
        self._inputs_so_far.update(repr((tables, inputs)).encode())
        self.tables += tables
        spark = self.output.spark
        marker_name = f"_finished_{self._inputs_so_far.hexdigest()}"
        marker_paths = [
            f"{self.output.table_path(table)}/{marker_name}" for table in tables
        ]
        if all(storage.exists(spark, marker_path) for marker_path in marker_paths):
            logger.info(
                "%s: finished earlier, so it is kept along with its report", tables[-1]
            )
            return self.output.read(tables[-1])
        written_df = build()
        for marker_path in marker_paths:
            storage.write_line(spark, marker_path)
        return written_df

    def export_csv(self) -> None:
        """Export every stage's table to CSV, using the feed's original field names as headers."""
        for table in self.tables:
            self.output.deliver_csv(table, self.output.read(table))


def _run_preparation_stages(
    data_dir: str,
    feed: Feed,
    months: MonthRange,
    file_prefix: str,
    rates: str | None,
    date_formats: Sequence[str],
    checkpoints: StageCheckpoints,
) -> DataFrame:
    """Run the stages shared by both pipelines: combine files, join rates, flag invalid values."""
    output = checkpoints.output
    spark = checkpoints.output.spark
    delivery = open_delivery(spark, data_dir)
    files = files_for_feed(feed, select_monthly_files(delivery, months, file_prefix))
    combined_df = checkpoints.stage(
        [f"{feed.dataset}_combined"],
        lambda: combine(delivery, files, feed, months, output),
        months,
        files,
        [storage.fingerprint(spark, path) for path in delivery.paths(files)],
    )
    rates = rates or rate_series_path(spark, data_dir)
    enriched_df = checkpoints.stage(
        [f"{feed.dataset}_with_rates"],
        lambda: enrich(
            combined_df, read_rate_series(spark, rates), feed, output, date_formats
        ),
        storage.fingerprint(spark, rates),
        *date_formats,
    )
    return checkpoints.stage(
        [f"{feed.dataset}_cleaned"],
        lambda: clean(enriched_df, feed, output, date_formats),
    )


@job
def listings_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    rates: str | None = None,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the listings pipeline: combine monthly files, join rates and flag invalid values."""
    checkpoints = StageCheckpoints(OutputFolder(spark, output_dir))
    months = MonthRange(first_month, last_month)
    cleaned_df = _run_preparation_stages(
        data_dir, LISTINGS, months, file_prefix, rates, date_formats, checkpoints
    )
    if csv:
        checkpoints.export_csv()
    return cleaned_df.select(
        "line_id", "listing_key", "year_month", RATE_COLUMN, *QUALITY_FLAGS
    )


@job
def sold_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    file_prefix: str = "",
    rates: str | None = None,
    districts: str | None = None,
    districts_by_key: bool = False,
    date_formats: Sequence[str] = (),
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the sold pipeline.

    Combines monthly files, joins rates, flags invalid values, adds metrics and districts, and
    removes outliers.
    """
    output = OutputFolder(spark, output_dir)
    checkpoints = StageCheckpoints(output)
    months = MonthRange(first_month, last_month)
    cleaned_df = _run_preparation_stages(
        data_dir, SOLD, months, file_prefix, rates, date_formats, checkpoints
    )
    districts = districts or table_path(data_dir, "school_districts")
    features_df = checkpoints.stage(
        ["sold_with_metrics"],
        lambda: add_features(
            cleaned_df, read_districts(spark, districts), output, districts_by_key
        ),
        storage.fingerprint(spark, districts),
        districts_by_key,
    )
    filtered_df = checkpoints.stage(
        ["sold_flagged", "sold_clean"], lambda: remove_outliers(features_df, output)
    )
    if csv:
        checkpoints.export_csv()
    return select_typed(
        filtered_df,
        "line_id",
        "district_id",
        "listing_key",
        *KEY_MEASURES,
        "close_yrmo",
        RATE_COLUMN,
        "price_ratio",
        "price_per_sqft",
        "negative_timeline_flag",
        "school_district_name",
    )
