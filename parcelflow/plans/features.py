"""Add market metrics and school districts to sales, and summarise market segments."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from parcelflow.concurrency import side_by_side
from parcelflow.feeds import SOLD
from parcelflow.functions.geometry import has_coordinates, make_point
from parcelflow.jobs import job
from parcelflow.operators.districts import (
    districts_by_key,
    districts_by_row,
    count_districts,
    parse_coordinates,
    select_districts,
)
from parcelflow.operators.metrics import (
    BY_COUNTY,
    BY_TYPE,
    METRICS,
    SEGMENT_NUMERIC_COLUMNS,
    county_price_desc_order,
    summarise_segments,
    with_market_metrics,
)
from parcelflow.operators.ordered import OrderedGroups, row_number
from parcelflow.operators.records import select_with_ids, select_typed
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.operators.staging import StagedTable, stage
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder, Report, preview
from parcelflow.sources.storage import materialise, observe_metrics

_SEGMENTATIONS = {"segments_by_type": BY_TYPE, "segments_by_county": BY_COUNTY}


def add_features(
    sales_df: DataFrame,
    districts_df: DataFrame,
    output: OutputFolder,
    by_key: bool = False,
) -> DataFrame:
    """Add market metrics and overwrite `sold_with_metrics`, one row per sale and unified district.

    If `by_key` is set, districts are joined back on the listing key (see `districts_by_key`).
    """
    join_districts = districts_by_key if by_key else districts_by_row
    district_index = ShapeIndex.of(
        select_districts(districts_df), points=sales_df.count()
    )
    observed_df, input_metrics = observe_metrics(
        sales_df,
        {
            "rows_with_coordinates": count_if(
                has_coordinates(parse_coordinates(sales_df))
            )
        },
    )
    metrics_df = with_market_metrics(observed_df)
    # Materialise before joining by key, which scans the sales several times.
    features_df = join_districts(
        materialise(metrics_df) if by_key else metrics_df, district_index
    )
    features_df, output_metrics = observe_metrics(
        features_df,
        {"rows": count("*"), "rows_with_district": count("school_district_name")},
    )
    written_df = output.write("sold_with_metrics", features_df)
    district_counts, preview_rows, segment_paths = side_by_side(
        output.spark,
        lambda: count_districts(districts_df),
        lambda: preview(written_df, *METRICS),
        lambda: _report_segments(written_df, output),
    )
    report = {
        **district_counts,
        **input_metrics.get,
        **output_metrics.get,
        "preview": preview_rows,
    }
    output.report("sold_with_metrics", report | segment_paths)
    return written_df


def _report_segments(sales_df: DataFrame, output: OutputFolder) -> Report:
    """Write each segment summary whose grouping columns are present, and return the paths."""
    segmentations = {
        name: keys
        for name, keys in _SEGMENTATIONS.items()
        if set(keys) <= set(sales_df.columns)
    }
    staged_sales = stage(
        select_typed(
            sales_df, *chain(*segmentations.values()), *SEGMENT_NUMERIC_COLUMNS
        )
    )

    def write_summary(name: str) -> str:
        group_keys = segmentations[name]
        sort_order = (
            county_price_desc_order() if group_keys == BY_COUNTY else group_keys
        )
        return output.report_table(
            name, summarise_segments(staged_sales, group_keys).orderBy(*sort_order)
        )

    paths = side_by_side(
        output.spark, *(partial(write_summary, name) for name in segmentations)
    )
    return dict(zip(segmentations, paths))


@job
def sold_market_features(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    districts: str | None = None,
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Add price ratios, timeline durations and the unified school district to residential sales.

    `districts` is an optional GeoJSON path that overrides the district table in `data_dir`.
    """
    sales_df = inputs.read_stage_input(spark, data_dir, SOLD, "cleaned", source)
    districts_df = inputs.load_district_layer(spark, data_dir, districts)
    features_df = add_features(
        sales_df, districts_df, OutputFolder(spark, output_dir, csv)
    )
    return select_with_ids(
        features_df, "district_id", "listing_key", *METRICS, "school_district_name"
    )


@job
def segment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise residential sales by property type and subtype."""
    return summarise_segments(
        inputs.sales(spark, data_dir, *BY_TYPE, *SEGMENT_NUMERIC_COLUMNS), BY_TYPE
    )


@job
def segment_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by median sale price.

    Also reports price per square foot, days on market and price ratio.
    """
    sales_df = inputs.sales(spark, data_dir, *BY_COUNTY, *SEGMENT_NUMERIC_COLUMNS)
    return _rank_counties_by_price(sales_df)


def _rank_counties_by_price(sales: DataFrame | StagedTable) -> DataFrame:
    ordered_counties = OrderedGroups.of(
        summarise_segments(sales, BY_COUNTY), [], county_price_desc_order()
    )
    return ordered_counties.scan(price_rank=row_number()).rows


@job
def segments_after_district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by subtype and county, counting each sale once per matching district.

    This matches a dashboard that reads the joined table, including the fan-out from overlapping
    districts.
    """
    group_keys = ("property_sub_type", *BY_COUNTY)
    sales_df = inputs.sales(
        spark, data_dir, "longitude", "latitude", *group_keys, *SEGMENT_NUMERIC_COLUMNS
    )
    joined_df = inputs.unified_districts(spark, data_dir).join(sales_df, make_point())
    staged_sales = stage(joined_df.select(*group_keys, *SEGMENT_NUMERIC_COLUMNS))

    def label_segments(segment_by: str, summary_df: DataFrame) -> DataFrame:
        renamed_df = summary_df.withColumnRenamed(summary_df.columns[0], "segment")
        return renamed_df.select(lit(segment_by).alias("segment_by"), "*")

    types_df = label_segments(
        "type", summarise_segments(staged_sales, ["property_sub_type"])
    )
    counties_df = label_segments("county", _rank_counties_by_price(staged_sales))
    return counties_df.unionByName(types_df, allowMissingColumns=True)
