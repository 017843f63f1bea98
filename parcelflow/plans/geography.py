"""Geographic sales rollups, heatmap grids and imputation of missing coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from parcelflow.functions.geometry import is_plausible_location, make_point
from parcelflow.jobs import job
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.metrics import price_per_sqft
from parcelflow.operators.quantiles import median, median_measures, summarise
from parcelflow.operators.records import HOME_KEY, select_typed, with_home_key
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.sources.storage import materialise

# Drill-down levels. Each level groups by one more location column than the previous level.
_GEO_LEVELS = ("all", "county", "city", "postal_code")
_LOCATION_COLUMNS = ("county_or_parish", "city", "postal_code")

_CELLS_PER_DEGREE = (4, 16, 64)


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale counts and exact medians overall and by county, city and postal code."""
    sales_df = inputs.sales(
        spark, data_dir, *_LOCATION_COLUMNS, "close_price", "days_on_market"
    )
    levels = posexplode(lit(list(_GEO_LEVELS))).alias("depth", "geo_level")
    rollup_columns = {
        column: when(col("depth") > index, col(column))
        for index, column in enumerate(_LOCATION_COLUMNS)
    }
    exploded_sales = stage(sales_df).multiplied(
        lambda df: df.select("*", levels).withColumns(rollup_columns), len(_GEO_LEVELS)
    )
    return summarise(
        exploded_sales,
        ["geo_level", *_LOCATION_COLUMNS],
        {"row_count": count("*"), **median_measures("close_price", "days_on_market")},
    )


@job
def price_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median sale prices per grid cell at three zoom levels."""
    sales_df = inputs.sales(
        spark, data_dir, "longitude", "latitude", "close_price", "living_area"
    )
    staged_sales = stage(
        sales_df.where(is_plausible_location(make_point()))
        .where("close_price > 0 AND living_area > 0")
        .select(
            "longitude",
            "latitude",
            "close_price",
            price_per_sqft().alias("price_per_sqft"),
        )
    )

    def explode_zoom_levels(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "cells_per_degree", explode(lit(list(_CELLS_PER_DEGREE)))
        )
        return exploded_df.withColumns(
            {
                "cell_x": floor(col("longitude") * col("cells_per_degree")),
                "cell_y": floor(col("latitude") * col("cells_per_degree")),
            }
        )

    binned_sales = staged_sales.multiplied(explode_zoom_levels, len(_CELLS_PER_DEGREE))
    measures = {
        "sale_count": count("*"),
        **median_measures("close_price", "price_per_sqft"),
    }
    return summarise(binned_sales, ["cells_per_degree", "cell_x", "cell_y"], measures)


def _explode_address_levels(df: DataFrame) -> DataFrame:
    """Explode each row to address level and postal code level, marked by a null `address`."""
    addresses = array_distinct(array("address", lit(None)))
    return df.dropna(subset="postal_code").withColumn("address", explode(addresses))


@job
def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or implausible sale coordinates with the median for the same home.

    Falls back to the postal code median if none of the home's records has plausible coordinates.
    """
    coordinate_columns = ("latitude", "longitude")
    columns = ("postal_code", "unparsed_address", *coordinate_columns)
    is_plausible = is_plausible_location(make_point())
    missing_df = (
        inputs.sales(spark, data_dir, "row_id", *columns)
        .where(~is_plausible)
        .drop(*coordinate_columns)
    )
    missing_df = materialise(with_home_key(missing_df))
    keys_to_impute = Lookup.of(
        _explode_address_levels(missing_df).select(*HOME_KEY).distinct()
    )

    records_df = inputs.union_datasets(
        lambda feed: select_typed(inputs.records(spark, data_dir, feed), *columns)
    )
    donors_df = _explode_address_levels(
        with_home_key(records_df.where(is_plausible).drop("dataset"))
    )
    measures = {
        **{name: median(name) for name in coordinate_columns},
        "donor_count": count("*"),
    }
    medians_df = summarise(
        keys_to_impute.join(donors_df, HOME_KEY, "left_semi"), HOME_KEY, measures
    )
    is_address_level = col("address").isNotNull()
    fill_source = (
        when(is_address_level, "address").otherwise("postal_code").alias("filled_from")
    )
    fill_lookup = Lookup.of(
        medians_df.select(*HOME_KEY, struct(fill_source, *measures).alias("fill"))
    )

    home_fills_df = fill_lookup.where(is_address_level).join(missing_df, HOME_KEY)
    candidate_fills_df = (
        fill_lookup.where(~is_address_level)
        .select("postal_code", "fill")
        .join(home_fills_df.withColumnRenamed("fill", "home_fill"), ["postal_code"])
    )
    return (
        candidate_fills_df.withColumn("fill", coalesce("home_fill", "fill"))
        .select("row_id", "fill.*")
        .fillna({"filled_from": "none", "donor_count": 0})
    )
