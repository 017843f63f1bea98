"""Spatial joins that enrich homes with their school districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from parcelflow.functions.geometry import Point, has_coordinates
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.records import number_in
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.operators.staging import spread

UNIFIED = "Unified"
ELEMENTARY = "Elementary"
HIGH = "High"

DISTRICT_LABELS = ("district_id", "school_district_name")

# Rows are replicated in batches of this size to avoid oversized arrays for hot keys.
_COPIES_PER_BATCH = 1000
# Rows whose key has more labels than this are repartitioned before the join fans them out.
_MAX_INLINE_LABELS = 16


def has_district_type(district_type: str = UNIFIED) -> Column:
    return col("district_type") == district_type


def select_districts(layer: DataFrame, district_type: str = UNIFIED) -> DataFrame:
    """Select the labels and geometries of the layer's districts of the given type."""
    return layer.where(has_district_type(district_type)).select(
        *DISTRICT_LABELS, "shape"
    )


def count_districts(layer: DataFrame) -> dict[str, int]:
    """Return the layer's total and unified district counts."""
    unified_count = count_if(has_district_type()).alias("unified_districts")
    return layer.agg(count("*").alias("districts"), unified_count).first().asDict()


def parse_coordinates(rows: DataFrame) -> Point:
    """Build a point from the coordinate columns, parsing them if they are strings."""
    return Point(number_in(rows, "longitude"), number_in(rows, "latitude"))


def districts_by_row(rows: DataFrame, districts: ShapeIndex) -> DataFrame:
    """Left join each row to every district that contains it. Unmatched rows get null labels."""
    return districts.join(rows, parse_coordinates(rows))


def districts_by_key(rows: DataFrame, districts: ShapeIndex) -> DataFrame:
    """Join each row to all district labels matched for its `listing_key`, including null keys.

    Rows without coordinates inherit the labels of the listing's other rows. Coordinates outside
    every district yield a null label. Duplicate labels are kept, so a key with n rows and m labels
    returns n * max(m, 1) rows: deduplicate first if keys repeat heavily.
    """
    position = parse_coordinates(rows)
    geocoded = rows.select("listing_key", "longitude", "latitude").where(
        has_coordinates(position)
    )
    match_counts = (
        districts.join(geocoded, position)
        .groupBy("listing_key", *DISTRICT_LABELS)
        .count()
    )
    remaining = explode(sequence("count", lit(1), lit(-_COPIES_PER_BATCH)))
    batches = Lookup.of(match_counts.withColumn("remaining", remaining).drop("count"))
    batch_size = least(coalesce("remaining", lit(1)), lit(_COPIES_PER_BATCH))

    join_keys = ["listing_key"]
    label_counts = batches.table.groupBy(*join_keys).agg(
        F.sum(batch_size).alias("labels")
    )
    hot_keys = Lookup.of(
        label_counts.where(col("labels") > _MAX_INLINE_LABELS).select(*join_keys)
    )
    skewed_batches = Lookup.of(
        hot_keys.join_unskewed(batches.table, join_keys, "left_semi")
    )
    skewed_rows = skewed_batches.join(
        spread(hot_keys.join_unskewed(rows, join_keys, "left_semi")), join_keys
    )
    unskewed_rows = batches.join(
        hot_keys.join_unskewed(rows, join_keys, "left_anti"), join_keys
    )
    return (
        unskewed_rows.unionByName(spread(skewed_rows))
        .withColumn("remaining", explode(sequence(lit(1), batch_size)))
        .drop("remaining")
    )
