"""Read school district boundaries from the current layer's table or from GeoJSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    posexplode,
    when,
)

from parcelflow.functions.columns import evaluate_once
from parcelflow.functions.geometry import (
    GEOMETRY_SCHEMA,
    parse_geometry,
    web_mercator_to_degrees,
)
from parcelflow.sources.tables import SCHEMAS

DEFAULT_CRS = "EPSG:4326"

# Suffixes of the supported CRS names. NAD83 (4269) is within two metres of
# WGS 84, and 102100 is a legacy code for Web Mercator.
_GEOGRAPHIC_CRS_PATTERN = r"(CRS84|4326|4269)\z"
_WEB_MERCATOR_CRS_PATTERN = r"(3857|102100)\z"

_NAME_PROPERTY = "DistrictName"
_TYPE_PROPERTY = "DistrictType"
_CRS_SCHEMA = "crs struct<properties: struct<name: string>>"
_FEATURES_SCHEMA = f"features array<struct<properties: map<string, string>, geometry: {GEOMETRY_SCHEMA}>>"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each GeoJSON file as one row with `file_name` and `geojson` columns."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(col("_metadata.file_name"), col("value").alias("geojson"))


def _with_crs_name(documents_df: DataFrame) -> DataFrame:
    declared_crs = from_json("geojson", _CRS_SCHEMA)["crs"]["properties"]["name"]
    return documents_df.withColumn("crs_name", coalesce(declared_crs, lit(DEFAULT_CRS)))


def parse_boundary_features(documents_df: DataFrame) -> DataFrame:
    """Return one row per feature, with `shape` in the document's original CRS.

    If no feature in a document has the name property, its first property is used as the label.
    """
    features = col("features")
    feature = col("feature")
    parsed = from_json("geojson", _FEATURES_SCHEMA)
    has_name = exists(
        features, lambda x: map_contains_key(x["properties"], _NAME_PROPERTY)
    )
    first_property = get(map_keys(get(features, 0)["properties"]), 0)
    return (
        _with_crs_name(documents_df)
        .select(
            "file_name", "crs_name", evaluate_once({"features": parsed["features"]})
        )
        .withColumn("label", when(has_name, _NAME_PROPERTY).otherwise(first_property))
        .select(
            "file_name",
            "crs_name",
            "label",
            posexplode(features).alias("place", "feature"),
        )
        .select(
            "file_name",
            (col("place") + 1).alias("feature_no"),
            "crs_name",
            feature["properties"][col("label")].alias("school_district_name"),
            feature["properties"][_TYPE_PROPERTY].alias("district_type"),
            feature["geometry"]["type"].alias("geometry_type"),
            parse_geometry(feature["geometry"]).alias("shape"),
        )
    )


def require_known_crs(documents_df: DataFrame) -> None:
    """Raise if a document's CRS is neither a supported geographic CRS nor Web Mercator."""
    crs_name = col("crs_name")
    is_supported = crs_name.rlike(_GEOGRAPHIC_CRS_PATTERN) | crs_name.rlike(
        _WEB_MERCATOR_CRS_PATTERN
    )
    unsupported = (
        _with_crs_name(documents_df)
        .where(~is_supported)
        .select("file_name", "crs_name")
        .first()
    )
    if unsupported:
        raise ValueError(
            f"Cannot convert {unsupported.file_name} from {unsupported.crs_name} to degrees"
        )


def parse_features_in_degrees(documents_df: DataFrame) -> DataFrame:
    """Parse features and reproject Web Mercator shapes. Others are assumed to be in degrees."""
    reprojected = when(
        col("crs_name").rlike(_WEB_MERCATOR_CRS_PATTERN),
        web_mercator_to_degrees("shape"),
    )
    return parse_boundary_features(documents_df).withColumn(
        "shape", reprojected.otherwise(col("shape"))
    )


def read_districts(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer's `district_id`, `school_district_name`, `district_type` and `shape` in degrees.

    `path` is a table or a single GeoJSON file. GeoJSON features are assigned IDs starting at 1.
    """
    if path.lower().endswith((".geojson", ".json")):
        documents_df = read_documents(spark, path)
        require_known_crs(documents_df)
        return parse_features_in_degrees(documents_df).select(
            col("feature_no").cast("long").alias("district_id"),
            "school_district_name",
            "district_type",
            "shape",
        )
    layer_df = spark.read.schema(SCHEMAS["school_districts"]).parquet(path)
    return layer_df.withColumn(
        "geometry", from_json("geometry_json", GEOMETRY_SCHEMA)
    ).select(
        "district_id",
        col("district_name").alias("school_district_name"),
        "district_type",
        parse_geometry("geometry").alias("shape"),
    )
