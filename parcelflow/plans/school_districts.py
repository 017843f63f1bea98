"""Jobs that parse boundary files and spatially join sales and listings to school districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from parcelflow.feeds import LISTINGS, SOLD
from parcelflow.functions.geometry import (
    distance_to_segment,
    has_coordinates,
    is_plausible_location,
    make_point,
    flatten_coordinates,
)
from parcelflow.jobs import job
from parcelflow.operators.districts import (
    DISTRICT_LABELS,
    ELEMENTARY,
    HIGH,
    UNIFIED,
    districts_by_key,
    has_district_type,
    count_districts,
    select_districts,
)
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.metrics import SEGMENT_NUMERIC_COLUMNS, summarise_segments
from parcelflow.operators.nearest import NearestNeighbourSearch
from parcelflow.operators.quantiles import median_measures, summarise
from parcelflow.operators.records import select_typed
from parcelflow.operators.spatial import explode_edges, explode_rings
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.sources.boundaries import (
    parse_boundary_features,
    parse_features_in_degrees,
    require_known_crs,
)
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.tables import read_table

_COORDINATE_COLUMNS = ("longitude", "latitude")

# Distances within this tolerance, in degrees, are treated as equal.
_DISTANCE_TOLERANCE = 1e-9


@job
def read_boundary_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report the name, CRS and geometry of the unified districts in each GeoJSON boundary file."""

    def size_or_zero(array: Column) -> Column:
        return coalesce(array_size(array), lit(0))

    features = parse_boundary_features(read_table(spark, data_dir, "boundary_files"))
    OutputFolder(spark, output_dir).report("boundary_files", count_districts(features))
    shape = col("shape")
    holes = flatten(
        transform(shape, lambda polygon: F.slice(polygon, 2, size(polygon)))
    )
    return features.where(has_district_type()).select(
        "file_name",
        "feature_no",
        "school_district_name",
        "crs_name",
        "geometry_type",
        size_or_zero(shape).alias("polygons"),
        size_or_zero(holes).alias("holes"),
        size_or_zero(flatten_coordinates(shape)).alias("vertices"),
    )


@job
def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject all boundary files to longitude and latitude, returning one row per vertex."""
    boundary_files = read_table(spark, data_dir, "boundary_files")
    require_known_crs(boundary_files)
    df = parse_features_in_degrees(boundary_files)
    key_columns = ["file_name", "feature_no"]
    for index_column in ("polygon_no", "ring_no", "vertex_no"):
        df = df.select(*key_columns, posexplode("shape").alias(index_column, "shape"))
        df = df.withColumn(index_column, col(index_column) + 1)
        key_columns.append(index_column)
    coordinates = (
        get("shape", axis).alias(name) for axis, name in enumerate(_COORDINATE_COLUMNS)
    )
    return df.select(*key_columns, *coordinates)


@job
def attach_district_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign districts to sales by listing key, so rows without coordinates can also be matched."""
    sales = inputs.residential(spark, data_dir, SOLD).select(
        "row_id", "listing_key", *_COORDINATE_COLUMNS
    )
    with_districts = districts_by_key(sales, inputs.unified_districts(spark, data_dir))
    return with_districts.select("row_id", "listing_key", "school_district_name")


@job
def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sales have coordinates, match a unified district, or match several."""
    district_layer = inputs.load_district_layer(spark, data_dir)
    sales = inputs.sales(spark, data_dir, "row_id", *_COORDINATE_COLUMNS)
    matches_per_sale = (
        inputs.unified_districts(spark, data_dir)
        .join(sales, make_point())
        .groupBy("row_id", has_coordinates(make_point()).alias("has_coordinates"))
        .agg(
            F.count("*").alias("joined"), F.count("school_district_name").alias("named")
        )
    )
    totals = matches_per_sale.agg(
        *(
            lit(count).cast("long").alias(name)
            for name, count in count_districts(district_layer).items()
        ),
        F.count("*").alias("input_rows"),
        count_if("has_coordinates").alias("rows_with_coordinates"),
        F.sum("joined").alias("joined_rows"),
        F.sum("named").alias("matched_rows"),
        count_if(col("joined") > 1).alias("overlap_rows"),
    )
    return totals.fillna(0)


@job
def segment_by_school_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise residential sales by the unified school district that contains them."""
    districts = select_districts(inputs.load_district_layer(spark, data_dir))
    sales = inputs.sales(
        spark, data_dir, *_COORDINATE_COLUMNS, *SEGMENT_NUMERIC_COLUMNS
    )
    index = inputs.build_shape_index(
        districts.select("district_id", "shape"), data_dir, SOLD
    )
    matched = index.join(sales, make_point(), "inner").drop(*_COORDINATE_COLUMNS)
    summary = summarise_segments(matched, ["district_id"])
    return districts.select(*DISTRICT_LABELS).join(summary, "district_id")


@job
def listing_school_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unified, elementary and high school districts to each residential listing."""
    district_layer = inputs.load_district_layer(spark, data_dir).drop(
        "school_district_name"
    )
    listings = inputs.residential(spark, data_dir, LISTINGS)
    min_district_ids = [
        F.min(when(has_district_type(district_type), col("district_id"))).alias(
            f"{district_type.lower()}_id"
        )
        for district_type in (UNIFIED, ELEMENTARY, HIGH)
    ]
    return (
        inputs.build_shape_index(district_layer, data_dir, LISTINGS)
        .join(
            select_typed(listings, "row_id", "listing_key", *_COORDINATE_COLUMNS),
            make_point(),
        )
        .groupBy("row_id", "listing_key")
        .agg(
            *min_district_ids,
            F.count("district_id").cast("int").alias("district_count"),
        )
    )


def find_nearest_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Find the district with the nearest edge for each distinct `longitude` and `latitude`.

    Ties are broken by the lowest district ID.
    """
    edges = explode_edges(
        explode_rings(districts.select("district_id", "shape"))
    ).withColumns(
        {
            "longitude_low": least("x1", "x2"),
            "longitude_high": greatest("x1", "x2"),
            "latitude_low": col("y1"),
            "latitude_high": col("y2"),
        }
    )
    search = NearestNeighbourSearch(
        axes=_COORDINATE_COLUMNS,
        probe_id=_COORDINATE_COLUMNS,
        tolerance=2 * _DISTANCE_TOLERANCE,
        leaf_size=1024,
    )
    distance = distance_to_segment(
        make_point(), make_point("x1", "y1"), make_point("x2", "y2")
    )
    min_distance = F.min("distance")
    return (
        search.candidates(points, edges.drop("polygon_no", "ring_no"))
        .groupBy(*_COORDINATE_COLUMNS, "district_id")
        .agg(F.min(distance).alias("distance"))
        .withColumn(
            "least", min_distance.over(Window.partitionBy(*_COORDINATE_COLUMNS))
        )
        .where(col("distance") <= col("least") + _DISTANCE_TOLERANCE)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.min("district_id").alias("district_id"),
            when(min_distance < _DISTANCE_TOLERANCE, 0.0)
            .otherwise(min_distance)
            .alias("distance_deg"),
        )
    )


@job
def nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest unified district for unmatched sales with plausible coordinates."""
    districts = select_districts(inputs.load_district_layer(spark, data_dir))
    sales = inputs.sales(spark, data_dir, "row_id", *_COORDINATE_COLUMNS).where(
        is_plausible_location(make_point())
    )
    index = inputs.build_shape_index(
        districts.select("district_id", "shape"), data_dir, SOLD
    )
    unmatched = stage(index.join(sales, make_point(), "left_anti"))
    nearest = find_nearest_districts(
        unmatched.rows.select(*_COORDINATE_COLUMNS).distinct(), districts
    )
    nearest_with_labels = nearest.join(
        districts.select(*DISTRICT_LABELS), "district_id"
    )
    suggestions = Lookup.of(nearest_with_labels).join(unmatched, _COORDINATE_COLUMNS)
    return suggestions.select("row_id", *DISTRICT_LABELS, "distance_deg")


@job
def sales_by_boundary_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count and median price for each unified district in every boundary file."""
    feature_keys = ["file_name", "feature_no"]
    boundary_files = read_table(spark, data_dir, "boundary_files")
    unified = (
        parse_features_in_degrees(boundary_files)
        .where(has_district_type())
        .select(*feature_keys, "shape")
    )
    sales = inputs.sales(spark, data_dir, *_COORDINATE_COLUMNS, "close_price")
    index = inputs.build_shape_index(unified, data_dir, SOLD)
    matched = index.join(sales, make_point(), "inner").drop(*_COORDINATE_COLUMNS)
    summary = summarise(
        matched,
        feature_keys,
        {"sale_count": F.count("*"), **median_measures("close_price")},
    )
    return (
        unified.select(*feature_keys)
        .join(summary, feature_keys, "left")
        .fillna({"sale_count": 0})
    )


@job
def district_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each boundary file's unified districts onto the current ones, weighted by sales.

    `weight_share` is the fraction of an old district's sales allocated to a current district. A
    sale in several districts is split equally between them, and a null district means no match.
    """
    boundary_files = read_table(spark, data_dir, "boundary_files")
    require_known_crs(boundary_files)
    file_names = [row.file_name for row in boundary_files.select("file_name").collect()]
    old_districts = parse_features_in_degrees(boundary_files).where(has_district_type())
    current_districts = select_districts(inputs.load_district_layer(spark, data_dir))
    shapes = old_districts.select("file_name", "feature_no", "shape").unionByName(
        current_districts.select("district_id", "shape"), allowMissingColumns=True
    )
    sales = inputs.sales(spark, data_dir, *_COORDINATE_COLUMNS).where(
        has_coordinates(make_point())
    )
    feature_key = when(col("file_name").isNotNull(), struct("file_name", "feature_no"))
    matches_per_point = (
        inputs.build_shape_index(shapes, data_dir, SOLD)
        .join(
            sales.groupBy(*_COORDINATE_COLUMNS).agg(F.count("*").alias("sales")),
            make_point(),
        )
        .groupBy(*_COORDINATE_COLUMNS, "sales")
        .agg(
            collect_list(feature_key).alias("old"),
            collect_list("district_id").alias("current"),
        )
    )

    def pad_empty_with_null(array: Column) -> Column:
        return when(size(array) > 0, array).otherwise(F.array(lit(None)))

    file_feature_nos = F.filter(
        "old", lambda feature: feature["file_name"] == col("file_name")
    )["feature_no"]
    district_pairs = (
        matches_per_point.withColumn(
            "file_name", explode(lit(file_names).cast("array<string>"))
        )
        .withColumns(
            {
                "old": pad_empty_with_null(file_feature_nos),
                "current": pad_empty_with_null(col("current")),
            }
        )
        .withColumn("weight", col("sales") / (size("old") * size("current")))
        .withColumn("feature_no", explode("old"))
        .withColumn("district_id", explode("current"))
        .groupBy("file_name", "feature_no", "district_id")
        .agg(F.sum("sales").alias("sale_count"), F.sum("weight").alias("sale_weight"))
    )
    total_weight = F.sum("sale_weight").over(
        Window.partitionBy("file_name", "feature_no")
    )
    return district_pairs.withColumn("weight_share", col("sale_weight") / total_weight)
