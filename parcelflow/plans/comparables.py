"""Comparable sales: the nearest recent sales of similar homes, used to assess a list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from parcelflow.feeds import ACTIVE, LISTINGS, SOLD
from parcelflow.functions.dates import as_date
from parcelflow.functions.geometry import (
    to_geocentric_m,
    haversine_m,
    is_plausible_location,
    make_point,
)
from parcelflow.jobs import job
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.nearest import NearestNeighbourSearch, TimeRangeFilter
from parcelflow.plans import inputs
from parcelflow.sources.storage import materialise

_LOCATION_KEY = ("property_sub_type", "longitude", "latitude")

# Listings with the same search key have the same candidate sales and share one search.
_SEARCH_KEY = (*_LOCATION_KEY, "listed_day")

# Tolerance well above the rounding error between search distances and final haversine distances.
_MARGIN_M = 1e-4


def _epoch_day(timestamp_column: str) -> Column:
    return unix_date(as_date(timestamp_column))


def _explode_covering_blocks(low: Column, high: Column, block_size: float) -> Column:
    return explode(sequence(floor(low / block_size), floor(high / block_size)))


def _find_nearest_sales(
    queries: DataFrame, sales: DataFrame, count: int, radius_m: float, days: int
) -> DataFrame:
    """Return each query's `nearest` sales as an array sorted by distance, then sale key."""
    coordinates = to_geocentric_m(make_point())
    search_radius = radius_m + _MARGIN_M
    block_size = 4 * search_radius

    # Sales with the same location and day tie on distance, so only the lowest keys can be selected.
    tie_window = Window.partitionBy(*_LOCATION_KEY, "closed_day").orderBy("sale_key")
    candidates = sales.withColumn("tie", row_number().over(tie_window)).where(
        col("tie") <= count
    )
    candidates = candidates.drop("tie").withColumn(
        "period", floor(col("closed_day") / days)
    )
    first_day = col("listed_day") - days
    last_day = col("listed_day") - 1
    probes = queries.withColumns(
        {**coordinates, "first_day": first_day, "last_day": last_day}
    )
    probes = probes.withColumn(
        "period", _explode_covering_blocks(first_day, last_day, days)
    )
    for axis, coordinate in coordinates.items():
        block_column = f"block_{axis}"
        centre = col(axis)
        bounds = {f"{axis}_low": coordinate, f"{axis}_high": coordinate}
        candidates = candidates.withColumns(
            {**bounds, block_column: floor(coordinate / block_size)}
        )
        probes = probes.withColumn(
            block_column,
            _explode_covering_blocks(
                centre - search_radius, centre + search_radius, block_size
            ),
        )

    search = NearestNeighbourSearch(
        axes=list(coordinates),
        probe_id=_SEARCH_KEY,
        keys=[
            "property_sub_type",
            "period",
            *(f"block_{axis}" for axis in coordinates),
        ],
        count=count,
        radius=radius_m,
        tolerance=_MARGIN_M,
        period=TimeRangeFilter("closed_day", "first_day", "last_day"),
    )
    candidates = candidates.withColumnsRenamed(
        {"longitude": "sale_longitude", "latitude": "sale_latitude"}
    )
    distance = haversine_m(make_point(), make_point("sale_longitude", "sale_latitude"))
    distance_window = Window.partitionBy(*_SEARCH_KEY).orderBy("distance_m", "sale_key")
    sale_struct = struct("distance_m", "sale_key", "close_price")
    return (
        search.candidates(probes, candidates)
        .select(*_SEARCH_KEY, distance.alias("distance_m"), "sale_key", "close_price")
        .where(col("distance_m") <= radius_m)
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= count)
        .groupBy(*_SEARCH_KEY)
        .agg(sort_array(collect_list(sale_struct)).alias("nearest"))
    )


def find_comparables(
    listings: DataFrame, sales: DataFrame, count: int, radius_m: float, days: int
) -> DataFrame:
    """Rank each listing's nearest sales of the same subtype within `days` before its listing date.

    Both inputs must have one row per `listing_key`, with numeric and date columns already parsed.
    """
    has_valid_location = is_plausible_location(make_point())
    subject_listings = listings.where(has_valid_location).select(
        "listing_key",
        *_LOCATION_KEY,
        _epoch_day("listing_contract_date").alias("listed_day"),
    )
    subject_listings = materialise(subject_listings.dropna())
    valid_sales = sales.where(has_valid_location).select(
        col("listing_key").alias("sale_key"),
        *_LOCATION_KEY,
        _epoch_day("close_date").alias("closed_day"),
        "close_price",
    )
    valid_sales = valid_sales.dropna(subset=["property_sub_type", "closed_day"])

    # Fetch one extra sale in case the results include the listing's own sale.
    nearest = _find_nearest_sales(
        subject_listings.select(*_SEARCH_KEY).distinct(),
        valid_sales,
        count + 1,
        radius_m,
        days,
    )
    comparables = F.filter(
        "nearest", lambda sale: sale["sale_key"] != col("listing_key")
    )
    return (
        Lookup.of(nearest)
        .join(subject_listings, _SEARCH_KEY, "inner")
        .select(
            "listing_key",
            posexplode(F.slice(comparables, 1, count)).alias("place", "sale"),
        )
        .select(
            "listing_key",
            (col("place") + 1).alias("comp_rank"),
            "sale.sale_key",
            "sale.distance_m",
            "sale.close_price",
        )
    )


@job
def comparable_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    radius_m: float = 3000.0,
    days: int = 180,
) -> DataFrame:
    """Find each active listing's nearest recent sales of the same property subtype."""
    listings = inputs.current(
        spark, data_dir, LISTINGS, "mls_status", "listing_contract_date", *_LOCATION_KEY
    )
    sales = inputs.current(
        spark, data_dir, SOLD, "close_date", "close_price", *_LOCATION_KEY
    )
    active_listings = listings.where(col("mls_status") == ACTIVE)
    return find_comparables(active_listings, sales, count, radius_m, days)
