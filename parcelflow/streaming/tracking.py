"""Streaming jobs that maintain market tables from out-of-order listings and sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

from parcelflow.feeds import LISTINGS, SOLD, Feed
from parcelflow.functions.columns import null_to_false
from parcelflow.functions.dates import as_date, month_key
from parcelflow.functions.geometry import make_point
from parcelflow.jobs import job
from parcelflow.operators import exact_sums
from parcelflow.operators.records import (
    PULL_ORDER,
    filter_property_type,
    has_property_type,
    latest,
    select_typed,
)
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.streaming.runtime import (
    append_streams,
    reduce_stream_by_key,
    publish_aggregate,
    read_stream,
)

_COUNTY_MONTH_KEY = ("county_or_parish", "year_month")


@job
def stream_county_month_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain sales totals by county and month, using the latest version of each sale.

    Versions excluded from the totals are still kept in state, because they must supersede any
    earlier version that was included. Each micro-batch subtracts the old versions of its keys
    from the sums and adds the new ones.
    """
    raw_sales = read_stream(spark, data_dir, SOLD.table).dropna(subset="listing_key")
    is_eligible = has_property_type() & (col("close_price") > 0)
    versions = select_typed(
        raw_sales,
        "listing_key",
        *PULL_ORDER,
        "property_type",
        "county_or_parish",
        "close_date",
        "close_price",
    ).select(
        "listing_key",
        *PULL_ORDER,
        "county_or_parish",
        month_key("close_date").alias("year_month"),
        when(is_eligible, col("close_price")).alias("close_price"),
    )
    output = OutputFolder(spark, output_dir)
    sums_table, totals_table = (
        SnapshotTable(spark, f"{output.path}/county_month_{name}")
        for name in ("sums", "sales")
    )

    def update_totals(old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        if sums_table.version() < batch_id:
            terms = [
                exact_sums.to_sum_terms(
                    sales.dropna(), _COUNTY_MONTH_KEY, "close_price", sign
                )
                for sales, sign in ((old_df, -1), (new_df, 1))
            ]
            terms += [sums_table.read()] if sums_table.exists() else []
            sums_table.publish(
                exact_sums.aggregate_terms(
                    reduce(DataFrame.union, terms), _COUNTY_MONTH_KEY
                )
            )
        totals_table.publish(_sales_totals(sums_table.read()))

    sales = reduce_stream_by_key(
        output, "sale_versions", versions, "listing_key", latest, update_totals
    )
    if not totals_table.exists():
        return _sales_totals(
            exact_sums.to_sum_terms(sales, _COUNTY_MONTH_KEY, "close_price")
        )
    return totals_table.read()


def _sales_totals(terms: DataFrame) -> DataFrame:
    return exact_sums.totals(terms, _COUNTY_MONTH_KEY).toDF(
        *_COUNTY_MONTH_KEY, "sale_count", "volume"
    )


@job
def stream_current_listings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each listing's latest status and price, flagging prices below the listing's peak."""

    def merge_states(states: DataFrame) -> DataFrame:
        return latest(
            states,
            rows_seen=F.sum("rows_seen"),
            highest_list_price=F.max("highest_list_price"),
        )

    raw_listings = read_stream(spark, data_dir, LISTINGS.table).dropna(
        subset="listing_key"
    )
    states = select_typed(
        raw_listings, "listing_key", "row_id", "loaded_at", "mls_status", "list_price"
    )
    states = states.withColumns(
        {"rows_seen": lit(1).cast("long"), "highest_list_price": col("list_price")}
    )
    output = OutputFolder(spark, output_dir)
    listings = reduce_stream_by_key(
        output, "listing_states", states, "listing_key", merge_states
    )
    is_reduced = null_to_false(col("list_price") < col("highest_list_price"))
    return listings.withColumn("is_reduced", is_reduced)


@job
def stream_district_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Spatially join sales to unified school districts and maintain monthly totals per district."""
    raw_sales = filter_property_type(read_stream(spark, data_dir, SOLD.table))
    sales = (
        select_typed(raw_sales, "longitude", "latitude", "close_date", "close_price")
        .where("close_price > 0 AND close_date IS NOT NULL")
        .withColumn("year_month", month_key("close_date"))
    )
    district_sales = inputs.unified_districts(spark, data_dir).join(
        sales, make_point(), "inner"
    )
    totals = district_sales.groupBy(
        "district_id", "year_month", "school_district_name"
    ).agg(count("*").alias("sale_count"), F.sum("close_price").alias("volume"))
    return publish_aggregate(
        OutputFolder(spark, output_dir), "district_month_sales", totals
    )


@job
def stream_listing_sale_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 365,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the two streams on listing key, keeping sales that close within `within_days` of listing.

    Each side is deduplicated by key and date before the join, so every match is emitted once and
    the state of even a hot key is bounded by its number of distinct dates. Dates are bucketed by
    `within_days`, and a sale joins only to listings in the same or the previous bucket.
    """

    def read_distinct_dates(feed: Feed, date_alias: str) -> DataFrame:
        raw_df = filter_property_type(read_stream(spark, data_dir, feed.table))
        typed_df = select_typed(raw_df, "listing_key", feed.date_column)
        return (
            typed_df.select("listing_key", as_date(feed.date_column).alias(date_alias))
            .dropna()
            .distinct()
        )

    def date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / (within_days + 1))

    candidate_buckets = explode(
        array(date_bucket("listed_on"), date_bucket("listed_on") + 1)
    )
    closings = read_distinct_dates(SOLD, "closed_on").withColumn(
        "period", date_bucket("closed_on")
    )
    matches = (
        read_distinct_dates(LISTINGS, "listed_on")
        .withColumn("period", candidate_buckets)
        .join(closings, ["listing_key", "period"])
        .drop("period")
        .withColumn("days_to_close", datediff("closed_on", "listed_on").cast("long"))
        .where(col("days_to_close").between(0, within_days))
    )
    return append_streams(
        OutputFolder(spark, output_dir), {"listing_sale_matches": matches}
    )[0]
