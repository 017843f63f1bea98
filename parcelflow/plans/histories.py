"""Listing and home histories: price changes, relistings, repeat sales and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from parcelflow.feeds import LISTINGS, OFF_MARKET
from parcelflow.functions.arithmetic import ratio
from parcelflow.functions.columns import null_to_false
from parcelflow.functions.dates import as_date
from parcelflow.functions.geometry import is_plausible_location, make_point
from parcelflow.jobs import job
from parcelflow.operators.components import connected_components
from parcelflow.operators.lookup import Lookup, with_group_aggregates
from parcelflow.operators.ordered import (
    OrderedGroups,
    lead_scan,
    forward_fill,
    lag_scan,
    row_number,
    running_sum,
)
from parcelflow.operators.records import (
    HOME_KEY,
    PULL_ORDER,
    latest,
    select_typed,
    with_home_key,
)
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs


@job
def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of status and list price from each listing's snapshots."""
    tracked_columns = ("mls_status", "list_price")
    listings_df = inputs.records(spark, data_dir, LISTINGS).dropna(subset="listing_key")
    snapshots_df = latest(
        select_typed(listings_df, "listing_key", *PULL_ORDER, *tracked_columns),
        ["listing_key", "loaded_at"],
        ["row_id"],
    )
    versions = (
        OrderedGroups.of(snapshots_df.drop("row_id"), ["listing_key"], ["loaded_at"])
        .scan(before=lag_scan(*tracked_columns))
        .where(~col("before").eqNullSafe(struct(*tracked_columns)))
        .scan(version_no=row_number(), after=lead_scan("loaded_at"))
    )
    return versions.rows.select(
        "listing_key",
        "version_no",
        *tracked_columns,
        col("loaded_at").alias("valid_from"),
        col("after.loaded_at").alias("valid_to"),
        null_to_false(col("list_price") < col("before.list_price")).alias(
            "is_price_cut"
        ),
    )


@job
def relisting_spells(
    spark: SparkSession, data_dir: str, *, gap_days: int = 90
) -> DataFrame:
    """Group each home's listings into spells and compute cumulative days on market.

    A spell continues when the home is relisted within `gap_days` of being taken off the market.
    """
    listings_df = inputs.current(
        spark,
        data_dir,
        LISTINGS,
        "postal_code",
        "unparsed_address",
        "mls_status",
        "listing_contract_date",
        "contract_status_change_date",
        "days_on_market",
    )
    is_off_market = col("mls_status").isin(*OFF_MARKET)
    attempts_df = (
        with_home_key(listings_df)
        .dropna(subset=[*HOME_KEY, "listing_contract_date"])
        .select(
            "listing_key",
            *HOME_KEY,
            as_date("listing_contract_date").alias("listed_on"),
            when(is_off_market, as_date("contract_status_change_date")).alias(
                "given_up_on"
            ),
            greatest("days_on_market", lit(0.0)).alias("days"),
        )
    )
    is_relisting = null_to_false(
        datediff("listed_on", "before.given_up_on").between(0, gap_days)
    )
    spells = (
        OrderedGroups.of(attempts_df, HOME_KEY, ["listed_on", "listing_key"])
        .scan(before=lag_scan("given_up_on"))
        .scan(first_listing_key=forward_fill(when(~is_relisting, col("listing_key"))))
        .split_by("first_listing_key")
        .scan(attempt_no=row_number(), cumulative_days=running_sum("days"))
    )
    return spells.rows.select(
        "listing_key", "first_listing_key", "attempt_no", "cumulative_days"
    )


def read_home_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read residential sales with a positive price, a close date and a non-null home key."""
    sales_df = inputs.sales(
        spark,
        data_dir,
        "row_id",
        "postal_code",
        "unparsed_address",
        "close_date",
        "close_price",
    )
    return with_home_key(sales_df).dropna().where("close_price > 0")


def with_previous_sale(sales_df: DataFrame, period: Column) -> DataFrame:
    """Deduplicate to the last row per home and `period`, and add the previous sale as `before`.

    Rows with no previous sale are dropped. Deduplicating first bounds the size of each home's
    window partition by the number of periods.
    """
    sale_columns = ("period", "row_id", "close_price")
    period_sales_df = sales_df.withColumn("period", period).select(
        *HOME_KEY, *sale_columns
    )
    previous_sale = lag(struct(*sale_columns)).over(
        Window.partitionBy(*HOME_KEY).orderBy("period")
    )
    deduplicated_df = latest(period_sales_df, [*HOME_KEY, "period"], ["row_id"])
    return deduplicated_df.withColumn("before", previous_sale).where(
        col("before").isNotNull()
    )


@job
def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of the same home and compute the holding period and price multiple."""
    return with_previous_sale(
        read_home_sales(spark, data_dir), as_date("close_date")
    ).select(
        "row_id",
        col("before.row_id").alias("previous_row_id"),
        datediff("period", "before.period").cast("long").alias("held_days"),
        "close_price",
        col("before.close_price").alias("previous_price"),
        ratio("close_price", "before.close_price").alias("price_multiple"),
    )


def resolve_homes(records_df: DataFrame) -> DataFrame:
    """Resolve listing keys to homes using connected components on shared addresses and coordinates.

    Keys that share an address or coordinates are linked to the group's minimum key rather than
    pairwise, so the edge count grows at most linearly with the row count.
    """
    coordinate_columns = ("longitude", "latitude")
    match_columns = (*HOME_KEY, *coordinate_columns)
    address_tag = when(
        col("postal_code").isNotNull() & col("address").isNotNull(), True
    )
    coordinate_tag = when(is_plausible_location(make_point()), False)
    # A match key is either an address or a coordinate pair, with the other type's columns set to
    # null. All match columns are null if the row has neither.
    match_exprs = {
        name: when(col("by_home") == (name in HOME_KEY), col(name))
        for name in match_columns
    }
    staged_keys = stage(
        with_home_key(records_df)
        .withColumn("by_home", explode(array(address_tag, coordinate_tag)))
        .withColumns(match_exprs)
        .select("listing_key", "by_home", *match_columns)
    )
    shared_keys_df = (
        staged_keys.rows.dropna(subset="by_home")
        .groupBy(*match_columns)
        .agg(
            F.min("listing_key").alias("least_key"),
            F.max("listing_key").alias("greatest_key"),
        )
        .where("least_key < greatest_key")
    )
    edges_df = Lookup.of(shared_keys_df.drop("greatest_key")).join(
        staged_keys, match_columns, "inner"
    )

    components_df = connected_components(edges_df.select("listing_key", "least_key"))
    aggregates = {"home_key": F.min("node"), "home_listings": count("*")}
    resolved_df = with_group_aggregates(components_df, ["component"], **aggregates).rows
    resolved_df = resolved_df.withColumnRenamed("node", "listing_key")
    return (
        staged_keys.rows.select("listing_key")
        .distinct()
        .join(resolved_df, "listing_key", "left")
        .select(
            "listing_key",
            coalesce("home_key", "listing_key").alias("home_key"),
            coalesce("home_listings", lit(1)).alias("home_listings"),
        )
    )


@job
def property_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing keys by home, tolerating address spelling variants and missing coordinates."""
    columns = (
        "listing_key",
        "postal_code",
        "unparsed_address",
        "longitude",
        "latitude",
    )
    records_df = inputs.union_datasets(
        lambda feed: select_typed(inputs.records(spark, data_dir, feed), *columns)
    )
    return resolve_homes(records_df.dropna(subset="listing_key"))
