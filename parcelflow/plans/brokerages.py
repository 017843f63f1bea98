"""Agent rankings, brokerage market shares and office name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    min_by,
    posexplode,
    row_number,
    struct,
)

from parcelflow.feeds import SOLD
from parcelflow.functions.text import normalise_nfc, normalise_text
from parcelflow.jobs import job
from parcelflow.operators.lookup import with_group_aggregates
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs

# Name and office form the composite key for an agent.
AGENT_KEY = ("list_agent_full_name", "list_office_name")

_OFFICE_COLUMNS = ("list_office_name", "buyer_office_name")


@job
def top_listing_agents(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank each county's top listing agents by deduplicated sales volume."""
    sales = inputs.current(
        spark, data_dir, SOLD, "county_or_parish", *AGENT_KEY, "close_price"
    )
    volume_window = Window.partitionBy("county_or_parish").orderBy(
        desc("volume"), *AGENT_KEY
    )
    # Spark applies the row_number limit before the shuffle, which limits skew from large counties.
    return (
        sales.dropna()
        .where("close_price > 0")
        .groupBy("county_or_parish", *AGENT_KEY)
        .agg(
            count("*").alias("sale_count"),
            F.round(F.sum("close_price"), 2).alias("volume"),
        )
        .withColumn("agent_rank", row_number().over(volume_window))
        .where(col("agent_rank") <= top)
        .select("county_or_parish", "agent_rank", *AGENT_KEY, "sale_count", "volume")
    )


@job
def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each office's share of transaction sides and the market concentration per county.

    Each sale has a listing side and a buyer side. Concentration is the sum of squared shares (HHI).
    """
    is_listing_side = col("side") == 0
    is_same_office = col("list_office_name") == col("buyer_office_name")
    offices = (
        inputs.sales(spark, data_dir, "county_or_parish", *_OFFICE_COLUMNS)
        .select("*", posexplode(array(*_OFFICE_COLUMNS)).alias("side", "office_name"))
        .dropna(subset=["county_or_parish", "office_name"])
        .groupBy("county_or_parish", "office_name")
        .agg(
            count_if(is_listing_side).alias("list_sides"),
            count_if(~is_listing_side).alias("buyer_sides"),
            count_if(is_listing_side & is_same_office).alias("both_sides"),
        )
    )
    side_count = col("list_sides") + col("buyer_sides")
    totals = {
        "all_sides": F.sum(side_count),
        "squared_sides": F.sum(F.pow(side_count, 2)),
    }
    return with_group_aggregates(offices, ["county_or_parish"], **totals).rows.select(
        *offices.columns,
        (side_count / col("all_sides")).alias("side_share"),
        (col("squared_sides") / F.pow("all_sides", 2)).alias("county_concentration"),
    )


@job
def office_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map office names that differ only in case, whitespace or Unicode form to a canonical name.

    The canonical name is the most frequent variant.
    """
    names = explode(array(*_OFFICE_COLUMNS)).alias("office_name")
    variants = stage(
        inputs.union_datasets(
            lambda feed: inputs.records(spark, data_dir, feed).select(names)
        )
        .dropna()
        .groupBy("office_name")
        .agg(count("*").alias("mentions"))
        .withColumn("office", normalise_text(normalise_nfc("office_name")))
    )
    grouped = with_group_aggregates(
        variants.where(col("office").isNotNull()),
        ["office"],
        standard_name=min_by("office_name", struct(-col("mentions"), "office_name")),
        group_mentions=F.sum("mentions"),
    )
    return grouped.rows.where("mentions < group_mentions").drop("office")
