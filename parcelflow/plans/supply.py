"""Supply metrics from listings and sales: new listings, active inventory and time to close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from parcelflow.feeds import DATE_COLUMNS, LISTINGS, OFF_MARKET, SOLD, Feed
from parcelflow.functions.dates import as_date, month_key, month_start
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange, first_day
from parcelflow.operators.quantiles import median_measures, summarise
from parcelflow.operators.records import PULL_ORDER
from parcelflow.plans import inputs

_CONVERSION_DAYS = (30, 90, 180)


@job
def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new listing and closed sale counts by county and month."""

    def read_monthly_events(feed: Feed) -> DataFrame:
        records = inputs.read_keyed_records(
            spark, data_dir, feed, "county_or_parish", feed.date_column
        )
        return records.withColumn("year_month", month_key(feed.date_column)).drop(
            feed.date_column
        )

    listing_count, sale_count = (
        count_if(col("dataset") == feed.dataset) for feed in (LISTINGS, SOLD)
    )
    events = inputs.union_datasets(read_monthly_events).dropna().distinct()
    return events.groupBy("county_or_parish", "year_month").agg(
        listing_count.alias("new_listings"),
        sale_count.alias("closed_sales"),
        try_divide(sale_count, listing_count).alias("sales_per_listing"),
    )


def _read_on_market_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's county, market entry date (`entered`) and exit date (`left`), if any."""
    columns = (*PULL_ORDER, "county_or_parish", "mls_status", *DATE_COLUMNS)
    off_market_date = when(
        col("mls_status").isin(*OFF_MARKET), col("contract_status_change_date")
    )
    exit_date = F.min(
        as_date(least("purchase_contract_date", "close_date", off_market_date))
    )
    latest_entry = max_by(
        struct("county_or_parish", as_date("listing_contract_date").alias("entered")),
        when(col("dataset") == LISTINGS.dataset, struct(*PULL_ORDER)),
    )
    return (
        inputs.union_datasets(
            lambda feed: inputs.read_keyed_records(spark, data_dir, feed, *columns)
        )
        .groupBy("listing_key")
        .agg(latest_entry.alias("entry"), exit_date.alias("left"))
        .select("entry.*", "left")
        .dropna(subset=["county_or_parish", "entered"])
    )


@job
def active_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Reconstruct the month-end count and mean age of active listings in each county.

    Listings are pre-aggregated by first and last active month before being exploded by month.
    """
    months = MonthRange(first_month, last_month)
    first_active = greatest(month_start("entered"), lit(first_day(months.first)))
    last_active = least(
        add_months(month_start("left"), -1), lit(first_day(months.last))
    )
    total_age = unix_date(last_day("month")) * col("listings") - col("entry_days")
    return (
        _read_on_market_intervals(spark, data_dir)
        .groupBy(
            "county_or_parish", first_active.alias("since"), last_active.alias("until")
        )
        .agg(
            count("*").alias("listings"),
            F.sum(unix_date("entered")).alias("entry_days"),
        )
        .where(col("since") <= col("until"))
        .withColumn(
            "month", explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
        )
        .groupBy("county_or_parish", month_key("month").alias("year_month"))
        .agg(
            F.sum("listings").alias("active_listings"),
            (F.sum(total_age) / F.sum("listings")).alias("mean_age_days"),
        )
    )


@job
def listing_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion counts and median days to close for each monthly cohort of new listings."""

    def read_event_dates(feed: Feed) -> DataFrame:
        records = inputs.read_keyed_records(spark, data_dir, feed, feed.date_column)
        return records.select("listing_key", as_date(feed.date_column).alias("day"))

    event_date = col("day")
    is_sale = col("dataset") == SOLD.dataset
    first_close_date = array_min(
        F.filter("closings", lambda close_date: close_date >= col("listed_on"))
    )
    # The collected set holds at most one entry per calendar day, so it is bounded for skewed keys.
    listings = (
        inputs.union_datasets(read_event_dates)
        .groupBy("listing_key")
        .agg(
            F.min(when(~is_sale, event_date)).alias("listed_on"),
            collect_set(when(is_sale, event_date)).alias("closings"),
        )
        .dropna(subset="listed_on")
        .select(
            month_key("listed_on").alias("cohort_month"),
            datediff(first_close_date, "listed_on").alias("days_to_close"),
        )
    )
    conversion_counts = {
        f"closed_{max_days}": count_if(col("days_to_close") <= max_days)
        for max_days in _CONVERSION_DAYS
    }
    return summarise(
        listings,
        ["cohort_month"],
        {
            "listings": count("*"),
            "closed": count("days_to_close"),
            **conversion_counts,
            **median_measures("days_to_close"),
        },
    )
