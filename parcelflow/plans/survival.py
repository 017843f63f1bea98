"""Survival analysis of listing time to contract, including right-censored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    product,
    when,
)

from parcelflow.feeds import ACTIVE, OFF_MARKET, SOLD
from parcelflow.functions.dates import as_date
from parcelflow.jobs import job
from parcelflow.operators.records import PULL_ORDER, latest
from parcelflow.plans import inputs

_COLUMNS = (
    "county_or_parish",
    "mls_status",
    "listing_contract_date",
    "purchase_contract_date",
    "contract_status_change_date",
)


@job
def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per county, the probability that a listing has no accepted offer after N days.

    Uses the Kaplan-Meier estimator. Active and withdrawn listings are right-censored at their
    observed duration, since averaging over sales alone would underestimate time to contract.
    """
    records_df = inputs.union_datasets(
        lambda feed: inputs.read_keyed_records(
            spark, data_dir, feed, *PULL_ORDER, *_COLUMNS
        )
    ).withColumn("is_sold", col("dataset") == SOLD.dataset)
    status = col("mls_status")
    contract_date = col("purchase_contract_date")
    end_date = (
        when(contract_date.isNotNull(), contract_date)
        .when(status.isin(*OFF_MARKET), col("contract_status_change_date"))
        .when(status == ACTIVE, col("loaded_at"))
    )
    duration_days = datediff(as_date(end_date), as_date("listing_contract_date"))
    event_counts_df = (
        latest(records_df, order=("is_sold", *PULL_ORDER))
        .withColumn("duration_days", duration_days.cast("long"))
        .where("duration_days >= 0 AND county_or_parish IS NOT NULL")
        .groupBy("county_or_parish", "duration_days")
        .agg(
            count(contract_date).alias("contracts"),
            count_if(contract_date.isNull()).alias("censored"),
        )
    )

    # Each county now has one row per duration, so the date range bounds the window partition size.
    county_window = Window.partitionBy("county_or_parish")
    at_risk = F.sum(expr("contracts + censored")).over(
        county_window.orderBy(desc("duration_days"))
    )
    survival_factor = expr("1 - contracts / at_risk")
    return event_counts_df.select(
        "county_or_parish",
        "duration_days",
        at_risk.alias("at_risk"),
        "contracts",
        "censored",
    ).withColumn(
        "still_waiting",
        product(survival_factor).over(county_window.orderBy("duration_days")),
    )
