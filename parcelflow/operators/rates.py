"""Monthly mortgage rate aggregation and joins to dated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count

from parcelflow.functions.columns import quoted
from parcelflow.functions.dates import month_key
from parcelflow.operators.records import coerce_dates

RATE_COLUMN = "rate_30yr_fixed"


def monthly_mean_rates(weekly_rates: DataFrame) -> DataFrame:
    """Average weekly rates by `year_month`. Missing months are not filled in."""
    return (
        weekly_rates.where(col("observation_date").isNotNull())
        .groupBy(month_key("observation_date").alias("year_month"))
        .agg(
            count("rate_pct").alias("observations"), avg("rate_pct").alias(RATE_COLUMN)
        )
    )


def with_rate(
    df: DataFrame, weekly_rates: DataFrame, month_column: str = "year_month"
) -> DataFrame:
    """Append the mean rate for each row's month, or null if missing. Rates are not forward-filled.

    The rate table has one row per calendar month, which bounds the broadcast size.
    """
    rates = monthly_mean_rates(weekly_rates).select(
        col("year_month").alias(month_column), RATE_COLUMN
    )
    joined = df.join(broadcast(rates), month_column, "left")
    return joined.selectExpr(*map(quoted, df.columns), RATE_COLUMN)


def attach_monthly_rate(
    df: DataFrame,
    weekly_rates: DataFrame,
    date_column: str,
    extra_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse `date_column` as a timestamp, then append its `year_month` and that month's rate."""
    parsed = coerce_dates(
        df.drop("year_month", RATE_COLUMN), [date_column], extra_formats
    )
    return with_rate(
        parsed.withColumn("year_month", month_key(date_column)), weekly_rates
    )
