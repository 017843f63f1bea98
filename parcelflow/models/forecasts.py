"""Short-term sales volume forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, posexplode

from parcelflow.functions.dates import month_key, month_number
from parcelflow.jobs import job
from parcelflow.months import FIRST_HOLDOUT_MONTH, first_day
from parcelflow.plans import inputs
from parcelflow.sources.storage import materialise

_MONTHS_PER_YEAR = 12
_HISTORY_OFFSETS = range(-2 * _MONTHS_PER_YEAR, 0)

# Damping exponent and upper bound for the year-over-year growth ratio.
_GROWTH_DAMPING = 0.5
_MAX_GROWTH = 2.0

# Monthly exponential decay factor for weighting a county's historical market share.
_SHARE_DECAY = 0.95


def forecast_market_volume(history: Sequence[int], horizon: int) -> list[float]:
    """Forecast from 24 monthly totals using damped annual growth and both years' seasonality."""
    prior_year = history[:_MONTHS_PER_YEAR]
    last_year = history[_MONTHS_PER_YEAR:]
    if not sum(history):
        return [0.0] * horizon
    growth = (
        min(sum(last_year) / sum(prior_year), _MAX_GROWTH) if sum(prior_year) else 1.0
    )
    annual_volume = sum(last_year) * growth**_GROWTH_DAMPING
    seasonal_shares = [
        (prior + last) / sum(history) for prior, last in zip(prior_year, last_year)
    ]
    return [
        annual_volume * seasonal_shares[month % _MONTHS_PER_YEAR]
        for month in range(horizon)
    ]


@job
def county_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_HOLDOUT_MONTH,
    horizon: int = 3,
) -> DataFrame:
    """Return forecast and actual closed sales per county, using the previous two years as history.

    County-level monthly counts are too noisy to estimate seasonality, so the forecast is top-down:
    the market total is forecast and then allocated by each county's recent share.
    """
    start = lit(first_day(first_month))
    months_ahead = col("months_ahead")
    sales = col("sales")
    counts = materialise(
        inputs.sales(spark, data_dir, "county_or_parish", "close_date")
        .withColumn("months_ahead", month_number("close_date") - month_number(start))
        .where(
            col("county_or_parish").isNotNull()
            & months_ahead.between(_HISTORY_OFFSETS.start, horizon - 1)
        )
        .groupBy("county_or_parish", "months_ahead")
        .agg(count("*").alias("sales"))
    )
    history = counts.where(months_ahead < 0)
    totals = dict(history.groupBy(months_ahead).agg(F.sum(sales)).collect())
    market_forecast = forecast_market_volume(
        [totals.get(month, 0) for month in _HISTORY_OFFSETS], horizon
    )
    weighted_total = sum(
        total * _SHARE_DECAY**-month for month, total in totals.items()
    )
    share = F.sum(sales * F.pow(_SHARE_DECAY, -months_ahead)) / weighted_total
    return (
        history.groupBy("county_or_parish")
        .agg(share.alias("share"))
        .select("*", posexplode(lit(market_forecast)).alias("months_ahead", "market"))
        .join(counts, ["county_or_parish", "months_ahead"], "left")
        .select(
            "county_or_parish",
            month_key(add_months(start, months_ahead)).alias("year_month"),
            coalesce(sales, lit(0)).alias("actual_sales"),
            (col("share") * col("market")).alias("forecast_sales"),
        )
    )
