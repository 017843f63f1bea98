"""Price, volume and affordability trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    month,
    sequence,
    stddev_pop,
    when,
    year,
)

from parcelflow.feeds import KEY_MEASURES
from parcelflow.functions.arithmetic import loan_payment, ratio
from parcelflow.functions.dates import month_key, month_number, month_start
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.operators.metrics import price_per_sqft, price_ratio
from parcelflow.operators.outliers import compute_iqr_bounds, is_clean
from parcelflow.operators.quantiles import median, median_measures, summarise
from parcelflow.operators.rates import RATE_COLUMN, with_rate
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs

# Days-on-market bands, mapped to their inclusive upper bounds.
_MARKET_TIME_BANDS = {"0-7": 7, "8-30": 30, "31-60": 60, "61-90": 90}
_OVERFLOW_BAND = "91+"

_MIN_CORRELATION_MONTHS = 3


@job
def monthly_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean sales by month, with year-over-year price growth and the mortgage rate."""
    derived_columns = {
        "month": month_start("close_date"),
        "price_per_sqft": price_per_sqft(),
    }
    sales = stage(inputs.sales(spark, data_dir, "close_date", *KEY_MEASURES))
    clean_sales = sales.where(
        is_clean(compute_iqr_bounds(sales)) & col("close_date").isNotNull()
    )
    clean_sales = clean_sales.narrowed(lambda df: df.withColumns(derived_columns))
    measures = {
        "sale_count": count("*"),
        "volume": F.sum("close_price"),
        **median_measures("close_price", "price_per_sqft", "days_on_market"),
    }
    same_month_window = Window.partitionBy(month("month")).orderBy(
        month_number("month")
    )
    prior_year_price = F.max("median_close_price").over(
        same_month_window.rangeBetween(-12, -12)
    )
    monthly_df = summarise(clean_sales, ["month"], measures).select(
        month_key("month").alias("close_yrmo"),
        *measures,
        ratio("median_close_price", prior_year_price).alias("price_vs_year_ago"),
    )
    return with_rate(monthly_df, inputs.load_rate_series(spark, data_dir), "close_yrmo")


def _read_county_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county, closing `month` and price of sales that have all three."""
    sales_df = inputs.sales(
        spark, data_dir, "county_or_parish", "close_date", "close_price"
    )
    valid_df = sales_df.dropna(subset=["county_or_parish", "close_date"]).where(
        "close_price > 0"
    )
    return valid_df.withColumn("month", month_start("close_date")).drop("close_date")


def _summarise_county_months(prices_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return the sale count, median price and mortgage rate per county and month."""
    keyed_df = prices_df.withColumn("year_month", month_key("month")).drop("month")
    measures = {"sale_count": count("*"), **median_measures("close_price")}
    return with_rate(
        summarise(keyed_df, ["county_or_parish", "year_month"], measures), rates_df
    )


@job
def rolling_county_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    window_months: int = 3,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Compute each county's rolling median price over all sales in the trailing months."""
    month_offset = explode(sequence(lit(0), lit(window_months - 1)))
    window_end = add_months("month", col("months_later"))

    def explode_into_windows(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("months_later", month_offset)
            .where(MonthRange(first_month, last_month).holds(window_end))
            .withColumn("year_month", month_key(window_end))
        )

    windowed_sales = stage(_read_county_prices(spark, data_dir)).multiplied(
        explode_into_windows, window_months
    )
    return summarise(
        windowed_sales,
        ["county_or_parish", "year_month"],
        {
            "month_sales": count_if(col("months_later") == 0),
            "window_sales": count("*"),
            "window_median_price": median("close_price"),
        },
    )


@job
def county_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-year loan payment on each county's monthly median price, fully financed."""
    monthly_df = _summarise_county_months(
        _read_county_prices(spark, data_dir), inputs.load_rate_series(spark, data_dir)
    )
    return monthly_df.withColumn(
        "monthly_payment", loan_payment("median_close_price", RATE_COLUMN)
    )


@job
def rate_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Correlate each county's monthly sale count and median price with the mortgage rate."""

    def correlate_with_rate(column: str) -> Column:
        both_vary = (F.min(column) < F.max(column)) & (
            F.min(RATE_COLUMN) < F.max(RATE_COLUMN)
        )
        pearson = ratio(
            covar_pop(RATE_COLUMN, column), stddev_pop(RATE_COLUMN) * stddev_pop(column)
        )
        return when((count("*") >= _MIN_CORRELATION_MONTHS) & both_vary, pearson)

    in_range = MonthRange(first_month, last_month).holds("month")
    prices_df = _read_county_prices(spark, data_dir).where(in_range)
    monthly_df = _summarise_county_months(
        prices_df, inputs.load_rate_series(spark, data_dir)
    )
    return (
        monthly_df.dropna(subset=RATE_COLUMN)
        .groupBy("county_or_parish")
        .agg(
            count("*").alias("month_count"),
            correlate_with_rate("sale_count").alias("sales_correlation"),
            correlate_with_rate("median_close_price").alias("price_correlation"),
        )
    )


@job
def sale_to_list_by_market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare close price with original list price by year and days-on-market band."""
    columns = ("close_price", "original_list_price", "days_on_market")
    close_price, list_price, days = map(col, columns)
    band_cases = (
        when(days <= max_days, band) for band, max_days in _MARKET_TIME_BANDS.items()
    )
    sales_df = (
        inputs.sales(spark, data_dir, "close_date", *columns)
        .where(
            col("close_date").isNotNull()
            & (close_price > 0)
            & (list_price > 0)
            & (days >= 0)
        )
        .select(
            year("close_date").cast("long").alias("close_year"),
            coalesce(*band_cases, lit(_OVERFLOW_BAND)).alias("dom_band"),
            close_price,
            list_price,
            price_ratio().alias("price_ratio"),
        )
    )
    return summarise(
        sales_df,
        ["close_year", "dom_band"],
        {
            "sale_count": count("*"),
            "above_list": count_if(close_price > list_price),
            "at_list": count_if(close_price == list_price),
            "below_list": count_if(close_price < list_price),
            **median_measures("price_ratio"),
        },
    )
