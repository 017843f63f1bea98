"""Single-pass approximate quantiles and distinct counts using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from parcelflow.feeds import KEY_MEASURES, LISTINGS
from parcelflow.jobs import job
from parcelflow.operators.metrics import SEGMENT_NUMERIC_COLUMNS, with_price_ratios
from parcelflow.operators.outliers import IQR_MULTIPLIER, Bounds
from parcelflow.operators.profiling import (
    unpivot_numeric_columns,
    build_aggregate_report,
)
from parcelflow.operators.records import select_typed
from parcelflow.plans import inputs
from parcelflow.plans.brokerages import AGENT_KEY

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# HyperLogLog sketches use 2**14 registers, giving a standard error of 0.8%.
_SKETCH_BITS = 14

_PROFILE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


@job
def approx_numeric_profile(
    spark: SparkSession, data_dir: str, *, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate quantiles of price, area and days on market, per month and overall (`all`)."""
    measures_df = inputs.union_datasets(
        lambda feed: select_typed(
            inputs.residential(spark, data_dir, feed), "file_month", *KEY_MEASURES
        )
    )
    overall_keys = ["dataset", "field_name"]
    monthly_keys = [*overall_keys, "file_month"]
    quantiles = percentile_approx(
        "field_value", list(_PROFILE_QUANTILES.values()), accuracy
    )
    profile_df = (
        unpivot_numeric_columns(measures_df, ["dataset", "file_month"])
        .groupingSets([monthly_keys, overall_keys], *monthly_keys)
        .agg(
            count("*").alias("value_count"),
            F.min("field_value").alias("min_value"),
            F.max("field_value").alias("max_value"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_PROFILE_QUANTILES)
            ),
        )
    )
    return profile_df.fillna({"file_month": "all"})


@job
def approx_county_segments(
    spark: SparkSession, data_dir: str, *, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate each county's median price, price per square foot and price ratio."""
    sales_df = with_price_ratios(
        inputs.sales(spark, data_dir, "county_or_parish", *SEGMENT_NUMERIC_COLUMNS)
    )
    median_exprs = [
        percentile_approx(column, 0.5, accuracy).alias(f"median_{column}")
        for column in ("close_price", "price_per_sqft", "price_ratio")
    ]
    by_county = sales_df.dropna(subset="county_or_parish").groupBy("county_or_parish")
    return by_county.agg(count("close_price").alias("sale_count"), *median_exprs)


@job
def approx_outlier_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: float = IQR_MULTIPLIER,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute IQR outlier bounds from approximate quartiles, with exact counts of flagged rows."""
    measures_df = inputs.sales(spark, data_dir, *KEY_MEASURES)
    quartile_exprs = [
        percentile_approx(column, [0.25, 0.75], accuracy) for column in KEY_MEASURES
    ]
    aggregates = {}
    for column, quartiles in zip(
        KEY_MEASURES, measures_df.agg(*quartile_exprs).first()
    ):
        bounds = Bounds.around(*quartiles, reach) if quartiles else Bounds()
        aggregates[column] = {
            "value_count": count(column),
            **bounds.literals(),
            "flagged_rows": count_if(bounds.exclude(column)),
        }
    return build_aggregate_report(measures_df, "field_name", aggregates)


@job
def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing agent counts by county, by month, by both and overall.

    One HyperLogLog sketch is built per county and month, and these are merged for the totals.
    """
    group_keys = ["county_or_parish", "file_month"]
    grains = lit(["county_month", "county", "month", "all"])
    return (
        inputs.residential(spark, data_dir, LISTINGS)
        .dropna(subset=["county_or_parish", *AGENT_KEY])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg(xxhash64(*AGENT_KEY), _SKETCH_BITS).alias("sketch"),
        )
        .cube(*group_keys)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("listings").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("agents"),
        )
        .select("grain", *group_keys, "row_count", "agents")
    )
