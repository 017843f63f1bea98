"""Monthly price indexes that control for the mix of homes sold.

Both are least-squares fits with one coefficient per month. Spark aggregates the sales into the
sums for the normal equations, and only that months-by-months system is solved on the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    log,
    regr_sxx,
    regr_sxy,
    struct,
)

from parcelflow.functions.arithmetic import ratio
from parcelflow.functions.dates import month_key
from parcelflow.jobs import job
from parcelflow.months import FIRST_MONTH, LAST_MONTH, MonthRange
from parcelflow.plans import inputs
from parcelflow.plans.histories import read_home_sales, with_previous_sale
from parcelflow.sources.storage import observe_metrics, create_local_dataframe

logger = logging.getLogger(__name__)

# A resale below half or above twice the previous price implies a different or altered property.
_PLAUSIBLE_RATIO_RANGE = (0.5, 2.0)

_NEGLIGIBLE_EIGENVALUE = 1e-11
_NEGLIGIBLE_LOADING = 1e-7


def solve_normal_equations(
    matrix: np.ndarray, rhs: np.ndarray, diagonal_scales: Sequence[float]
) -> list[float | None]:
    """Solve the normal equations, returning None for coefficients that are not identifiable.

    `diagonal_scales` gives the potential magnitude of each diagonal entry, which is used to
    distinguish rounding error from signal.
    """
    if not (np.isfinite(matrix).all() and np.isfinite(rhs).all()):
        return [None] * len(rhs)
    scale = 1 / np.sqrt(np.asarray(diagonal_scales, dtype=float))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    is_nonzero = eigenvalues > _NEGLIGIBLE_EIGENVALUE
    basis = eigenvectors[:, is_nonzero]
    solution = scale * (basis @ (basis.T @ (scale * rhs) / eigenvalues[is_nonzero]))
    is_unidentified = (
        np.linalg.norm(eigenvectors[:, ~is_nonzero], axis=1) > _NEGLIGIBLE_LOADING
    )
    return [
        None if unidentified else float(value)
        for value, unidentified in zip(solution, is_unidentified)
    ]


def _as_index(log_level: float | None) -> float | None:
    return None if log_level is None else float(100 * np.exp(log_level))


@job
def repeat_sales_index(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Estimate a monthly price index from the price changes of homes that sold more than once.

    Uses the method of Bailey, Muth and Nourse (1963). The earliest month is the base period (100).
    Months not connected to it by a chain of repeat sales are omitted.
    """
    in_range = MonthRange(first_month, last_month).holds("close_date")
    price_ratio = ratio("close_price", "before.close_price")
    month_pairs = (
        with_previous_sale(
            read_home_sales(spark, data_dir).where(in_range), month_key("close_date")
        )
        .where(price_ratio.between(*_PLAUSIBLE_RATIO_RANGE))
        .groupBy(col("before.period").alias("earlier"), col("period").alias("later"))
        .agg(count("*").alias("pairs"), F.sum(log(price_ratio)).alias("growth"))
        .collect()
    )
    schema = "year_month string, pair_count bigint, price_index double"
    if not month_pairs:
        return create_local_dataframe(spark, [], schema)

    months = sorted(
        {month for row in month_pairs for month in (row.earlier, row.later)}
    )
    matrix = np.zeros((len(months), len(months)))
    rhs = np.zeros(len(months))
    for row in month_pairs:
        positions = [months.index(row.earlier), months.index(row.later)]
        matrix[np.ix_(positions, positions)] += row.pairs * np.array([[1, -1], [-1, 1]])
        rhs[positions] += (-row.growth, row.growth)
    pair_counts = matrix.diagonal()
    log_levels = [
        0.0,
        *solve_normal_equations(matrix[1:, 1:], rhs[1:], pair_counts[1:]),
    ]
    index_rows = [
        (month, int(pair_count), _as_index(log_level))
        for month, pair_count, log_level in zip(months, pair_counts, log_levels)
        if log_level is not None
    ]
    return create_local_dataframe(spark, index_rows, schema)


def _within_county_sums(sales: DataFrame) -> DataFrame:
    """Compute the regression sums for each pair of months after demeaning by county.

    `x` is the log area and `y` the log price. Single-month sums are complete in the diagonal
    rows, where `month` equals `other_month`.
    """
    county_month_stats = sales.groupBy("county_or_parish", "month").agg(
        count("*").alias("n"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        regr_sxx("y", "x").alias("xx"),
        regr_sxy("y", "x").alias("xy"),
    )
    n = col("n")
    county_stats = county_month_stats.groupBy("county_or_parish").agg(
        F.sum(n).alias("county_n"),
        (F.sum(n * col("x")) / F.sum(n)).alias("county_x"),
        (F.sum(n * col("y")) / F.sum(n)).alias("county_y"),
        collect_list(struct("month", "n", "x", "y", "xx", "xy")).alias("months"),
    )
    dx = col("x") - col("county_x")
    dy = col("y") - col("county_y")
    return (
        county_stats.select("*", inline("months"))
        .withColumn("other", explode("months"))
        .groupBy("month", col("other.month").alias("other_month"))
        .agg(
            F.sum(n / col("county_n") * col("other.n")).alias("overlap"),
            F.sum(n).alias("n"),
            F.sum(n * dx).alias("x"),
            F.sum(n * dy).alias("y"),
            F.sum(col("xx") + n * dx * dx).alias("xx"),
            F.sum(col("xy") + n * dx * dy).alias("xy"),
        )
    )


@job
def hedonic_price_index(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Estimate a monthly price index from all sales, controlling for living area and county.

    Log price is regressed on county, month and log area. The earliest month is the base period
    (100). Estimates that are not identifiable from the data are null.
    """
    columns = ("county_or_parish", "close_date", "close_price", "living_area")
    terms = {
        "month": month_key("close_date"),
        "x": log("living_area"),
        "y": log("close_price"),
    }
    sales, observation = observe_metrics(
        inputs.sales(spark, data_dir, *columns)
        .where("close_price > 0 AND living_area > 0 AND county_or_parish IS NOT NULL")
        .where(MonthRange(first_month, last_month).holds("close_date"))
        .withColumns(terms),
        {"infinite": count_if(greatest("x", "y") == np.inf)},
    )
    sums = _within_county_sums(sales).collect()
    schema = "year_month string, sale_count bigint, price_index double, area_elasticity double"
    if not sums:
        return create_local_dataframe(spark, [], schema)
    if infinite_count := observation.get["infinite"]:
        logger.warning(
            "%d sales have an infinite price or area, so no index can be fit",
            infinite_count,
        )

    # The coefficients are the monthly log price levels, followed by the area elasticity.
    monthly_sums = sorted(row for row in sums if row.month == row.other_month)
    month_positions = {row.month: i for i, row in enumerate(monthly_sums)}
    counts = [row.n for row in monthly_sums]
    matrix = np.diag([*counts, sum(row.xx for row in monthly_sums)])
    for row in sums:
        matrix[
            month_positions[row.month], month_positions[row.other_month]
        ] -= row.overlap
    matrix[-1, :-1] = matrix[:-1, -1] = [row.x for row in monthly_sums]
    rhs = np.array(
        [*(row.y for row in monthly_sums), sum(row.xy for row in monthly_sums)]
    )

    *log_levels, elasticity = solve_normal_equations(
        matrix[1:, 1:], rhs[1:], [*counts[1:], sum(counts)]
    )
    index_rows = [
        (row.month, row.n, _as_index(log_level), elasticity)
        for row, log_level in zip(monthly_sums, [0.0, *log_levels])
    ]
    return create_local_dataframe(spark, index_rows, schema)
