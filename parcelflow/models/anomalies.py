"""Multivariate anomaly detection for sales with individually valid but inconsistent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from parcelflow.feeds import KEY_MEASURES
from parcelflow.functions.geometry import haversine_m, is_plausible_location, make_point
from parcelflow.jobs import job
from parcelflow.models import home_features as features
from parcelflow.models.effects import EffectsRegression
from parcelflow.models.predictions import NOISY_CATEGORIES, PRICE_CATEGORIES
from parcelflow.months import LAST_MONTH, first_day
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.outliers import compute_iqr_bounds, is_clean
from parcelflow.operators.quantiles import median, summarise
from parcelflow.plans import inputs
from parcelflow.sources.storage import materialise

_ASPECTS = ("price", "area", "place")

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normal errors.
_MAD_TO_STDDEV = 1.4826

# Minimum geocoded sales for their median position to be a reliable postal code centre.
_MIN_SALES_FOR_CENTRE = 3


def _with_location_error(sales: DataFrame) -> DataFrame:
    """Add each geocoded sale's distance in metres from the centre of its postal code."""
    position = make_point()
    geocoded = sales.where(is_plausible_location(position)).select(
        "postal_code", "longitude", "latitude"
    )
    measures = {
        "centre_x": median("longitude"),
        "centre_y": median("latitude"),
        "n": count("*"),
    }
    centres = summarise(geocoded.dropna(), ["postal_code"], measures)
    centre_lookup = Lookup.of(centres.where(col("n") >= _MIN_SALES_FOR_CENTRE))
    distance = haversine_m(position, make_point("centre_x", "centre_y"))
    joined = centre_lookup.join(sales, ["postal_code"])
    return joined.withColumn(
        "place_error", when(is_plausible_location(position), distance)
    )


@job
def sale_anomaly_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Compute multivariate anomaly scores for sales that pass the single-field checks.

    Three residuals are computed: price given home features and location, area given rooms, and
    position given postal code. Each is scaled to a robust z-score, and `anomaly_score` is the
    Euclidean norm of the z-scores.
    """
    home_features = features.build_home_features() | features.build_trend_features(
        "close_date", first_day(LAST_MONTH)
    )
    room_features = features.numbers(*features.ROOM_AND_AGE_COLUMNS)
    columns = dict.fromkeys(
        [*KEY_MEASURES, *features.HOME_COLUMNS, "longitude", "latitude"]
    )
    sales = inputs.sales(
        spark, data_dir, "row_id", "listing_key", "close_date", *columns
    )
    bounds = compute_iqr_bounds(inputs.sales(spark, data_dir, *KEY_MEASURES))
    valid_sales = features.normalise_categories(sales.where(is_clean(bounds)))
    scored = valid_sales = materialise(valid_sales.withColumns(home_features))

    for error_col, label, regression in (
        (
            "price_error",
            log("close_price"),
            EffectsRegression(list(home_features), PRICE_CATEGORIES),
        ),
        (
            "area_error",
            log("living_area"),
            EffectsRegression(list(room_features), NOISY_CATEGORIES),
        ),
    ):
        scored = regression.fit(valid_sales, label).score(scored)
        scored = scored.withColumn(error_col, label - col("score"))
    error_cols = [f"{aspect}_error" for aspect in _ASPECTS]
    scored = materialise(
        _with_location_error(scored).select("row_id", "listing_key", *error_cols)
    )

    abs_errors = scored.select(
        *(F.abs(error_col).alias(error_col) for error_col in error_cols)
    )
    mad = summarise(
        abs_errors, [], {error_col: median(error_col) for error_col in error_cols}
    ).first()
    z_scores = {
        aspect: try_divide(error_col, lit(mad[error_col]) * _MAD_TO_STDDEV)
        for aspect, error_col in zip(_ASPECTS, error_cols)
    }
    score = sqrt(sum(coalesce(z * z, lit(0.0)) for z in z_scores.values()))
    max_abs_z = greatest(*map(F.abs, z_scores.values()))
    main_reason = coalesce(
        *(when(F.abs(z) == max_abs_z, name) for name, z in z_scores.items())
    )
    return scored.select(
        "row_id",
        "listing_key",
        *(z.alias(f"{aspect}_deviation") for aspect, z in z_scores.items()),
        score.alias("anomaly_score"),
        main_reason.alias("main_reason"),
        (score > threshold).alias("is_anomaly"),
    )
