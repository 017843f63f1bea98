"""Predictive models trained on historical sales and applied to a later holdout period."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, expm1, lit, log, log1p, when

from parcelflow.functions.arithmetic import clamp
from parcelflow.functions.columns import null_to_false
from parcelflow.functions.dates import as_date
from parcelflow.jobs import job
from parcelflow.models import home_features as features
from parcelflow.models.effects import EffectsModel, EffectsRegression, Family, logistic
from parcelflow.models.home_features import HOME_COLUMNS, normalise_categories
from parcelflow.months import FIRST_HOLDOUT_MONTH, first_day
from parcelflow.plans import inputs
from parcelflow.sources import storage
from parcelflow.sources.output import OutputFolder

# Smoothing strength per category: the row count at which a group's effect is shrunk by half.
# Prices vary sharply between neighbourhoods, so a few sales are informative. Days on market and
# floor plans vary much less, so they need stronger smoothing.
PRICE_CATEGORIES = {
    "county_or_parish": 0.5,
    "property_sub_type": 2,
    "city": 2,
    "postal_code": 2,
}
NOISY_CATEGORIES = {"county_or_parish": 4, "property_sub_type": 10, "city": 100}

# Cap on the absolute natural-log ratio of the actual to the expected list price.
_MAX_MARKUP = 0.5


def _closed_before(month: str) -> Column:
    return as_date("close_date") < first_day(month)


def _load_home_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.sales(
        spark, data_dir, "row_id", "close_date", *columns, *HOME_COLUMNS
    )


class PriceModel:
    """Predicts sale prices from `HOME_COLUMNS` and `close_date`. Needs parsed numbers and dates."""

    def __init__(self, model: EffectsModel, month: str) -> None:
        self._model = model
        self._month = month

    @staticmethod
    def _features(month: str) -> features.Features:
        return features.build_home_features() | features.build_trend_features(
            "close_date", first_day(month)
        )

    @classmethod
    def fit(cls, sales: DataFrame, month: str) -> PriceModel:
        """Fit on the sales with a positive `close_price` that closed before `month`."""
        home_features = cls._features(month)
        training = normalise_categories(sales.where(_closed_before(month))).withColumns(
            home_features
        )
        regression = EffectsRegression(list(home_features), PRICE_CATEGORIES)
        return cls(regression.fit(training, log("close_price")), month)

    def predict(self, homes: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `passthrough_cols` and the `predicted_price` for each home."""
        prepared = normalise_categories(homes).withColumns(self._features(self._month))
        return self._model.score(prepared).select(
            *passthrough_cols, exp("score").alias("predicted_price")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self._model.save(spark, path)
        storage.write_line(spark, f"{path}/month.txt", self._month)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        return cls(
            EffectsModel.load(spark, path),
            storage.read_first_line(spark, f"{path}/month.txt"),
        )


@job
def close_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_HOLDOUT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a price model on sales before `first_month`, then predict the later sales."""
    sales = _load_home_sales(spark, data_dir, "close_price")
    model = PriceModel.fit(sales, first_month)
    model.save(spark, f"{OutputFolder(spark, output_dir).path}/close_price_model")
    return model.predict(
        sales.where(~_closed_before(first_month)), "row_id", "close_price"
    )


def _score_at_listing(
    sales: DataFrame, month: str, label: Column, family: Family
) -> DataFrame:
    """Score the sales from `month` onwards using only features available at listing time.

    A key feature is the markup of the list price over the expected list price for a comparable
    home. A first-stage model estimates the expected list price.
    """
    is_training = _closed_before(month)
    listing_date_col = "listing_contract_date"
    home_features = features.build_home_features() | features.build_trend_features(
        listing_date_col, first_day(month)
    )
    listing_features = features.numbers(
        "living_area"
    ) | features.build_seasonal_features(listing_date_col)
    sales = storage.materialise(
        normalise_categories(sales).withColumns(home_features | listing_features)
    )

    log_list_price = when(
        features.is_in_valid_range("original_list_price"), log("original_list_price")
    )
    list_price_model = EffectsRegression(list(home_features), PRICE_CATEGORIES).fit(
        sales.where(is_training), log_list_price
    )
    markup = coalesce(
        clamp(log_list_price - col("usual"), -_MAX_MARKUP, _MAX_MARKUP), lit(0.0)
    )
    listings = list_price_model.score(sales, "usual").withColumn("x_markup", markup)

    regression = EffectsRegression(
        [*listing_features, "x_markup"], NOISY_CATEGORIES, family, residual_limit=2
    )
    return regression.fit(listings.where(is_training), label).score(
        listings.where(~is_training)
    )


@job
def days_on_market_model(
    spark: SparkSession, data_dir: str, *, first_month: str = FIRST_HOLDOUT_MONTH
) -> DataFrame:
    """Predict days on market for homes that sell, using features available at listing time."""
    days = col("days_on_market")
    sales = _load_home_sales(
        spark,
        data_dir,
        "days_on_market",
        "original_list_price",
        "listing_contract_date",
    )
    scored = _score_at_listing(
        sales, first_month, when(days >= 0, log1p(days)), "gaussian"
    )
    predicted = expm1(clamp("score", 0.0, math.inf))
    return scored.select("row_id", days, predicted.alias("predicted_days"))


@job
def over_asking_model(
    spark: SparkSession, data_dir: str, *, first_month: str = FIRST_HOLDOUT_MONTH
) -> DataFrame:
    """Predict the probability of selling over asking, using features available at listing time."""
    sales = (
        _load_home_sales(
            spark,
            data_dir,
            "close_price",
            "original_list_price",
            "listing_contract_date",
        )
        .where("close_price > 0 AND original_list_price > 0")
        .withColumn("sold_over_asking", col("close_price") > col("original_list_price"))
    )
    label = col("sold_over_asking")
    scored = _score_at_listing(sales, first_month, label, "binomial")
    return scored.select("row_id", label, logistic(col("score")).alias("probability"))


@job
def impute_living_area(
    spark: SparkSession, data_dir: str, *, first_month: str = FIRST_HOLDOUT_MONTH
) -> DataFrame:
    """Impute living area from room counts, property subtype, age and location.

    Returns estimates for sales with a missing or invalid area, plus a holdout set for evaluation:
    the sales with a valid area and a `file_month` of `first_month` or later.
    """
    columns = (*features.ROOM_AND_AGE_COLUMNS, *features.CATEGORY_COLUMNS)
    room_features = features.numbers(*features.ROOM_AND_AGE_COLUMNS)
    sales = inputs.sales(
        spark, data_dir, "row_id", "file_month", "living_area", *columns
    )
    sales = normalise_categories(sales).withColumns(room_features)
    has_valid_area = null_to_false(col("living_area") > 0)
    is_training = has_valid_area & (col("file_month") < first_month)
    regression = EffectsRegression(list(room_features), NOISY_CATEGORIES)
    model = regression.fit(sales.where(is_training), log("living_area"))
    return model.score(sales.where(~is_training)).select(
        "row_id",
        (~has_valid_area).alias("is_missing"),
        exp("score").alias("estimated_area"),
    )
