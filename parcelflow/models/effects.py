"""A linear model with group effects for county, city, postal code or other categorical columns.

Postal codes have too high a cardinality to one-hot encode, and many have only a few sales. Spark ML
therefore fits only the numeric features, and each group's effect is its mean residual, shrunk
towards zero for small groups. The effects are stored as a lookup table, computed with an
aggregation and applied with a join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, stack, when, zeroifnull

from parcelflow.functions.arithmetic import clamp
from parcelflow.operators.lookup import Lookup, with_group_aggregates
from parcelflow.operators.staging import stage
from parcelflow.sources import storage

Family = Literal["gaussian", "binomial"]

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
_TOLERANCE = 1e-2

# Scores are clamped to this magnitude so that their exponentials stay finite and positive.
_SCORE_LIMIT = 50.0


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model whose score is the predicted label (gaussian) or log-odds (binomial)."""

    intercept: float | None
    weights: Mapping[str, float]
    categories: Sequence[str] = ()
    effects: Lookup | None = None

    def linear_part(self) -> Column:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept).cast("double"))

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the score column. Null and unseen category values have zero effect."""
        df = df.withColumn(output_col, self.linear_part())
        for category in self.categories:
            join_keys = {"category": lit(category), "member": col(category)}
            df = self.effects.join(df.withColumns(join_keys), list(join_keys)).drop(
                *join_keys
            )
            df = df.withColumn(output_col, col(output_col) + zeroifnull("effect")).drop(
                "effect"
            )
        return df.withColumn(output_col, clamp(output_col, -_SCORE_LIMIT, _SCORE_LIMIT))

    def save(self, spark: SparkSession, path: str) -> None:
        if self.effects:
            self.effects.table.write.mode("overwrite").parquet(f"{path}/effects")
        metadata = {
            name: getattr(self, name) for name in ("intercept", "weights", "categories")
        }
        storage.write_line(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        model = cls(**json.loads(storage.read_first_line(spark, f"{path}/model.json")))
        if not model.categories:
            return model
        return replace(model, effects=Lookup.of(spark.read.parquet(f"{path}/effects")))


@dataclass(frozen=True)
class EffectsRegression:
    """Estimator that fits an `EffectsModel`.

    `features` are finite numeric columns. `categories` maps categorical columns, ordered coarse to
    fine, to their smoothing strength: the row count at which a group's effect is shrunk by half.
    `residual_limit` clips each row's residual so that mis-scaled values do not distort the fit.
    """

    features: Sequence[str]
    categories: Mapping[str, float]
    family: Family = "gaussian"
    residual_limit: float = 1.0

    def fit(self, df: DataFrame, label: Column) -> EffectsModel:
        """Fit on the rows with a finite label. If there are none, every score is null."""
        labelled = df.withColumn("label", label.cast("double")).where(
            F.abs("label") < math.inf
        )
        training = stage(labelled.select(*self.features, *self.categories, "label"))
        if training.row_count == 0:
            return EffectsModel(None, {})

        model = EffectsModel(
            *self._fit_features(training.rows.withColumn("offset", lit(0.0)))
        )
        effects = self._fit_effects(model.score(training.rows))
        model = replace(model, categories=list(self.categories), effects=effects)

        # Refit the features with the group effects as an offset, which removes much of the noise.
        score = col("score")
        adjusted = model.score(training.rows).withColumn(
            "offset", score - model.linear_part()
        )
        if self.family == "gaussian":
            adjusted = adjusted.withColumn(
                "label", score + self._working_terms(score)[0]
            )
        return EffectsModel(*self._fit_features(adjusted), model.categories, effects)

    def _fit_effects(self, scored: DataFrame) -> Lookup:
        """Estimate the `effect` of each (`category`, `member`) in a single pass over the rows.

        Residuals are summed per combination of categories. Each category is then fitted in turn
        to the residuals left by the coarser ones.
        """
        residual, weight = self._working_terms(col("score"))
        aggregates = {
            "rows": count("*"),
            "residual": F.sum(residual),
            "weight": F.sum(weight),
        }
        grouped = scored.groupBy(*self.categories)
        stats = stage(
            grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )

        totals = {f"all_{name}": F.sum(name) for name in aggregates}
        stack_args = []
        for category, smoothing in self.categories.items():
            shrinkage_factor = col("all_rows") / (col("all_rows") + smoothing)
            effect = shrinkage_factor * col("all_residual") / col("all_weight")
            effect = when(col(category).isNotNull(), effect).otherwise(0.0)
            new_residual = col("residual") - effect * col("weight")
            stats = with_group_aggregates(stats, [category], **totals)
            updated = stats.rows.withColumns(
                {f"{category}_effect": effect, "residual": new_residual}
            )
            stats = replace(stats, rows=updated.drop(*totals))
            stack_args += [lit(category), category, f"{category}_effect"]
        stacked = stack(lit(len(self.categories)), *stack_args)
        effects = stats.rows.select(stacked.alias("category", "member", "effect"))
        return Lookup.of(effects.dropna().dropDuplicates(["category", "member"]))

    def _working_terms(self, score: Column) -> tuple[Column, Column]:
        """Return each row's residual and working weight for a Newton step on the score."""
        if self.family == "gaussian":
            limit = self.residual_limit
            return clamp(col("label") - score, -limit, limit), lit(1.0)
        probability = clamp(logistic(score), 0.01, 0.99)
        return col("label") - probability, probability * (1 - probability)

    def _fit_features(self, df: DataFrame) -> tuple[float, dict[str, float]]:
        """Fit a GLM on the numeric features and return its intercept and coefficients."""
        vectors = array_to_vector(array(*self.features)).alias("features")
        model = GeneralizedLinearRegression(
            family=self.family,
            offsetCol="offset",
            regParam=_RIDGE_PENALTY,
            tol=_TOLERANCE,
        ).fit(df.select(vectors, "label", "offset"))
        return model.intercept, dict(zip(self.features, model.coefficients.tolist()))
