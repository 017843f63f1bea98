"""Classify document quality using text features and host- and path-level priors.

A logistic regression on style features scores each document. The scores are aggregated into a rate
of good documents per host, shrunk towards the corpus rate, and per path, shrunk towards the host
rate. Shrinkage strength is estimated from the between-site variance (empirical Bayes, by the
method of moments). The path rate then replaces the corpus rate as the document's prior.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from parcelflow.functions.columns import as_column
from parcelflow.llm.rows import (
    deduplicate_documents,
    document_key,
    join_by_id,
    apply_text_udf,
    unique_column_name,
)
from parcelflow.llm.vectors import as_matrix
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import stage

# Byte classes whose relative frequencies are used as features: uppercase letters, digits,
# punctuation, exclamation and question marks, table separators and other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"|",
    b"#$%&*<>[\\]^_`{}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_FEATURE_COUNT = len(_BYTE_CLASSES) + 5

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
# Bounds on each level's prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
_RATE_EPSILON = 1e-6


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host (without `www.`) and first path segment, or null where parsing fails."""
    host, path = (try_parse_url(as_column(url), lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    threshold: float = 0.5,
    training_rows: int = 100_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `host`, `path`, quality probabilities and `keep` flag.

    `text_probability` is based on the text alone, `host_rate` and `path_rate` on the site's other
    documents, and `probability` on both. `labels` marks some ids as good (1) or bad (0). The
    regression is trained on at most `training_rows` labelled rows; the rates use all documents.

    Null texts are treated as empty, and texts are never truncated. A null host or path is treated
    as a regular site. Null labels are ignored, and labels for the same id are averaged. Documents
    are kept if there are no labels or they score exactly at the threshold. Duplicate rows each get
    a result, empty input produces no rows, and other columns are dropped unless listed in `carry`.
    """
    features = stage(
        docs.select(
            col(id_column).alias("doc_id"),
            as_column(host).alias("host"),
            as_column(path).alias("path"),
            apply_text_udf(_extract_style_features, "array<float>", text_column).alias(
                "style"
            ),
            *carry,
        )
    )
    doc_labels = labels.groupBy(col(id_column).alias("doc_id")).agg(
        avg(col(label_column).cast("double")).alias("label")
    )
    examples = features.rows.join(doc_labels.dropna(), "doc_id")
    sample = (
        examples.orderBy(xxhash64("doc_id"), "style").limit(training_rows).toArrow()
    )
    classifier = _Classifier.fit(
        as_matrix(sample["style"], _FEATURE_COUNT), sample["label"].to_numpy()
    )
    text_scores = features.narrowed(
        lambda df: df.withColumn("log_odds", classifier.log_odds(col("style")))
        .withColumn("text_probability", _sigmoid(col("log_odds")))
        .drop("style")
    )

    site_stats = _SiteStats.fit(text_scores.rows)
    # Use leave-one-out rates so that a document's own score does not leak into its prior.
    host_rate, path_rate = site_stats.rates(without=col("text_probability"))
    probability = _sigmoid(
        col("log_odds") + _logit(path_rate) - _logit(lit(site_stats.corpus_rate))
    )
    return site_stats.totals.join(text_scores, ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        "text_probability",
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        probability.alias("probability"),
        (F.round(probability, 9) >= threshold).alias("keep"),
        *carry,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the documents that `score_quality` accepts with these options, unmodified.

    Rows are deduplicated on id, text, host and path. Remaining rows with a null or duplicate id
    are scored separately.
    """
    variant_column = unique_column_name(docs, "variant")
    docs = deduplicate_documents(
        docs, id_column, variant_column, text_column, host, path
    )
    columns = {
        "host": host,
        "path": path,
        "id_column": id_column,
        "text_column": text_column,
    }
    scored = score_quality(docs, labels, carry=[variant_column], **columns, **options)
    rejected = scored.where("NOT keep").select(
        document_key("doc_id", variant_column).alias("key")
    )
    key = document_key(id_column, variant_column)
    return join_by_id(docs, Lookup.of(rejected), key, "left_anti").drop(variant_column)


def _extract_style_features(text: bytes) -> list[float]:
    """Extract language-independent features: character class frequencies, repetition and length."""
    words = text.split()
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    num_bigrams = max(len(words) - 1, 0)
    return [
        *np.sqrt(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
        sum(map(operator.eq, words, words[1:])) / (num_bigrams + 2),
        (num_bigrams - len(set(pairwise(words)))) / (num_bigrams + 2),
        np.log1p(len(text) / max(len(words), 1)),
        np.log1p(len(words)),
        1 / (1 + len(words)),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(rate: Column) -> Column:
    return log((rate + _RATE_EPSILON) / (1 - rate + _RATE_EPSILON))


@dataclass(frozen=True)
class _Classifier:
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> _Classifier:
        """Fit a ridge logistic regression on standardised features using Newton's method."""
        if len(labels) == 0:
            return cls([], 0.0)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-3)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            predicted = (1 + np.tanh(design @ coefs / 2)) / 2
            gradient = design.T @ (labels - predicted) - _RIDGE_PENALTY * coefs
            hessian = (design.T * predicted * (1 - predicted)) @ design
            step = np.linalg.solve(
                hessian + _RIDGE_PENALTY * np.eye(len(coefs)), gradient
            )
            coefs += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / scale
        return cls(weights.tolist(), float(coefs[-1] - weights @ mean))

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


@dataclass(frozen=True)
class _SiteStats:
    """Score totals per host and path, and each level's prior strength as a pseudo-count."""

    totals: Lookup
    corpus_rate: float
    host_prior: float
    path_prior: float

    @classmethod
    def fit(cls, text_scores: DataFrame) -> _SiteStats:
        sums = {"good": F.sum("path_good"), "docs": F.sum("path_docs")}
        paths = stage(
            text_scores.groupBy("host", "path").agg(
                F.sum("text_probability").alias("path_good"),
                count("*").alias("path_docs"),
            ),
            **sums,
        )
        hosts = Lookup.of(
            paths.rows.groupBy("host").agg(
                *(sums[name].alias(f"host_{name}") for name in sums)
            )
        )
        totals = Lookup.of(hosts.join(paths, ["host"]))
        score_sum, doc_count = (paths.figures[name] or 0 for name in sums)
        path_columns, host_columns = (
            (col(f"{level}_good"), col(f"{level}_docs")) for level in ("path", "host")
        )
        return cls(
            totals,
            corpus_rate=(score_sum + 0.5) / (doc_count + 1),
            host_prior=_estimate_prior_strength(
                hosts.table, *host_columns, lit(score_sum), lit(doc_count or 1)
            ),
            path_prior=_estimate_prior_strength(
                totals.table, *path_columns, *host_columns
            ),
        )

    def rates(self, without: Column) -> tuple[Column, Column]:
        """Return leave-one-out posterior host and path rates, excluding the score `without`."""

        def shrink_rate(
            level: str, prior_mean: Column, prior_strength: float
        ) -> Column:
            score_sum = col(f"{level}_good") - without
            doc_count = col(f"{level}_docs") - 1
            return (score_sum + prior_strength * prior_mean) / (
                doc_count + prior_strength
            )

        host_rate = shrink_rate("host", lit(self.corpus_rate), self.host_prior)
        return host_rate, shrink_rate("path", host_rate, self.path_prior)


def _estimate_prior_strength(
    sites: DataFrame,
    score_sum: Column,
    doc_count: Column,
    parent_score_sum: Column,
    parent_doc_count: Column,
) -> float:
    """Estimate the beta prior strength m from the variance of site rates around their parent's.

    Sampling noise explains part of the variance. The excess equals the intra-site correlation
    1 / (m + 1) times the excess expected if each site's documents were perfectly correlated.
    """
    rate = parent_score_sum / parent_doc_count
    sibling_fraction = 1 - doc_count / parent_doc_count
    observed_variance, sampling_variance, max_excess = sites.agg(
        F.sum(doc_count * (score_sum / doc_count - rate) ** 2),
        F.sum(rate * (1 - rate) * sibling_fraction),
        F.sum(rate * (1 - rate) * sibling_fraction * (doc_count - 1)),
    ).first()
    if not max_excess or observed_variance <= sampling_variance:
        return _STRONGEST_PRIOR
    return min(
        max(max_excess / (observed_variance - sampling_variance) - 1, _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )
