"""Detect and redact credentials using high-recall regexes and a random forest classifier.

The forest filters out false positives and is trained with Spark ML on labelled findings. Inference
runs in the same UDF as the regexes, so a scan is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelflow.llm.rows import each, text_or_empty, to_utf8_bytes
from parcelflow.llm.secret_candidates import (
    FeatureExtractor,
    find_candidates,
    extract_context,
)
from parcelflow.llm.secret_examples import FINDING_SCHEMA, generate_synthetic_findings
from parcelflow.llm.spans import let, replace_spans, prefix_scan
from parcelflow.sources.storage import materialise, scratch_path, create_local_dataframe

_SCAN_RESULT_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, probability: double>>"
)
_DICTIONARY_WORD = r"(?<!\p{L})[a-z]{4,24}+(?!\p{L})"
_NUM_SYNTHETIC_FINDINGS = 6000
_CANDIDATES_PER_BATCH = 4096


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays.

    Leaves point to themselves. `share` is the fraction of a node's samples labelled as secrets.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        prev_nodes = None
        while not np.array_equal(nodes, prev_nodes):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            goes_left = values <= self.threshold[nodes]
            nodes, prev_nodes = (
                np.where(goes_left, self.left[nodes], self.right[nodes]),
                nodes,
            )
        return self.share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretScanner:
    dictionary: Sequence[str]
    forest: Forest

    def findings(self, text: Column | str, path: Column | str) -> Column:
        """Return all candidate spans, each with its `kind` and `probability` of being a secret."""
        arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_RESULT_SCHEMA))
        dictionary, forest = self.dictionary, self.forest

        @arrow_udf(_SCAN_RESULT_SCHEMA)
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            extractor = FeatureExtractor(dictionary)
            for texts, paths in batches:
                rows = zip(each(texts), each(paths))
                yield pa.array(
                    [_scan(*row, extractor, forest) for row in rows], arrow_type
                )

        return scan(to_utf8_bytes(text), to_utf8_bytes(path))


def _scan(
    raw_text: bytes, raw_path: bytes, extractor: FeatureExtractor, forest: Forest
) -> list[tuple]:
    text = raw_text.decode(errors="replace")
    path = raw_path.decode(errors="replace")
    candidates, findings = find_candidates(text), []
    for start in range(0, len(candidates), _CANDIDATES_PER_BATCH):
        batch = candidates[start : start + _CANDIDATES_PER_BATCH]
        features = [
            extractor.features(path, *extract_context(text, candidate))
            for candidate in batch
        ]
        probabilities = forest.probabilities(np.array(features, float))
        findings += [
            (*candidate, probability)
            for candidate, probability in zip(batch, probabilities)
        ]
    return findings


def build_corpus_dictionary(
    docs: DataFrame, *, text_column: str = "text", size: int = 20_000
) -> list[str]:
    """Return the `size` most frequent lowercase words of 4 to 24 letters in the corpus."""
    words = explode(regexp_extract_all(text_column, lit(_DICTIONARY_WORD), 0)).alias(
        "word"
    )
    word_counts_df = docs.select(words).groupBy("word").count()
    return [
        row.word for row in word_counts_df.orderBy(desc("count"), "word").take(size)
    ]


def train_secret_scanner(
    spark: SparkSession,
    dictionary: Sequence[str],
    findings: DataFrame | None = None,
    *,
    training_rows: int = 100_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on up to `training_rows` labelled findings, using synthetic data by default.

    `findings` must have the columns `path`, `before` (preceding context), `value`, `after`
    (following context) and `is_secret`. Rows without a value or label are dropped, and the
    remaining rows must include both classes.
    """
    if findings is None:
        synthetic_rows = generate_synthetic_findings(
            dictionary, _NUM_SYNTHETIC_FINDINGS, seed
        )
        findings = create_local_dataframe(spark, synthetic_rows, FINDING_SCHEMA)

    @arrow_udf("array<double>")
    def extract_features(
        path: pa.Array, before: pa.Array, value: pa.Array, after: pa.Array
    ) -> pa.Array:
        extractor = FeatureExtractor(dictionary)
        rows = zip(*map(each, (path, before, value, after)))
        return pa.array([list(map(float, extractor.features(*row))) for row in rows])

    text_columns = [
        text_or_empty(name) for name in ("path", "before", "value", "after")
    ]
    training_df = materialise(
        findings.where("value != '' AND is_secret IS NOT NULL")
        .orderBy(xxhash64(*text_columns), "is_secret")
        .limit(training_rows)
        .select(
            extract_features(*text_columns).alias("features"),
            col("is_secret").cast("int").alias("label"),
        )
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return SecretScanner(tuple(dictionary), _read_forest(spark, model))


def _read_forest(spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
    """Convert a Spark ML model to a `Forest` by saving it and reading its Parquet node data."""
    path = scratch_path(spark)
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "greatest(nodeData.split.featureIndex, 0)",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
        "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild)",
        "if(nodeData.rightChild < 0, nodeData.id, nodeData.rightChild)",
        "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1])",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("tree", "ascending"), ("id", "ascending")]
    )
    _, node_ids, feature, threshold, left, right, probability = (
        x.to_numpy() for x in sorted_nodes.columns
    )
    tree_offsets = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(tree_offsets),
        feature,
        threshold,
        tree_offsets + left,
        tree_offsets + right,
        probability,
    )


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    path: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row and return its `doc_id`, `n_candidates`, `secrets` and `redacted` text.

    A candidate is classified as a secret if its probability is at least `threshold`. Null and
    empty texts have no candidates and pass through unchanged. A null path is treated as empty, and
    texts are never truncated. Every input row, including duplicates, produces one output row.
    Other columns are ignored.
    """
    scanned_df = docs.select(
        id_column, text_column, scanner.findings(text_column, path)
    )
    secrets = _filter_findings(col("findings"), threshold)
    return scanned_df.toDF("doc_id", "text", "findings").select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        secrets.alias("secrets"),
        _redact_spans(col("text"), secrets).alias("redacted"),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    path: Column | str,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the secrets `scan_secrets` detects with `[SECRET]`, keeping all rows and columns."""
    secrets = _filter_findings(scanner.findings(text_column, path), threshold)
    return docs.withColumn(text_column, _redact_spans(col(text_column), secrets))


def _filter_findings(findings: Column, threshold: float) -> Column:
    """Keep findings at or above the threshold, then drop any nested within another."""

    def drop_nested(secrets: Column) -> Column:
        return let(
            prefix_scan(secrets["end"], greatest),
            lambda max_ends: F.filter(
                secrets,
                lambda span, i: span["end"] > coalesce(get(max_ends, i - 1), lit(0)),
            ),
        )

    return let(
        F.filter(findings, lambda finding: finding["probability"] >= threshold),
        drop_nested,
    )


def _redact_spans(text: Column, secrets: Column) -> Column:
    return replace_spans(text, secrets, lambda secret: lit("[SECRET]"))
