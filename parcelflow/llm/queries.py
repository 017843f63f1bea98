"""Queries that apply the operators to the tables in a corpus directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    size,
)

from parcelflow.llm import bpe
from parcelflow.llm.curve_search import find_approximate_neighbours
from parcelflow.llm.exact_search import quantise, top_k_inner_product
from parcelflow.llm.html_text import extract_main_text
from parcelflow.llm.language_model import train_language_model
from parcelflow.llm.mixing import mix_sources
from parcelflow.llm.personal_data import ENTITY_KINDS, sanitise
from parcelflow.llm.quality import score_quality
from parcelflow.llm.secret_scan import (
    build_corpus_dictionary,
    scan_secrets,
    train_secret_scanner,
)
from parcelflow.llm.simhash import near_duplicate_groups
from parcelflow.llm.spans import format_spans
from parcelflow.sources.tables import read_all_columns

NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
SOURCE_WEIGHTS = (1, 2, 3)
# Documents have no URL, so source and language serve as proxies for host and path.
SITE_LEVELS = {"host": "source", "path": "lang"}


def default_tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)


def exact_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five inner products for every 50th embedding, quantising in steps of 1/256."""
    embeddings = read_all_columns(spark, corpus_dir, "embeddings")
    quantised = embeddings.withColumn("embedding", quantise("embedding"))
    return top_k_inner_product(
        _select_query_vectors(quantised), quantised, NUM_NEIGHBOURS
    )


def curve_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_all_columns(spark, corpus_dir, "embeddings")
    return find_approximate_neighbours(
        _select_query_vectors(embeddings), embeddings, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_all_columns(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_all_columns(spark, corpus_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's detected credential spans and redacted text."""
    docs = read_all_columns(spark, corpus_dir, "documents")
    scanner = train_secret_scanner(spark, build_corpus_dictionary(docs))
    return scan_secrets(docs, scanner, path="source").select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        format_spans(col("secrets")).alias("spans"),
        "redacted",
    )


def personal_data_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII counts, spans of PII and revealing terms, and sanitised text."""

    def count_entities(kind: str) -> Column:
        return size(F.filter("entities", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return sanitise(read_all_columns(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_entities(kind).alias(f"n_{kind}") for kind in ENTITY_KINDS),
        sha2(format_spans(col("entities")), 256).alias("base_sha256"),
        concat_ws(
            ",",
            *(
                nullif(format_spans(col(column)), lit(""))
                for column in ("entities", "terms")
            ),
        ).alias("spans"),
        "sanitised",
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on an 80% split of the documents."""
    docs = read_all_columns(spark, corpus_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return mix_sources(
        read_all_columns(spark, corpus_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer or default_tokenizer())
    encoded = bpe.encode(
        read_all_columns(spark, corpus_dir, "documents"), vocabulary, round_trip=True
    )
    token_ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability and `keep` flag."""
    docs, labels = (
        read_all_columns(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    return score_quality(docs, labels, **SITE_LEVELS)
