"""From raw documents to a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage reads the full output of the previous stage and is materialised before the next starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from parcelflow.llm import bpe
from parcelflow.llm.mixing import mix_sources
from parcelflow.llm.quality import drop_low_quality
from parcelflow.llm.queries import SITE_LEVELS, SOURCE_WEIGHTS, default_tokenizer
from parcelflow.llm.secret_scan import (
    build_corpus_dictionary,
    redact_secrets,
    train_secret_scanner,
)
from parcelflow.llm.simhash import drop_near_duplicates
from parcelflow.settings import build_session, eager_shuffle_cleanup
from parcelflow.sources.storage import ScratchTable, scratch_scope
from parcelflow.sources.tables import read_all_columns


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, read_all_columns(spark, sf_dir, "labels"), **SITE_LEVELS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, preserving the rest of each document."""
    scanner = train_secret_scanner(spark, build_corpus_dictionary(docs))
    redacted_df = redact_secrets(docs, scanner, path="source")
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and interleave the sources evenly."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ids and the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(
        docs, bpe.read_vocabulary(default_tokenizer()), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, retaining at most two stage outputs at a time."""
    docs = read_all_columns(spark, sf_dir, "documents")
    previous_table = None
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in intermediate_stages:
        table = ScratchTable(spark)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            docs = table.fill(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        previous_table = table
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
