"""End-to-end tests that every pipeline stage is reflected in the output tokens."""

from __future__ import annotations

import re
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from parcelflow.llm import queries
from parcelflow.sources.storage import create_local_dataframe
from parcelflow.sources.tables import read_all_columns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder


def write_corpus_folder(spark, path, transform_docs):
    for table in ("documents", "labels"):
        df = read_all_columns(spark, data_folder("sf0.01"), table)
        (transform_docs(df) if table == "documents" else df).write.parquet(
            f"{path}/{table}.parquet"
        )
    return str(path)


def test_filters_low_quality_deduplicates_and_redacts_secrets(spark, tmp_path):
    def add_edge_cases(docs):
        edge_case_rows = [
            (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
        ]
        extra_docs = create_local_dataframe(
            spark, edge_case_rows, docs.schema.toDDL()
        ).union(docs.where("doc_id < 9"))
        return with_conflicting_columns(
            docs.union(extra_docs), "keep", "fingerprint", "turn", "token_ids"
        )

    result = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, add_edge_cases)
    ).collect()
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    decoded = {
        row.doc_id: tokenizer.decode(row.token_ids) for row in result if row.doc_id >= 0
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")
    }
    low_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows("labels", "sf0.01")
        if row["quality"] == 0
    }

    assert len(decoded) > len(texts) / 2 and len(
        low_quality_ids & decoded.keys()
    ) <= 0.05 * len(low_quality_ids)
    assert len(set(decoded.values())) == len(decoded)
    for doc_id, text in decoded.items():
        assert text == re.sub('(?<=token = ")[0-9a-f]{40}', "[SECRET]", texts[doc_id])
    assert any("[SECRET]" in text for text in decoded.values())
    assert 1 < max(Counter(row.doc_id for row in result).values()) <= 3


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = write_corpus_folder(spark, tmp_path, lambda docs: docs.limit(0))
    docs = read_all_columns(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in upstream_stages:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes and result.count() == 0
    assert final_stage(spark, docs, data_dir).count() == 0
