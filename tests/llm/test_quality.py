"""Test the quality classifier's holdout accuracy and the effect of site priors on its predictions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg, col, lit

from parcelflow.llm.quality import drop_low_quality, score_quality, parse_host_and_path
from parcelflow.llm.queries import SITE_LEVELS
from parcelflow.sources.storage import create_local_dataframe
from parcelflow.sources.tables import read_all_columns
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, low_size_limits, to_tuples


def empty_url_columns():
    return {"host": lit(None).cast("string"), "path": lit("")}


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return "!! ".join(prose(60, seed).upper().split())


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_holdout_accuracy(spark):
    folder = data_folder("sf0.1")
    docs_df, labels_df = (
        read_all_columns(spark, folder, table) for table in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, labels_df.where("doc_id % 3 != 0"), **SITE_LEVELS, training_rows=2000
    )
    holdout_df = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.03


def test_site_priors_resolve_borderline_texts_and_are_weaker_for_small_sites(spark):
    borderline_text = f"{prose(30, 0)} {make_corrupted_text(0)[:200]}"
    rows = []
    labels = []

    def add_document(host, path, text, label=None):
        labels.append((len(rows), label))
        rows.append((len(rows), text, host, path))

    for site in ("good/x", "bad/x", "small/x", "new/x", "mixed/a", "mixed/b"):
        add_document(*site.split("/"), borderline_text, len(rows) % 2)
    add_document("small", "x", make_corrupted_text(1))
    for seed in range(60):
        add_document("good", "x", prose(60, seed), 1)
        add_document("bad", "x", make_corrupted_text(seed), 0)
        add_document("mixed", "a", prose(60, seed))
        add_document("mixed", "b", make_corrupted_text(seed))
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, site string, folder string"
    )
    with low_size_limits(spark, rows=50):
        scored_df = score_quality(
            docs_df, make_labels_df(spark, labels), host="site", path="folder"
        )
        good, bad, small, new, good_path, bad_path = scored_df.orderBy("doc_id").take(6)
    assert good.text_probability == bad.text_probability
    assert [row.keep for row in (good, bad, good_path, bad_path)] == [
        True,
        False,
        True,
        False,
    ]
    assert bad.host_rate < small.host_rate < new.host_rate < good.host_rate
    assert new.probability == pytest.approx(new.text_probability)


def test_drop_low_quality_preserves_columns_with_corrupted_long_and_duplicate_rows(
    spark,
):
    texts = [
        *(
            make_corrupted_text(seed) if seed % 2 else prose(60, seed)
            for seed in range(40)
        ),
        prose(80_000, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "style", "keep", "host", "label"
    )
    labels_df = make_labels_df(
        spark, [(i, 1 - i % 2) for i in range(30)] * 2 + [(31, None), (None, 1)]
    )
    filtered_df = drop_low_quality(
        docs_df.union(docs_df), labels_df, **empty_url_columns()
    )
    assert_same_rows(filtered_df, docs_df.where("doc_id % 2 = 0"))
    assert (
        drop_low_quality(docs_df.limit(0), labels_df, **empty_url_columns()).count()
        == 0
    )


def test_texts_with_null_or_duplicate_ids_are_scored_independently(spark):
    texts = [
        make_corrupted_text(seed) if seed % 2 else prose(60, seed) for seed in range(40)
    ]
    rows = list(zip([*range(30), *[None] * 5, *[99] * 5], texts))
    docs_df = create_local_dataframe(
        spark, rows + rows[-7:], "doc_id long, text string"
    )
    labels_df = make_labels_df(spark, [(i, 1 - i % 2) for i in range(30)])
    assert_same_rows(
        drop_low_quality(docs_df, labels_df, **empty_url_columns()), rows[::2]
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    scored_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS),
        make_labels_df(spark, []),
        **empty_url_columns(),
    )
    assert_same_rows(
        scored_df.select("probability", "keep"), [(0.5, True)] * len(EDGE_CASE_TEXTS)
    )


def test_parse_host_and_path(spark):
    urls = [
        "https://WWW.News.invalid/sport/1?x=/y/",
        "http://a.invalid/page",
        "no url",
        None,
    ]
    parsed_df = create_local_dataframe(spark, zip(urls), "url string").select(
        *parse_host_and_path("url")
    )
    assert to_tuples(parsed_df) == [
        ("news.invalid", "sport"),
        ("a.invalid", ""),
        *[(None, None)] * 2,
    ]
