"""Test PII detection and redaction against reference regexes. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql.functions import col

from parcelflow.llm import queries
from parcelflow.llm.personal_data import entity_spans, sanitise
from parcelflow.llm.spans import format_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    low_size_limits,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return ",".join(
        f"{entity_type}:{match.start()}:{match.end()}"
        for entity_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    )


def sanitised(docs_df, **options):
    return [
        row.sanitised
        for row in sanitise(docs_df, **options).orderBy("doc_id").collect()
    ]


def test_entity_spans_match_reference_on_random_text(spark):
    fragments = [
        *"@.+- (_😀\né07",
        "a@b.c",
        "1.2.3.4",
        "256",
        "+1 555 0100",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    spans_df = documents(spark, texts).select(
        "doc_id", format_spans(entity_spans(col("text")))
    )
    assert_same_rows(spans_df, enumerate(map(plain_spans, texts)))


def test_sample_findings_use_no_python_udfs_and_preserve_clean_documents(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")
    }
    findings_df = queries.personal_data_findings(spark, data_folder("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(findings_df))
    for row in findings_df.collect():
        text = texts.pop(row.doc_id)
        spans = plain_spans(text)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{name}"] for name in REFERENCE_DETECTORS] == [
            spans.count(name) for name in REFERENCE_DETECTORS
        ]
        assert row.spans.startswith(spans) and not plain_spans(row.sanitised)
        assert spans or (row.spans, row.sanitised) == ("", text)
    assert not texts


def test_identifying_terms_are_generalised_or_redacted(spark):
    texts = [
        "ask Kowalczyk of Zyx at jk@mail.invalid today",
        "today ask jk@mail.invalid of zyx at KOWALCZYK",
        *["ask Quillfeather at q@mail.invalid"] * 2,
        *["ask of koalas at noon today"] * 300,
    ]
    assert sanitised(documents(spark, texts))[2] == "ask [REMOVED] at [EMAIL]"
    with low_size_limits(spark):
        assert sanitised(documents(spark, texts), min_texts=2) == [
            "ask ko* of [REMOVED] at [EMAIL] today",
            "today ask [EMAIL] of [REMOVED] at ko*",
            *["ask Quillfeather at [EMAIL]"] * 2,
            *texts[4:],
        ]


def test_surname_is_counted_and_replaced_regardless_of_distance_from_email(spark):
    filler = "ask of koalas at noon today " * 8
    texts = [
        f"{{0}} at {{1}} {filler}{'{0} ' * 20}",
        f"{{0}} {filler}{{1}}",
        "{0} {1}",
        f"Kowalczyk {filler}",
        *[filler] * 100,
    ]
    docs_df = documents(
        spark, [text.format("Kowalczyk", "jk@mail.invalid") for text in texts]
    )
    assert sanitised(docs_df) == [text.format("ko*", "[EMAIL]") for text in texts]


def test_common_corpus_terms_are_preserved_in_long_email_list(spark):
    email_text = "".join(
        f"{prose(3, seed % 2)} u{seed}@mail.invalid " for seed in range(5000)
    )
    clean_text = f"{prose(3, 0)} {prose(3, 1)} " * 10_000
    expected = [re.sub(r"\S+@\S+", "[EMAIL]", email_text), clean_text]
    assert sanitised(documents(spark, [email_text, clean_text])) == expected


def test_sanitise_handles_edge_cases_long_texts_overlapping_spans_and_duplicates(spark):
    long_runs = ["a" * 300_000 + " @", "7" * 300_000, "1 " * 100_000]
    email_fragments = [
        f"{prose(3, seed % 2)} u{seed}@mail.invalid " for seed in range(5000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_runs,
        "".join(email_fragments),
        "+1.2.3.4 5678, 10.0.0.1@mail.invalid",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "entities", "terms", "text_hash", "sanitised"
    )
    assert sanitised(docs_df.union(docs_df.where("doc_id = 0"))) == [
        "",
        "",
        *EDGE_CASE_TEXTS[1:],
        *long_runs,
        # These terms appear in no other document, so every occurrence could re-identify the email addresses.
        "[REMOVED] [REMOVED] [REMOVED] [EMAIL] " * 5000,
        "[PHONE], [EMAIL]",
    ]
    assert sanitised(docs_df.limit(0)) == []
