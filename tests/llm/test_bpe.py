"""Test the BPE transducers against the `tokenizers` library as a reference implementation."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace
from itertools import chain, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelflow.llm import bpe, queries
from parcelflow.llm.bpe_transducer import Encoder, Vocabulary, compute_lookahead_bytes
from parcelflow.sources.storage import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder

FRAGMENTS = [*"' \n\tlsrev1=-é中😀\x1c\x85࢏", "<|endoftext|>", "<|end", "the", "ing"]
REPEATED_FRAGMENTS = st.builds(
    lambda fragment, n: fragment * n, st.sampled_from(FRAGMENTS), st.integers(1, 45)
)
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | REPEATED_FRAGMENTS | st.text(max_size=5), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(queries.default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.default_tokenizer())


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [Encoder(vocabulary, chunk_chars) for chunk_chars in (1, 7, 50, 8192)]


def encode_streaming(encoder, text):
    return list(chain.from_iterable(encoder.stream(text)))


@settings(deadline=None, database=None, max_examples=300)
@given(text=TEXTS)
def test_token_ids_match_reference_for_any_chunk_size(encoders, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert all(encode_streaming(encoder, text) == expected for encoder in encoders)


@pytest.mark.parametrize(
    "unit", ["a", "=", "\n", "01", "ÃÂ", prose(900, 0).replace(" ", "")], ids=len
)
def test_long_pretoken_is_emitted_incrementally(vocabulary, library, unit):
    text = unit * (30_000 // len(unit))
    chunks = list(Encoder(vocabulary, 1000).stream(text))
    assert list(chain.from_iterable(chunks)) == library.encode(text).ids
    max_chunk_bytes = max(
        sum(len(vocabulary.spellings[token]) for token in chunk) for chunk in chunks
    )
    assert max_chunk_bytes <= 2 * (1000 + vocabulary.lookahead)


@pytest.mark.parametrize("seed", range(8))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([x]) for x in range(256)]
    merges = {}
    tokens = list(b"abc")
    while len(merges) < 12:
        left, right = rng.choice(list(product(tokens, repeat=2)))
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges[left, right] = len(merges), len(token_bytes)
            tokens.append(len(token_bytes))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    vocab = Vocabulary(
        token_bytes,
        range(256),
        merges,
        {},
        compute_lookahead_bytes(merges, token_bytes),
        "",
    )
    text = b"".join(token_bytes[token] for token in rng.choices(tokens, k=600)).decode()
    expected = encode_streaming(Encoder(replace(vocab, lookahead=len(text))), text)
    assert encode_streaming(Encoder(vocab, 1), text) == expected
    assert encode_streaming(Encoder(replace(vocab, lookahead=0), 1), text) != expected


def test_edge_case_long_and_duplicate_rows_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), "a<|endoftext|> b"]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    expected = [
        (i, library.encode(text or "").ids, text or "") for i, text in enumerate(texts)
    ]
    assert_same_rows(
        bpe.encode(docs.union(docs), vocabulary, round_trip=True), expected * 2
    )
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_decoding_partial_utf8_sequences_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50256], k=size) for size in (0, 1, 40, 10_000)
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(None, ""), ([64, None, -1, 10**6], "a")]
    stale_rows = [(ids, "old") for ids, _ in expected]
    df = create_local_dataframe(
        spark, stale_rows, "token_ids array<int>, decoded string"
    )
    assert_same_rows(bpe.decode(df, vocabulary), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(
            Path(queries.default_tokenizer()).with_name("word_bpe_49k.json")
        )


def test_sample_token_digests_match_reference(spark, library):
    expected = []
    for row in read_sample_rows("documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, data_folder("sf0.001")), expected)
