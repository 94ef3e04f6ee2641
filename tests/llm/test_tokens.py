"""Tests for byte-pair encoding and token counting, using the tokenizer libraries as references."""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import bpe, corpus, queries
from quayside.llm.batches import HashTable
from quayside.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, documents
from tests.support import get_executed_plan

BYTES = [bytes([byte]) for byte in range(256)]
TRICKY_TEXTS = st.lists(
    st.text("ab th'sé1.\n\r\t▁ 東", max_size=40), min_size=1, max_size=6
)

codec = cache(corpus.codec)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_codec() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(corpus.get_tokenizer_path(corpus.RANK_FILE)).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def library_counter(name: str):
    path = corpus.get_tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text or ""))


@cache
def counter(name: str) -> TokenCounter:
    return TokenCounter(corpus.get_tokenizer_path(name), cache_size=20)


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def test_hash_table_looks_up_present_and_missing_keys():
    low = np.arange(5000, dtype=np.uint64) % 50
    high = np.arange(5000, dtype=np.uint64) // 50
    table = HashTable([low[::2], high[::2]], np.arange(2500), missing=-1)
    assert table.get(low, high).tolist() == [
        -1 if i % 2 else i // 2 for i in range(5000)
    ]


def test_document_encoding_matches_tiktoken_and_round_trips(docs):
    encoded = bpe.encode_documents(docs, codec())
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    expected = [
        (doc_id, tuple(library_codec().encode_ordinary(text))) for doc_id, text in texts
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in encoded.collect()
    ) == to_multiset(expected)
    assert to_multiset(bpe.decode_documents(encoded, codec())) == to_multiset(
        (doc_id, text.encode()) for doc_id, text in texts
    )


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=60)
def test_encoding_matches_tiktoken_for_arbitrary_text(texts):
    assert codec().encode(to_binary_array(texts)).to_pylist() == list(
        map(library_codec().encode_ordinary, texts)
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=5),
    st.sampled_from([1, 40]),
)
@settings(deadline=None, max_examples=60)
def test_encoding_handles_merge_ties_and_unreachable_tokens(
    extra_tokens, texts, repeats
):
    tokens = BYTES + [token.encode() for token in extra_tokens]
    texts = [text * repeats for text in texts]
    reference = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert bpe.BytePairCodec(tokens).encode(to_binary_array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark):
    byte_codec = bpe.BytePairCodec(BYTES)
    df = spark.createDataFrame(
        [(1, None), (2, [97, None, 98]), (3, [])], "doc_id int, token_ids array<int>"
    )
    assert to_multiset(bpe.decode_documents(df, byte_codec)) == to_multiset(
        [(1, b""), (2, b"ab"), (3, b"")]
    )
    with pytest.raises(IndexError):
        byte_codec.decode(pa.array([[256]]))


def test_round_trip_query_hashes_token_ids_and_text(spark, sample_dir, sample_docs):
    def build_expected(row):
        ids = library_codec().encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        return row.doc_id, len(ids), *digests

    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        map(build_expected, sample_docs.collect())
    )


def test_token_counts_match_sentencepiece(docs):
    counts_df = count_tokens(
        docs, corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL)
    )
    assert counts_df.columns == [*docs.columns, "n_tokens"]
    expected = (
        (row.doc_id, library_counter(corpus.SENTENCEPIECE_MODEL)(row.text))
        for row in docs.collect()
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(expected)


@pytest.mark.parametrize(
    "name", [corpus.SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_are_independent_of_cache_sizes(spark, name):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS),
        corpus.get_tokenizer_path(name),
        40,
        sample_size=7,
        cache_size=5,
    )
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        enumerate(map(library_counter(name), EDGE_CASE_TEXTS))
    )


@given(TRICKY_TEXTS, st.sampled_from([corpus.SENTENCEPIECE_MODEL, "byte_bpe_50k.json"]))
@settings(deadline=None, max_examples=300)
def test_no_token_spans_two_pre_tokens(texts, name):
    assert counter(name).count(to_binary_array(texts)).tolist() == list(
        map(library_counter(name), texts)
    )


def test_token_count_query_flags_long_texts_without_shuffle(
    spark, sample_dir, sample_docs
):
    result = queries.document_token_counts(spark, sample_dir)
    counts = (
        (row, library_counter(corpus.SENTENCEPIECE_MODEL)(row.text))
        for row in sample_docs.collect()
    )
    assert to_multiset(result) == to_multiset(
        (row.doc_id, len(row.text.encode()), count, count > 4096)
        for row, count in counts
    )
    assert "Exchange" not in get_executed_plan(result)
