"""Tests for repeated passage removal, checked against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
import random

import pytest

from quayside.llm import queries
from quayside.llm.queries_sql import REPEATED_PASSAGES_SQL
from quayside.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.samples import to_multiset, documents, generate_text, words
from tests.support import assert_matches_sql


def reference_removal(rows, window: int = 50) -> list[tuple]:
    def get_ngrams(row):
        tokens = [] if row.doc_id is None else words(row.text)
        return [
            " ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for row in rows:
        for ngram in get_ngrams(row):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, row.doc_id), row.doc_id)
    results = []
    for row in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(row))
            if min_doc_ids[ngram] < row.doc_id
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words(row.text)) if i not in removed_indices
        ]
        results.append(
            (
                row.doc_id,
                len(kept_words) + len(removed_indices),
                len(removed_indices),
                " ".join(kept_words),
            )
        )
    return results


def assert_removal_matches(docs, window: int = 50) -> list:
    actual = remove_repeated_passages(docs, window).collect()
    expected = reference_removal(docs.collect(), window)
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in actual
    ) == to_multiset(expected)
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )
    return actual


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removal_matches_brute_force_reference(docs):
    assert_removal_matches(docs)


@pytest.mark.parametrize("length", [49, 50])
def test_removes_full_window_at_any_offset_but_keeps_shorter_matches(spark, length):
    passage = generate_text(0, length)
    texts = [
        f"before{offset} " * offset + passage + f" after{offset}" * (offset % 5)
        for offset in range(63)
    ]
    actual = sorted(assert_removal_matches(documents(spark, texts)))
    expected = [
        [(offset, offset + 50)] if offset and length == 50 else []
        for offset in range(63)
    ]
    assert [list(map(tuple, row.removed)) for row in actual] == expected


def test_finds_match_when_earlier_document_shares_only_anchors(spark):
    passage = words(generate_text(0, 50))
    texts = [
        " ".join([*passage[:49], "x", *passage[1:]]),
        " ".join(["y", *passage]),
        " ".join(["z", "z", *passage]),
    ]
    assert [
        row.n_removed for row in sorted(assert_removal_matches(documents(spark, texts)))
    ] == [0, 0, 50]


@pytest.mark.parametrize(
    ("window", "partitions"),
    [(1, 2), (5, 1), (11, 7), (20, 3), (50, 1), (50, 12), (90, 4)],
)
def test_removes_random_overlapping_passages(spark, window, partitions):
    rng = random.Random(window + partitions)
    source = rng.choices("abc", k=12 * window)

    def sample_passage() -> list[str]:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * window)]

    texts = [
        " ".join(word for _ in range(rng.randint(1, 5)) for word in sample_passage())
        for _ in range(80)
    ]
    assert_removal_matches(
        documents(spark, texts + rng.choices(texts, k=40), partitions), window
    )


def test_query_hashes_deduplicated_text(spark, sample_dir, sample_docs):
    expected = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_removal(sample_docs.collect())
    )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert_matches_sql(result_df, sample_dir, REPEATED_PASSAGES_SQL)
