"""Tests for benchmark decontamination: retrieval versus exhaustive scoring, and detection of injected leaks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import bm25, queries
from quayside.llm.decontamination import (
    LeakSettings,
    split_into_continuations,
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_terms,
)
from tests.llm.samples import to_multiset, documents, generate_text, words

ITEM_COLUMNS = "item_id long, question string, answer string"

# Synthetic benchmark items: typical ones, a long one, one without spaces, and some with missing fields.
ITEMS = [
    *(
        (item_id, generate_text(1000 + item_id, 24), generate_text(2000 + item_id, 6))
        for item_id in range(40)
    ),
    (40, generate_text(40, 300), generate_text(41, 40)),
    (41, "東京は日本の首都であり最大の都市ですか", "はい"),
    (42, generate_text(42, 12), generate_text(43, 100)),
    (43, generate_text(44, 20), None),
    (43, generate_text(44, 20), None),
    (44, None, None),
    (45, "Why?", "?!"),
    (None, generate_text(5, 90), ""),
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, ITEM_COLUMNS)


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.5), (8, 0.2), (8, 0.6), (1000, 0.4)]
)
def test_wand_retrieval_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(150)]
    query_terms = [
        np.unique(rng.zipf(1.2, rng.integers(0, 120)) % 200) for _ in range(300)
    ]
    idf = bm25.inverse_document_frequency(
        np.bincount(np.concatenate(list(map(np.unique, entries))), minlength=200), 150
    )
    weights = np.zeros((150, 200))
    for row, entry in zip(weights, entries):
        for term, tf in Counter(entry).items():
            row[term] = (
                idf[term] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(entry) / 15))
            )
    scores = np.array(
        [weights[:, terms].sum(axis=1) / weights.sum(axis=1) for terms in query_terms]
    )
    index = bm25.BlockMaxIndex(entries, idf, 15, block_size)
    hits = list(
        index.search(
            np.repeat(np.arange(300), list(map(len, query_terms))),
            np.concatenate(query_terms),
            threshold,
        )
    )
    assert (
        sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(scores >= threshold).tolist()
    )
    assert hits and all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


def test_split_terms_normalizes_case_punctuation_and_unicode():
    texts = [" It's «ÉTÉ»—été, ﬁn! ", "東京x", "", " ?! "]
    actual = split_terms(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [["it", "s", "été", "été", "fin"], ["東", "京", "x"], [], []]


def test_detects_leak_at_any_offset(spark, items):
    leak = " ".join(ITEMS[3][1:])
    texts = [
        f"{generate_text(offset, offset)} {leak} {generate_text(500 + offset, offset % 7 * 20)}"
        for offset in [*range(200), 20_000]
    ]
    leaks_df = find_leaks(documents(spark, texts), items.filter("item_id < 40"))
    assert to_multiset(leaks_df) == to_multiset(
        (doc_id, 3, 1.0, 1.0, 1.0) for doc_id in range(len(texts))
    )


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(max_index_words=700)],
    ids=["whole", "in parts"],
)
def test_detects_modified_leaks_without_false_positives(spark, items, settings):
    edited = words(" ".join(ITEMS[1][1:]))
    edited[7], edited[19] = "changed", "words"
    injected_leaks = {
        0: " | ".join(words(" ".join(ITEMS[0][1:]).upper())),
        1: " ".join(edited),
        2: f"Question: {ITEMS[2][1]}\nThe answer, as everyone knows, is: {ITEMS[2][2]}",
        40: " ".join(ITEMS[40][1:]),
        41: "問題：東京は日本の首都であり、最大の都市ですか。はい。",
        42: ITEMS[42][1],
        43: ITEMS[43][1],
    }
    clean = [
        " ".join(sorted(words(" ".join(ITEMS[4][1:])))),
        " ".join(words(ITEMS[5][1])[:8]),
        ITEMS[6][2],
        "Why? ?!",
    ]
    snippets = enumerate([*injected_leaks.values(), *clean])
    texts = [
        f"{generate_text(700 + i, 150)} {text} {generate_text(800 + i, 90)}"
        for i, text in snippets
    ]
    leaks = sorted(find_leaks(documents(spark, texts), items, settings).collect())
    assert [(row.doc_id, row.item_id) for row in leaks] == list(
        enumerate(injected_leaks)
    )
    assert [(row.question_overlap, row.answer_overlap) for row in leaks[-2:]] == [
        (1.0, 0.0),
        (1.0, None),
    ]
    assert leaks[1].question_overlap == 22 / 24


def test_report_and_filter_handle_edge_cases(odd_docs, items):
    expected = [
        (row.doc_id, row.text == generate_text(5, 90)) for row in odd_docs.collect()
    ]
    report_df = contamination_report(odd_docs, items).select(
        "doc_id", "contaminated", "n_items"
    )
    assert to_multiset(report_df) == to_multiset(
        (doc_id, has_leak, int(has_leak)) for doc_id, has_leak in expected
    )
    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, has_leak in expected if not has_leak
    )


def test_empty_corpus_or_benchmark_has_no_leaks(odd_docs, empty_docs, items):
    assert contamination_report(empty_docs, items).isEmpty()
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_continuations_split_at_word_boundaries(spark):
    texts_df = spark.createDataFrame(
        [(1, "one two three four five"), (2, "word"), (3, None)],
        "item_id long, text string",
    )
    assert to_multiset(split_into_continuations(texts_df)) == to_multiset(
        [(1, "one two three four", " five"), (2, "word", ""), (3, None, None)]
    )


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    benchmark = [
        row.text.casefold()
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = ((row.doc_id, row.text.casefold()) for row in sample_docs.collect())
    expected = [
        (doc_id, any(item in text for item in benchmark)) for doc_id, text in texts
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated")
    ) == to_multiset(expected)
    assert any(has_leak for _, has_leak in expected)
