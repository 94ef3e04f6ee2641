"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import to_multiset, documents, generate_text, words
from tests.support import get_executed_plan


def reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_words + 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_groups(
    rows, settings: SimHashSettings = SimHashSettings()
) -> list[tuple]:
    """Return (doc_id, fingerprint, minimum doc_id in the group, group) for each row."""
    fingerprints = [
        reference_fingerprint(row.text, settings.shingle_words) for row in rows
    ]
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= settings.radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (row.doc_id, fp)
        for row, fp in zip(rows, fingerprints)
        if row.doc_id is not None
    ):
        min_doc_ids.setdefault(groups[fp], doc_id)
    return [
        (row.doc_id, fp, min_doc_ids.get(groups[fp]), groups[fp])
        for row, fp in zip(rows, fingerprints)
    ]


def assert_groups_match(docs, settings: SimHashSettings = SimHashSettings()):
    actual = near_duplicate_groups(docs, settings).collect()
    expected = reference_groups(docs.collect(), settings)
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(row[:3] for row in expected)
    return expected


def make_near_duplicate_chain(seed: int, n_texts: int) -> list[str]:
    """Generate texts that each differ from the previous one by one word, so the first and last are dissimilar."""
    rng = random.Random(seed)
    tokens = words(generate_text(seed, 250))
    texts = []
    for i in range(n_texts):
        tokens[rng.randrange(len(tokens))] = f"edit{i}"
        texts.append(" ".join(tokens))
    return texts


def test_groups_match_pairwise_reference(docs):
    assert_groups_match(docs)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(tile_size=3),
        SimHashSettings(shelf_size=1),
        SimHashSettings(shingle_words=1, radius=6, tile_size=5, shelf_size=20),
        SimHashSettings(radius=0),
    ],
)
def test_finds_near_duplicates_across_block_boundaries(spark, settings):
    texts = [
        text for seed in range(4) for text in make_near_duplicate_chain(seed, 60)
    ] + [generate_text(9, 40)] * 120
    random.Random(0).shuffle(texts)
    expected = assert_groups_match(documents(spark, texts), settings)
    assert settings.radius == 0 or max(len(row[3]) for row in expected) > 4


def test_deduplication_keeps_one_row_per_group(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    min_doc_ids = {
        group: doc_id for _, _, doc_id, group in reference_groups(docs.collect())
    }
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip(min_doc_ids.values())
    )


def test_deduplication_shuffles_text_once(sample_docs):
    assert get_executed_plan(drop_near_duplicates(sample_docs)).count("Exchange") == 2


def test_query_formats_fingerprints_as_hex(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = reference_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    )
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(
        (row[0], f"{row[1]:016x}", row[2]) for row in expected
    )
