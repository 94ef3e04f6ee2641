"""Synthetic text data for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return " ".join(sentences)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(n_partitions)


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "  It's THEY'LL 12345 a\x00b <s> </s> <|endoftext|> ▁x ▁ y\r\n\r\n  z\x1c\x1f w",
    "Émile ÉMILE naïve é ﬁ ² ß İ no break   thin space next\u0085line 　 end",
    "Привет, мир! 東京は日本の首都です。 مرحبا بالعالم 👩‍👩‍👧 🙂🙂",
    "a" * 3000 + " " + "ab" * 700 + " " * 600 + "=" * 900,
    "again and " * 400,
    generate_text(1, 30_000),
    generate_text(2, 120),
    generate_text(2, 120),
]

# The edge-case texts, plus null and extreme IDs, nulls in every column, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, None, None, None, None),
    (None, generate_text(2, 120), "en", None, 1),
    (None, generate_text(3, 70), None, "web", 1),
    (-(2**63), generate_text(4, 80), None, None, None),
    (2**63 - 1, generate_text(4, 80), "", "", 0),
    (100, generate_text(5, 90), "fr", "web", 1),
    (100, generate_text(5, 90), "fr", "web", 1),
    (101, generate_text(5, 90), "de", "web", 1),
    (101, generate_text(6, 90), "de", "web", 1),
]
