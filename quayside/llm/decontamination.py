"""Detect training documents contaminated with test set items.

The items are indexed with BM25. Every passage of every document is run as a query to retrieve the
items that meet a score threshold. BM25 ignores word order, so each candidate is then verified:
n-grams from its question and answer must occur in or near the passage.

Documents are searched without a shuffle. A test set too large for one broadcast is indexed in
shards, each taking one pass over the documents and using the term statistics of the whole set.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from quayside.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    share,
    slice_texts_by_bytes,
)
from quayside.llm.bm25 import BlockMaxIndex, inverse_document_frequency
from quayside.llm.tables import (
    ROW_KEY_TYPE,
    hold,
    hold_and_measure,
    row_key,
    to_utf8_bytes,
    anti_join_by_row_key,
)
from quayside.session import create_local_df

_ASCII_NON_ALNUM_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Matches non-ASCII symbols and captures kana, ideographs and Thai letters. Those scripts have no spaces, so each is a word.
_SYMBOL_OR_UNSEGMENTED_CHAR = re.compile(
    r"([\u0e01-\u0e30\u3041-\u30fa\u3400-\u9fff\U00020000-\U0003ffff])|[^\x00-\x7f\w]"
)
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ɏ]")

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "row": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_MATCH_SCHEMA = f"key {ROW_KEY_TYPE}, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and index settings for leak detection.

    Items are indexed in chunks of up to `stride` words. A passage of twice that length starts every
    `stride` words, so any copy of a chunk fits within one passage. `min_score` is the fraction of a
    chunk's BM25 score against itself that a passage must reach.

    Overlap is the fraction of words covered by n-grams of length `run_words` shared with the document.
    An item has leaked if its question and answer together reach `min_overlap`, or its question alone
    reaches `min_question_overlap`. Matches of fewer than `min_words` words are treated as coincidental.
    """

    stride: int = 64
    min_score: float = 0.5
    run_words: int = 3
    min_overlap: float = 0.6
    min_question_overlap: float = 0.75
    min_words: int = 5
    max_index_words: int = 2_000_000


def _normalize_text(text: bytes) -> bytes:
    if not text.isascii():
        folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        text = (
            _SYMBOL_OR_UNSEGMENTED_CHAR.sub(r" \1 ", folded)
            if _NON_LATIN_CHAR.search(folded)
            else folded
        ).encode()
    return text.lower().translate(_ASCII_NON_ALNUM_TO_SPACES).strip()


def split_terms(texts: pa.Array) -> pa.Array:
    """Split each UTF-8 text into case-folded words, removing punctuation."""
    normalized = pa.array(
        [_normalize_text(text) or None for text in texts.to_pylist()], pa.binary()
    ).view(pa.string())
    return pc.ascii_split_whitespace(normalized).fill_null([])


def _count_overlapping_words(
    words: list[int], contexts: Sequence[list[int]], ngram_size: int
) -> int:
    """Count the `words` covered by an n-gram that also occurs in one of `contexts`."""
    n = min(ngram_size, len(words))
    context_ngrams = {
        ngram
        for context in contexts
        for ngram in zip(*(context[offset:] for offset in range(n)))
    }
    starts = (
        start
        for start in range(len(words) - n + 1)
        if tuple(words[start : start + n]) in context_ngrams
    )
    return len({start + offset for start in starts for offset in range(n)})


class _ItemSearch:
    """Retrieves and verifies candidate items from one shard of a test set."""

    def __init__(
        self,
        items: pa.Table,
        term_stats: pa.Table,
        n_items: int,
        mean_words: float,
        settings: LeakSettings,
    ):
        self._settings = settings
        self._terms = term_stats["term"].combine_chunks()
        self._ids = items["item_id"].to_pylist()
        self._question_sizes = items["question_size"].to_pylist()
        words = items["words"].combine_chunks()
        self._words = self._numbered(words)
        self._offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        self._owners, chunks = zip(
            *((i, chunk) for i in range(len(items)) for chunk in self._pieces(i))
        )
        idf = inverse_document_frequency(term_stats["n_items"].to_numpy(), n_items)
        self._index = BlockMaxIndex(chunks, idf, min(mean_words, settings.stride))

    def _numbered(self, words: pa.ListArray) -> np.ndarray:
        return pc.index_in(words.flatten(), self._terms).fill_null(-1).to_numpy()

    def _parts(self, item_idx: int) -> list[np.ndarray]:
        return np.split(
            self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]],
            [self._question_sizes[item_idx]],
        )

    def _pieces(self, item_idx: int) -> Iterator[np.ndarray]:
        """Yield evenly sized chunks of the item, and of its question if that is too small a fraction to retrieve it."""
        question, answer = self._parts(item_idx)
        should_index_question = (
            self._settings.min_words <= len(question) < 2 * len(answer)
        )
        for term_ids in (
            np.append(question, answer),
            *[question] * should_index_question,
        ):
            yield from np.array_split(
                term_ids, math.ceil(len(term_ids) / self._settings.stride)
            )

    def _retrieve(
        self, term_ids: np.ndarray, lengths: np.ndarray
    ) -> dict[tuple[int, int], dict[int, float]]:
        """Return candidate matches as {(text index, item index): {passage start offset: score}}."""
        stride = self._settings.stride
        n_terms = len(self._terms)
        n_passages = np.maximum(1, (lengths - 1) // stride)
        offsets = lengths_to_offsets(n_passages)
        text_idx = np.repeat(np.arange(len(lengths)), n_passages)
        starts = (np.arange(offsets[-1]) - offsets[text_idx]) * stride
        flat_starts = lengths_to_offsets(lengths)[text_idx] + starts
        in_vocab = np.flatnonzero(term_ids >= 0)
        lo, hi = np.searchsorted(
            in_vocab,
            (
                flat_starts,
                flat_starts + np.minimum(2 * stride, lengths[text_idx] - starts),
            ),
        )
        pairs = np.sort(
            np.repeat(np.arange(offsets[-1]) * n_terms, hi - lo)
            + term_ids[in_vocab][concat_ranges(lo, hi - lo)]
        )
        candidates = defaultdict(dict)
        for passage, chunk, score in self._index.search(
            *np.divmod(pairs[run_start_mask(pairs)], n_terms), self._settings.min_score
        ):
            scores = candidates[int(text_idx[passage]), self._owners[chunk]]
            start = int(starts[passage])
            scores[start] = max(score, scores.get(start, 0.0))
        return candidates

    def leaks(self, texts: pa.Array) -> Iterator[dict]:
        """Yield one record per verified (text, item) match."""
        settings = self._settings
        words = split_terms(texts)
        term_ids = self._numbered(words)
        lengths = words.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        for (row, item_idx), scores in self._retrieve(term_ids, lengths).items():
            text = term_ids[offsets[row] : offsets[row + 1]]
            contexts = [
                text[
                    max(0, start - settings.stride) : start + 3 * settings.stride
                ].tolist()
                for start in scores
            ]
            question, answer = (part.tolist() for part in self._parts(item_idx))
            question_hits, answer_hits = (
                _count_overlapping_words(part, contexts, settings.run_words)
                for part in (question, answer)
            )
            min_total_hits = max(
                settings.min_words, settings.min_overlap * (len(question) + len(answer))
            )
            min_question_hits = max(
                settings.min_words, settings.min_question_overlap * len(question)
            )
            if (
                question_hits + answer_hits >= min_total_hits
                or question_hits >= min_question_hits
            ):
                yield {
                    "row": row,
                    "item_id": self._ids[item_idx],
                    "score": round(max(scores.values()), 6),
                    "question_overlap": (
                        question_hits / len(question) if question else None
                    ),
                    "answer_overlap": answer_hits / len(answer) if answer else None,
                }


def split_into_continuations(benchmark: DataFrame) -> DataFrame:
    """Split each `text` at a word boundary into a `question` and an `answer` (roughly the last quarter)."""
    split_pos = "(length(text) * 3 div 4)"
    question_expr = rf"concat(left(text, {split_pos}), regexp_extract(substr(text, {split_pos} + 1), r'^\S*', 0))"
    return benchmark.select("item_id", "text").selectExpr(
        "item_id",
        f"{question_expr} AS question",
        "substr(text, length(question) + 1) AS answer",
    )


def _build_item_searches(
    items: DataFrame, settings: LeakSettings
) -> Iterator[_ItemSearch]:
    """Index the test set in shards of up to roughly `settings.max_index_words` words."""
    split_udf = arrow_udf(split_terms, "array<string>")
    split_df = items.select(
        col("item_id").cast("long"),
        *(split_udf(to_utf8_bytes(c)).alias(c) for c in ("question", "answer")),
    )
    words_df = split_df.selectExpr(
        "item_id",
        "concat(question, answer) AS words",
        "size(question) AS question_size",
    )
    materialized_df, metrics = hold_and_measure(
        words_df.distinct().filter("size(words) > 0"),
        n_items=count("*"),
        n_words=F.sum(size("words")),
    )
    n_shards = math.ceil((metrics["n_words"] or 0) / settings.max_index_words)
    for shard in range(n_shards):
        in_shard = pmod(xxhash64("item_id", "words"), n_shards) == shard
        terms_df = materialized_df.select(
            in_shard.alias("is_own"), explode(array_distinct("words")).alias("term")
        )
        term_stats_df = terms_df.groupBy("term").agg(
            count("*").alias("n_items"), F.max("is_own").alias("is_used")
        )
        if shard_items := materialized_df.filter(in_shard).toArrow():
            mean_words = metrics["n_words"] / metrics["n_items"]
            yield _ItemSearch(
                shard_items,
                term_stats_df.filter("is_used").toArrow(),
                metrics["n_items"],
                mean_words,
                settings,
            )


def _search_texts(texts: DataFrame, search: _ItemSearch) -> DataFrame:
    broadcast = share(texts.sparkSession, search)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in slice_texts_by_bytes(batch["text"])
        ):
            matches = pa.RecordBatch.from_pylist(
                list(broadcast.value.leaks(batch_slice["text"])), _MATCH_ARROW_SCHEMA
            )
            yield matches.set_column(0, "key", batch_slice["key"].take(matches["row"]))

    return hold(texts.mapInArrow(search_batches, _MATCH_SCHEMA))


def _find_leaks_by_key(
    docs: DataFrame, key: Column, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    texts_df = docs.select(key.alias("key"), to_utf8_bytes("text").alias("text"))
    match_dfs = (
        _search_texts(texts_df, search)
        for search in _build_item_searches(items, settings)
    )
    return reduce(
        DataFrame.union,
        match_dfs,
        create_local_df(docs.sparkSession, [], _MATCH_SCHEMA),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `score`, `question_overlap`, `answer_overlap`) for each leak in `docs`.

    `items` has an integer `item_id`, a `question` and an `answer`. Overlap is null for a question or answer
    that is null or has no words. Items are deduplicated. Null or empty texts never match.
    """
    return _find_leaks_by_key(docs, row_key(["text"]), items, settings).select(
        "key.doc_id", *_MATCH_ARROW_SCHEMA.names[1:]
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return a `contaminated` flag, the match count `n_items` and the top `find_leaks` match for each row of `docs`."""
    key = row_key(["text"])
    top_match = max_by(
        struct(*_MATCH_ARROW_SCHEMA.names[1:]),
        struct("score", "question_overlap", "answer_overlap", "item_id"),
    )
    leaks_df = _find_leaks_by_key(docs, key, items, settings).distinct()
    return (
        docs.select(key.alias("key"))
        .join(
            leaks_df.groupBy("key").agg(count("*").alias("n"), top_match.alias("best")),
            "key",
            "left",
        )
        .selectExpr(
            "key.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, preserving all columns."""
    return anti_join_by_row_key(
        docs,
        _find_leaks_by_key(docs, row_key(docs.columns), items, settings)
        .select("key")
        .distinct(),
    )
