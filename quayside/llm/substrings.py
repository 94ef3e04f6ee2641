"""Substring deduplication: remove passages found in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions land in it after a common shift
smaller than the period. Two copies of a window therefore contain, at the same offset, a shorter
n-gram that starts at a cover position in both documents. Only these anchors are hashed and
shuffled: 6 per 31 words for 50-word windows.

Each shared anchor is then extended to its context, the union of all windows that contain it:

- If an earlier document has the same anchor and context, the entire context is a duplicate.
- If an anchor occurs with different contexts, it is contested: a match may start or end nearby.
  Windows are hashed and looked up individually only around these anchors.

Contexts and windows are compared using 128 hash bits. Documents are never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    first,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.batches import run_start_mask, slice_texts_by_bytes
from quayside.llm.tables import hold, to_utf8_bytes

# Perfect difference sets, keyed by period. Each difference occurs exactly once, so these covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

# Status of a mark (a hashed anchor or window): unresolved, found in an earlier document, or seen in different contexts.
_OPEN, _COPIED, _CONTESTED = 0, 1, 2

# Bytes of text per batch in which a task resolves marks locally before the shuffle.
_LOCAL_RESOLVE_BATCH_SIZE = 8 << 20

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_MARKS_SCHEMA = "key long, detail long, doc_id long, text_hash int, positions array<int>, verdict byte"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text binary"


class _TokenizedText:
    """A text's words, joined by single spaces so that identical word sequences have identical bytes."""

    def __init__(self, text: bytes):
        self._joined = b" ".join(text.split())
        spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))
        self._starts = np.concatenate(([0], spaces + 1, [len(self._joined) + 1]))
        self.count = len(spaces) + bool(self._joined)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        slices = map(
            slice, self._starts[starts].tolist(), (self._starts[ends] - 1).tolist()
        )
        return map(self._joined.__getitem__, slices)

    def hashes(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        hash_fn: Callable = xxhash.xxh3_64_digest,
    ) -> np.ndarray:
        return np.frombuffer(b"".join(map(hash_fn, self.spans(starts, ends))), np.int64)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one span."""
        deltas = np.bincount(starts, minlength=self.count + 1) - np.bincount(
            ends, minlength=self.count + 1
        )
        return np.cumsum(deltas[:-1]) > 0


@dataclass(frozen=True)
class _DifferenceCover:
    """Computes a text's anchors and their contexts for windows of `window` words."""

    window: int
    period: int

    def contexts(
        self, words: _TokenizedText, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(anchors - self.period + 1, 0), np.minimum(
            anchors + self.window, words.count
        )

    def anchors(
        self, words: _TokenizedText, _: dict
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, its context hash XORed with its offset in the context, and its position."""
        length = self.window - self.period + 1
        positions = (
            np.arange(0, words.count, self.period)[:, None]
            + DIFFERENCE_COVERS[self.period]
        ).ravel()
        positions = positions[
            (positions + length <= words.count) & (words.count >= self.window)
        ]
        starts, ends = self.contexts(words, positions)
        return (
            words.hashes(positions, positions + length),
            words.hashes(starts, ends) ^ (positions - starts),
            positions,
        )

    def windows(
        self, words: _TokenizedText, row: dict
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both 64-bit hash halves and the position of each window that contains a contested anchor."""
        starts, ends = self.contexts(words, np.array(row["contested"], np.int64))
        positions = np.flatnonzero(words.covered(starts, ends - self.window + 1))
        halves = words.hashes(
            positions, positions + self.window, xxhash.xxh3_128_digest
        )
        return halves[::2], halves[1::2], positions

    def cut(self, row: dict) -> dict:
        """Remove the duplicate contexts and windows from a document and return its result row."""
        words = _TokenizedText(row["text"])
        starts, ends = self.contexts(words, np.array(row["anchors"] or (), np.int64))
        windows = np.array(row["windows"] or (), np.int64)
        is_removed = words.covered(
            np.append(starts, windows), np.append(ends, windows + self.window)
        )
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        retained_spans = np.concatenate(([0], boundaries, [words.count])).reshape(-1, 2)
        return {
            "doc_id": row["doc_id"],
            "n_words": words.count,
            "n_removed": int(is_removed.sum()),
            "removed": list(map(tuple, boundaries.reshape(-1, 2).tolist())),
            "text": b" ".join(
                words.spans(
                    *retained_spans[retained_spans[:, 0] < retained_spans[:, 1]].T
                )
            ),
        }


def _resolve_marks_in_batch(
    marks: dict[str, np.ndarray], positions: np.ndarray
) -> pa.RecordBatch:
    """Classify each mark against the earliest document in the batch with the same key.

    Only that document's marks can affect other batches. The rest get a null key and are re-keyed
    before the shuffle, and identical marks within a document are combined into one row. This limits
    skew: even a passage found in a third of all documents sends only a row or two per batch to its
    reducer, no matter how often each document repeats it.
    """
    order = np.lexsort((marks["doc_id"], marks["key"]))
    sorted_marks = {name: values[order] for name, values in marks.items()}
    run_starts = np.flatnonzero(run_start_mask(*sorted_marks.values()))
    grouped_positions = pa.ListArray.from_arrays(
        np.append(run_starts, len(order)), positions[order]
    )
    marks = {name: values[run_starts] for name, values in sorted_marks.items()}
    is_group_start = run_start_mask(marks["key"])
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    is_later_doc = marks["doc_id"] > marks["doc_id"][group_starts][group_ids]
    detail_differs = marks["detail"] != marks["detail"][group_starts][group_ids]
    is_contested = (
        np.bincount(group_ids[detail_differs], minlength=len(group_starts))[group_ids]
        > 0
    )
    status = np.select(
        [is_later_doc & ~detail_differs, is_contested], [_COPIED, _CONTESTED], _OPEN
    ).astype(np.int8)
    return pa.record_batch(
        dict(
            marks,
            key=pa.array(marks["key"], mask=is_later_doc),
            positions=grouped_positions,
            verdict=status,
        )
    )


def _classify_marks(
    texts_df: DataFrame, extract_marks: Callable[[_TokenizedText, dict], tuple]
) -> DataFrame:
    """Return the positions of each document's `copied` and `contested` marks.

    `extract_marks` returns the key hashes, detail hashes and positions of a document's marks.
    """

    def emit_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(
                batch["text"], _LOCAL_RESOLVE_BATCH_SIZE
            )
        ):
            keys, details, positions = zip(
                *(
                    extract_marks(_TokenizedText(row["text"]), row)
                    for row in chunk.to_pylist()
                )
            )
            row_keys = {
                name: np.repeat(chunk[name].to_numpy(), list(map(len, keys)))
                for name in _ROW_KEY_COLUMNS
            }
            hashes = {"key": np.concatenate(keys), "detail": np.concatenate(details)}
            yield _resolve_marks_in_batch(
                hashes | row_keys, np.concatenate(positions, dtype=np.int32)
            )

    marks_df = texts_df.where("doc_id IS NOT NULL").mapInArrow(
        emit_marks, _MARKS_SCHEMA
    )
    ordered_window = Window.partitionBy("key").orderBy("doc_id")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_copied = (col("doc_id") > first("doc_id").over(full_window)) & (
        col("detail") == first("detail").over(full_window)
    )
    is_contested = (
        F.min("detail").over(full_window) != F.max("detail").over(full_window)
    ) | (F.max("verdict").over(full_window) == _CONTESTED)
    status = when(is_copied | (col("verdict") == _COPIED), _COPIED).when(
        is_contested, _CONTESTED
    )
    return (
        marks_df.withColumn(
            "key", coalesce("key", xxhash64(*_ROW_KEY_COLUMNS, "positions"))
        )
        .withColumn("verdict", status)
        .where("verdict IS NOT NULL")
        .select(
            *_ROW_KEY_COLUMNS, "verdict", explode_outer("positions").alias("position")
        )
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            expr(f"collect_set(position) FILTER (WHERE verdict = {_COPIED}) AS copied"),
            expr(
                f"collect_set(position) FILTER (WHERE verdict = {_CONTESTED}) AS contested"
            ),
        )
    )


def remove_repeated_passages(docs: DataFrame, window_size: int = 50) -> DataFrame:
    """Remove every sequence of `window_size` words that also appears in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` word spans (zero-based,
    end-exclusive) and the remaining `text`, joined by single spaces. Words are split on ASCII whitespace
    and compared without normalization. All windows are matched against the original input.

    Null text is treated as empty. Repeats within a document, or between rows with the same `doc_id`,
    are kept. Rows with a null ID have nothing removed and cause no removals in other rows.
    """
    if window_size < 1:
        raise ValueError("A window needs a word at least")
    # Keep anchors longer than a third of the window so that chance matches are rare.
    cover = _DifferenceCover(
        window_size,
        max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * window_size // 3)
        ),
    )
    texts_df = docs.select(
        col("doc_id").cast("long"),
        to_utf8_bytes("text").alias("text"),
        F.hash("text").alias("text_hash"),
    )
    anchors_df = hold(_classify_marks(texts_df, cover.anchors))
    contested_df = anchors_df.where("size(contested) > 0").drop("copied")
    windows_df = _classify_marks(
        texts_df.join(contested_df, _ROW_KEY_COLUMNS), cover.windows
    ).selectExpr(*_ROW_KEY_COLUMNS, "copied AS windows")
    duplicates_df = hold(
        anchors_df.selectExpr(*_ROW_KEY_COLUMNS, "copied AS anchors").join(
            windows_df, _ROW_KEY_COLUMNS, "left"
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pylist(
                    list(map(cover.cut, batch[row_slice].to_pylist())), schema
                )

    return (
        texts_df.join(duplicates_df, _ROW_KEY_COLUMNS, "left")
        .mapInArrow(remove_spans, _RESULT_SCHEMA)
        .withColumn("text", col("text").cast("string"))
    )
