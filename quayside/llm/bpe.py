"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are bucketed
by length into padded matrices, and each pass merges the leftmost lowest-rank pair in every row.
No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length

from quayside.llm.batches import (
    SLICE_BYTES,
    HashTable,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    runs,
    share,
)
from quayside.llm.tables import to_utf8_bytes

# Pre-tokenizes text into contractions, words, numbers, punctuation or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix width of each length bucket, in bytes. A row of width n takes up to n passes over n cells.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Encodes and decodes arrays of texts. A token's ID is its rank, i.e. its index in `tokens`."""

    def __init__(self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN):
        ids = {token: rank for rank, token in enumerate(tokens)}
        self._pattern = regex.compile(split_pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self._padding = len(tokens)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merges = {
            ids[token[:split_pos]] << 32 | ids[token[split_pos:]]: rank
            for token, rank in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        }
        self._merges = HashTable(
            [np.fromiter(merges, np.uint64)],
            np.fromiter(merges.values(), np.int32),
            _NO_MERGE,
        )

    @classmethod
    def from_file(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], split_pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        pretokenized = [
            self._pattern.findall(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        pieces = pa.array(pretokenized, pa.list_(pa.string()))
        dict_encoded = pieces.values.dictionary_encode()
        ids, starts, counts = self._encode_pieces(
            dict_encoded.dictionary.cast(pa.binary())
        )
        indices = dict_encoded.indices.to_numpy()
        offsets = lengths_to_offsets(counts[indices])[pieces.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            ids[concat_ranges(starts[indices], counts[indices])],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        data, token_offsets = flatten_bytes(self._tokens.take(token_ids.flatten()))
        return to_binary_array(
            data,
            token_offsets[lengths_to_offsets(token_ids.value_lengths().to_numpy())],
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, plus each piece's start offset and token count."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        # A piece in the vocabulary maps directly to its token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        buckets = np.where(counts > 1, np.searchsorted(_BUCKET_WIDTHS, counts), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 1), self._padding, np.int32)
            matrix[np.arange(width + 1) < counts[indices, None]] = ids[
                concat_ranges(starts[indices], counts[indices])
            ]
            matrix = self._merge_rows(matrix)
            token_mask = matrix != self._padding
            counts[indices] = token_mask.sum(axis=1)
            ids[concat_ranges(starts[indices], counts[indices])] = matrix[token_mask]
        oversized = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
        ranks = (
            {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            if len(oversized)
            else {}
        )
        for piece_idx in oversized:
            merged = _merge_by_heap(pieces[piece_idx].as_py(), ranks)
            (
                ids[starts[piece_idx] : starts[piece_idx] + len(merged)],
                counts[piece_idx],
            ) = merged, len(merged)
        return ids, starts, counts

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row until none remain. The last column must be padding."""
        merged = np.full_like(tokens, self._padding)
        ranks = np.full_like(tokens, _NO_MERGE)
        ranks[:, :-1] = self._rank(tokens[:, :-1], tokens[:, 1:])
        source_rows = np.arange(len(tokens))
        while len(source_rows):
            width, merge_pos = tokens.shape[1], ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            active = min_ranks != _NO_MERGE
            merged[source_rows[~active], :width] = tokens[~active]
            # Compact the matrix: drop finished rows and the right token of each merged pair.
            keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            source_rows, merge_pos, min_ranks = (
                source_rows[active],
                merge_pos[active],
                min_ranks[active],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(source_rows), width - 1)
                for matrix in (tokens, ranks)
            )
            rows = np.arange(len(source_rows))
            tokens[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._rank(min_ranks, tokens[rows, merge_pos + 1])
            # At position 0, index -1 wraps around to the padding column, which never merges.
            ranks[rows, merge_pos - 1] = self._rank(
                tokens[rows, merge_pos - 1], min_ranks
            )
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return self._merges.get(pairs.ravel()).reshape(left.shape)


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece too long for any bucket in O(n log n), using the same merge order as `_merge_rows`."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[piece[i : i + 2]], i, i + 1, i + 2)
        for i in range(size - 1)
        if piece[i : i + 2] in ranks
    ]
    heapq.heapify(heap)

    def push_pair(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(piece[start : ends[middle]])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, ends[middle]))

    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start], start)
            push_pair(start, end)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    data = token_ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(
        data, 4 * lengths_to_offsets(token_ids.value_lengths().to_numpy())
    )


def _map_slices(
    df: DataFrame,
    codec: BytePairCodec,
    func: Callable[[BytePairCodec, pa.Array], dict],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to `source` in slices bounded by `size`, returning `doc_id` and the `output_schema` columns."""
    broadcast = share(df.sparkSession, codec)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs(batch["size"].to_numpy(), SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **func(broadcast.value, batch["source"][rows]),
                    }
                )

    return df.withColumn("doc_id", col("doc_id").cast("long")).mapInArrow(
        map_batches, f"doc_id long, {output_schema}"
    )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `token_ids`) for each row of `docs`, including duplicates.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text.
    `packed` returns the IDs as one binary value of little-endian uint32s, the format that data
    loaders read. `decode` adds a binary `decoded` column for verifying a lossless round trip.
    """

    def encode_slice(codec: BytePairCodec, texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_ids": _pack_token_ids(ids) if packed else ids,
        }
        return columns | {"decoded": codec.decode(ids)} if decode else columns

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}{', decoded binary' if decode else ''}"
    texts_df = docs.select("doc_id", to_utf8_bytes("text").alias("source")).withColumn(
        "size", length("source")
    )
    return _map_slices(texts_df, codec, encode_slice, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode (`doc_id`, `token_ids`) rows into (`doc_id`, `decoded`).

    The result is binary, since a truncated ID list may end mid-character. A null list or ID decodes
    to empty bytes. An out-of-vocabulary ID raises an error.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    ids_df = encoded_df.select("doc_id", ids.alias("source")).withColumn(
        "size", F.size("source")
    )
    return _map_slices(
        ids_df,
        codec,
        lambda codec, ids: {"decoded": codec.decode(ids)},
        "decoded binary",
    )
