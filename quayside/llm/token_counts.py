"""Exact token counts using a two-tier map-side lookup.

Texts are split into pre-tokens at boundaries no token can span, so a text's token count is the sum
over its pre-tokens. Frequent pre-tokens are looked up in a compact broadcast hash table. Each worker
tokenizes the rest and caches their counts. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.llm.batches import (
    HashTable,
    to_binary_array,
    flatten_bytes,
    share,
    slice_texts_by_bytes,
)
from quayside.llm.tables import to_utf8_bytes

# Maximum pre-token size in bytes that fits, along with its length, in a key of two 64-bit words.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# A tokenizer is rejected if its token count for this text differs from the sum over its pre-tokens.
_PROBE_TEXT = " It's  a\ttest ,\n of 12 345 ﬁne  cafés ▁ in New York <s> 東京 都  "


class _SentencePieceModel:
    """Adapter for SentencePiece, which prepends a space to every text and encodes spaces as U+2581."""

    lead = b" "
    spaces = " ▁"

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"Some pieces of {path} span several words")

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def count_pre_tokens(self, pre_tokens: list[str]) -> list[int]:
        """Count tokens per pre-token, stripping the leading space that the model adds back.

        The model adds no space to empty input, so a lone space is explicitly counted as one token.
        """
        return [
            count or 1
            for count in self.count([pre_token[1:] for pre_token in pre_tokens])
        ]


class _HuggingFaceModel:
    """Adapter for a Hugging Face `tokenizers` model."""

    lead = b""
    spaces = "".join(filter(str.isspace, map(chr, range(0x3001))))

    def __init__(self, path: str):
        self._model = tokenizers.Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]

    count_pre_tokens = count


def _uint64_windows(data: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return zero-padded sliding 64-bit windows, where element i starts `shift` bytes before byte i."""
    padded = np.pad(data, (shift, 16))
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def _pack_lookup_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's bytes and length into two words. Oversized pre-tokens get keys that never match."""
    data, offsets = flatten_bytes(pre_tokens)
    words = _uint64_windows(data)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    head = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return head, tail | lengths.astype(np.uint64) << 56


class TokenCounter:
    """Counts tokens in arrays of texts. Each worker's copy maintains its own cache."""

    def __init__(self, tokenizer_path: str, cache_size: int):
        self._model = (
            _HuggingFaceModel
            if tokenizer_path.endswith(".json")
            else _SentencePieceModel
        )(tokenizer_path)
        self._cache_size = cache_size
        self._cache: dict[bytes, int] = {}
        self.set_table(pa.array([], pa.binary()), np.zeros(0))
        if self.count(pa.array([_PROBE_TEXT.encode()])).tolist() != self._model.count(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                f"{tokenizer_path} does not encode the words of a text separately"
            )

    def set_table(self, pre_tokens: pa.Array, counts: np.ndarray) -> None:
        self._table = HashTable(
            _pack_lookup_keys(pre_tokens), counts.astype(np.int16), missing=-1
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces. Return the flattened pre-tokens and per-text offsets."""
        prefixed = pc.binary_join_element_wise(
            self._model.lead, texts.cast(pa.binary()), b""
        )
        data, offsets = flatten_bytes(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", prefixed)
        )
        is_boundary = np.append(data == ord(" "), True)
        space_indices = np.flatnonzero(is_boundary)
        preceding = _uint64_windows(data, shift=8)[space_indices]
        for space in map(str.encode, self._model.spaces):
            is_boundary[
                space_indices[
                    preceding >> 64 - 8 * len(space) == int.from_bytes(space, "little")
                ]
            ] = False
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def encode(self, pre_tokens: list[bytes]) -> list[int]:
        """Return each pre-token's token count directly from the tokenizer."""
        return self._model.count_pre_tokens(
            [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self.split(texts)
        counts = self._table.get(*_pack_lookup_keys(pre_tokens)).astype(np.int64)
        miss_indices = np.flatnonzero(counts < 0)
        distinct = pre_tokens.take(miss_indices).dictionary_encode()
        counts[miss_indices] = self._through_cache(distinct.dictionary.to_pylist())[
            distinct.indices.to_numpy()
        ]
        return np.diff(np.append(0, np.cumsum(counts))[offsets])

    def _through_cache(self, pre_tokens: list[bytes]) -> np.ndarray:
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        counts = np.array(
            [self._cache.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        miss_indices = np.flatnonzero(counts < 0)
        uncached = [pre_tokens[index] for index in miss_indices.tolist()]
        counts[miss_indices] = new_counts = self.encode(uncached)
        # Long pre-tokens rarely repeat, and skipping them also bounds the cache size in bytes.
        self._cache.update(
            entry for entry in zip(uncached, new_counts) if len(entry[0]) <= 64
        )
        return counts


def _find_frequent_pre_tokens(
    docs: DataFrame, counter: TokenCounter, table_size: int, sample_size: int
) -> pa.Table:
    """Return (`pre_token`, `n_tokens`) for the top `table_size` pre-tokens in about `sample_size` documents."""

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = pa.table(
            {"values": pa.array([], pa.binary()), "counts": pa.array([], pa.int64())}
        )
        for (texts,) in (batch.columns for batch in batches):
            for chunk in slice_texts_by_bytes(texts, 8 << 20):
                pre_tokens, _ = counter.split(texts[chunk])
                eligible = pre_tokens.filter(
                    pc.less_equal(pc.binary_length(pre_tokens), _KEY_BYTES)
                )
                combined = pa.concat_tables(
                    [frequencies, pa.Table.from_struct_array(eligible.value_counts())]
                )
                totals = combined.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                frequencies = totals.rename_columns({"counts_sum": "counts"}).sort_by(
                    [("counts", "descending")]
                )
                frequencies = frequencies[: 2 * table_size]
        frequent = frequencies["values"][:table_size].combine_chunks()
        yield pa.record_batch(
            {
                "pre_token": frequent,
                "n_tokens": np.int64(counter.encode(frequent.to_pylist())),
            }
        )

    fraction = min(1.0, sample_size / max(1, docs.count()))
    sample_df = (
        docs.select(to_utf8_bytes("text").alias("text"))
        .sample(fraction, seed=0)
        .repartition(1)
    )
    return sample_df.mapInArrow(
        find_top_pre_tokens, "pre_token binary, n_tokens long"
    ).toArrow()


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 250_000,
    sample_size: int = 8_000,
    cache_size: int = 600_000,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, without adding special tokens.

    The tokenizer is a SentencePiece `.model` or Hugging Face `.json` file whose tokens must not span
    words. Null or empty texts have zero tokens, and duplicate rows are each counted.

    The broadcast table holds up to `table_size` entries (9 MB by default), selected from about
    `sample_size` documents. Each worker caches about `cache_size` more. These settings affect only
    performance, not the counts.
    """
    counter = TokenCounter(tokenizer_path, cache_size)
    frequent = _find_frequent_pre_tokens(docs, counter, table_size, sample_size)
    counter.set_table(
        frequent["pre_token"].combine_chunks(), frequent["n_tokens"].to_numpy()
    )
    counter_bc = share(docs.sparkSession, counter)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    counter_bc.value.count(texts[chunk])
                    for chunk in slice_texts_by_bytes(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", count_tokens_udf(to_utf8_bytes("text")))
