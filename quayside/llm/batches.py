"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Bytes of text that a task processes at a time, regardless of Spark's input batch size.
SLICE_BYTES = 1 << 20

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `max_size`. An oversized element gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split non-null texts into slices by byte length. See `runs`."""
    return runs(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any of `keys`."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class HashTable:
    """A read-only hash table with linear probing and vectorized lookups.

    A key is one or more unsigned 64-bit words, passed as one array per word. Full keys are stored, so
    hash collisions never cause false matches. No value may equal the `missing` sentinel.
    """

    def __init__(self, keys: Sequence[np.ndarray], values: np.ndarray, missing: int):
        self._bits = (2 * len(values) + 1).bit_length()
        self._missing = missing
        self._keys = np.zeros((len(keys), 1 << self._bits), np.uint64)
        self._values = np.full(1 << self._bits, missing, values.dtype)
        pending, slots = np.arange(len(values)), self._home(keys)
        while len(pending):
            _, first_indices = np.unique(slots, return_index=True)
            to_insert = first_indices[self._values[slots[first_indices]] == missing]
            self._values[slots[to_insert]] = values[pending[to_insert]]
            self._keys[:, slots[to_insert]] = [
                word[pending[to_insert]] for word in keys
            ]
            pending, slots = np.delete(pending, to_insert), self._next(
                np.delete(slots, to_insert)
            )

    def get(self, *keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `missing` if the key is not found."""
        slots = self._home(keys)
        result = self._values[slots]
        pending = np.flatnonzero(self._holds_another(slots, keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            result[pending] = self._values[slots]
            is_collision = self._holds_another(slots, [word[pending] for word in keys])
            pending, slots = pending[is_collision], slots[is_collision]
        return result

    def _home(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        hashes = keys[0] * _HASH_MULTIPLIER
        for word in keys[1:]:
            hashes = (hashes ^ (hashes >> 32) ^ word) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._values) - 1)

    def _holds_another(
        self, slots: np.ndarray, keys: Sequence[np.ndarray]
    ) -> np.ndarray:
        key_mismatch = np.logical_or.reduce(
            [stored[slots] != word for stored, word in zip(self._keys, keys)]
        )
        return key_mismatch & (self._values[slots] != self._missing)
