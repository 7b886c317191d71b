"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 2**20

_SHORT_WORD_BYTES = 32


class SharedBroadcast:
    """An object of bounded size that is broadcast once and cached in each Python worker.

    Used as a context manager, it destroys the broadcast on exit, so its jobs must finish by then.
    """

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *failure) -> None:
        self._broadcast.destroy()

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to about ``target_size`` bytes or list items in a column."""
    for batch in batches:
        if batch.num_rows:
            is_list = pa.types.is_list(batch[column].type)
            length_fn = pc.list_value_length if is_list else pc.binary_length
            sizes = length_fn(batch[column]).fill_null(0).to_numpy()
            slice_offsets = find_run_offsets(
                lengths_to_offsets(sizes)[:-1] // target_size
            )
            for start, end in zip(slice_offsets, slice_offsets[1:]):
                yield batch.slice(start, end - start)
                # Otherwise Arrow's pool retains the freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into Arrow binary values without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into those hashes.

    Texts are split on ASCII whitespace, with A to Z lowercased. A null text has no words.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return hash_byte_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each ``[start, end)`` byte range. Ranges must be non-empty."""
    # Most words are short, so hash them in vectorized passes of eight bytes each.
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes, pending = ends - starts, slice(None)
    hashes = sizes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - sizes[pending], 0).view(np.uint64)
        hashes[pending] = mix64(
            hashes[pending] ^ uint64_view[starts[pending] + offset] << excess_bits
        )
        pending = np.flatnonzero(sizes > offset + 8)
    long_words = (data[start:end] for start, end in zip(starts[pending], ends[pending]))
    hashes[pending] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
