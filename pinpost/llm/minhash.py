"""Word shingle sets and their MinHash signatures (Broder, 1997).

A signature is a sequence of MinHash values, called digits. Each comes from a set's minimum shingle
under one random permutation, so two sets match in a digit with probability equal to their Jaccard
similarity. Signatures are stored in two forms: ``roots`` are hashes of consecutive bands of digits,
and a ``digest`` keeps four bits of each digit.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pinpost.llm.batches import (
    lengths_to_offsets,
    mix64,
    find_run_offsets,
    slice_batches,
    hash_words,
)

DIGIT_BITS = 4
WORD_DIGITS = 64 // DIGIT_BITS
DIGEST_DIGITS = 128
LONG_DIGEST_DIGITS = 512

_PARITY_WORDS = 32
_SLICE_BYTES = 2**20
_SLICE_SHINGLES = 2**17


def compute_sketches(
    documents: DataFrame, shingle_words: int, num_roots: int, depth: int
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a shingle set ``fingerprint`` and a MinHash signature."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_sets = _hash_shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            digits = list(
                _iter_minhash_digits(
                    np.concatenate(shingle_sets),
                    sizes,
                    max(DIGEST_DIGITS, num_roots * depth),
                )
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.column_names
                        if name != "text"
                    },
                    "n_shingles": sizes,
                    "fingerprint": [_fingerprint(hashes) for hashes in shingle_sets],
                    "roots": _roots(digits[: num_roots * depth], depth),
                    "digest": _pack_digest(digits[:DIGEST_DIGITS]),
                }
            )

    added_schema = (
        "n_shingles long, fingerprint binary, roots array<long>, digest array<long>"
    )
    return documents.mapInArrow(
        sketch_batches, f"{documents.drop('text').schema.toDDL()}, {added_schema}"
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``node`` and hashed ``shingles`` for each row whose text matches its ``fingerprint``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_sets = _hash_shingle_sets(batch["text"], shingle_words)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
            )
            fingerprints = batch["fingerprint"].to_pylist()
            is_match = [
                _fingerprint(hashes) == expected
                for hashes, expected in zip(shingle_sets, fingerprints)
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingles}).filter(
                is_match
            )

    return texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def with_long_digest(shingle_sets: DataFrame) -> DataFrame:
    """Replace ``shingles`` with a long ``digest`` and a ``parity`` bitmap.

    Each shingle flips one parity bit. The Hamming distance between two bitmaps is therefore a lower
    bound on the size of the sets' symmetric difference, and is nearly tight for small sets (Sandes,
    Teodoro and Melo, 2020).
    """

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles", _SLICE_SHINGLES):
            shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
            sizes = batch["shingles"].value_lengths().to_numpy()
            parities = np.zeros((len(sizes), _PARITY_WORDS), np.uint64)
            word_indices = (
                np.repeat(np.arange(len(sizes)), sizes),
                shingles % _PARITY_WORDS,
            )
            np.bitwise_xor.at(parities, word_indices, np.uint64(1) << (shingles >> 58))
            digests = _pack_digest(
                _iter_minhash_digits(shingles, sizes, LONG_DIGEST_DIGITS)
            )
            digest_batch = batch.drop_columns("shingles").append_column(
                "digest", digests
            )
            yield digest_batch.append_column("parity", _to_int64_list_array(parities))

    added_schema = "digest array<long>, parity array<long>"
    return shingle_sets.mapInArrow(
        add_signatures,
        f"{shingle_sets.drop('shingles').schema.toDDL()}, {added_schema}",
    )


def to_uint64_matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a digest or parity column to a matrix with one row of 64-bit words per record."""
    return (
        pc.list_flatten(table[column])
        .to_numpy()
        .view(np.uint64)
        .reshape(table.num_rows, -1)
    )


def count_matching_digits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching digits between corresponding rows of two digest arrays."""
    mismatches = left ^ right
    mismatches |= mismatches >> np.uint64(2)
    mismatches = (mismatches | mismatches >> np.uint64(1)) & np.uint64(
        0x1111111111111111
    )
    return WORD_DIGITS * left.shape[1] - np.bitwise_count(mismatches).sum(
        axis=1, dtype=np.int64
    )


def least_agreement(digits: int, similarity: float, risk: float) -> int:
    """Return the match count that sets this similar fall below with probability at most ``risk``."""
    return int(
        np.searchsorted(match_count_pmf(digits, similarity).cumsum(), risk, "right")
    )


def match_count_pmf(digits: int, similarity: float) -> np.ndarray:
    """Return the probability of each match count, from 0 to ``digits``, at the given similarity."""
    match_prob = similarity + (1 - similarity) / 2**DIGIT_BITS
    counts = range(digits + 1)
    return np.array(
        [
            math.comb(digits, n) * match_prob**n * (1 - match_prob) ** (digits - n)
            for n in counts
        ]
    )


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words), 0)
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position, multiplier in enumerate(_generate_hash_multipliers(shingle_words)):
        hashes += padded[position : position + len(hashes)] * multiplier
    hashes = mix64(hashes)
    starts = offsets[:-1] + shingle_words * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def _generate_hash_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _iter_minhash_digits(
    shingles: np.ndarray, sizes: np.ndarray, num_digits: int
) -> Iterator[np.ndarray]:
    """Yield one MinHash digit at a time for concatenated shingle sets of the given sizes."""
    values = shingles.astype(np.uint32)
    is_nonempty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][is_nonempty]
    permuted = np.empty_like(values)
    minima = np.zeros(len(sizes), np.uint64)
    for multiplier in _generate_hash_multipliers(num_digits):
        np.multiply(values, multiplier.astype(np.uint32), out=permuted)
        minima[is_nonempty] = np.minimum.reduceat(permuted, starts)
        yield mix64(minima + multiplier)


def _roots(digits: Iterable[np.ndarray], depth: int) -> pa.Array:
    return _to_int64_list_array(
        np.stack([sum(band) for band in batched(digits, depth)], axis=1)
    )


def _pack_digest(digits: Iterable[np.ndarray]) -> pa.Array:
    nibbles = np.stack([digit.astype(np.uint8) & 15 for digit in digits], axis=1)
    return _to_int64_list_array(nibbles[:, ::2] << 4 | nibbles[:, 1::2])


def _to_int64_list_array(matrix: np.ndarray) -> pa.Array:
    longs = np.ascontiguousarray(matrix).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(longs) + 1) * longs.shape[1], longs.ravel()
    )
