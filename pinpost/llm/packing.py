"""Pack documents into fixed-length training sequences with bounded-space best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned, and each partition
is packed online by one task: a piece goes into the best-fitting open sequence, and when too many
are open, the fullest is closed. Task memory is therefore independent of partition size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pinpost.functions.values import column
from pinpost.llm.batches import SharedBroadcast, to_binary_array, slice_batches
from pinpost.llm.frames import broadcast_if_small, text_byte_length
from pinpost.llm.tokens import TextEncoder
from pinpost.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_OPEN_BINS = 4096
PARTITION_BYTES = 64 * 2**20

_PARTITION_BITS = 32


class OpenBins:
    """Track up to ``limit`` open bins. Bit n of a bitset is set if any bin has n free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._spaces = 0
        self._bins_with_space: dict[int, list[int]] = defaultdict(list)
        self._made = 0
        self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and item offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} ids doesn't suit sequences of {self._capacity}"
            )
        if self._spaces >> length:
            free_space = self._least_space(length)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self.open > self._limit:
            self._take(self._least_space(1))
        return bin_id, self._capacity - free_space

    def _least_space(self, min_space: int) -> int:
        fit_mask = self._spaces >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_with_space[free_space].pop()
        if not self._bins_with_space[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self.open += 1


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Split documents and assign the pieces to sequences, as input for ``build_sequences``.

    Token ids stay in a materialized table, since the packing shuffle needs only piece lengths.
    """
    pieces = split_into_pieces(documents, encoder, capacity)
    pieces = materialize(
        pieces.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    assigned_df = assign_pieces_to_sequences(
        pieces.drop("ids"), estimate_num_partitions(documents), capacity, open_bins
    )
    placements_df = materialize(
        assigned_df.select("row", "sequence_id", "offset"), "places"
    )
    return pieces.join(broadcast_if_small(placements_df), "row").drop("row")


def estimate_num_partitions(
    documents: DataFrame, partition_bytes: int = PARTITION_BYTES
) -> int:
    """Estimate the partition count. Prefer large partitions: each leaves underfilled sequences."""
    (total_bytes,) = documents.agg(F.sum(text_byte_length("text") + 1)).first()
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def split_into_pieces(
    documents: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each (doc_id, text) row into pieces of ``capacity`` tokens plus a remainder.

    Each piece has ``doc_id``, its index ``piece``, ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one piece holding only
    the end token. Document ids must be integers; duplicate rows and null ids are processed like
    any other. Empty input yields no rows, and other columns are ignored.
    """
    broadcast_encoder = SharedBroadcast(documents.sparkSession, encoder)

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
            counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), counts)
            piece_indices = (
                np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices]
            )
            offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    num_partitions: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are contiguous from offset 0.

    Only ``length`` is required. Other columns pass through and feed the hash that determines a
    piece's partition and sort order, so task retries are deterministic. Existing ``sequence_id``
    and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(*map(column, pieces.columns))
    shuffled_df = pieces.repartition(num_partitions, row_hash).sortWithinPartitions(
        row_hash, "length"
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return shuffled_df.mapInArrow(partial(_pack_partition, capacity, open_bins), schema)


def build_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and ordered ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    length = F.sum("length").alias("length")
    return (
        assigned_df.groupBy("sequence_id")
        .agg(length, parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _pack_partition(
    capacity: int, open_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() << _PARTITION_BITS
    for batch in batches:
        placements = [bins.place(length) for length in batch["length"].to_pylist()]
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        batch = batch.append_column("sequence_id", pa.array(base_sequence_id + bin_ids))
        yield batch.append_column("offset", pa.array(offsets))
