"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from pinpost.operators.joins import lookup_join
from pinpost.sources.scratch import materialize
from pinpost.sources.sizes import estimate_size_bytes

BROADCAST_FILE_BYTES = 8 * 2**20

_VECTORS_PER_TASK = 32
_LAST_TASKS = 8
_MAX_COLLECTED_VALUES = 2**20


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast."""
    return estimate_size_bytes(table) <= BROADCAST_FILE_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's files are small; otherwise it is shuffled."""
    return broadcast(table) if is_broadcastable(table) else table


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    weigh_on: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a materialized table: broadcast if small, otherwise salted.

    ``weigh_on`` is an optional narrower projection of ``rows``, used to detect and salt hot keys.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), on, how)
    join_keys = [on] if isinstance(on, str) else on
    salt_cols = weigh_on and weigh_on.columns
    return lookup_join(rows, table, join_keys, how, salt_cols, weigh_on)


def block_nested_loop_search(
    queries: DataFrame,
    rows: DataFrame,
    on: list[str],
    block_fraction: Column,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search(queries, rows)`` blockwise, pairing each query with all rows sharing its key.

    Both sides are hash-partitioned into blocks on their ``row`` column, with each row occupying
    ``block_fraction`` of a block. Each pair of a key's blocks is one call, so even a hot key is
    distributed across tasks. Either table passed to ``search`` may be empty.
    """
    sides = {"query_block": queries, "row_block": rows}
    query_fractions, row_fractions = (
        side.select(*on, block_fraction.alias(name)) for name, side in sides.items()
    )
    by_key = query_fractions.unionByName(
        row_fractions, allowMissingColumns=True
    ).groupBy(*on)
    block_counts = by_key.agg(
        *(ceil(F.sum(name)).alias(name) for name in sides)
    ).dropna()
    block_counts = materialize(block_counts, "blocks")

    def group_by_block_pair(block_col: str, other_block_col: str) -> GroupedData:
        with_counts = skew_safe_join(sides[block_col], block_counts, on)
        with_blocks = with_counts.withColumn(
            block_col, pmod(xxhash64("row"), col(block_col))
        )
        with_blocks = with_blocks.withColumn(
            other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return with_blocks.toDF(*with_blocks.columns).groupBy(*on, *sides)

    return (
        group_by_block_pair(*sides)
        .cogroup(group_by_block_pair(*reversed(sides)))
        .applyInArrow(search, schema)
    )


def uniform(*columns: Column | str) -> Column:
    """A number between 0 and 1 that looks random, and that a repeated task draws again."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def array_literal(values: Iterable[float], kind: str) -> Column:
    """Build a numeric array from a single literal, which keeps long arrays cheap to plan."""
    return from_json(lit(str(list(values))), f"array<{kind}>")


def text_byte_length(text: Column | str) -> Column:
    """Return the length of the text in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def vector_to_batch(vector: np.ndarray, kind: type = np.float64) -> pa.RecordBatch:
    """Serialise a task's vector for ``sum_vectors`` or ``reduce_vectors``; ``kind`` must match."""
    return pa.record_batch({"vector": pa.array([vector.astype(kind).tobytes()])})


def sum_vectors(vectors: DataFrame, length: int, kind: type = np.float64) -> np.ndarray:
    """Sum the vectors from ``vector_to_batch``, one per task."""
    return reduce_vectors(vectors, np.add, length, kind)


def reduce_vectors(
    vectors: DataFrame,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    length: int,
    kind: type = np.float64,
) -> np.ndarray:
    """Tree-reduce one ``vector_to_batch`` row per task, starting from a zero vector.

    Only a few partial results are collected to the driver.
    """

    def reduce_buffers(buffers: Iterable[bytes]) -> np.ndarray:
        return reduce(
            merge,
            (np.frombuffer(buffer, kind) for buffer in buffers),
            np.zeros(length, kind),
        )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["vector"])
        yield vector_to_batch(reduce_buffers(buffers), kind)

    n_partitions = vectors.rdd.getNumPartitions()
    while n_partitions > max(1, min(_LAST_TASKS, _MAX_COLLECTED_VALUES // length)):
        n_partitions = math.ceil(n_partitions / _VECTORS_PER_TASK)
        repartitioned = vectors.withColumn(
            "task", spark_partition_id()
        ).repartitionById(n_partitions, "task")
        vectors = repartitioned.mapInArrow(reduce_partition, "vector binary")
    return reduce_buffers(row.vector for row in vectors.collect())
