"""Store a corpus's token ids in independently compressed shards, sorted by ascending ``doc_id``.

A store is a directory of Parquet files with one row per shard, so Spark can commit it safely on any
file system. Each shard holds whole documents and its own Re-Pair grammar as little-endian arrays:

``part``, ``start``                 the shard's partition id, and its token offset in that partition
``first_doc_id``, ``last_doc_id``   min and max document ids, for data skipping
``doc_ids``, ``doc_lengths``        the document ids in order, and their token counts
``n_ids``                           the total token count
``alphabet``                        the distinct token ids, 4 bytes each
``rules``, ``lengths``              each rule's two symbols, and its expanded length (4 bytes)
``sequence``                        the compressed symbols; see ``grammar.choose_symbol_dtype``
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    col,
    lit,
)

from pinpost.llm.batches import (
    SharedBroadcast,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from pinpost.llm.grammar import Grammar, compress, choose_symbol_dtype
from pinpost.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from pinpost.sources.location import Location

TOKENS_PER_SHARD = 1_000_000

_SHARD_SCHEMA = (
    "part int, start long, first_doc_id long, last_doc_id long, doc_ids array<long>,"
    " doc_lengths array<long>, n_ids long,"
    " alphabet binary, rules binary, lengths binary, sequence binary"
)
_GRAMMAR_COLUMNS = ("alphabet", "rules", "lengths", "sequence")
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_ROW_GROUP_BYTES = 8 * 2**20


def write_token_shards(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each (doc_id, text) row and publish the store, unless it already exists.

    A shard is flushed at about ``shard_ids`` tokens; a longer document produces a larger shard.
    A null or empty text is stored as just the EOS token. Document ids are integers. Null ids sort
    first, ties on id are broken by text, and duplicate rows are preserved. An empty input produces
    an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(
        partial(_encode_partition, SharedBroadcast(spark, encoder), shard_ids),
        _SHARD_SCHEMA,
    )
    # Rows are large, so the writer must check the row group size after every row.
    parquet_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
    }
    Location(spark, path).publish_once(shards.write.options(**parquet_options).parquet)


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only the matching shards are read and only those documents are decoded.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(Location(spark, path).pattern)
    # This aggregate is small: one row per write task.
    partition_sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    offsets = broadcast(
        partition_sizes.select("part", partition_offset.alias("before"))
    )
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        overlaps_id_range = (col("last_doc_id") >= array_min(requested_ids)) & (
            col("first_doc_id") <= array_max(requested_ids)
        )
        shards = shards.filter(
            overlaps_id_range & arrays_overlap("doc_ids", requested_ids)
        )
    shards_with_offsets = shards.join(offsets, "part").withColumn(
        "start", col("start") + col("before")
    )
    return shards_with_offsets.mapInArrow(
        partial(_decode_shards, doc_ids and set(doc_ids)), _DOCUMENT_SCHEMA
    )


def _encode_partition(
    encoder: SharedBroadcast, shard_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start, buffer = 0, []
    # Text averages about four bytes per token, so each slice is one shard's worth or slightly less.
    for batch in slice_batches(batches, "text", 4 * shard_ids):
        token_ids, offsets = encoder.value.encode(batch["text"])
        buffer.append((batch["doc_id"], np.diff(offsets), token_ids))
        if (
            num_tokens := sum(len(token_ids) for _, _, token_ids in buffer)
        ) >= shard_ids:
            yield _build_shard(start, *zip(*buffer))
            start, buffer = start + num_tokens, []
    if buffer:
        yield _build_shard(start, *zip(*buffer))


def _build_shard(
    start: int,
    doc_ids: Sequence[pa.Array],
    lengths: Sequence[np.ndarray],
    token_ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays(doc_ids)
    lengths = np.concatenate(lengths)
    grammar = compress(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start": [start],
            "first_doc_id": pa.array([pc.min(doc_ids)]),
            "last_doc_id": pa.array([pc.max(doc_ids)]),
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": [lengths],
            "n_ids": [int(lengths.sum())],
            **{name: [getattr(grammar, name).tobytes()] for name in _GRAMMAR_COLUMNS},
        }
    )


def _decode_shards(
    wanted: set[int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
    ):
        grammar = _deserialise_grammar(
            {name: shard[name][0].as_buffer() for name in _GRAMMAR_COLUMNS}
        )
        doc_ids, lengths = (
            shard["doc_ids"][0].values,
            shard["doc_lengths"][0].values.to_numpy(),
        )
        offsets = lengths_to_offsets(lengths)
        if wanted is None:
            indices, token_ids = np.arange(len(lengths)), to_binary_array(
                grammar.decode(), offsets
            )
        else:
            indices = np.flatnonzero(
                [doc_id in wanted for doc_id in doc_ids.to_pylist()]
            )
            token_ids = [
                grammar.decode(offsets[i], offsets[i + 1]).tobytes() for i in indices
            ]
        start = shard["start"][0].as_py() + offsets[indices]
        columns = {
            "doc_id": doc_ids.take(indices),
            "start": start,
            "n_tokens": lengths[indices],
        }
        yield pa.record_batch({**columns, "ids": token_ids})


def _deserialise_grammar(buffers: Mapping[str, pa.Buffer]) -> Grammar:
    alphabet = np.frombuffer(buffers["alphabet"], TOKEN_ID_DTYPE)
    symbol_dtype = choose_symbol_dtype(len(alphabet))
    rules = np.frombuffer(buffers["rules"], symbol_dtype).reshape(-1, 2)
    lengths = np.frombuffer(buffers["lengths"], TOKEN_ID_DTYPE)
    return Grammar(
        alphabet, rules, lengths, np.frombuffer(buffers["sequence"], symbol_dtype)
    )
