"""Streaming file sources and micro-batch processing helpers."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinpost.schemas import LINES, Schema, to_ddl
from pinpost.sources.lines import CSV_FILES, is_archive, with_origin
from pinpost.sources.location import Location
from pinpost.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Split a backlog into several micro-batches so an interruption does not lose all progress.
MICRO_BATCH_BYTES = 256 * 2**30

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}


class Piece(NamedTuple):
    """One micro-batch. Its number and load name are stable across replays."""

    rows: DataFrame
    number: int
    load: str


def stream_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream the files under a path with a declared schema, passing ``options`` to the reader."""
    options = {"recursiveFileLookup": True, **options}
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": MICRO_BATCH_BYTES, **options}
    reader = (
        spark.readStream.format(file_format).schema(to_ddl(schema)).options(**options)
    )
    return reader.load(_to_stream_glob(Location(spark, path).must_exist()))


def stream_lines(
    spark: SparkSession, path: str, pattern: str = "*", **options
) -> DataFrame:
    """Stream lines from text files or an archive, never splitting a file across micro-batches.

    Text files have no line numbers; ``number_lines`` can add them to each batch. An archived file
    may span several part files, so all available parts are read in one batch.
    """
    source = Location(spark, path).must_exist()
    if is_archive(source):
        return (
            spark.readStream.schema(to_ddl(LINES))
            .options(**options)
            .parquet(_to_stream_glob(source))
        )
    text = stream_table(
        spark, path, {"value": "string"}, "text", pathGlobFilter=pattern, **options
    )
    return with_origin(text, source.parent if source.is_file() else source)


def stream_files(
    spark: SparkSession, path: str, pattern: str = CSV_FILES, **options
) -> DataFrame:
    """Stream the ``path`` of each new file, for jobs that inspect a file before parsing it."""
    files = stream_table(
        spark,
        path,
        _BINARY_FILE_SCHEMA,
        "binaryFile",
        pathGlobFilter=pattern,
        **options,
    )
    return files.select("path")


def start_foreach_batch(
    stream: DataFrame,
    folder: str | Location,
    handler: Callable[[Piece], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. A restart may replay the last one.

    By default, the query stops after processing all available data. With a ``trigger_interval``
    such as ``"1 minute"``, it keeps polling for new data.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(Piece(batch_df, batch_id, f"{query_id}-{batch_id}"))
        log.info("Piece %d is done in %s", batch_id, folder)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def _to_stream_glob(source: Location) -> str:
    """Convert a single file path to a glob, since Spark streams only from folders and globs."""
    return f"{source.parent}/{{{source.name}}}" if source.is_file() else str(source)
