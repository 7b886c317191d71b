"""Split points into chunks for checkpointing and restart, and into batches for bulk requests."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, struct, to_json

from pinpost.operators.ordering import number_rows

# Target number of chunks per input, and the number of points the service accepts per request.
CHUNK_COUNT = 500
BATCH_SIZE = 100


class ChunkedPoints(NamedTuple):
    """Points with ``point_no`` and ``chunk_id``, their total count, and a full chunk's size."""

    points: DataFrame
    point_count: int
    chunk_size: int


def assign_chunks(
    points: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    chunk_count: int = CHUNK_COUNT,
    min_chunk_size: int = 1,
) -> ChunkedPoints:
    """Number the points from 0 and split them into consecutive chunks of equal size.

    The size is rounded down, so the remainder forms extra chunks and only the last can be partial.
    The number of chunks is always less than twice ``chunk_count``.
    """
    if min(chunk_count, min_chunk_size) < 1:
        raise ValueError("The number of chunks and their least size must be positive")
    numbered_df, total = number_rows(points, order_by, "point_no")
    size = compute_chunk_size(total, chunk_count, min_chunk_size)
    return ChunkedPoints(
        numbered_df.withColumn("chunk_id", expr(f"point_no div {size}")), total, size
    )


def compute_chunk_size(point_count: int, chunk_count: int, min_chunk_size: int) -> int:
    return max(min_chunk_size, point_count // chunk_count)


def assign_batches(
    points: DataFrame, chunk_size: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no``, numbered from 0 within each chunk, without a shuffle."""
    if batch_size < 1:
        raise ValueError("The size of a batch must be positive")
    return points.withColumn(
        "batch_no", expr(f"(point_no % {chunk_size}) div {batch_size}")
    )


def chunk_manifest(points: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return each chunk's point count, ``row_id`` range and number of bulk requests."""
    return points.groupBy("chunk_id").agg(
        count("*").alias("point_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        expr(f"(count(*) + {batch_size - 1}) div {batch_size}").alias("request_count"),
    )


def build_bulk_requests(
    points: DataFrame, chunk_size: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch, with its ordered points as an array and as a JSON request body."""
    sorted_points = expr("sort_array(collect_list(struct(point_no, lat, lon)))")
    batches = assign_batches(points, chunk_size, batch_size).groupBy(
        "chunk_id", "batch_no"
    )
    requests_df = batches.agg(sorted_points.alias("members")).selectExpr(
        "chunk_id",
        "batch_no",
        "members[0].point_no AS first_point_no",
        "size(members) AS point_count",
        "transform(members, m -> struct(m.lat AS latitude, m.lon AS longitude)) AS geolocations",
    )
    return requests_df.withColumn("payload", to_json(struct("geolocations")))


def find_pending_chunks(
    chunks: DataFrame, commits: DataFrame, sinks: Sequence[str]
) -> DataFrame:
    """Return the uncommitted ``chunk_id`` and ``sink`` pairs, including gaps between commits."""
    expected_df = chunks.select("chunk_id", explode(lit(list(sinks))).alias("sink"))
    return expected_df.join(
        commits.select("chunk_id", "sink").distinct(), ["chunk_id", "sink"], "anti"
    )
