"""Postcode lookup strategies. Each returns one result row per point."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, when

from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.functions.outcomes import MAX_ATTEMPTS, MATCH, MISS
from pinpost.operators.chunking import BATCH_SIZE, assign_batches, build_bulk_requests
from pinpost.operators.nearest import RADIUS_M, PostcodeIndex
from pinpost.operators.replies import (
    resolve_bulk_replies,
    resolve_single_replies,
    with_final_results,
)
from pinpost.schemas import ENRICHED, GAZETTEER, Schema
from pinpost.sources.service import PostcodeService

LOOKUP_RESULT_SCHEMA: Schema = {
    "point_no": "bigint",
    "chunk_id": "bigint",
    "batch_no": "bigint",
    **ENRICHED,
    "error": "string",
    "fetched_at": "timestamp",
    "attempts": "int",
}

# Checkpoint interval for live lookups, which bounds the work lost to an interruption.
SEGMENT_SECONDS = 600


class Wave(NamedTuple):
    """A group of points checkpointed together, under a ``name`` that is stable across restarts."""

    name: str
    chunk_size: int
    point_count: int | None = None


@dataclass(frozen=True)
class Lookup:
    """``answer(points, wave)`` maps numbered, distinct points to ``LOOKUP_RESULT_SCHEMA`` rows.

    Some lookups cost the same regardless of input size. With ``all_at_once`` set, the job passes
    all pending points in a single call and partitions the results by wave on write.
    """

    answer: Callable[[DataFrame, Wave], DataFrame]
    all_at_once: bool = False


def gazetteer_lookup(
    gazetteer: DataFrame,
    radius_m: float = RADIUS_M,
    box: Box = UNITED_KINGDOM,
    waves: int = 1,
) -> Lookup:
    """Build a nearest-postcode lookup over a local gazetteer. It may find no match but never fails.

    Every search scans the full gazetteer. Pass the job's number of ``waves`` to look them all up
    in a single search.
    """
    index = PostcodeIndex(
        gazetteer.select(*GAZETTEER), radius_m, box=box, reused=True, spread=waves
    )

    def run_lookup(points: DataFrame, wave: Wave) -> DataFrame:
        is_miss = col("postcode").isNull()
        # Key on point_no, since keying on the float coordinates would add another sort.
        return index.with_nearest(points, ["point_no"], wave.point_count).withColumns(
            {
                "estado_api": lit(MATCH.status).cast("bigint"),
                "descripcion_estado": when(is_miss, MISS.label).otherwise(MATCH.label),
                "error": when(is_miss, MISS.message),
                "fetched_at": current_timestamp(),
                "attempts": lit(1),
            }
        )

    return Lookup(run_lookup, all_at_once=waves > 1)


def service_lookup(
    service: PostcodeService, portion_seconds: float = SEGMENT_SECONDS
) -> Lookup:
    """Build a live lookup that sends one request per point and checkpoints replies by segment."""

    def run_lookup(points: DataFrame, wave: Wave) -> DataFrame:
        segments = _split_into_segments(
            points, wave, 1, service.policy.requests_per_second * portion_seconds
        )
        replies = reduce(
            DataFrame.union, [service.ask(df, load_id) for df, load_id in segments]
        )
        return with_final_results(
            points, resolve_single_replies(replies, service.policy.attempts)
        )

    return Lookup(run_lookup)


def bulk_service_lookup(
    service: PostcodeService,
    batch_size: int = BATCH_SIZE,
    portion_seconds: float = SEGMENT_SECONDS,
) -> Lookup:
    """Build a live lookup that sends one request per batch in a chunk, checkpointing by segment."""

    def run_lookup(points: DataFrame, wave: Wave) -> DataFrame:
        max_requests = service.policy.requests_per_second * portion_seconds
        reply_dfs = [
            service.ask_in_bulk(
                build_bulk_requests(df, wave.chunk_size, batch_size), load_id
            )
            for df, load_id in _split_into_segments(
                points, wave, batch_size, max_requests
            )
        ]
        resolved_df = resolve_bulk_replies(
            reduce(DataFrame.union, reply_dfs), service.policy.attempts
        )
        return with_final_results(
            assign_batches(points, wave.chunk_size, batch_size), resolved_df
        )

    return Lookup(run_lookup)


def recorded_lookup(replies: DataFrame, attempts: int = MAX_ATTEMPTS) -> Lookup:
    """Build a lookup that replays each point's recorded single-point replies in order."""
    resolved_df = resolve_single_replies(replies, attempts)
    return Lookup(
        lambda points, wave: with_final_results(points, resolved_df), all_at_once=True
    )


def recorded_bulk_lookup(
    replies: DataFrame, attempts: int = MAX_ATTEMPTS, batch_size: int = BATCH_SIZE
) -> Lookup:
    """Build a dry-run bulk lookup that assigns each point a ``batch_no`` and a recorded result.

    The recorded requests were batched differently, so replies are matched by point, not by batch.
    """
    resolved_df = resolve_bulk_replies(replies, attempts)

    def run_lookup(points: DataFrame, wave: Wave) -> DataFrame:
        return with_final_results(
            assign_batches(points, wave.chunk_size, batch_size), resolved_df
        )

    return Lookup(run_lookup, all_at_once=True)


def _split_into_segments(
    points: DataFrame, wave: Wave, batch_size: int, max_requests: float
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the points and load ID of each segment of up to ``max_requests`` whole requests."""
    size = wave.chunk_size
    batches_per_chunk = -(-wave.chunk_size // batch_size)
    request_no = f"(point_no div {size}) * {batches_per_chunk} + (point_no % {size}) div {batch_size}"
    segment_col = expr(f"({request_no}) div {max(1, int(max_requests))}")
    first, last = points.agg(F.min(segment_col), F.max(segment_col)).first()
    for segment_no in range(first or 0, (last or 0) + 1):
        yield points.filter(segment_col == segment_no), f"{wave.name}-{segment_no}"
