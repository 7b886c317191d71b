"""Enrichment job: clean the points, look up postcodes, and write results and errors by chunk.

The job directory holds all the state needed to resume after a restart::

    input/      validated input and quarantined lines
    plan/       ordered points, fixed by the first run
    lookups/    lookup results, checkpointed before any sink write to avoid repeating lookups
    chunks/     chunk_<number>.csv
    errors/     error log
    commits/    committed chunks per sink
    results/    default results table

Points are split into chunks in input order, and the chunks are processed in a fixed number of
groups called waves. While one wave is written to the sinks, the next is looked up. Writes are
atomic and idempotent per wave, so an interruption never duplicates rows, even between a write and
its commit. The plan and lookup results are each written once, to a staging path, then renamed.
"""

import json
import logging
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from pinpost.functions.csv_text import COMMAS, Dialect
from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.operators.chunking import (
    CHUNK_COUNT,
    compute_chunk_size,
    find_pending_chunks,
)
from pinpost.operators.cleaning import filter_to_box
from pinpost.operators.ordering import RowNumbering, add_monotonic_id
from pinpost.operators.replies import error_entries
from pinpost.plans.ingestion import ingest_coordinates
from pinpost.plans.lookups import LOOKUP_RESULT_SCHEMA, Lookup, Wave
from pinpost.plans.together import run_concurrently
from pinpost.schemas import CHUNK_COMMITS, POINT, Schema
from pinpost.sources.chunk_files import SHARE_BEFORE, write_chunks
from pinpost.sources.error_log import ErrorLog
from pinpost.sources.lines import listing_digest
from pinpost.sources.location import Location, generate_unique_name
from pinpost.sources.results import ResultsStore, ResultsTable
from pinpost.sources.scratch import scratch_scope
from pinpost.sources.table import Table, read_folders

log = logging.getLogger(__name__)

CSV_SINK = "csv"
TABLE_SINK = "db"
SINKS = (CSV_SINK, TABLE_SINK)

# Commits per job, regardless of input size. An interruption loses at most one wave's live lookups.
WAVE_COUNT = 4

_PLAN_FILE = "_plan.json"
_PLANNED_POINT_SCHEMA: Schema = {"place": "bigint", **POINT}

# Maps each sink name to its chunk IDs.
ChunksBySink = Mapping[str, Sequence[int]]


class JobFolder:
    """Output directory of a batch or streaming enrichment job."""

    def __init__(
        self, spark: SparkSession, path: str, results: ResultsStore | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.plan = self.location / "plan"
        self.chunks = self.location / "chunks"
        self.errors = ErrorLog(spark, self.location / "errors")
        self.commits = Table(spark, self.location / "commits", CHUNK_COMMITS)
        self.results = results or ResultsTable(spark, self.location / "results")
        self._lookups = self.location / "lookups"

    def answers(self) -> DataFrame:
        """Read all checkpointed lookup results, including error messages and attempt counts."""
        wave_dirs = (self._lookups / name for name in self._lookups.names())
        return read_folders(self.spark, wave_dirs, LOOKUP_RESULT_SCHEMA)

    def save_answers(self, wave: int, run_lookup: Callable[[], DataFrame]) -> DataFrame:
        """Return a wave's checkpointed results, running the lookup and saving them if absent."""
        wave_dir = self._answers_of(wave)
        wave_dir.publish_once(
            lambda staging_path: _select_lookup_columns(run_lookup()).write.parquet(
                staging_path
            )
        )
        return read_folders(self.spark, [wave_dir], LOOKUP_RESULT_SCHEMA)

    def has_answers(self, wave: int) -> bool:
        return self._answers_of(wave).exists()

    def save_waves(
        self, waves: Iterable[int], answers: DataFrame, wave_col: Column
    ) -> None:
        """Checkpoint the lookup results of several waves in a single partitioned write."""
        staging_dir = self._lookups.new_draft()
        results_df = _select_lookup_columns(answers).withColumn("wave", wave_col)
        results_df.write.partitionBy("wave").parquet(str(staging_dir))
        for wave in waves:
            (staging_dir / f"wave={wave}").make_folder().move_to(self._answers_of(wave))

    def log_errors(self, wave: int, answers: DataFrame) -> None:
        """Append a wave's misses and failures to the error log. Idempotent per wave."""
        self.errors.append(error_entries(answers), f"wave-{wave}")

    def _answers_of(self, wave: int) -> Location:
        return self._lookups / f"wave-{wave}"


def _select_lookup_columns(answers: DataFrame) -> DataFrame:
    return answers.select(
        *(name for name in LOOKUP_RESULT_SCHEMA if name in answers.columns)
    )


@dataclass(frozen=True)
class Chunking:
    """Settings for splitting points into about ``count`` chunks, committed in ``waves`` groups."""

    count: int = CHUNK_COUNT
    min_size: int = 1
    waves: int = WAVE_COUNT

    def __post_init__(self) -> None:
        if min(self.count, self.min_size, self.waves) < 1:
            raise ValueError(
                f"The chunks, their least size and the waves must be positive: {self}"
            )


@dataclass(frozen=True)
class _ChunkPlan:
    """Chunk layout fixed by the first run. Restarts reuse it regardless of their configuration."""

    job_id: str
    origin: str | None
    starts: Sequence[int]
    chunk_size: int
    chunks_per_wave: int

    @property
    def point_count(self) -> int:
        return RowNumbering(self.starts).total

    def chunks(self, spark: SparkSession) -> DataFrame:
        chunk_count = -(-self.point_count // self.chunk_size)
        return spark.range(0, chunk_count, numPartitions=1).toDF("chunk_id")

    def points(self, planned_df: DataFrame, *owed: ChunksBySink) -> DataFrame:
        """Return the numbered points in chunks pending for any sink, pruning unrelated files."""
        chunk_ids = _all_pending_chunk_ids(*owed)
        numbering = RowNumbering(self.starts)
        size = self.chunk_size
        start, end = (
            numbering.place_of(i * size) for i in (chunk_ids[0], chunk_ids[-1] + 1)
        )
        points = planned_df.filter(col("place").between(start, end - 1))
        points = points.select(numbering.number("place").alias("point_no"), *POINT)
        chunked_df = points.selectExpr(
            "point_no", f"point_no div {size} AS chunk_id", *POINT
        )
        return chunked_df.filter(_in_chunks(chunk_ids))

    def count_in(self, chunk_ids: Sequence[int]) -> int:
        """Count the points in the given chunks. Only the job's last chunk may be partial."""
        size, total = self.chunk_size, self.point_count
        return sum(min(size, total - chunk_id * size) for chunk_id in chunk_ids)

    def share_before(self, chunk_ids: Sequence[int]) -> Column:
        """Return the fraction of points preceding each point within the sorted ``chunk_ids``."""
        size = self.chunk_size
        offsets = (
            f"{size * bisect_left(chunk_ids, i)}L" for i in range(chunk_ids[-1] + 1)
        )
        offset = expr(f"array({', '.join(offsets)})")[col("chunk_id").cast("int")]
        return (offset + col("point_no") % size) / self.count_in(chunk_ids)

    def name_of(self, wave: int) -> str:
        return f"{self.job_id}-{wave}"

    def wave(self, number: int, *owed: ChunksBySink) -> Wave:
        return Wave(
            self.name_of(number),
            self.chunk_size,
            self.count_in(_all_pending_chunk_ids(*owed)),
        )


def enrich_files(
    source: str,
    lookup: Lookup,
    job: JobFolder,
    box: Box = UNITED_KINGDOM,
    chunking: Chunking | None = None,
    dialect: Dialect = COMMAS,
) -> ChunksBySink:
    """Enrich coordinate CSV files like ``enrich_points``. Invalid lines go to ``input/quarantine``.

    A restart rereads the files only if they have been modified since the first run.
    """

    def load_points() -> DataFrame:
        ingested = ingest_coordinates(
            job.spark, source, f"{job.location}/input", dialect
        )
        first_seen = F.min(struct("file_name", "line_no")).alias("first_seen")
        deduped_df = (
            filter_to_box(ingested.accepted.read(), box).groupBy(*POINT).agg(first_seen)
        )
        return deduped_df.select("first_seen", *POINT)

    input_signature = f"{listing_digest(job.spark, source)} in {box} as {dialect}"
    return _process_pending_chunks(
        _load_or_create_plan(load_points, input_signature, job, chunking or Chunking()),
        lookup,
        job,
    )


def enrich_points(
    points: DataFrame, lookup: Lookup, job: JobFolder, chunking: Chunking | None = None
) -> ChunksBySink:
    """Enrich distinct points, skipping committed chunks, and return the new chunk IDs per sink.

    Points are ordered by their columns, such as ``row_id``, ``lat``, ``lon``, before chunking.
    Restarting with different points raises ``ValueError``, as the committed chunks would not match.
    """
    plan = _load_or_create_plan(lambda: points, None, job, chunking or Chunking())
    return _process_pending_chunks(plan, lookup, job)


def per_sink(rows: DataFrame, chunks: ChunksBySink) -> DataFrame:
    """Explode each row into one row per ``sink`` that lists its chunk ID."""
    sinks = array(
        *(when(_in_chunks(chunk_ids), sink) for sink, chunk_ids in chunks.items())
    )
    return rows.withColumn("sink", explode(sinks)).filter("sink IS NOT NULL")


def _load_or_create_plan(
    points: Callable[[], DataFrame],
    input_signature: str | None,
    job: JobFolder,
    chunking: Chunking,
) -> _ChunkPlan:
    """Load or create the plan. Restarts validate the points unless ``input_signature`` matches."""

    @scratch_scope()
    def write_plan(staging_path: str) -> None:
        df = points()
        add_monotonic_id(df, df.columns, "place").select(
            *_PLANNED_POINT_SCHEMA
        ).write.parquet(staging_path)
        numbering = RowNumbering.of(
            read_folders(job.spark, [staging_path], _PLANNED_POINT_SCHEMA), "place"
        )
        size = compute_chunk_size(numbering.total, chunking.count, chunking.min_size)
        chunks_per_wave = max(
            1, math.ceil(math.ceil(numbering.total / size) / chunking.waves)
        )
        plan = _ChunkPlan(
            generate_unique_name(),
            input_signature,
            numbering.starts,
            size,
            chunks_per_wave,
        )
        (Location(job.spark, staging_path) / _PLAN_FILE).write_text(
            json.dumps(asdict(plan))
        )

    is_restart = job.plan.exists()
    job.plan.publish_once(write_plan)
    plan = _ChunkPlan(**json.loads((job.plan / _PLAN_FILE).read_text()))
    needs_validation = is_restart and (
        input_signature is None or input_signature != plan.origin
    )
    if needs_validation and _fingerprint(points()) != _fingerprint(
        _read_planned_points(job)
    ):
        raise ValueError(
            f"{job.location} belongs to a job over other points; use a new folder"
        )
    return plan


def _read_planned_points(job: JobFolder) -> DataFrame:
    return read_folders(job.spark, [job.plan], _PLANNED_POINT_SCHEMA)


def _fingerprint(points: DataFrame) -> tuple:
    return tuple(points.agg(F.count("*"), bit_xor(xxhash64("lat", "lon"))).first())


@scratch_scope()
def _process_pending_chunks(
    plan: _ChunkPlan, lookup: Lookup, job: JobFolder
) -> ChunksBySink:
    waves = _pending_chunks_by_wave(job, plan)
    log.info("%d points in all; waves to go: %d", plan.point_count, len(waves))
    points = _read_planned_points(job)
    lookup_waves = {
        wave: pending for wave, pending in waves.items() if not job.has_answers(wave)
    }
    if lookup_waves and lookup.all_at_once:
        combined_wave = plan.wave(min(lookup_waves), *lookup_waves.values())
        results_df = lookup.answer(
            plan.points(points, *lookup_waves.values()), combined_wave
        )
        job.save_waves(
            lookup_waves, results_df, expr(f"chunk_id div {plan.chunks_per_wave}")
        )
    write_tasks = []
    for wave, pending in waves.items():
        lookup_task = partial(_look_up_wave, points, lookup, job, plan, wave, pending)
        *_, results_df = run_concurrently(job.spark, *write_tasks, lookup_task)
        write_tasks = [partial(_store_wave, results_df, job, plan, wave, pending)]
    run_concurrently(job.spark, *write_tasks)
    return {
        sink: [chunk_id for pending in waves.values() for chunk_id in pending[sink]]
        for sink in SINKS
    }


def _all_pending_chunk_ids(*owed: ChunksBySink) -> list[int]:
    return sorted(
        {chunk_id for by_sink in owed for ids in by_sink.values() for chunk_id in ids}
    )


def _in_chunks(chunk_ids: Sequence[int]) -> Column:
    if not chunk_ids:
        return lit(False)
    # The range predicate lets Parquet skip other waves' files; a long IN list alone would not.
    range_filter = f"chunk_id BETWEEN {min(chunk_ids)} AND {max(chunk_ids)}"
    if len(chunk_ids) > max(chunk_ids) - min(chunk_ids):
        return expr(range_filter)
    return expr(f"{range_filter} AND chunk_id IN ({', '.join(map(str, chunk_ids))})")


def _pending_chunks_by_wave(
    job: JobFolder, plan: _ChunkPlan
) -> dict[int, ChunksBySink]:
    """Collect pending chunk IDs by wave and sink. The count is bounded by config, not data size."""
    pending_df = find_pending_chunks(plan.chunks(job.spark), job.commits.read(), SINKS)
    waves: dict[int, dict[str, list[int]]] = defaultdict(
        lambda: {sink: [] for sink in SINKS}
    )
    for chunk_id, sink in sorted(pending_df.collect()):
        waves[chunk_id // plan.chunks_per_wave][sink].append(chunk_id)
    return dict(waves)


@scratch_scope()
def _look_up_wave(
    points: DataFrame,
    lookup: Lookup,
    job: JobFolder,
    plan: _ChunkPlan,
    wave: int,
    owed: ChunksBySink,
) -> DataFrame:
    wave_spec = plan.wave(wave, owed)
    return job.save_answers(
        wave, lambda: lookup.answer(plan.points(points, owed), wave_spec)
    )


@scratch_scope()
def _store_wave(
    answers: DataFrame, job: JobFolder, plan: _ChunkPlan, wave: int, owed: ChunksBySink
) -> None:
    csv_chunks = owed[CSV_SINK]
    table_chunks = owed[TABLE_SINK]
    write_tasks = []
    # Errors are logged before any commit, so chunks committed to either sink are already logged.
    if unlogged := sorted(set(csv_chunks) & set(table_chunks)):
        write_tasks.append(
            partial(job.log_errors, wave, answers.filter(_in_chunks(unlogged)))
        )
    if csv_chunks:
        fraction = plan.share_before(csv_chunks)
        sink_df = answers.filter(_in_chunks(csv_chunks)).withColumn(
            SHARE_BEFORE, fraction
        )
        write_tasks.append(partial(write_chunks, sink_df, job.chunks))
    if table_chunks:
        serial = col("point_no") - table_chunks[0] * plan.chunk_size
        sink_df = answers.filter(_in_chunks(table_chunks)).withColumn("serial", serial)
        write_tasks.append(partial(job.results.add, sink_df, plan.name_of(wave)))
    run_concurrently(job.spark, *write_tasks)

    commits_df = per_sink(plan.chunks(job.spark), owed)
    job.commits.append(commits_df.withColumn("committed_at", current_timestamp()))
    for sink, chunk_ids in owed.items():
        log.info("Wave %d: %d chunks written to %s", wave, len(chunk_ids), sink)
