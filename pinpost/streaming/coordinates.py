"""Streaming jobs that validate incoming coordinate files and enrich their points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.csv_text import COMMAS, Dialect
from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.operators.cleaning import distinct_points, filter_to_box
from pinpost.operators.csv_lines import tally_files
from pinpost.operators.ordering import number_rows
from pinpost.plans.enrichment import JobFolder
from pinpost.plans.ingestion import coordinate_tables, sort_coordinate_lines
from pinpost.plans.lookups import Lookup, Wave
from pinpost.plans.together import run_concurrently
from pinpost.schemas import POINT, Schema
from pinpost.sources.chunk_files import SHARE_BEFORE, write_chunks
from pinpost.sources.known_points import KnownPointsIndex
from pinpost.sources.lines import number_lines
from pinpost.sources.sizes import fits_broadcast, materialize_for_size_estimate
from pinpost.sources.table import Table
from pinpost.streaming.pieces import Piece, start_foreach_batch

INGESTION_STATS: Schema = {
    "file_name": "string",
    "line_count": "bigint",
    "accepted": "bigint",
    "rejected": "bigint",
    "in_box": "bigint",
}


class FileIntake:
    """Ingests each CSV file once, storing its points, rejected lines and statistics (``tally``)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        box: Box = UNITED_KINGDOM,
        dialect: Dialect = COMMAS,
    ):
        self.folder = folder
        self.box = box
        self.dialect = dialect
        self.lines = coordinate_tables(spark, folder)
        self.tally = Table(spark, f"{folder}/tally", INGESTION_STATS)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on ``stream_lines`` output, read with the dialect's ``text_options``."""
        return start_foreach_batch(lines, self.folder, self.take_in, trigger_interval)

    def take_in(self, batch: Piece) -> DataFrame:
        """Ingest a micro-batch idempotently and return its accepted points."""
        if not self.tally.has(batch.load):
            lines = (
                batch.rows
                if "line_no" in batch.rows.columns
                else number_lines(batch.rows)
            )
            sort_coordinate_lines(lines, self.lines, batch.load, self.dialect)
            accepted = self.lines.accepted.read_load(batch.load)
            decoded = lines.withColumn("line", self.dialect.decoded(col("line")))
            self.tally.append(tally_files(decoded, accepted, self.box), batch.load)
        return self.lines.accepted.read_load(batch.load)


class StreamingEnrichment:
    """Enriches points that are not yet in the results table, as one chunk per micro-batch.

    The table tracks which batches are committed. ``known`` is a sorted index of its points, so a
    batch reads only the relevant pages. Using the index instead of Spark's state store lets
    duplicates be dropped before the shuffle. Rows from other writers are indexed incrementally
    by id.
    """

    def __init__(self, lookup: Lookup, job: JobFolder, box: Box = UNITED_KINGDOM):
        self.lookup, self.job, self.box = lookup, job, box
        self.known = KnownPointsIndex(job.spark, f"{job.location}/known/sorted")

    def start(
        self, coordinates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on a stream with ``lat`` and ``lon`` columns."""
        points = filter_to_box(coordinates, self.box).select("lat", "lon")
        return start_foreach_batch(
            points, self.job.location, self._enrich, trigger_interval
        )

    def start_from_files(
        self,
        lines: DataFrame,
        trigger_interval: str | None = None,
        dialect: Dialect = COMMAS,
    ) -> StreamingQuery:
        """Start a query on CSVs from ``stream_lines``, validating them into the job's ``input``."""
        loader = FileIntake(
            self.job.spark, f"{self.job.location}/input", self.box, dialect
        )

        def process_batch(batch: Piece) -> None:
            self._enrich(batch._replace(rows=loader.take_in(batch)))

        return start_foreach_batch(
            lines, self.job.location, process_batch, trigger_interval
        )

    def _enrich(self, batch: Piece) -> None:
        job = self.job
        if job.results.has(batch.load):
            return
        self._catch_up()
        points, count = number_rows(
            self._new_points(batch.rows), list(POINT), "point_no"
        )
        if not count:
            return
        points = points.withColumn("chunk_id", lit(batch.number).cast("bigint"))
        run_lookup = partial(
            self.lookup.answer, points, Wave(batch.load, count, point_count=count)
        )
        # Lookup results saved before a restart may not match the points just counted and sorted.
        is_replay = job.has_answers(batch.number)
        lookup_results = job.save_answers(batch.number, run_lookup)
        if not is_replay:
            lookup_results = lookup_results.withColumn(
                SHARE_BEFORE, col("point_no") / count
            )
        run_concurrently(
            job.spark,
            partial(job.log_errors, batch.number, lookup_results),
            partial(write_chunks, lookup_results, job.chunks),
        )
        job.results.add(
            lookup_results.withColumn("serial", col("point_no")), batch.load
        )
        if is_replay:
            self._remember(lookup_results)
        else:
            self._remember(points, sorted_count=count)

    def _catch_up(self) -> None:
        last_indexed_id = self.known.last_id()
        if self.job.results.last_id() > last_indexed_id:
            self._remember(self.job.results.read().filter(col("id") > last_indexed_id))

    def _remember(self, points: DataFrame, sorted_count: int | None = None) -> None:
        self.known.add(
            filter_to_box(points, self.box), self.job.results.last_id(), sorted_count
        )

    def _new_points(self, df: DataFrame) -> DataFrame:
        points = materialize_for_size_estimate(distinct_points(df, self.box), "piece")
        known_points = self.known.near(points)
        if fits_broadcast(points):
            # Broadcast a small batch to avoid shuffling the known points.
            known_points = known_points.join(
                broadcast(points), ["lat", "lon"], "left_semi"
            )
        return points.join(known_points.distinct(), ["lat", "lon"], "left_anti")
