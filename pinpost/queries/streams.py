"""Streaming queries that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.plans.enrichment import JobFolder
from pinpost.plans.lookups import gazetteer_lookup
from pinpost.queries.tables import table, table_path, read_table_stream
from pinpost.schemas import ENRICHED
from pinpost.sources.scratch import new_scratch_path
from pinpost.streaming.coordinates import FileIntake, StreamingEnrichment
from pinpost.streaming.errors import ErrorCounts
from pinpost.streaming.monitors import (
    HealthMonitor,
    Monitor,
    OutageMonitor,
    RecoveryMonitor,
)
from pinpost.streaming.pieces import stream_lines
from pinpost.streaming.results import BestResults, TopPostcodes


def incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw coordinates in micro-batches and return the results table."""
    job = JobFolder(spark, new_scratch_path(spark, "enrichment"))
    enrichment = StreamingEnrichment(
        gazetteer_lookup(table(spark, data_dir, "gazetteer")), job
    )
    enrichment.start(
        read_table_stream(spark, data_dir, "coords_raw")
    ).awaitTermination()
    return job.results.read().select(*ENRICHED)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input CSV files and return the count of valid lines per file."""
    loader = FileIntake(spark, new_scratch_path(spark, "intake"))
    loader.start(
        stream_lines(spark, table_path(data_dir, "coord_lines"))
    ).awaitTermination()
    return loader.tally.read()


def stream_top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored results and return the ten most common postcodes."""
    top_postcodes = TopPostcodes(spark, new_scratch_path(spark, "top-postcodes"))
    top_postcodes.start(
        read_table_stream(spark, data_dir, "stored_postcodes")
    ).awaitTermination()
    return top_postcodes.report.read()


def stream_upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of new results and return the best result for each point."""
    best_results = BestResults(spark, new_scratch_path(spark, "best-results"))
    best_results.start(
        read_table_stream(spark, data_dir, "enriched_rows")
    ).awaitTermination()
    return best_results.read()


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the error logs and return entry counts by hour and error kind."""
    error_counts = ErrorCounts(spark, new_scratch_path(spark, "error-counts"))
    error_counts.start(
        stream_lines(spark, table_path(data_dir, "error_lines"))
    ).awaitTermination()
    return error_counts.counts.read()


def _run_monitor(monitor: Monitor, data_dir: str) -> DataFrame:
    monitor.start(
        read_table_stream(monitor.spark, data_dir, "lookup_replies")
    ).awaitTermination()
    return monitor.findings.read()


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup replies and return the failure rate per five-minute window."""
    return _run_monitor(
        HealthMonitor(spark, new_scratch_path(spark, "health")), data_dir
    )


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup replies and return each run's outages (streaks of ten or more failures)."""
    return _run_monitor(
        OutageMonitor(spark, new_scratch_path(spark, "outages")), data_dir
    )


def stream_unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup replies and return failures with no successful retry within a minute."""
    return _run_monitor(
        RecoveryMonitor(spark, new_scratch_path(spark, "alerts")), data_dir
    )
