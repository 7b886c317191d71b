"""Retry job: reprocess the unresolved lookup failures in the error logs."""

import hashlib
import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from pinpost.functions.outcomes import HTTP_OK, MATCH, MISS, UNEXPECTED_ERROR
from pinpost.operators.chunking import assign_chunks
from pinpost.operators.merging import open_failures
from pinpost.operators.ordering import number_rows
from pinpost.plans.enrichment import JobFolder
from pinpost.plans.ingestion import ingest_error_log
from pinpost.plans.lookups import Lookup, Wave
from pinpost.schemas import GAZETTEER, POINT
from pinpost.sources.scratch import scratch_scope


@scratch_scope()
def retry_failures(logs: str, lookup: Lookup, job: JobFolder) -> DataFrame:
    """Retry the unresolved failures in the error logs and write to the job's results store.

    Returns each point with its ``attempts``, ``outcome`` (matched, missed or failed) and postcode.
    Points still without a postcode are logged in the job directory, and malformed log lines go to
    ``input/quarantine``. Failed points are not stored, so the next run retries only those. After
    an interruption, the next run only completes the interrupted one, from its checkpointed results.
    """
    job_id = hashlib.sha256(str(job.location).encode()).hexdigest()[:16]
    run_no = next(i for i in itertools.count() if not job.results.has(f"{job_id}-{i}"))
    load_id = f"{job_id}-{run_no}"

    def run_lookup() -> DataFrame:
        entries_df = ingest_error_log(
            job.spark, logs, f"{job.location}/input"
        ).accepted.read()
        pending = assign_chunks(
            open_failures(entries_df, job.results.snapshot()), list(POINT), 1
        )
        return lookup.answer(pending.points, Wave(load_id, pending.chunk_size))

    results_df = job.save_answers(run_no, run_lookup)
    is_http_ok = col("estado_api").eqNullSafe(HTTP_OK)
    label = col("descripcion_estado")
    # A reply with a non-OK status must not be logged as a miss, or it would never be retried.
    status_error = concat(lit(f"{UNEXPECTED_ERROR.message}status "), "estado_api")
    error = when(is_http_ok, MISS.message).when(label == MISS.label, status_error)
    unmatched_df = results_df.filter("postcode IS NULL")
    job.log_errors(
        run_no, unmatched_df.withColumn("error", error.otherwise(col("error")))
    )
    job.results.add(
        number_rows(results_df.filter(is_http_ok), [], "serial").rows, load_id
    )

    outcome = when(label == MATCH.label, "matched").when(is_http_ok, "missed")
    classified_df = results_df.withColumn("outcome", outcome.otherwise("failed"))
    return classified_df.select(*POINT, "attempts", "outcome", *GAZETTEER)
