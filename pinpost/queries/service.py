"""Queries that extract postcode data and audit the postcode service from its recorded replies."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import audits, directory, replies
from pinpost.operators.nearest import PostcodeIndex
from pinpost.queries.tables import read_postcode_positions, table
from pinpost.schemas import GAZETTEER
from pinpost.sources.scratch import new_scratch_path
from pinpost.sources.table import Table


def _load_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lookup_replies")


def classify_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each single-point reply into a result row with a status code and label."""
    return replies.classify_replies(_load_replies(spark, data_dir))


def flatten_bulk_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bulk replies to one result row per requested point, including failed requests."""
    return replies.flatten_bulk_replies(table(spark, data_dir, "bulk_replies"))


def requeue_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points from failed bulk requests that no other request resolved."""
    return replies.unanswered_bulk_points(table(spark, data_dir, "bulk_replies"))


def harvest_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a gazetteer built from all candidate postcodes in the replies, and return it."""
    output_table = Table(
        spark,
        new_scratch_path(spark, "gazetteer"),
        {**GAZETTEER, "sightings": "bigint"},
    )
    return output_table.append(
        directory.build_gazetteer_from_replies(_load_replies(spark, data_dir))
    )


def directory_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes from the service that are missing or different in the local gazetteer."""
    service_gazetteer = directory.build_gazetteer_from_replies(
        _load_replies(spark, data_dir)
    )
    return directory.directory_differences(
        service_gazetteer, table(spark, data_dir, "gazetteer")
    )


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the service and the local gazetteer return the same postcode."""
    index = PostcodeIndex(read_postcode_positions(spark, data_dir))
    return directory.provider_agreement(_load_replies(spark, data_dir), index)


def request_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each client run against the rate limit of 15 requests per second."""
    return audits.request_rate_audit(_load_replies(spark, data_dir))


def retry_wait_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each throttled request respected the required retry delay."""
    return audits.retry_wait_audit(_load_replies(spark, data_dir))


def retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points resolved by each successive attempt, until none remain to retry."""
    return audits.retry_outcomes_by_attempt(_load_replies(spark, data_dir))
