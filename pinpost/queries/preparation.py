"""Queries for cleaning, reshaping, sampling and chunking."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import chunking, cleaning
from pinpost.plans.enrichment import SINKS
from pinpost.queries.tables import table, read_raw_table
from pinpost.schemas import ENRICHED

# Schema expected by a downstream consumer of the new results. Casts are applied before renames.
CONSUMER_TYPES = {
    "lat": "decimal(9,6)",
    "lon": "decimal(9,6)",
    "estado_api": "string",
    "fetched_at": "date",
}
CONSUMER_NAMES = {
    "result_lat": "lat",
    "result_lon": "lon",
    "lat": "latitude",
    "lon": "longitude",
    "fetched_at": "fetched_on",
    "altitude": "height",
}


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, in-bounds points for lookup, deduplicated to their first occurrence."""
    return (
        table(spark, data_dir, "coords_raw")
        .transform(cleaning.drop_incomplete, ["lat", "lon"])
        .transform(cleaning.first_seen_points)
        .transform(cleaning.rename_columns, {"lat": "latitude", "lon": "longitude"})
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning step."""
    return cleaning.cleaning_funnel(table(spark, data_dir, "coords_raw"))


def rows_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows inside the bounding box, including duplicates."""
    return cleaning.filter_to_box(table(spark, data_dir, "coords_raw"))


def stored_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored points inside the bounding box, for reprocessing."""
    return cleaning.distinct_points(table(spark, data_dir, "stored_postcodes"))


def float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of type ``double`` from the results table."""
    results_df = read_raw_table(spark, data_dir, "stored_postcodes")
    return results_df.select(*cleaning.columns_of_type(results_df, "double"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop new results that are missing input coordinates, a postcode or its coordinates."""
    required_cols = ["lat", "lon", "postcode", "result_lat", "result_lon"]
    return cleaning.drop_incomplete(
        table(spark, data_dir, "enriched_rows"), required_cols
    )


def cast_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the columns of the new results to match a downstream consumer's schema."""
    cast_df = cleaning.convert_columns(
        table(spark, data_dir, "enriched_rows"), CONSUMER_TYPES
    )
    return cleaning.rename_columns(cast_df, CONSUMER_NAMES)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results without the duplicates appended by reruns."""
    results_df = table(spark, data_dir, "stored_postcodes")
    return cleaning.distinct_rows(results_df, "id", ignore=["created_at"])


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the new results by point, keeping the first row."""
    return cleaning.deduplicate_by_key(
        table(spark, data_dir, "enriched_rows"), ["lat", "lon"], "row_id"
    )


def repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate points in the raw input."""
    return cleaning.find_duplicate_points(table(spark, data_dir, "coords_raw"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and new results by column name."""
    combined_df = cleaning.union_all_by_name(
        table(spark, data_dir, "stored_postcodes"),
        table(spark, data_dir, "enriched_rows"),
    )
    return combined_df.select("id", "row_id", *ENRICHED, "created_at", "fetched_at")


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the raw rows, for a trial run."""
    return cleaning.deterministic_sample(
        table(spark, data_dir, "coords_raw"), 0.1, ["row_id"]
    )


def _load_chunked_points(spark: SparkSession, data_dir: str) -> chunking.ChunkedPoints:
    return chunking.assign_chunks(
        cleaning.first_seen_points(table(spark, data_dir, "coords_raw"))
    )


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned point a sequence number and a chunk ID."""
    return _load_chunked_points(spark, data_dir).points


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned point a chunk ID and a bulk request batch number."""
    points, _, chunk_size = _load_chunked_points(spark, data_dir)
    return chunking.assign_batches(points, chunk_size).select(
        "lat", "lon", "chunk_id", "batch_no"
    )


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and range of each chunk of cleaned points."""
    return chunking.chunk_manifest(_load_chunked_points(spark, data_dir).points)


def unfinished_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sink's uncommitted chunks, which a restart would process."""
    chunks_df = (
        _load_chunked_points(spark, data_dir).points.select("chunk_id").distinct()
    )
    return chunking.find_pending_chunks(
        chunks_df, table(spark, data_dir, "chunk_commits"), SINKS
    )


def bulk_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON bulk request payloads for the cleaned points."""
    points, _, chunk_size = _load_chunked_points(spark, data_dir)
    return chunking.build_bulk_requests(points, chunk_size).drop("first_point_no")
