"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pinpost import schemas
from pinpost.sources.results import ResultsTable
from pinpost.sources.scratch import new_scratch_path
from pinpost.streaming.pieces import stream_table

TABLES = {
    "coords_raw": schemas.COORDINATES,
    "coord_lines": schemas.LINES,
    "gazetteer": schemas.GAZETTEER,
    "lookup_replies": schemas.SINGLE_REPLIES,
    "bulk_replies": schemas.BULK_REPLIES,
    "stored_postcodes": schemas.STORED,
    "enriched_rows": schemas.NEW_RESULTS,
    "chunk_lines": schemas.LINES,
    "error_lines": schemas.LINES,
    "chunk_commits": schemas.CHUNK_COMMITS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for profiling queries."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    return stream_table(spark, table_path(data_dir, name), TABLES[name])


def read_postcode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer's postcodes and coordinates, for searches that don't need place names."""
    return table(spark, data_dir, "gazetteer").select(
        "postcode", "result_lat", "result_lon"
    )


def clone_results_table(spark: SparkSession, data_dir: str) -> ResultsTable:
    """Return a writable shallow clone of the stored results, sharing their files until modified."""
    base_path = table_path(data_dir, "stored_postcodes")
    return ResultsTable(spark, new_scratch_path(spark, "results"), base=base_path)
