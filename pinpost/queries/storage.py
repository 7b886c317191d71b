"""Queries for file import and export, SQL database operations, and results table lookups."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.functions.geo import Box
from pinpost.functions.outcomes import error_kind
from pinpost.functions.values import is_finite
from pinpost.operators import csv_lines, replies, reports
from pinpost.plans import ingestion, maintenance, reporting
from pinpost.queries.tables import table, table_path
from pinpost.schemas import LINES, NEW_RESULTS, STORED
from pinpost.sources import csv_files, search_copy
from pinpost.sources.database import ConstrainedResults, DatabaseResults, DatabaseTable
from pinpost.sources.error_log import ErrorLog
from pinpost.sources.location import generate_unique_name
from pinpost.sources.scratch import is_local, new_scratch_path
from pinpost.sources.table import Table

# Spark config key for the JDBC URL. The default is an in-memory database in the driver process,
# which tasks can only reach in local mode.
DATABASE_URL_SETTING = "spark.pinpost.database.url"
IN_PROCESS_DATABASE = "jdbc:derby:memory:pinpost;create=true"

LOOKUP_POSTCODES = ("JQ1 1AA", "JQ1 1AD", "JQ9 9ZZ")
LOOKUP_BOX = Box(52.0, 52.480317, -2.5, -1.2)

DISTRICT_SUMMARY_SQL = """
    SELECT region, admin_district,
           count(*) AS row_count,
           count(DISTINCT postcode) AS postcode_count,
           max(created_at) AS last_created_at
    FROM postcodes
    WHERE postcode IS NOT NULL
    GROUP BY region, admin_district
"""


def _database_url(spark: SparkSession) -> str:
    url = spark.conf.get(DATABASE_URL_SETTING, IN_PROCESS_DATABASE)
    if url == IN_PROCESS_DATABASE and not is_local(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that executors can reach."
        )
    return url


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to detect schema mismatches."""
    return csv_lines.infer_column_types(table(spark, data_dir, "coord_lines"))


def consolidate_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the chunk files from previous runs into one typed table."""
    source_path = table_path(data_dir, "chunk_lines")
    return ingestion.consolidate_chunks(
        spark, source_path, new_scratch_path(spark, "chunks")
    ).accepted.read()


def export_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results table to CSV and read it back."""
    export_path = f"{new_scratch_path(spark, 'export')}/postcodes"
    csv_files.write_csv(table(spark, data_dir, "stored_postcodes"), export_path)
    return csv_files.read_export(spark, export_path, STORED)


def append_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new results to a new database table and return its contents."""
    target = DatabaseTable(
        spark, _database_url(spark), f"results_{generate_unique_name()}", NEW_RESULTS
    )
    target.add(table(spark, data_dir, "enriched_rows"))
    return target.read(split_by="row_id")


def load_and_report_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new results into a new database table and compute the top ten postcodes there."""
    scratch_dir = new_scratch_path(spark, "database-load")
    target = ConstrainedResults(
        spark, _database_url(spark), f"postcodes_{generate_unique_name()}"
    )
    quarantine = Table(spark, f"{scratch_dir}/rejected", maintenance.REJECTED)
    maintenance.load_into_database(
        table(spark, data_dir, "enriched_rows"), target, quarantine
    )
    return reporting.report_in_database(target, f"{scratch_dir}/top_postcodes")


def repair_store_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a database copy of the results table from the chunk files and return it."""
    target = DatabaseResults(
        spark, _database_url(spark), f"postcodes_{generate_unique_name()}"
    )
    stored_df = table(spark, data_dir, "stored_postcodes")
    target.adopt(
        stored_df.filter(is_finite(stored_df["lat"]) & is_finite(stored_df["lon"]))
    )
    skipped_table = Table(spark, new_scratch_path(spark, "skipped"), LINES)
    return maintenance.repair_results(
        table_path(data_dir, "chunk_lines"), target, skipped_table
    )


def query_store_with_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results by region and district with a SQL query."""
    return reports.run_sql(
        table(spark, data_dir, "stored_postcodes"), DISTRICT_SUMMARY_SQL
    )


def write_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every recorded request that failed or found no match, and read the log back."""
    error_log = ErrorLog(spark, new_scratch_path(spark, "errors"))
    error_log.append(
        replies.reply_error_entries(table(spark, data_dir, "lookup_replies"))
    )
    return error_log.read().select(
        "lat", "lon", "error", error_kind().alias("error_kind"), "timestamp"
    )


def read_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid error log entries from previous runs, quarantining malformed lines."""
    source_path = table_path(data_dir, "error_lines")
    return ingestion.ingest_error_log(
        spark, source_path, new_scratch_path(spark, "errors")
    ).accepted.read()


def lookup_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the results clustered by postcode and query it for ``LOOKUP_POSTCODES``."""
    clustered_path = f"{new_scratch_path(spark, 'search')}/by_postcode"
    search_copy.cluster_by_postcode(
        table(spark, data_dir, "stored_postcodes"), clustered_path
    )
    return search_copy.find_postcodes(spark, clustered_path, LOOKUP_POSTCODES)


def lookup_by_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the results clustered by position and query it for ``LOOKUP_BOX``."""
    clustered_path = f"{new_scratch_path(spark, 'search')}/by_position"
    search_copy.cluster_by_position(
        table(spark, data_dir, "stored_postcodes"), clustered_path
    )
    return search_copy.find_in_box(spark, clustered_path, LOOKUP_BOX)
