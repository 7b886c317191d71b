"""Reports on the results table, and reconciliation against other outputs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import estimates, quality, reconciliation, reports
from pinpost.plans import reporting
from pinpost.queries.tables import table
from pinpost.sources.chunk_files import chunk_records, only_chunk_files, typed_records
from pinpost.sources.error_log import parse_log_entries
from pinpost.sources.scratch import new_scratch_path


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stored_postcodes")


def top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten most common postcodes as CSV, and return them."""
    path = f"{new_scratch_path(spark, 'reports')}/top_postcodes"
    return reporting.write_top_postcodes(_load_results(spark, data_dir), path)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save data quality metrics for the enriched columns as CSV, and return them."""
    path = f"{new_scratch_path(spark, 'reports')}/quality"
    return reporting.write_quality_report(_load_results(spark, data_dir), path)


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and approximate distinct counts for the enriched columns."""
    return estimates.approx_quality_report(_load_results(spark, data_dir))


def approx_frequent_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes that occur in at least 0.2% of matched rows, with approximate counts."""
    return estimates.frequent_postcodes(_load_results(spark, data_dir))


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each postcode, district and region."""
    columns = ["postcode", "admin_district", "region"]
    return quality.value_frequency(_load_results(spark, data_dir), columns)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that have a postcode."""
    return reports.matched_rows(_load_results(spark, data_dir))


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that have no postcode."""
    return reports.unmatched_rows(_load_results(spark, data_dir))


def unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored points that never matched a postcode, for follow-up."""
    return reports.unmatched_points(_load_results(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups by final status."""
    return reports.status_breakdown(_load_results(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by distinct postcode count."""
    return reports.region_ranking(_load_results(spark, data_dir))


def top_postcodes_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common postcodes in each district."""
    return reports.top_postcodes_per_district(_load_results(spark, data_dir))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each district's gazetteer postcodes covered by the results."""
    return reports.district_coverage(
        _load_results(spark, data_dir), table(spark, data_dir, "gazetteer")
    )


def match_distance_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distance between input points and their matched postcodes, by district."""
    return reports.match_distance_by_district(_load_results(spark, data_dir))


def daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows loaded per day and the share without a postcode."""
    return reports.daily_load_quality(_load_results(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored points and missing postcodes on a 0.1-degree grid."""
    return reports.coverage_grid(_load_results(spark, data_dir))


def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches that are no longer consistent with the current gazetteer."""
    gazetteer = table(spark, data_dir, "gazetteer")
    return reconciliation.stale_matches(_load_results(spark, data_dir), gazetteer)


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored points with conflicting postcodes caused by reruns or manual edits."""
    return reconciliation.conflicting_results(_load_results(spark, data_dir))


def reconcile_files_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the chunk files and the results table after crashes and reruns."""
    records_df = chunk_records(only_chunk_files(table(spark, data_dir, "chunk_lines")))
    typed_df = typed_records(
        records_df.filter("well_formed").select("lat", "lon", "postcode")
    )
    return reconciliation.reconcile_files_and_store(
        typed_df, _load_results(spark, data_dir)
    )


def reconcile_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points expected in both the error log and the results table but missing from one."""
    entries_df = parse_log_entries(table(spark, data_dir, "error_lines"))
    return reconciliation.reconcile_error_log(
        entries_df, _load_results(spark, data_dir)
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the error logs by error type."""
    return reconciliation.error_summary(
        parse_log_entries(table(spark, data_dir, "error_lines"))
    )
