"""Reconcile the results table against the chunk files, the error log and the gazetteer."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    max_by,
    min_by,
    translate,
    trim,
    when,
)

from pinpost.functions.outcomes import error_kind
from pinpost.operators.cleaning import drop_incomplete
from pinpost.operators.directory import listing_struct, classify_listing_change
from pinpost.operators.joins import lookup_join
from pinpost.operators.reports import matched_rows


def reconcile_files_and_store(file_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Return the (point, postcode) pairs whose row counts differ between the files and the table.

    Empty strings are treated as null because CSV files can't distinguish the two.
    """

    def tag_source(df: DataFrame, in_file: bool) -> DataFrame:
        postcode = "nullif(postcode, '') AS postcode"
        return df.selectExpr("lat", "lon", postcode, f"{in_file} AS in_file")

    combined = tag_source(drop_incomplete(file_rows, ["lat", "lon"]), True).union(
        tag_source(results, False)
    )
    counts = combined.groupBy("lat", "lon", "postcode").agg(
        expr("count_if(in_file) AS file_rows"),
        expr("count_if(NOT in_file) AS stored_rows"),
    )
    return counts.filter("file_rows <> stored_rows")


def reconcile_error_log(log_entries: DataFrame, results: DataFrame) -> DataFrame:
    """Find points stored without a postcode but never logged, or logged but never stored."""
    logged = log_entries.selectExpr("lat", "lon", "true AS is_entry", "false AS is_gap")
    stored = results.selectExpr(
        "lat", "lon", "false AS is_entry", "postcode IS NULL AS is_gap"
    )
    combined = logged.union(stored)
    point_counts = combined.groupBy("lat", "lon").agg(
        expr("count_if(is_entry) AS entries"),
        expr("count_if(NOT is_entry) AS stored_rows"),
        expr("count_if(is_gap) AS gaps"),
    )
    return point_counts.filter(
        "stored_rows = 0 OR (entries = 0 AND gaps > 0)"
    ).selectExpr(
        "lat",
        "lon",
        "IF(entries = 0, 'unlogged', 'unstored') AS problem",
        "IF(entries = 0, gaps, entries) AS row_count",
    )


def error_summary(log_entries: DataFrame) -> DataFrame:
    """Return the entry count, distinct point count and first and last timestamp per error kind."""
    point_errors = log_entries.groupBy(
        error_kind().alias("error_kind"), "lat", "lon"
    ).agg(
        count("*").alias("entries"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    return point_errors.groupBy("error_kind").agg(
        F.sum("entries").alias("entry_count"),
        count("*").alias("point_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def stale_matches(results: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find stored matches whose postcode is now ``unlisted``, has ``moved`` or was ``reassigned``.

    Stored postcodes are trimmed and uppercased (ASCII only) for the join, to allow for manual edits.
    """
    join_key = translate(
        trim("postcode"), string.ascii_lowercase, string.ascii_uppercase
    )
    listings = gazetteer.select(
        col("postcode").alias("listed_as"), listing_struct("listed")
    )
    matches = matched_rows(results).select(
        "id", "postcode", join_key.alias("listed_as"), listing_struct("stored")
    )
    joined = lookup_join(matches, listings, ["listed_as"], spread_by=["id"])
    problem = when(isnull("listed"), "unlisted").otherwise(
        classify_listing_change("stored", "listed")
    )
    return joined.select("id", "postcode", problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def conflicting_results(results: DataFrame) -> DataFrame:
    """Find points stored with multiple distinct postcodes, reporting the first and last by id."""
    point_postcodes = (
        matched_rows(results)
        .groupBy("lat", "lon", "postcode")
        .agg(
            count("*").alias("rows"),
            F.min("id").alias("first"),
            F.max("id").alias("last"),
        )
    )
    points = point_postcodes.groupBy("lat", "lon").agg(
        count("*").alias("postcode_count"),
        F.sum("rows").alias("row_count"),
        min_by("postcode", "first").alias("first_postcode"),
        max_by("postcode", "last").alias("last_postcode"),
    )
    return points.filter("postcode_count > 1")
