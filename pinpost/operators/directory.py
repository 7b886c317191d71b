"""Build a postcode directory from service replies and reconcile it with the local directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from pinpost.functions.json_text import DOCUMENT
from pinpost.functions.values import nan_to_null, percent, row_count_column
from pinpost.operators.cleaning import drop_duplicate_records, filter_to_box
from pinpost.operators.nearest import PostcodeIndex
from pinpost.operators.replies import CANDIDATE_FIELD_MAP, filter_successful_replies
from pinpost.schemas import GAZETTEER
from pinpost.sources.scratch import materialize


def build_gazetteer_from_replies(replies: DataFrame) -> DataFrame:
    """Build a gazetteer from the latest record for each postcode in single-point replies."""
    fields = ", ".join(
        f"{key}: {GAZETTEER[name]}" for name, key in CANDIDATE_FIELD_MAP.items()
    )
    candidates = posexplode_outer(DOCUMENT["result"].to(f"array<struct<{fields}>>"))
    exploded = filter_successful_replies(replies).select(
        "reply_id", candidates.alias("place", "candidate")
    )
    columns = (
        f"candidate.{key} AS {name}" for name, key in CANDIDATE_FIELD_MAP.items()
    )
    records = exploded.selectExpr("reply_id", "place", *columns)
    attributes = struct(*(name for name in GAZETTEER if name != "postcode"))
    return (
        drop_duplicate_records(records.filter("postcode IS NOT NULL"))
        .groupBy("postcode")
        .agg(
            max_by(attributes, struct("reply_id", -col("place"))).alias("latest"),
            count("*").alias("sightings"),
        )
        .select("postcode", "latest.*", "sightings")
    )


def listing_struct(name: str) -> Column:
    """Pack coordinates, district and region into a struct for ``classify_listing_change``."""
    coordinates = (
        nan_to_null(axis).alias(axis) for axis in ("result_lat", "result_lon")
    )
    return struct(*coordinates, "admin_district", "region").alias(name)


def classify_listing_change(left: str, right: str) -> Column:
    """Classify a change as ``moved`` (takes precedence) or ``reassigned``; null if unchanged."""

    def any_differ(*fields: str) -> Column:
        return ~expr(
            " AND ".join(f"{left}.{field} <=> {right}.{field}" for field in fields)
        )

    moved = when(any_differ("result_lat", "result_lon"), "moved")
    return moved.when(any_differ("admin_district", "region"), "reassigned")


def directory_differences(service_df: DataFrame, local_df: DataFrame) -> DataFrame:
    """Return the service's postcodes that are missing or different in the local directory.

    The service was only queried for some locations, so local-only postcodes are not reported.
    """
    joined = service_df.select("postcode", listing_struct("served")).join(
        local_df.select("postcode", listing_struct("local")), "postcode", "left"
    )
    difference = when(isnull("local"), "unlisted").otherwise(
        classify_listing_change("served", "local")
    )
    classified = joined.select("postcode", difference.alias("difference"), "served.*")
    return classified.filter("difference IS NOT NULL")


def provider_agreement(replies: DataFrame, index: PostcodeIndex) -> DataFrame:
    """Report how often the service's latest result per point matches the nearest local postcode."""
    latest_postcode = max_by(DOCUMENT["result"][0]["postcode"].to("string"), "reply_id")
    by_point = filter_successful_replies(filter_to_box(replies, index.box)).groupBy(
        "lat", "lon"
    )
    latest_df = materialize(by_point.agg(latest_postcode.alias("served")), "answers")
    verdict = expr("""CASE WHEN served = postcode THEN 'same'
                WHEN served <> postcode THEN 'different'
                WHEN served IS NOT NULL THEN 'service_only'
                WHEN postcode IS NOT NULL THEN 'local_only'
                ELSE 'neither' END AS verdict""")
    counts = (
        index.with_nearest(latest_df)
        .groupBy(verdict)
        .agg(count("*").alias("point_count"))
    )
    return counts.withColumn(
        "percent", percent("point_count", row_count_column(latest_df))
    )
