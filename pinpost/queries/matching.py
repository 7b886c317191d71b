"""Queries for gazetteer postcode matching and spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import (
    areas,
    clustering,
    districts,
    estimates,
    merging,
    nearest,
    repairs,
)
from pinpost.operators.cleaning import distinct_points, first_seen_points
from pinpost.operators.nearest import PostcodeIndex
from pinpost.queries.tables import read_postcode_positions, table


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_points(table(spark, data_dir, "coords_raw"))


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each raw row to its nearest postcode within 100 m."""
    index = PostcodeIndex(table(spark, data_dir, "gazetteer"))
    return index.with_nearest(table(spark, data_dir, "coords_raw"), key=["row_id"])


def nearest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank up to ten nearest postcodes within 100 m of each point, to review ambiguous matches."""
    index = PostcodeIndex(read_postcode_positions(spark, data_dir), count=10)
    return index.with_candidates(_load_points(spark, data_dir)).drop(
        "result_lat", "result_lon"
    )


def widen_search_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest postcode and required search radius for points unmatched within 100 m."""
    matches_df = nearest.widen_search(
        _load_points(spark, data_dir), read_postcode_positions(spark, data_dir)
    )
    return matches_df.drop("result_lat", "result_lon")


def repair_outside_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-bounds raw rows that match a postcode after a lat/lon swap or sign fix."""
    index = PostcodeIndex(read_postcode_positions(spark, data_dir))
    return repairs.repair_outside_points(table(spark, data_dir, "coords_raw"), index)


def pending_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input points that previous runs have not resolved."""
    points = first_seen_points(table(spark, data_dir, "coords_raw"))
    return merging.pending_points(points, table(spark, data_dir, "stored_postcodes"))


def enrich_with_store_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich input points with stored postcodes, falling back to the nearest gazetteer match."""
    index = PostcodeIndex(table(spark, data_dir, "gazetteer"))
    results_df = table(spark, data_dir, "stored_postcodes")
    return merging.enrich_with_cache(_load_points(spark, data_dir), results_df, index)


def estimate_regions_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's share of the points by enriching a 10% sample."""
    index = PostcodeIndex(table(spark, data_dir, "gazetteer").drop("admin_district"))
    return estimates.estimate_regions(table(spark, data_dir, "coords_raw"), index)


def unmatched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored misses into connected areas to identify gaps in gazetteer coverage."""
    return areas.unmatched_areas(table(spark, data_dir, "stored_postcodes"))


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the input points and return the 20 centroids."""
    return clustering.cluster_points(_load_points(spark, data_dir))


def predict_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a district for each in-bounds stored point so district reports can include misses."""
    points = distinct_points(table(spark, data_dir, "stored_postcodes"))
    return districts.predict_district(points, table(spark, data_dir, "gazetteer"))
