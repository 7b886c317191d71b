"""Clustered copies of the results table, each optimized for one query pattern.

Each copy is range-partitioned and sorted within files, and stores per-file min/max statistics.
Queries use these statistics to prune files that can't match; within the remaining files,
Parquet's own statistics allow further data skipping.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, when

from pinpost.functions.geo import GLOBE, Box, z_order
from pinpost.schemas import STORED, to_ddl
from pinpost.sources.location import Location
from pinpost.sources.sizes import estimate_write_tasks
from pinpost.sources.table import read_folders

_FILE_STATS_PATH = "_ranges/files"


def cluster_by_postcode(results_df: DataFrame, path: str) -> None:
    """Write a copy clustered by postcode for ``find_postcodes``."""
    _write_clustered(results_df, path, col("postcode"), ["postcode"])


def cluster_by_position(results_df: DataFrame, path: str) -> None:
    """Write a copy for ``find_in_box``, Z-ordered to preserve locality in both coordinates."""
    _write_clustered(
        results_df, path, when(GLOBE.contains(), z_order("lat", "lon")), ["lat", "lon"]
    )


def find_postcodes(
    spark: SparkSession, path: str, postcodes: Iterable[str]
) -> DataFrame:
    """Return the rows whose postcode exactly matches one of ``postcodes``."""
    postcodes = list(postcodes)
    overlaps = exists(
        lit(postcodes).cast("array<string>"),
        lambda postcode: postcode.between(col("postcode_min"), col("postcode_max")),
    )
    return _read_matching_files(spark, path, overlaps).filter(
        col("postcode").isin(postcodes)
    )


def find_in_box(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """Return the rows within the bounding box, which may be a single point."""
    overlaps = (
        (col("lat_max") >= box.lat_min)
        & (col("lat_min") <= box.lat_max)
        & (col("lon_max") >= box.lon_min)
        & (col("lon_min") <= box.lon_max)
    )
    return _read_matching_files(spark, path, overlaps).filter(box.contains())


def _write_clustered(
    results_df: DataFrame, path: str, cluster_key: Column, stats_cols: Sequence[str]
) -> None:
    # Including ``id`` in the range partitioning spreads a skewed key across as many files as needed.
    keyed_df = results_df.select(*STORED, cluster_key.alias("key"))
    partitioned_df = keyed_df.repartitionByRange(
        estimate_write_tasks(results_df), "key", "id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "id").drop("key")

    def write_with_stats(output_dir: str) -> None:
        sorted_df.write.parquet(output_dir)
        written_df = results_df.sparkSession.read.schema(to_ddl(STORED)).parquet(
            output_dir
        )
        written_df.groupBy(col("_metadata.file_name").alias("file")).agg(
            *(F.min(name).alias(f"{name}_min") for name in stats_cols),
            *(F.max(name).alias(f"{name}_max") for name in stats_cols),
        ).write.parquet(f"{output_dir}/{_FILE_STATS_PATH}")

    Location(results_df.sparkSession, path).publish_anew(write_with_stats)


def _read_matching_files(
    spark: SparkSession, path: str, stats_predicate: Column
) -> DataFrame:
    table_dir = Location(spark, path).must_exist()
    files = (
        spark.read.parquet(f"{table_dir}/{_FILE_STATS_PATH}")
        .filter(stats_predicate)
        .select("file")
        .collect()
    )
    return read_folders(spark, (table_dir / row.file for row in files), STORED)
