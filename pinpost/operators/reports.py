"""Reports on the results table. Duplicate rows are counted, and empty strings are not null."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    max_by,
    row_number,
    struct,
    when,
)

from pinpost.functions.geo import GLOBE, distance_m, grid_index
from pinpost.functions.outcomes import HTTP_OK
from pinpost.functions.times import utc_date
from pinpost.functions.values import percent, row_count_column
from pinpost.operators.ordering import exact_percentiles
from pinpost.sources.scratch import materialize

TOP_COUNT = 10

_INSPECTION_KEYWORDS = ("DESC", "DESCRIBE", "EXPLAIN", "SHOW")
# Minimal SQL tokenizer for finding statement boundaries; handles comments and quoted text.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<blank>\s+|--[^\n]*|/\*.*?\*/)|(['"])(?:\\.|(?!\2).)*\2|`[^`]*`|\w+|.""",
    re.DOTALL,
)


def _row_count() -> Column:
    return count("*").alias("row_count")


def _null_postcode_count() -> Column:
    return expr("count_if(postcode IS NULL) AS without_postcode")


def matched_rows(results: DataFrame) -> DataFrame:
    """Return the rows that have a postcode, even if their region or status is null."""
    return results.filter("postcode IS NOT NULL")


def unmatched_rows(results: DataFrame) -> DataFrame:
    """Return the rows that have no postcode, whether the lookup found no match or failed."""
    return results.filter("postcode IS NULL")


def postcode_counts(results: DataFrame) -> DataFrame:
    """Count the rows for each postcode."""
    return matched_rows(results).groupBy("postcode").agg(count("*").alias("frecuencia"))


def most_frequent(counts: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the top N of ``postcode_counts`` by descending count, breaking ties by postcode."""
    return counts.orderBy(desc("frecuencia"), "postcode").limit(top_n)


def top_postcodes(results: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return the postcodes with the most rows, most frequent first."""
    return most_frequent(postcode_counts(results), top_n)


def top_postcodes_per_district(results: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent postcodes per non-null district; ``place`` is the 1-based rank."""
    matches = matched_rows(results).filter("admin_district IS NOT NULL")
    counts = matches.groupBy("admin_district", "postcode").agg(
        count("*").alias("frecuencia")
    )
    window = Window.partitionBy("admin_district").orderBy(
        desc("frecuencia"), "postcode"
    )
    # Spark also applies this limit before the shuffle, so a large district doesn't cause skew.
    ranked = counts.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    return ranked.select("admin_district", "place", "postcode", "frecuencia")


def status_breakdown(results: DataFrame) -> DataFrame:
    """Count rows and null postcodes for each status code and label."""
    by_status = results.groupBy("estado_api", "descripcion_estado")
    counts = by_status.agg(_row_count(), _null_postcode_count())
    return counts.withColumn("percent", percent("row_count", row_count_column(results)))


def unmatched_points(results: DataFrame) -> DataFrame:
    """Return the points that never matched a postcode, each with its latest outcome."""
    outcome = struct("estado_api", "descripcion_estado", "created_at")
    points = results.groupBy("lat", "lon").agg(
        count("*").alias("lookup_count"),
        count("postcode").alias("matches"),
        max_by(when(isnull("postcode"), outcome), "id").alias("latest"),
    )
    return points.filter("matches = 0").select("lat", "lon", "lookup_count", "latest.*")


def region_ranking(results: DataFrame) -> DataFrame:
    """Rank regions by distinct postcode count; ties share a rank."""
    by_region = matched_rows(results).groupBy("region")
    regions = by_region.agg(
        count_distinct("postcode").alias("postcode_count"), _row_count()
    )
    regions = materialize(regions, "regions")

    # Manual edits can add any number of regions, but n rows give under sqrt(2n) distinct counts.
    histogram = regions.groupBy("postcode_count").agg(
        count("*").alias("regions"), F.sum("row_count").alias("rows")
    )
    ranks = histogram.selectExpr(
        "postcode_count",
        "int(sum(regions) OVER (ORDER BY postcode_count DESC) - regions + 1) AS region_rank",
        "sum(rows) OVER () AS all_rows",
    )
    row_percent = percent("row_count", "all_rows").alias("percent")
    ranked = regions.join(ranks, "postcode_count")
    return ranked.select(
        "region", "postcode_count", "row_count", row_percent, "region_rank"
    )


def district_coverage(results: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count how many of each gazetteer district's postcodes appear in the results."""
    joined = gazetteer.join(postcode_counts(results), "postcode", "left")
    districts = joined.groupBy("admin_district").agg(
        count("*").alias("postcode_count"),
        count("frecuencia").alias("postcodes_hit"),
        expr("coalesce(sum(frecuencia), 0) AS stored_rows"),
    )
    return districts.withColumn(
        "percent_hit", percent("postcodes_hit", "postcode_count")
    )


def match_distance_by_district(results: DataFrame) -> DataFrame:
    """Summarise point-to-postcode match distances per district, using exact percentiles."""
    has_valid_coords = GLOBE.contains() & GLOBE.contains("result_lat", "result_lon")
    distances = (
        matched_rows(results).filter(has_valid_coords).withColumn("value", distance_m())
    )
    percentiles = {"median_m": 0.5, "p95_m": 0.95, "max_m": 1}
    sums = {"over_100m": (col("value") > 100).cast("int"), "sum_m": col("value")}
    return exact_percentiles(
        distances, ["admin_district"], percentiles, sums
    ).selectExpr(
        "admin_district",
        "value_count AS row_count",
        "over_100m",
        "sum_m / value_count AS mean_m",
        *percentiles,
    )


def daily_load_quality(results: DataFrame) -> DataFrame:
    """Count rows, null postcodes and failed lookups per UTC load date, with a running row total."""
    daily_counts = results.groupBy(utc_date("created_at").alias("load_day")).agg(
        _row_count(),
        _null_postcode_count(),
        count_if(~col("estado_api").eqNullSafe(HTTP_OK)).alias("failed_count"),
    )
    # Rows with no load date sort first and are not summed, so their own running total is null.
    dated_row_count = when(col("load_day").isNotNull(), col("row_count"))
    return daily_counts.withColumns(
        {
            "percent_without": percent("without_postcode", "row_count"),
            "running_rows": F.sum(dated_row_count).over(
                Window.orderBy(asc_nulls_first("load_day"))
            ),
        }
    )


def coverage_grid(results: DataFrame, cell_microdegrees: int = 100_000) -> DataFrame:
    """Count rows, distinct postcodes and null postcodes per grid cell (default: 0.1 degrees)."""
    by_cell = results.filter(GLOBE.contains()).groupBy(
        grid_index("lat", cell_microdegrees).alias("cell_y"),
        grid_index("lon", cell_microdegrees).alias("cell_x"),
    )
    counts = by_cell.agg(
        _row_count(),
        count_distinct("postcode").alias("postcode_count"),
        _null_postcode_count(),
    )
    return counts.withColumn(
        "percent_without", percent("without_postcode", "row_count")
    )


def run_sql(results: DataFrame, sql: str, table_name: str = "postcodes") -> DataFrame:
    """Run one read-only SQL statement with the results registered as the view ``table_name``.

    DESCRIBE, EXPLAIN and SHOW are always read-only. Anything else is wrapped in parentheses so that
    only a query parses. The temp view must not already exist, and is dropped afterwards.
    """
    tokens = [token for token in _SQL_TOKEN_PATTERN.finditer(sql) if not token["blank"]]
    while tokens and tokens[-1][0] == ";":
        tokens.pop()
    if not tokens:
        raise ValueError("There is no statement in the SQL text")
    statement = sql[tokens[0].start() : tokens[-1].end()]
    if tokens[0][0].upper() not in _INSPECTION_KEYWORDS:
        statement = f"({statement}\n)"

    spark = results.sparkSession
    results.createTempView(table_name)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView(table_name)
