"""Low-cost approximate statistics for very large tables, using fixed-size sketches or sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pinpost.functions.values import finite_or_null, row_count_column, nan_safe_col
from pinpost.operators.cleaning import distinct_points, deterministic_sample
from pinpost.operators.nearest import PostcodeIndex
from pinpost.operators.quality import REPORTED_COLUMNS
from pinpost.operators.reports import matched_rows
from pinpost.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A HyperLogLog sketch of 2**15 registers has a standard error of 0.6%.
_REGISTER_BITS = 15

_MIN_SKETCHES = 256


def approx_quality_report(
    df: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Return exact row and null counts and approximate distinct counts without shuffling values."""
    column_stats = []
    for name in columns:
        value = nan_safe_col(df, name)
        # Hash the values first: the sketch supports only some types and ignores empty strings.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS
        )
        column_stats.append(
            struct(
                lit(name).alias("columna"),
                count("*").alias("total_registros"),
                count_if(value.isNull()).alias("cantidad_nulos"),
                least(hll_sketch_estimate(sketch), count(value)).alias(
                    "valores_unicos"
                ),
            )
        )
    return _aggregate_sketches(df, array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate each percentile as a finite column value whose rank is within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    column_stats = []
    for name in columns:
        value = finite_or_null(name)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                percentile_approx(value, fractions, math.ceil(1 / rank_error)).alias(
                    "estimates"
                ),
            )
        )
    return (
        _aggregate_sketches(df, array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr(
            "column_name",
            "percentile",
            "value_count",
            "get(estimates, place) AS estimate",
        )
    )


def frequent_postcodes(results: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every postcode in at least ``min_support`` of matched rows, and none below half that.

    A frequent-items sketch tracking ``m`` items has an error below ``3.5 / m`` of the row count,
    regardless of row order. The sketch is sized to keep that under a quarter of ``min_support``,
    and results are filtered at three quarters of ``min_support``.
    """
    max_items_tracked = math.ceil(16 / min_support)
    sketch = expr(
        f"approx_top_k(postcode, {math.ceil(2 / min_support)}, {max_items_tracked}) AS items"
    )
    summary = _aggregate_sketches(
        matched_rows(results), sketch, count("*").alias("total_rows")
    )
    counts = summary.select(
        inline_outer("items").alias("postcode", "frecuencia"), "total_rows"
    )
    return counts.filter(col("frecuencia") >= col("total_rows") * (0.75 * min_support))


def estimate_regions(
    df: DataFrame, index: PostcodeIndex, fraction: float = 0.1
) -> DataFrame:
    """Estimate each region's share of distinct points, and the unmatched share, from a sample.

    Sampling depends only on the coordinates, so it can run before deduplication.
    """
    points = distinct_points(
        deterministic_sample(df, fraction, ["lat", "lon"]), index.box
    )
    points = materialize(points, "sample")
    matches = index.with_nearest(points)
    counts = matches.groupBy(expr("postcode IS NOT NULL AS matched"), "region").count()
    summary = counts.withColumn("sample_size", row_count_column(points))
    return summary.selectExpr(
        "matched", "region", "sample_size", "count / sample_size AS share"
    )


def _aggregate_sketches(df: DataFrame, *sketches: Column) -> DataFrame:
    """Aggregate with one sketch per core rather than per file, since one task merges them all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, _MIN_SKETCHES)).agg(*sketches)
