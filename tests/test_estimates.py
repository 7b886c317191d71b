"""Tests that approximate statistics stay within their error bounds of the exact values."""

import math
from collections import Counter

import numpy as np
import pytest

from pinpost.operators import estimates
from pinpost.operators.cleaning import distinct_points
from pinpost.operators.nearest import PostcodeIndex
from pinpost.queries.matching import estimate_regions_from_sample
from pinpost.queries.tables import table
from tests.support import INF, NAN, assert_rows_equal, make_df, collect_rows


def test_distinct_counts_are_within_tolerance_and_null_counts_are_exact(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS unique", "IF(id % 10 = 0, NULL, id % 5000 / 7) AS repeated"
    )
    repeated_stats, unique_stats = collect_rows(
        estimates.approx_quality_report(df, df.columns)
    )
    assert repeated_stats[1:] == (200_000, 20_000, pytest.approx(4_500, rel=0.02))
    assert unique_stats[1:3] == (200_000, 0)
    assert 196_000 <= unique_stats[3] <= 200_000


def test_approx_report_matches_exact_report_on_edge_cases(spark):
    df = make_df(
        spark, "t string, x double, void int", [("", 0.0), (" ", -0.0), (None, NAN)]
    )
    assert_rows_equal(
        estimates.approx_quality_report(df, df.columns),
        [("t", 3, 1, 2), ("x", 3, 1, 1), ("void", 3, 3, 0)],
    )


def test_approx_quantiles_are_input_values_within_rank_error(spark):
    values = np.concatenate(
        [np.random.default_rng(1).normal(size=60_000), np.zeros(30_000)]
    )
    df = make_df(
        spark, "x double, void double", zip([*values.tolist(), NAN, INF, None])
    )
    quantiles = collect_rows(
        estimates.approx_quantiles(df.repartition(6), ["x", "void"])
    )
    assert [row[2:] for row in quantiles[:7]] == [(0, None)] * 7
    for _, percentile, count, estimate in quantiles[7:]:
        assert count == 90_000 and estimate in values
        assert (values < estimate).mean() <= percentile / 100 + 0.0002
        assert (values <= estimate).mean() >= percentile / 100 - 0.0002


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_finds_frequent_postcodes_regardless_of_row_order(spark, order):
    """One postcode has 1/3 of the rows; 20 are just above the threshold, 20 just below half of it."""
    df = spark.range(300_000).selectExpr(
        f"{order} AS place",
        """CASE WHEN id < 100000 THEN '' WHEN id < 112000 THEN concat('above', id % 20)
                WHEN id < 117980 THEN concat('below', id % 20) ELSE string(id) END AS postcode""",
    )
    results = collect_rows(
        estimates.frequent_postcodes(df.repartitionByRange(3, "place").sort("place"))
    )
    exact_counts = {"": 100_000} | {f"above{i}": 600 for i in range(20)}
    assert {postcode for postcode, *_ in results} == set(exact_counts)
    for postcode, count, total in results:
        assert total == 300_000 and abs(count - exact_counts[postcode]) <= 300


def test_frequent_postcode_counts_are_exact_for_small_input(spark):
    df = make_df(spark, "postcode string", zip(["a", "a", "A", None]))
    assert_rows_equal(estimates.frequent_postcodes(df), [("a", 2, 3), ("A", 1, 3)])


def test_ten_percent_sample_estimates_region_shares(spark, medium_data):
    points = distinct_points(table(spark, medium_data, "coords_raw"))
    matches = PostcodeIndex(table(spark, medium_data, "gazetteer")).with_nearest(points)
    exact_counts = Counter(
        collect_rows(matches.selectExpr("postcode IS NOT NULL", "region"))
    )
    total = exact_counts.total()

    region_estimates = collect_rows(estimate_regions_from_sample(spark, medium_data))
    (sample_size,) = {row[2] for row in region_estimates}
    estimated_shares = {
        (matched, region): share for matched, region, _, share in region_estimates
    }
    assert abs(sample_size - total / 10) <= 1 + 1.5 * math.sqrt(total)
    assert sum(estimated_shares.values()) == pytest.approx(1)
    for group, count in exact_counts.items():
        share = count / total
        standard_error = math.sqrt(share * (1 - share) / sample_size)
        assert (
            abs(estimated_shares.get(group, 0) - share)
            <= 5 * standard_error + 2 / sample_size
        )
