import random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from pinpost.operators.ordering import exact_percentiles, number_rows, running_totals
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows


def test_row_numbers_are_ordered_and_consecutive(spark, either_size):
    keys = random.Random(1).sample(range(-5_000, 5_000), 700)
    numbered_df, total = number_rows(
        make_df(spark, "key int", zip(keys)).repartition(5), ["key"], "no"
    )
    assert total == 700
    assert collect_rows(numbered_df) == [(key, i) for i, key in enumerate(sorted(keys))]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_row_numbers_are_consecutive_without_sort_keys(spark):
    numbered_df, total = number_rows(
        spark.range(100, numPartitions=7).filter("id > 40"), [], "no"
    )
    assert (
        sorted(i for _, i in collect_rows(numbered_df))
        == list(range(total))
        == list(range(59))
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rows = [(None if i % 3 else "a", i, i % 5) for i in range(200)]
    totals = running_totals(
        make_df(spark, "g string, no int, w bigint", rows), ["g"], "no", ["w"]
    )
    expected = []
    for group, i, weight in rows:
        group_rows = [(j, w) for g, j, w in rows if g == group]
        preceding_sum = sum(w for j, w in group_rows if j < i)
        expected.append(
            (group, i, weight, preceding_sum, sum(w for _, w in group_rows))
        )
    assert_rows_equal(totals, expected)


def test_percentile_interpolation_matches_numpy(spark, either_size):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 5) for _ in range(300)],
        "crowded": [1.0] * 200 + [rng.random() * 2 for _ in range(99)],
        "single": [4.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    fractions = {"least": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "most": 1}
    df = make_df(
        spark, "g string, value double", [(g, v) for g in groups for v in groups[g]]
    )
    assert_rows_equal(
        exact_percentiles(df, ["g"], fractions, {"sum": col("value")}),
        [
            (
                g,
                len(v),
                len(set(v)),
                sum(v),
                *np.quantile(v, list(fractions.values())).tolist(),
            )
            for g, v in groups.items()
        ],
    )


def test_percentiles_interpolate_across_partition_boundaries(spark, as_if_large):
    df = spark.range(8).selectExpr("'all' AS g", "id * 10D AS value")
    result_df = exact_percentiles(df, ["g"], {"median": 0.5, "p10": 0.1})
    assert_rows_equal(result_df, [("all", 8, 8, 35.0, 7.0)])


def test_running_totals_split_large_group_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("'all' AS g", "id", "1 AS w")
    totals = running_totals(df, ["g"], "id", ["w"]).filter("w_before = id")
    partition_sizes = [
        size for _, size in collect_rows(totals.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 20_000 / 6


def test_rejects_percentile_outside_zero_to_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_percentiles(spark.range(1).toDF("value"), [], {"median": 50})
