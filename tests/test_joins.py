import pytest
from pyspark.sql import functions as F

from pinpost.operators.joins import SALT_COLUMN, lookup_join, salt_skewed_keys
from pinpost.sources.sizes import fits_broadcast, materialize_for_size_estimate
from tests.support import NAN, assert_rows_equal, make_df, get_physical_plan, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = (
        [1.0] * 200
        + [None] * 50
        + [0.0, -0.0, NAN] * 20
        + [float(i) for i in range(40)]
    )
    df = make_df(spark, "no int, key double", enumerate(keys))
    lookup_keys = [1.0, 1.0, -0.0, NAN, None, 7.0, 99.0]
    lookup_df = make_df(spark, "value int, key double", enumerate(lookup_keys))
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


def test_salting_splits_and_replicates_only_the_skewed_key(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    left, right = salt_skewed_keys(df, spark.range(30_000).toDF("key"), ["key"])
    assert (
        left.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 30_000 / 8 / 3
    )
    assert right.count() < 31_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert SALT_COLUMN not in get_physical_plan(
            lookup_join(df, spark.range(100).toDF("key"), ["key"])
        )
        assert SALT_COLUMN in get_physical_plan(
            lookup_join(df, spark.range(100_000).toDF("key"), ["key"])
        )


def test_materializing_corrects_size_estimate_of_filtered_table(spark):
    filtered_df = spark.range(100_000).filter("id % 50000 = 0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert not fits_broadcast(filtered_df)
        assert fits_broadcast(materialize_for_size_estimate(filtered_df, "few"))


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")
