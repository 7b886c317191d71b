import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from pinpost.functions.geo import Box
from pinpost.operators import cleaning
from pinpost.schemas import COORDINATES, POINT
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_rows,
)


def test_drop_incomplete_removes_rows_with_null_or_nan(spark):
    df = make_df(
        spark, POINT, [(None, 0.0), (NAN, 0.0), (51.0, None), (51.0, 0.0), (INF, 0.0)]
    )
    assert_rows_equal(cleaning.drop_incomplete(df), [(51.0, 0.0), (INF, 0.0)])
    assert_rows_equal(cleaning.drop_incomplete(df, []), [(51.0, 0.0), (INF, 0.0)])
    assert_rows_equal(
        cleaning.drop_incomplete(df, ["lat"]), [(51.0, None), (51.0, 0.0), (INF, 0.0)]
    )


def test_drop_incomplete_keeps_empty_strings_and_handles_dotted_column_names(spark):
    df = make_df(spark, "`a.b` string", [("",), ("NA",), (None,)])
    assert_rows_equal(cleaning.drop_incomplete(df), [("",), ("NA",)])


def test_bounding_box_includes_corners_and_excludes_outside_points(spark):
    corners = [(49.9, -8.6), (49.9, 1.8), (60.9, -8.6), (60.9, 1.8)]
    outside = [
        (49.899999, 0.0),
        (60.900001, 0.0),
        (55.0, -8.600001),
        (55.0, 1.800001),
        (NAN, 0.0),
    ]
    assert_rows_equal(
        cleaning.filter_to_box(make_df(spark, POINT, corners + outside)), corners
    )


def test_zero_bound_matches_both_signed_zeros_with_predicate_pushdown(spark, tmp_path):
    for i, zero in enumerate([0.0, -0.0]):
        make_df(spark, POINT, [(1.0, zero)]).write.parquet(str(tmp_path / str(i)))
    df = spark.read.parquet(str(tmp_path / "*"))
    for box in (Box(0, 2, 0, 1), Box(0, 2, -1, -0.0), Box(1, 1, 0, 0)):
        filtered_df = cleaning.filter_to_box(df, box)
        assert filtered_df.count() == 2
        assert "GreaterThanOrEqual(lat" in get_physical_plan(filtered_df)


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="lower bounds"):
        Box(2, 1, 0, 0)


def test_cleaning_normalises_negative_zero_and_is_idempotent(spark):
    df = make_df(spark, COORDINATES, [(7, 51.0, -0.0), (3, 51.0, 0.0), (1, 52.0, -0.0)])
    cleaned_df = cleaning.first_seen_points(df)
    assert collect_rows(cleaned_df) == [(1, 52.0, 0.0), (3, 51.0, 0.0)]
    assert all(math.copysign(1, lon) == 1 for *_, lon in collect_rows(cleaned_df))
    assert_rows_equal(cleaning.first_seen_points(cleaned_df), cleaned_df)


def test_deduplication_keeps_entire_first_row_per_key(spark):
    df = make_df(
        spark,
        "no bigint, key double, note string",
        [
            (7, 1.0, "a"),
            (3, 1.0, None),
            (5, 1.0, "b"),
            (2, NAN, "nan"),
            (4, None, "null"),
        ],
    )
    assert_rows_equal(
        cleaning.deduplicate_by_key(df, ["key"], "no"),
        [(3, 1.0, None), (2, NAN, "nan")],
    )
    assert cleaning.deduplicate_by_key(df, ["key"]).count() == 2
    assert_rows_equal(cleaning.deduplicate_by_key(df.union(df)), df)


def test_invalid_cast_returns_null_or_raises_in_strict_mode(spark):
    df = make_df(spark, "lat string", [("51.5",), ("abc",), (None,)])
    assert_rows_equal(
        cleaning.convert_columns(df, {"lat": "double"}), [(51.5,), (None,), (None,)]
    )
    with pytest.raises(PySparkException, match="Can't convert lat to double: abc"):
        cleaning.convert_columns(df, {"lat": "double"}, strict=True).collect()


def test_decimals_round_half_away_from_zero_and_dates_use_utc(spark):
    df = make_df(
        spark,
        "x double, t timestamp",
        [
            (0.0000005, timestamp_at(-1)),
            (-0.0000015, timestamp_at(0)),
            (1000.0, None),
            (NAN, None),
        ],
    )
    assert_rows_equal(
        cleaning.convert_columns(df, {"x": "decimal(9,6)", "t": "date"}),
        [
            (Decimal("0.000001"), date(2024, 3, 3)),
            (Decimal("-0.000002"), date(2024, 3, 4)),
            (None, None),
            (None, None),
        ],
    )


def test_column_renames_apply_simultaneously(spark):
    df = make_df(spark, "a int, b int", [])
    assert cleaning.rename_columns(df, {"a": "b", "b": "a", "z": "y"}).columns == [
        "b",
        "a",
    ]


def test_union_aligns_columns_by_name(spark):
    union_df = cleaning.union_all_by_name(
        make_df(spark, "a int, b string", [(1, "x")]),
        make_df(spark, "b string, a int", [("y", 2)]),
        make_df(spark, "c double", [(0.5,)]),
    )
    assert_rows_equal(union_df, [(1, "x", None), (2, "y", None), (None, None, 0.5)])


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).withColumn("lat", lit(52.0))
    sampled_rows = collect_rows(cleaning.deterministic_sample(df, 0.1, ["id"]))
    assert (
        collect_rows(cleaning.deterministic_sample(df.repartition(5), 0.1, ["id"]))
        == sampled_rows
    )
    assert (
        collect_rows(cleaning.deterministic_sample(df, 0.1, ["id"], seed=1))
        != sampled_rows
    )
    for quartile in range(4):
        assert (
            abs(sum(row_id // 10_000 == quartile for row_id, _ in sampled_rows) - 1_000)
            <= 151
        )
    assert cleaning.deterministic_sample(df, 0, ["id"]).isEmpty()
    assert cleaning.deterministic_sample(df, 1, ["id"]).count() == 40_000
