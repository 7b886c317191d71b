import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pinpost.functions.values import percent
from pinpost.operators.quality import quality_report
from tests.support import (
    NAN,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
)

ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", "b", "10", "9"]),
        st.sampled_from([None, NAN, 0.0, -0.0, 0.0001, -2.5, 10.0, 9.0]),
        st.sampled_from([None, -2, 9, 10, 200]),
    ),
    min_size=1,
    max_size=30,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=ROWS)
def test_quality_report_matches_pandas(spark, rows):
    columns = {
        "text": ("object", str),
        "x": ("float64", lambda value: f"{value + 0:.6f}"),
        "n": ("Int64", str),
    }
    expected = []
    for (name, (dtype, format_value)), values in zip(columns.items(), zip(*rows)):
        series = pd.Series(values, dtype=dtype)
        counts = series.value_counts().sort_index()
        most_and_least_common = (
            [format_value(counts.idxmax()), format_value(counts.idxmin())]
            if len(counts)
            else [None, None]
        )
        metrics = [series.isna().sum(), series.nunique(), series.duplicated().sum()]
        expected.append((len(rows), name, *map(int, metrics), *most_and_least_common))
    report = quality_report(
        make_df(spark, "text string, x double, n bigint", rows), list(columns)
    )
    assert_rows_equal(report.drop("porcentaje_nulos", "porcentaje_unicos"), expected)


def test_quality_report_computes_expected_metrics(spark):
    df = make_df(
        spark, "a string, void string", zip(["b", "b", "a", "a", "d", "c", None, None])
    )
    assert_rows_equal(
        quality_report(df, ["a", "void"]),
        [
            (8, "a", 2, 25.0, 4, 50.0, 3, "a", "c"),
            (8, "void", 8, 100.0, 0, 0.0, 7, None, None),
        ],
    )


def test_quality_report_has_one_row_per_column_for_empty_table(spark):
    report = quality_report(make_df(spark, "a double", []), ["a"])
    assert_rows_equal(report, [(0, "a", 0, None, 0, None, 0, None, None)])


def test_quality_report_scans_input_once(spark, small_data):
    report = quality_report(
        spark.read.parquet(f"{small_data}/stored_postcodes.parquet")
    )
    assert get_physical_plan(report).count("FileScan") == 1


def test_percent_rounds_half_to_even(spark):
    cases = [
        (1, 32, 3.12),
        (3, 32, 9.38),
        (107, 4_000, 2.68),
        (2, 3, 66.67),
        (0, 0, None),
    ]
    df = make_df(spark, "part bigint, whole bigint, wanted double", cases)
    for expected, actual in collect_rows(df.select("wanted", percent("part", "whole"))):
        assert actual == expected
