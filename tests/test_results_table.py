"""Tests for loading, merging, repairing and searching the results table."""

import pytest
from pyspark.errors import AnalysisException

from pinpost.functions.geo import Box
from pinpost.operators.reports import run_sql
from pinpost.queries.tables import table
from pinpost.schemas import GAZETTEER, NEW_RESULTS, STORED
from pinpost.sources import search_copy
from pinpost.sources.results import ResultsTable
from pinpost.sources.table import Table
from tests.support import assert_rows_equal, timestamp_at, make_df, get_physical_plan


def make_results_table(spark, base_dir, rows):
    results = ResultsTable(spark, str(base_dir / "results"))
    results.append(make_df(spark, STORED, rows))
    return results


def test_postcode_search_prunes_files(spark, medium_data, tmp_path):
    results = table(spark, medium_data, "stored_postcodes")
    clustered_path = str(tmp_path / "copy")
    search_copy.cluster_by_postcode(results, clustered_path)
    assert_rows_equal(spark.read.parquet(clustered_path), results)
    for postcodes in (["JQ1 1AA"], ["jq1 1aa", ""], []):
        matched_df = search_copy.find_postcodes(spark, clustered_path, postcodes)
        assert_rows_equal(matched_df, results.filter(results.postcode.isin(postcodes)))
        assert len(matched_df.inputFiles()) <= 3
    matched_df = search_copy.find_postcodes(spark, clustered_path, ["JQ1 1AA"])
    assert "EqualTo(postcode,JQ1 1AA)" in get_physical_plan(matched_df)


def test_bounding_box_search_prunes_files(spark, medium_data, tmp_path):
    results = table(spark, medium_data, "stored_postcodes")
    clustered_path = str(tmp_path / "copy")
    search_copy.cluster_by_position(results, clustered_path)
    point = Box(52.480317, 52.480317, -1.203958, -1.203958)
    for box in (point, Box(55, 57, -5, -3), Box(-5, -4, 0, 0)):
        matched_df = search_copy.find_in_box(spark, clustered_path, box)
        assert_rows_equal(matched_df, results.filter(box.contains()))
        assert len(matched_df.inputFiles()) <= 4


def test_run_sql_queries_results_without_leaking_temp_view(spark):
    results = make_df(spark, STORED, [(1, 0.0, 0.0, "{a}"), (2, 0.0, 0.0, "b")])
    query = "WITH p AS (SELECT * FROM postcodes) SELECT id FROM p WHERE postcode = '{a}' -- note\n;"
    assert_rows_equal(run_sql(results, query), [(1,)])
    assert not spark.catalog.tableExists("postcodes")


def test_run_sql_accepts_comments_describe_and_explain(spark):
    results = make_df(spark, STORED, [(1, 0.0, 0.0, "; -- it's")])
    assert_rows_equal(
        run_sql(results, "SELECT count(*) FROM postcodes; -- note"), [(1,)]
    )
    query_with_literal = "FROM postcodes SELECT id WHERE postcode = '; -- it\\'s';"
    assert_rows_equal(run_sql(results, query_with_literal), [(1,)])
    describe_df = run_sql(results, "/* layout */ describe postcodes;")
    assert [row.col_name for row in describe_df.collect()] == list(STORED)
    assert (
        "Physical Plan"
        in run_sql(results, "EXPLAIN SELECT * FROM postcodes").first().plan
    )


@pytest.mark.parametrize(
    "statement",
    [
        "/* /* */ SHOW */ DROP TABLE postcodes",
        "WITH p AS (SELECT 1) INSERT INTO postcodes SELECT * FROM p",
        "DESCRIBE postcodes; DROP TABLE postcodes",
        "DROP TABLE postcodes",
        "SET spark.sql.ansi.enabled = false",
        "INSERT OVERWRITE DIRECTORY '/nowhere' USING csv SELECT 1",
        "SELECT 1; SELECT 2",
    ],
)
def test_run_sql_requires_single_read_only_query(spark, statement):
    with pytest.raises(AnalysisException):
        run_sql(make_df(spark, STORED, []), statement)
