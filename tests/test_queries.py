"""Compare every query that can be expressed in SQL with its reference SQL."""

import pytest

from pinpost.queries.catalog import all_queries
from pinpost.queries.expected import list_queries_with_sql
from tests.support import assert_matches_reference_sql

QUERIES = all_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(list_queries_with_sql()))


def test_every_reference_sql_has_a_registered_query():
    assert set(list_queries_with_sql()) <= set(QUERIES)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(spark, small_data, name):
    assert_matches_reference_sql(QUERIES[name](spark, small_data), name, small_data)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_reference_sql(QUERIES[name](spark, empty_data), name, empty_data)
