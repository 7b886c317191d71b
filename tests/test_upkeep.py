"""Tests for restoring, standardising and comparing results, and loading them into a database."""

import pytest

from pinpost.operators.drift import measure_drift
from pinpost.operators.standardising import standardise
from pinpost.schemas import LINES, NEW_RESULTS, STORED
from pinpost.sources.results import ResultsTable
from pinpost.sources.table import Table
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_df,
)

# The truncated and malformed lines are synthetic test data.
CHUNK_FILES = {
    "chunk_2.csv": 'lon,lat,postcode,estado_api\n1,52,"B, 1",x\n1,52,"B, 1",x\n-0.0,51,A1,200\n',
    "chunk_10.csv": "lat,lon,latitude\n53,2,53.5\n54,2\nnorth,2,1\n\n",
    "chunk_3.csv.tmp": "lat,lon\n55,0\n",
}


@pytest.fixture
def results(spark, tmp_path):
    table = ResultsTable(spark, str(tmp_path / "results"))
    table.append(make_df(spark, STORED, [(7, 51.0, 0.0, "A1")]))
    return table


def test_standardise_cleans_manual_edits_and_is_idempotent(spark):
    cases = [
        (
            (" jq1\t\r\n1aé ", "Mo\u0302n", "n/A", NAN),
            ("JQ1 1Aé", "Môn", None, None, True),
        ),
        (("none", " \n", "\u00a0Wales", 1.0), (None, None, "\u00a0Wales", 1.0, True)),
        (("A1", "Nash", None, INF), ("A1", "Nash", None, INF, False)),
        ((None, None, None, None), (None, None, None, None, False)),
    ]
    columns = ("id", "postcode", "admin_district", "region", "result_lat", "changed")
    rows = [(i, 0.0, 0.0, *raw_values) for i, (raw_values, _) in enumerate(cases)]
    standardised_df = standardise(make_df(spark, STORED, rows))
    assert_rows_equal(
        standardised_df.select(*columns),
        [(i, *expected) for i, (_, expected) in enumerate(cases)],
    )
    assert standardise(standardised_df).filter("changed").isEmpty()


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    stored = [(-0.0, 2**60, 1.0), (1.0, None, NAN), (1.0,), (4.0,), (INF,)]
    stored = make_df(spark, "x double, `n.o` bigint, gone double, own int", stored)
    new = make_df(spark, "x int, `n.o` bigint, gone double", [(0, 2**60 + 1), (4,)])
    large_value = float(2**60)
    assert_rows_equal(
        measure_drift(stored, new),
        [
            ("x", "stored", 4, 1.5, 3**0.5, 0.0, 0.75, 1.0, 1.75, 4.0, 0.25),
            ("x", "new", 2, 2.0, 8**0.5, 0.0, 1.0, 2.0, 3.0, 4.0, 0.25),
            *(
                ("n.o", dataset, 1, large_value, None, *[large_value] * 5, 1.0)
                for dataset in ("stored", "new")
            ),
            ("gone", "stored", 1, 1.0, None, *[1.0] * 5, None),
            ("gone", "new", 0, *[None] * 8),
        ],
    )
