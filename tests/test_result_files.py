"""Tests for reading result CSV files in any dialect. The malformed records are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pinpost.schemas import ENRICHED
from pinpost.sources.results import ResultsTable
from pinpost.streaming.pieces import stream_files
from pinpost.streaming.result_files import ResultFileLoader
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    collect_rows,
    inject_failure,
    write_files,
)

SPANISH_CSV_OPTIONS = {
    "separator": ";",
    "decimal_mark": ",",
    "missing": ("s/d",),
    "lat_column": "latitud",
    "time_format": "dd/MM/yyyy HH:mm:ss,SSSSSS",
    "headers": (("note", "anotación"),),
}
FILE_SCHEMA = {
    "lat": "double",
    "note": "string",
    "count": "bigint",
    "seen": "timestamp",
}
NOTES = [
    "NA",
    " s/d ",
    "a;b",
    'say "é"',
    '"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " ",
    "#",
]


@pytest.mark.parametrize("after", [False, True])
def test_restarted_stream_loads_each_row_exactly_once(
    spark, tmp_path, monkeypatch, after
):
    schema = {"row_id": "bigint", **ENRICHED}

    def write_csv(name, *records):
        write_files(tmp_path / "in", {name: "\n".join([",".join(schema), *records])})

    def run_loader():
        loader = ResultFileLoader(spark, str(tmp_path / "job"), schema=schema)
        files = stream_files(spark, str(tmp_path / "in"), maxFilesPerTrigger=1)
        loader.start(files).awaitTermination()
        return loader

    write_csv("a.csv", "1,51,0,A1,,,,,200,ok", "2,,0,,,,,,,", "3,51,0")
    write_csv(
        "b.csv", "4,51,0,A1,,,,,200,ok", f"5,51,0,{'A' * 13},,,,,,", "6,inf,0,,,,,,,"
    )
    inject_failure(monkeypatch, ResultsTable, "add", 2, after)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_loader()
    write_csv("c.csv", f"7,52,0,{'😀' * 12},,,,,,")
    run_loader()
    loader = run_loader()

    statuses = dict(collect_rows(loader.verdicts().select("row_id", "verdict")))
    rejected = {2: "no_position", 5: "too_long", 6: "no_position"}
    assert statuses == dict.fromkeys((1, 4, 7), "loaded") | rejected
    assert_rows_equal(
        loader.results.read().dropna(subset="created_at").select("id"),
        [(1,), (2,), (3,)],
    )
    assert_rows_equal(loader.misfits.read(), [("a.csv", "3,51,0", "not 10 fields")])
    assert loader.quarantine.read().count() == 3


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        stream_files(spark, str(tmp_path / "nowhere"))
