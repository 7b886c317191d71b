import json

import pytest

from pinpost.functions.outcomes import MISS
from pinpost.plans import lookups
from pinpost.plans.enrichment import JobFolder
from pinpost.plans.retries import retry_failures
from pinpost.schemas import SINGLE_REPLIES, STORED
from pinpost.sources.results import ResultsTable
from tests.fake_service import make_fake_service
from tests.support import (
    Stop,
    assert_rows_equal,
    timestamp_at,
    make_df,
    read_json_records,
    inject_failure,
    write_files,
)

STORED_ROWS = [(1, 50.0, -1.0, "A1"), (2, 51.0, -1.0, *[None] * 5, 200)]
STORED_ROWS += [(3, 52.0, -1.0, *[None] * 5, -1)]


@pytest.fixture
def job(spark, tmp_path):
    job_folder = JobFolder(spark, str(tmp_path / "job"))
    job_folder.results.append(make_df(spark, STORED, STORED_ROWS))
    return job_folder


def write_log_entries(base_dir, entries):
    keys = ("lat", "lon", "error", "timestamp")
    lines = [json.dumps(dict(zip(keys, (*entry, 1.0)))) for entry in entries]
    # The truncated last line is synthetic test data.
    return write_files(
        base_dir / "logs", {"errors.log": "\n".join([*lines, '{"lat": 59'])}
    )


def test_retries_only_unresolved_failures_after_restart(
    spark, tmp_path, job, monkeypatch
):
    entries = [(lat, -1.0, "Timeout...") for lat in (50.0, 51.0, 52.0, 52.0, 53.0)]
    log_dir = write_log_entries(
        tmp_path, [*entries, (54.0, 1.0, "Timeout..."), (55.0, -1.0, MISS.message)]
    )
    service = make_fake_service(
        spark, tmp_path / "replies", {53.0: [TimeoutError()] * 3}, workers=1
    )
    lookup = lookups.service_lookup(service)
    inject_failure(monkeypatch, ResultsTable, "add")
    with pytest.raises(Stop):
        retry_failures(log_dir, lookup, job)

    columns = ("lat", "attempts", "outcome", "postcode")
    expected = [
        (52.0, 1, "matched", "P52.0"),
        (53.0, 3, "failed", None),
        (54.0, 1, "missed", None),
    ]
    assert_rows_equal(retry_failures(log_dir, lookup, job).select(*columns), expected)
    assert service.single_replies.read().count() == 5
    assert_rows_equal(
        retry_failures(log_dir, lookup, job).select(*columns), expected[1:2]
    )

    results = job.results.read()
    assert_rows_equal(results.filter("id <= 3"), make_df(spark, STORED, STORED_ROWS))
    assert_rows_equal(
        results.filter("id > 3").select("lat", "estado_api"), [(52.0, 200), (54.0, 200)]
    )
    assert sorted(
        entry["lat"] for entry in read_json_records(tmp_path / "job/errors")
    ) == [53, 53, 54]
    assert (
        spark.read.parquet(str(max(tmp_path.glob("job/input/quarantine/v*")))).count()
        == 1
    )


def test_non_200_body_status_is_logged_as_failure(spark, tmp_path, job):
    log_dir = write_log_entries(
        tmp_path, [(56.0, -0.0, "Timeout..."), (56.0, 0.0, "Timeout...")]
    )
    reply = (1, 1, 56.0, 0.0, 200, None, '{"status": 404}', None, None, timestamp_at(0))
    lookup = lookups.recorded_lookup(make_df(spark, SINGLE_REPLIES, [reply]))
    assert_rows_equal(
        retry_failures(log_dir, lookup, job).select("attempts", "outcome"),
        [(1, "failed")],
    )
    (entry,) = read_json_records(tmp_path / "job/errors")
    assert entry["error"] == "Error inesperado: status 404"
