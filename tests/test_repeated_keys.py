"""Test that duplicate JSON keys resolve to the last value and large timestamps are preserved."""

import pytest

from pinpost.operators.replies import classify_replies, flatten_bulk_replies
from pinpost.schemas import BULK_REPLIES, LINES, SINGLE_REPLIES
from pinpost.sources.error_log import parse_log_entries
from pinpost.streaming.errors import ErrorCounts
from pinpost.streaming.pieces import stream_lines
from tests.support import assert_rows_equal, make_df, write_files

CANDIDATES = (
    '[{"postcode":"old","postcode":"A1","admin_district":null,"region":null,'
    '"latitude":1,"longitude":2},{"x":1,"x":2}]'
)
LOG = [
    '{"lat":1,"lon":2,"error":"plain","timestamp":7201.5}',
    '{"lat":1,"lon":2,"error":"old","error":"repeated","timestamp":7202}',
    '{"lat":1,"lon":2,"error":"milliseconds","timestamp":1709510400123}',
    '{"lat":1,"lon":2,"error":"no date","timestamp":1e300}',
]


@pytest.fixture
def default_session(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return spark


def test_single_reply_accepts_duplicate_keys(default_session):
    body = f'{{"status":200,"x":1,"x":2,"result":{CANDIDATES}}}'
    replies = make_df(
        default_session, SINGLE_REPLIES, [{"http_status": 200, "body": body}]
    )
    assert_rows_equal(
        classify_replies(replies).select("postcode", "descripcion_estado"),
        [("A1", "ok")],
    )


def test_bulk_reply_accepts_duplicate_keys(default_session):
    body = f'{{"status":200,"result":[{{"x":1,"x":2,"result":{CANDIDATES}}}]}}'
    reply = {
        "http_status": 200,
        "body": body,
        "geolocations": [{"latitude": 1, "longitude": 2}],
    }
    results = flatten_bulk_replies(make_df(default_session, BULK_REPLIES, [reply]))
    assert_rows_equal(results.select("postcode", "descripcion_estado"), [("A1", "ok")])


def test_log_parser_handles_duplicate_keys_and_large_timestamps(default_session):
    entries = parse_log_entries(
        make_df(default_session, LINES, [("a", 1, line) for line in LOG])
    )
    timestamps_us = [7_201_500_000, 7_202_000_000, 1_709_510_400_123_000_000, None]
    error_kinds = ["plain", "repeated", "milliseconds", "no date"]
    assert_rows_equal(
        entries.selectExpr("error", "unix_micros(logged_at)"),
        zip(error_kinds, timestamps_us),
    )


def test_error_stream_counts_every_entry(default_session, tmp_path):
    source = write_files(tmp_path / "in", {"a.log": "\n".join(LOG), "b.log": LOG[3]})
    errors = ErrorCounts(default_session, str(tmp_path / "job"))
    errors.start(
        stream_lines(default_session, source, maxFilesPerTrigger=1)
    ).awaitTermination()
    assert_rows_equal(
        errors.counts.read().selectExpr(
            "unix_seconds(hour_start)", "error_kind", "entry_count"
        ),
        [
            (7_200, "plain", 1),
            (7_200, "repeated", 1),
            (1_709_510_400_000, "milliseconds", 1),
            (None, "no date", 2),
        ],
    )
