import io
import urllib.error
import urllib.request
from http.client import IncompleteRead
from itertools import pairwise
from urllib.response import addinfourl

import pytest

from pinpost.operators.audits import request_rate_audit, retry_wait_audit
from pinpost.operators.replies import resolve_single_replies
from pinpost.schemas import POINT
from pinpost.sources.service import HttpReply, RequestPolicy, send_http
from tests.fake_service import LATENCY_S, make_fake_service
from tests.support import assert_rows_equal, make_df, collect_rows

THROTTLED = HttpReply(429, 2, "")
UNAVAILABLE = HttpReply(503, None, "")


def points(spark, count):
    return make_df(spark, POINT, [(float(i), -0.00001) for i in range(count)])


@pytest.mark.parametrize(("rate", "workers"), [(15, 15), (15, 4), (2, 15), (0.5, 15)])
def test_rate_limit_is_enforced_across_workers(spark, tmp_path, rate, workers):
    failures_by_lat = {float(i): [THROTTLED, UNAVAILABLE] for i in range(0, 300, 7)}
    service = make_fake_service(
        spark, tmp_path, failures_by_lat, requests_per_second=rate, workers=workers
    )
    replies = service.ask(points(spark, 300))
    (audit,) = request_rate_audit(replies).collect()
    assert audit.request_count == 300 + 2 * len(failures_by_lat)
    assert 0.75 * rate <= audit.peak_load <= max(rate, 1)
    assert retry_wait_audit(replies).filter("too_early IS NOT FALSE").isEmpty()


def test_retries_only_network_failures_throttling_and_server_errors(spark, tmp_path):
    failures_by_lat = {
        1.0: [TimeoutError()] * 5,
        2.0: [ConnectionResetError("reset"), UNAVAILABLE],
        3.0: [HttpReply(404, None, "")],
        4.0: [HttpReply(200, None, "<html>")],
        5.0: [THROTTLED] * 5,
    }
    replies = make_fake_service(spark, tmp_path, failures_by_lat).ask(points(spark, 6))
    assert replies.count() == 12
    assert_rows_equal(
        resolve_single_replies(replies).select(
            "lat", "estado_api", "attempts", "result_lon"
        ),
        [
            (0.0, 200, 1, -0.00001),
            (1.0, -1, 3, None),
            (2.0, 200, 3, -0.00001),
            (3.0, -2, 1, None),
            (4.0, -2, 1, None),
            (5.0, -2, 3, None),
        ],
    )


def test_retry_delay_depends_on_failure_type(spark, tmp_path):
    failures_by_lat = {
        0.0: [THROTTLED, HttpReply(429, None, ""), UNAVAILABLE, TimeoutError()]
    }
    service = make_fake_service(spark, tmp_path, failures_by_lat, workers=1, attempts=5)
    times = [
        t
        for _, t in collect_rows(
            service.ask(points(spark, 1)).select("reply_id", "fetched_at")
        )
    ]
    delays = [(later - earlier).total_seconds() for earlier, later in pairwise(times)]
    assert delays == pytest.approx(
        [2 + LATENCY_S, 1 + LATENCY_S, 0.3 + LATENCY_S, 5.3], abs=1e-5
    )


def test_replies_are_stored_with_unique_ids(spark, tmp_path):
    service = make_fake_service(spark, tmp_path, workers=2)
    service.ask(points(spark, 5))
    service.ask(points(spark, 5))
    stored_df = service.single_replies.read()
    assert stored_df.select("reply_id").distinct().count() == 10
    assert stored_df.select("run_id").distinct().count() == 2


def test_request_policy_requires_positive_rate():
    with pytest.raises(ValueError, match="positive"):
        RequestPolicy(requests_per_second=0)


def mock_http_response(monkeypatch, response_or_error):
    sent_requests = []

    def urlopen(request, timeout):
        sent_requests.append((request.get_method(), request.data, timeout))
        if isinstance(response_or_error, Exception):
            raise response_or_error
        return response_or_error

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return sent_requests


@pytest.mark.parametrize(
    ("payload", "request_sent"), [(None, ("GET", None, 5)), ("{}", ("POST", b"{}", 5))]
)
def test_send_http_uses_post_only_with_payload(monkeypatch, payload, request_sent):
    sent_requests = mock_http_response(
        monkeypatch, addinfourl(io.BytesIO("é".encode()), {}, "", 200)
    )
    assert send_http("https://service.invalid", payload, 5) == HttpReply(200, None, "é")
    assert sent_requests == [request_sent]


@pytest.mark.parametrize(
    ("header", "seconds"), [(" 7", 7), ("Mon, 04 Mar 2024 00:00 GMT", None)]
)
def test_send_http_returns_http_error_as_reply(monkeypatch, header, seconds):
    http_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": header}, io.BytesIO(b"wait")
    )
    mock_http_response(monkeypatch, http_error)
    assert send_http("https://service.invalid", None, 5) == HttpReply(
        429, seconds, "wait"
    )


@pytest.mark.parametrize(
    ("raised", "seen"),
    [
        (urllib.error.URLError(TimeoutError()), TimeoutError),
        (urllib.error.URLError("no such host"), OSError),
        (IncompleteRead(b""), ConnectionError),
    ],
)
def test_send_http_maps_network_failures_to_exception_types(monkeypatch, raised, seen):
    mock_http_response(monkeypatch, raised)
    with pytest.raises(seen):
        send_http("https://service.invalid", None, 5)
