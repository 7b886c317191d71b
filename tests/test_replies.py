"""Tests for parsing API replies. All bodies are synthetic, and many are deliberately malformed."""

import json

from pinpost.operators import audits, directory, replies
from pinpost.operators.service_health import (
    OutageRule,
    health_windows,
    unrecovered_failures,
)
from pinpost.schemas import BULK_REPLIES, POINT, SINGLE_REPLIES
from tests.support import assert_rows_equal, timestamp_at, make_df, collect_rows

CANDIDATE = {
    "postcode": "A1",
    "admin_district": "é",
    "region": None,
    "latitude": 51,
    "longitude": -0.5,
}
MATCHED_FIELDS = ("A1", "é", None, 51.0, -0.5)
NULL_FIELDS = (None,) * 5

MATCH = (*MATCHED_FIELDS, 200, "ok")
MISS = (*NULL_FIELDS, 200, "OK")
TIMEOUT = (*NULL_FIELDS, -1, "timeout")
NO_CONNECTION = (*NULL_FIELDS, -2, "error de conexion")
UNEXPECTED = (*NULL_FIELDS, 0, "error inesperado")


def make_body(result, status=200):
    return json.dumps({"result": result, "status": status})


SUCCESS_REPLY = {"body": make_body([CANDIDATE, {"postcode": "later"}])}
ERROR_REPLY = {"http_status": 503}


def recorded(spark, records, schema=SINGLE_REPLIES):
    """Build a replies DataFrame with sequential IDs, duplicating the first two rows."""
    defaults = {
        "run_id": 1,
        "lat": 51.0,
        "lon": 0.0,
        "http_status": 200,
        "fetched_at": timestamp_at(0),
    }
    rows = [{**defaults, "reply_id": i, **record} for i, record in enumerate(records)]
    return make_df(spark, schema, rows + rows[:2])


def test_classifies_each_reply_type(spark):
    cases = [
        (SUCCESS_REPLY, MATCH),
        ({"body": f' \n{SUCCESS_REPLY["body"]}\t'}, MATCH),
        ({"body": make_body(None)}, MISS),
        ({"body": make_body([])}, MISS),
        ({"body": make_body([CANDIDATE], 404)}, (*NULL_FIELDS, 404, "OK")),
        ({"http_status": None, "failure": "timeout"}, TIMEOUT),
        ({"http_status": None, "failure": "connection"}, NO_CONNECTION),
        ({**SUCCESS_REPLY, "http_status": 429}, NO_CONNECTION),
        ({"body": None}, NO_CONNECTION),
        ({"body": ""}, NO_CONNECTION),
        ({"body": SUCCESS_REPLY["body"][:-1]}, NO_CONNECTION),
        ({"body": SUCCESS_REPLY["body"] + "x"}, NO_CONNECTION),
        ({"body": SUCCESS_REPLY["body"] + "]"}, NO_CONNECTION),
        ({"body": "{'status': 200}"}, NO_CONNECTION),
        ({"body": '{"status": 200, "result": [],}'}, NO_CONNECTION),
        ({"body": '{"status": NaN}'}, NO_CONNECTION),
        ({"body": "{}"}, UNEXPECTED),
        ({"body": "null"}, UNEXPECTED),
        ({"body": '{"status": 200}'}, UNEXPECTED),
        ({"body": make_body([CANDIDATE], "200")}, UNEXPECTED),
        ({"body": make_body([{"postcode": "A1"}])}, UNEXPECTED),
        ({"body": make_body([None])}, UNEXPECTED),
    ]
    classified_df = replies.classify_replies(
        recorded(spark, [record for record, _ in cases])
    )
    assert_rows_equal(
        classified_df,
        [(i, 51.0, 0.0, *outcome) for i, (_, outcome) in enumerate(cases)],
    )


def test_failures_and_misses_are_logged_but_throttling_is_not(spark):
    records = [
        {"body": make_body(None), "fetched_at": timestamp_at(0.25)},
        {"body": make_body(None), "fetched_at": timestamp_at(0.25)},
        {"failure": "connection", "detail": "reset"},
        {"failure": "timeout", "detail": "unused"},
        {"http_status": 500},
        {"body": "{}"},
        {"http_status": 429},
        SUCCESS_REPLY,
    ]
    start = timestamp_at(0).timestamp()
    assert_rows_equal(
        replies.reply_error_entries(recorded(spark, records)).select(
            "error", "timestamp"
        ),
        [
            ("No se encontro ningun resultado", start + 0.25),
            ("No se encontro ningun resultado", start + 0.25),
            ("Error de conexion: reset", start),
            ("Timeout...", start),
            ("Error de conexion: HTTP 500", start),
            ("Error inesperado: the reply lacks the expected fields", start),
        ],
    )


def test_resolves_to_first_non_retryable_reply_or_third_attempt(spark):
    attempts_by_lat = {
        1.0: [SUCCESS_REPLY, {"body": make_body(None)}],
        2.0: [ERROR_REPLY, {"http_status": 429}, SUCCESS_REPLY],
        3.0: [ERROR_REPLY, ERROR_REPLY, {"failure": "timeout"}, SUCCESS_REPLY],
        4.0: [{"http_status": 404}, SUCCESS_REPLY],
        5.0: [{"failure": "timeout"}],
    }
    records = [
        {**record, "lat": lat}
        for lat in attempts_by_lat
        for record in attempts_by_lat[lat]
    ]
    points = make_df(spark, POINT, [(float(lat), -0.0) for lat in range(1, 7)])
    resolved_df = replies.resolve_single_replies(recorded(spark, records))
    assert_rows_equal(
        replies.with_final_results(points, resolved_df).select(
            "lat", "estado_api", "attempts"
        ),
        [
            (1.0, 200, 1),
            (2.0, 200, 3),
            (3.0, -1, 3),
            (4.0, -2, 1),
            (5.0, -1, 1),
            (6.0, -2, 0),
        ],
    )


def make_geolocations(*lats):
    return [{"latitude": float(lat), "longitude": 0.0} for lat in lats]


def test_bulk_replies_preserve_every_requested_point(spark):
    results = [
        {"result": [CANDIDATE]},
        {"result": None},
        {},
        {"result": [{"postcode": "B2"}]},
    ]
    records = [
        {"geolocations": make_geolocations(1, 1, 2, 3, 4), "body": make_body(results)},
        {"geolocations": make_geolocations(4, 5), "failure": "timeout"},
        {"geolocations": make_geolocations(5), "body": make_body(results)},
        {"geolocations": make_geolocations(6), "body": make_body(results, 500)},
    ]
    bulk_df = recorded(spark, records, BULK_REPLIES)
    partial_match = ("B2", None, None, None, None, 200, "ok")
    outcomes = [
        MATCH,
        MISS,
        MISS,
        partial_match,
        UNEXPECTED,
        TIMEOUT,
        TIMEOUT,
        MATCH,
        UNEXPECTED,
    ]
    assert [
        row[4:] for row in collect_rows(replies.flatten_bulk_replies(bulk_df))
    ] == outcomes
    assert_rows_equal(
        replies.resolve_bulk_replies(bulk_df).select(
            "lat", "descripcion_estado", "attempts"
        ),
        [
            (1.0, "ok", 1),
            (2.0, "OK", 1),
            (3.0, "ok", 1),
            (4.0, "error inesperado", 1),
            (5.0, "ok", 2),
            (6.0, "error inesperado", 1),
        ],
    )
    assert_rows_equal(
        replies.unanswered_bulk_points(bulk_df),
        [(4.0, 0.0, 2, timestamp_at(0)), (6.0, 0.0, 1, timestamp_at(0))],
    )


def test_gazetteer_keeps_latest_record_without_merging_fields(spark):
    latest_candidates = [
        {"postcode": "A1", "region": "first"},
        {"postcode": "A1", "region": "second"},
        {},
    ]
    records = [
        SUCCESS_REPLY,
        {"body": make_body(latest_candidates)},
        {**SUCCESS_REPLY, "http_status": 201},
    ]
    assert_rows_equal(
        directory.build_gazetteer_from_replies(recorded(spark, records)),
        [("A1", None, "first", None, None, 3), ("later", None, None, None, None, 1)],
    )


def test_request_rate_uses_half_open_one_second_window_across_buckets(spark):
    times = [9.0, 9.000001, 9.5, 10.0, 10.0]
    audit = audits.request_rate_audit(
        recorded(spark, [{"fetched_at": timestamp_at(t)} for t in times]), 3
    )
    assert_rows_equal(audit, [(1, 5, 4, 2, 0, timestamp_at(9), timestamp_at(10))])


def test_retry_audit_matches_next_request_by_run_and_point(spark, as_if_large):
    records = [
        {"http_status": 429, "retry_after": 2},
        {"run_id": 2, "http_status": 429},
        {"http_status": 429, "fetched_at": timestamp_at(2), "lon": -0.0},
        {"fetched_at": timestamp_at(1.5)},
    ]
    assert_rows_equal(
        audits.retry_wait_audit(recorded(spark, records)),
        [
            (0, 2, 2, 2_000_000, False),
            (1, 1, None, None, None),
            (2, 1, 3, -500_000, True),
        ],
    )


def test_retry_outcomes_have_no_attempt_limit(spark):
    records = [ERROR_REPLY] * 25_000 + [
        SUCCESS_REPLY,
        ERROR_REPLY,
        {**ERROR_REPLY, "lat": 1.0},
        {**SUCCESS_REPLY, "lat": 2.0},
    ]
    outcomes = collect_rows(audits.retry_outcomes_by_attempt(recorded(spark, records)))
    assert outcomes[0] == (1, 3, 1, 1, 1)
    assert outcomes[1:-1] == [(attempt, 1, 0, 0, 1) for attempt in range(2, 25_001)]
    assert outcomes[-1] == (25_001, 1, 1, 0, 0)


def test_reply_falls_in_five_sliding_windows(spark):
    windows = health_windows(
        recorded(spark, [{"failure": "timeout", "fetched_at": timestamp_at(60)}])
    )
    assert_rows_equal(
        windows,
        [(timestamp_at(60 * minute), 1, 1, 0, 1, 100.0) for minute in range(-3, 2)],
    )


def test_outage_can_span_multiple_periods(spark):
    outage_times = [i / 2 for i in range(-3, 60)]
    below_threshold_times = [100 + i / 2 for i in range(9)]
    times = outage_times + below_threshold_times + [outage_times[-1] + 0.500001]
    rule = OutageRule(period_us=10_000_000)
    failure_sessions = rule.spells(
        recorded(spark, [{**ERROR_REPLY, "fetched_at": timestamp_at(t)} for t in times])
    )
    assert_rows_equal(
        rule.outages(failure_sessions),
        [(1, timestamp_at(-1.5), timestamp_at(29.5), 63)],
    )


def test_recovery_must_follow_failure_within_one_minute(spark, either_size):
    delays = {1.0: 0, 2.0: 60, 3.0: 60.000001, 4.0: -0.000001, 5.0: 20}
    failures = [
        {**ERROR_REPLY, "lat": lat, "fetched_at": timestamp_at(30)} for lat in delays
    ]
    retries = [
        {"lat": lat, "fetched_at": timestamp_at(30 + delay)}
        for lat, delay in delays.items()
    ]
    alerts = unrecovered_failures(recorded(spark, failures + retries))
    assert_rows_equal(alerts.select("lat"), [(3.0,), (4.0,)])
