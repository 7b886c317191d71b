"""Test report queries on a small synthetic dataset against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from pinpost.functions.geo import EARTH_RADIUS_M
from pinpost.queries import matching, preparation, profiles, reports, service
from tests.support import NAN, assert_rows_equal, timestamp_at, write_tables

DAY_S = 86_400
# Distance in metres per 0.001 degrees of latitude.
STEP_M = math.radians(0.001) * EARTH_RADIUS_M

GAZETTEER = [
    ("A1", "Ash", "North", 51.0, 0.0),
    ("A2", "Ash", "North", 52.0, 0.0),
    ("A3", "Ash", "North", None, None),
    ("B1", None, None, 53.0, 0.0),
]
STORED = [
    (1, 51.0, 0.0, "A1", "Ash", "North", 51.0, 0.0, 200, "ok", timestamp_at(0)),
    (
        2,
        51.0,
        -0.0,
        "A1",
        "Ash",
        "North",
        51.0,
        0.0,
        200,
        "ok",
        timestamp_at(DAY_S - 1),
    ),
    (3, 51.0, 0.0, " a2 ", "Ash", "South", 51.001, 0.0, 200, "ok", timestamp_at(DAY_S)),
    (4, 52.0, 0.0, "A2", "Ash", "South", 52.0, 0.0, 200, "ok", timestamp_at(DAY_S)),
    (5, 54.0, -0.05, "", "", None, NAN, None, None, "ok", None),
    (6, 55.0, 0.0, None, None, None, None, None, 200, "OK", timestamp_at(DAY_S)),
    (7, 53.0, 0.0, None, None, None, None, None, -1, "timeout", timestamp_at(5)),
    (8, 53.0, 0.0, None, None, None, NAN, None, -1, "timeout", timestamp_at(3 * DAY_S)),
]
RAW = [(1, 51, 0.0), (2, 53, -0.0), (3, 53, 0.0), (4, 54, -0.05), (5, 56, 0.0)]
RAW += [(6, NAN, 1), (7, None, 1)]
CHUNK = (
    "lon,lat,postcode 0,51,A1 -0,51.0,A1 0,51,A1 -0.05,54, 0,x,A2 0,52 0,53,".split()
)
LOG = [
    (55, "Timeout...", 9.5),
    (57, "Error: a: b", 2),
    (57, "Error", 1),
    (56, "Error:", 3),
]


def make_reply(reply_id, lat, postcode, district="Ash", result_lat=None):
    candidate = {"postcode": postcode, "admin_district": district, "region": "North"}
    candidate |= {"latitude": result_lat or lat, "longitude": 0.0}
    body = json.dumps({"status": 200, "result": postcode and [candidate]})
    return reply_id, 1, lat, 0.0, 200, None, body, None, None, timestamp_at(reply_id)


REPLIES = [
    make_reply(1, 51.0, None),
    make_reply(2, 51.0, "A1"),
    make_reply(3, 52.0, "A2", "Elm"),
    make_reply(4, 53.0, None),
    make_reply(5, 54.0, "B1"),
    make_reply(6, 55.0, "C1"),
]

EXPECTED_RESULTS = {
    reports.region_ranking: [
        ("South", 2, 2, 40.0, 1),
        ("North", 1, 2, 40.0, 2),
        (None, 1, 1, 20.0, 2),
    ],
    reports.status_breakdown: [
        (200, "ok", 4, 0, 50.0),
        (None, "ok", 1, 0, 12.5),
        (200, "OK", 1, 1, 12.5),
        (-1, "timeout", 2, 2, 25.0),
    ],
    reports.top_postcodes_per_district: [
        ("Ash", 1, "A1", 2),
        ("Ash", 2, " a2 ", 1),
        ("Ash", 3, "A2", 1),
        ("", 1, "", 1),
    ],
    reports.district_coverage: [("Ash", 3, 2, 3, 66.67), (None, 1, 0, 0, 0.0)],
    reports.match_distance_by_district: [
        ("Ash", 4, 1, STEP_M / 4, 0.0, 0.85 * STEP_M, STEP_M)
    ],
    reports.daily_load_quality: [
        (date(2024, 3, 4), 3, 1, 1, 33.33, 3),
        (date(2024, 3, 5), 3, 1, 0, 33.33, 6),
        (date(2024, 3, 7), 1, 1, 1, 100.0, 7),
        (None, 1, 0, 1, 0.0, None),
    ],
    reports.coverage_grid: [
        (510, 0, 3, 2, 0, 0.0),
        (520, 0, 1, 1, 0, 0.0),
        (530, 0, 2, 0, 2, 100.0),
        (540, -1, 1, 1, 0, 0.0),
        (550, 0, 1, 0, 1, 100.0),
    ],
    reports.stale_matches: [
        (3, " a2 ", "moved"),
        (4, "A2", "reassigned"),
        (5, "", "unlisted"),
    ],
    reports.conflicting_results: [(51.0, 0.0, 2, 3, "A1", " a2 ")],
    reports.reconcile_files_and_store: [
        (51.0, 0.0, "A1", 3, 2),
        (51.0, 0.0, " a2 ", 0, 1),
        (52.0, 0.0, "A2", 0, 1),
        (53.0, 0.0, None, 1, 2),
        (55.0, 0.0, None, 0, 1),
    ],
    reports.reconcile_error_log: [
        (53.0, 0.0, "unlogged", 2),
        (56.0, 0.0, "unstored", 1),
        (57.0, 0.0, "unstored", 2),
    ],
    reports.error_summary: [
        ("Timeout...", 1, 1, timestamp_at(9.5), timestamp_at(9.5)),
        ("Error", 3, 2, timestamp_at(1), timestamp_at(3)),
    ],
    reports.unmatched_points: [
        (53.0, 0.0, 2, -1, "timeout", timestamp_at(3 * DAY_S)),
        (55.0, 0.0, 1, 200, "OK", timestamp_at(DAY_S)),
    ],
    reports.value_frequency: [
        ("postcode", "A1", 2, 25.0),
        *(("postcode", value, 1, 12.5) for value in (" a2 ", "A2", "")),
        ("admin_district", "Ash", 4, 50.0),
        ("admin_district", "", 1, 12.5),
        ("region", "North", 2, 25.0),
        ("region", "South", 2, 25.0),
    ],
    service.provider_agreement: [
        ("same", 2, 40.0),
        ("local_only", 1, 20.0),
        ("service_only", 2, 40.0),
    ],
    service.directory_differences: [
        ("A2", "reassigned", 52.0, 0.0, "Elm", "North"),
        ("B1", "moved", 54.0, 0.0, "Ash", "North"),
        ("C1", "unlisted", 55.0, 0.0, "Ash", "North"),
    ],
    matching.pending_points: [
        (53.0, 0.0, 2, 2),
        (54.0, -0.05, 4, 1),
        (56.0, 0.0, 5, 0),
    ],
    matching.enrich_with_store_cache: [
        (51.0, 0.0, " a2 ", "Ash", "South", "store"),
        (53.0, 0.0, "B1", None, None, "gazetteer"),
        (54.0, -0.05, "", "", None, "store"),
        (56.0, 0.0, None, None, None, "none"),
    ],
    preparation.repeated_points: [(53.0, 0.0, 2, 2, 3), (None, 1.0, 2, 6, 7)],
    preparation.distinct_rows: [
        (*STORED[0][:-1], 2),
        *((*STORED[index][:-1], 1) for index in (2, 3, 5)),
        (5, 54.0, -0.05, "", "", None, None, None, None, "ok", 1),
        (*STORED[6][:-1], 2),
    ],
    # 1/32 (3.125%) and 3/32 (9.375%) are exact ties, so half-even rounding applies.
    profiles.missing_patterns: [
        ("", 28, 87.5),
        ("lat", 1, 3.12),
        ("region,fetched_at", 3, 9.38),
    ],
    profiles.column_summary: [
        (1, "id", "bigint", 8, 11, 8, 0, 8, None, None),
        (2, "lat", "double", 8, 11, 8, 0, 5, None, None),
        (3, "lon", "double", 8, 11, 8, 0, 2, None, None),
        (4, "postcode", "string", 8, 11, 5, 3, 4, 0, 4),
        (5, "admin_district", "string", 8, 11, 5, 3, 2, 0, 3),
        (6, "region", "string", 8, 11, 4, 4, 2, 5, 5),
        (7, "result_lat", "double", 8, 11, 4, 4, 3, None, None),
        (8, "result_lon", "double", 8, 11, 4, 4, 1, None, None),
        (9, "estado_api", "bigint", 8, 11, 7, 1, 2, None, None),
        (10, "descripcion_estado", "string", 8, 11, 8, 0, 3, 2, 7),
        (11, "created_at", "timestamp", 8, 11, 7, 1, 5, None, None),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    complete_row = (
        0,
        1.0,
        1.0,
        "NA",
        "",
        "North",
        1.0,
        1.0,
        200,
        "ok",
        timestamp_at(0),
    )
    enriched_rows = (
        [complete_row] * 28
        + [(0, NAN, *complete_row[2:])]
        + [(*complete_row[:5], None, *complete_row[6:-1], None)] * 3
    )
    log_entries = [
        json.dumps(
            {
                "lat": lat,
                "lon": 0,
                "error": error,
                "timestamp": timestamp_at(seconds).timestamp(),
            }
        )
        for lat, error, seconds in LOG
    ]
    tables = {
        "gazetteer": GAZETTEER,
        "stored_postcodes": STORED,
        "coords_raw": RAW,
        "lookup_replies": REPLIES,
        "enriched_rows": enriched_rows,
        "chunk_lines": [("chunk_7.csv", *line) for line in enumerate(CHUNK, 1)],
        "error_lines": [
            ("log", *line) for line in enumerate([*log_entries, log_entries[0][:-1]], 1)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data, query):
    assert_rows_equal(query(spark, data), EXPECTED_RESULTS[query])
