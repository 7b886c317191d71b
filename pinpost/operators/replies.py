"""Parse recorded replies from the postcode service into results.

A reply may have been recorded more than once; duplicates share a ``reply_id`` and count once.
Bodies are parsed before any shuffle, so only the few extracted fields are shuffled.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    when,
)

from pinpost.functions import outcomes
from pinpost.functions.json_text import DOCUMENT, JsonPath, with_parsed_json
from pinpost.functions.outcomes import (
    MAX_ATTEMPTS,
    CONNECTION_ERROR,
    HTTP_OK,
    MATCH,
    MISS,
    TIMEOUT,
    UNEXPECTED_ERROR,
)
from pinpost.functions.times import epoch_seconds
from pinpost.functions.values import with_columns_no_pushdown
from pinpost.operators.cleaning import drop_duplicate_records, drop_incomplete
from pinpost.schemas import ENRICHED, GAZETTEER, RESULT

# Maps each result column to its JSON key in a candidate returned by the service.
CANDIDATE_FIELD_MAP = {
    "postcode": "postcode",
    "admin_district": "admin_district",
    "region": "region",
    "result_lat": "latitude",
    "result_lon": "longitude",
}

_ATTEMPT_COLUMNS = (*RESULT, "error", "fetched_at", "retryable")


def filter_successful_replies(replies: DataFrame) -> DataFrame:
    """Keep replies whose HTTP status and parsed body (``DOCUMENT``) both report success."""
    return _with_parsed_body(replies.filter(outcomes.is_http_ok())).filter(
        col("status") == HTTP_OK
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Return one row per single-point reply, with its result columns.

    A match uses the first candidate, which the service lists as the nearest. A well-formed reply
    with no candidate is a miss, and keeps the status code from its body.
    """
    return drop_duplicate_records(
        _classify_single_replies(replies).select("reply_id", *ENRICHED)
    )


def flatten_bulk_replies(replies: DataFrame) -> DataFrame:
    """Return one row per bulk reply and requested point, including points of failed requests."""
    return drop_duplicate_records(
        _classify_bulk_replies(replies).select("reply_id", "point_no", *ENRICHED)
    )


def resolve_single_replies(
    replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each point's final result and number of ``attempts`` from single-point replies."""
    return _resolve_attempts(
        _classify_single_replies(replies).withColumn("point_no", lit(0)), max_attempts
    )


def resolve_bulk_replies(
    replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each point's final result from bulk replies, using its first occurrence in each."""
    return _resolve_attempts(_classify_bulk_replies(replies), max_attempts)


def with_final_results(points: DataFrame, final_results: DataFrame) -> DataFrame:
    """Join each distinct point to its final result; points with no reply get a connection error."""
    defaults = {
        "estado_api": CONNECTION_ERROR.status,
        "descripcion_estado": CONNECTION_ERROR.label,
        "error": CONNECTION_ERROR.message + "no reply",
        "fetched_at": current_timestamp(),
        "attempts": 0,
    }
    no_reply = col("attempts").isNull()
    return points.join(final_results, ["lat", "lon"], "left").withColumns(
        {
            name: when(no_reply, value).otherwise(col(name))
            for name, value in defaults.items()
        }
    )


def error_entries(results: DataFrame) -> DataFrame:
    """Build a log entry for each result with an ``error``, covering all failures and misses."""
    return results.filter("error IS NOT NULL").select(
        "lat", "lon", "error", epoch_seconds("fetched_at").alias("timestamp")
    )


def reply_error_entries(replies: DataFrame) -> DataFrame:
    """Build error log entries for single-point replies. Throttling is not treated as an error."""
    unthrottled = replies.filter(
        ~col("http_status").eqNullSafe(outcomes.HTTP_TOO_MANY_REQUESTS)
    )
    classified = _classify_single_replies(unthrottled).select(
        "reply_id", "lat", "lon", "error", "fetched_at"
    )
    return error_entries(drop_duplicate_records(classified))


def unanswered_bulk_points(replies: DataFrame) -> DataFrame:
    """Return the points in bulk requests that no reply answered, so they can be retried."""
    exploded = _with_answers(replies).select(
        "reply_id",
        "fetched_at",
        "answer_count",
        posexplode("geolocations").alias("no", "point"),
    )
    points = exploded.selectExpr("*", "point.latitude AS lat", "point.longitude AS lon")
    return (
        drop_incomplete(points, ["lat", "lon"])
        .groupBy("lat", "lon")
        .agg(
            count_distinct("reply_id").alias("request_count"),
            F.max("fetched_at").alias("last_asked_at"),
            expr("bool_or(no < answer_count) AS answered"),
        )
        .filter("NOT answered")
        .drop("answered")
    )


def _with_parsed_body(replies: DataFrame) -> DataFrame:
    """Parse the body into ``DOCUMENT`` and add its ``status`` and an ``unreadable`` flag."""
    parsed = with_parsed_json(replies, when(~outcomes.is_failed(), col("body")))
    body_columns = {
        "status": DOCUMENT["status"].integer(),
        "unreadable": isnull(DOCUMENT.column),
    }
    return parsed.withColumns(body_columns)


def _with_answers(replies: DataFrame) -> DataFrame:
    """Add ``answers``: a bulk reply's result array, aligned with the first requested points."""
    elements = when(col("status") == HTTP_OK, DOCUMENT["result"].to("array<variant>"))
    answers = F.slice(coalesce(elements, array()), 1, size("geolocations"))
    parsed = _with_parsed_body(replies).withColumn("answers", answers)
    return parsed.withColumn("answer_count", size("answers"))


def _first_candidate(candidates: JsonPath) -> dict[str, Column]:
    return {
        name: candidates[0][key].to(GAZETTEER[name])
        for name, key in CANDIDATE_FIELD_MAP.items()
    }


def _classify_single_replies(replies: DataFrame) -> DataFrame:
    candidates = DOCUMENT["result"]
    parsed = _with_parsed_body(replies).withColumns(_first_candidate(candidates))
    has_keys = (
        isnotnull(name) | candidates[0][key].is_present()
        for name, key in CANDIDATE_FIELD_MAP.items()
    )
    is_success = col("status") == HTTP_OK
    label = (
        _label_failures()
        .when(reduce(and_, has_keys, is_success), MATCH.label)
        .when(~is_success | (is_success & candidates.is_empty()), MISS.label)
        .otherwise(UNEXPECTED_ERROR.label)
    )
    return _with_outcome(parsed, label)


def _classify_bulk_replies(replies: DataFrame) -> DataFrame:
    reply_columns = [
        "reply_id",
        "http_status",
        "failure",
        "detail",
        "fetched_at",
        "status",
        "unreadable",
    ]
    # An inner explode would make Spark parse the answers again to check for an empty array.
    pairs = posexplode_outer(arrays_zip("geolocations", "answers")).alias(
        "point_no", "pair"
    )
    exploded = _with_answers(replies).select(*reply_columns, "answer_count", pairs)
    candidates = JsonPath("pair.answers")["result"]
    points = exploded.filter("point_no IS NOT NULL").withColumns(
        {
            "lat": col("pair.geolocations.latitude"),
            "lon": col("pair.geolocations.longitude"),
            **_first_candidate(candidates),
        }
    )
    has_no_candidate = isnull("postcode") & coalesce(candidates.is_empty(), lit(True))
    label = (
        _label_failures()
        .when(col("point_no") >= col("answer_count"), UNEXPECTED_ERROR.label)
        .when(has_no_candidate, MISS.label)
        .otherwise(MATCH.label)
    )
    return _with_outcome(points, label)


def _label_failures() -> Column:
    """Label timeouts and connection errors; callers chain further ``when`` clauses."""
    timeout = when(col("failure") == outcomes.TIMED_OUT, TIMEOUT.label)
    return timeout.when(col("unreadable"), CONNECTION_ERROR.label)


def _with_outcome(replies: DataFrame, label: Column) -> DataFrame:
    """Add the status and error message for a label; null the candidate columns of non-matches."""
    labelled = with_columns_no_pushdown(replies, {"descripcion_estado": label})
    label = col("descripcion_estado")
    cause = expr("""CASE WHEN detail IS NOT NULL THEN detail
                WHEN failure IS NOT NULL THEN concat('request failed (', failure, ')')
                WHEN http_status >= 400 THEN concat('HTTP ', http_status)
                WHEN unreadable THEN 'the reply is not valid JSON'
                ELSE 'the reply lacks the expected fields' END""")
    return labelled.withColumns(
        {
            **{name: when(label == MATCH.label, col(name)) for name in GAZETTEER},
            "estado_api": outcomes.status_code_for_label(label, col("status")),
            "error": outcomes.error_message(label, cause),
            "retryable": outcomes.is_retryable(),
        }
    )


def _resolve_attempts(results: DataFrame, max_attempts: int) -> DataFrame:
    """Select each point's final result from its first ``max_attempts`` replies."""
    deduped = drop_duplicate_records(
        results.select("reply_id", "point_no", "lat", "lon", *_ATTEMPT_COLUMNS)
    )
    # A reply that lists a point twice counts as one attempt. Spark also applies the rank limit
    # before the shuffle, so a frequently requested point doesn't cause skew.
    point_window = Window.partitionBy("lat", "lon")
    ranked = deduped.withColumn(
        "attempts", dense_rank().over(point_window.orderBy("reply_id"))
    )
    ranked = ranked.filter(col("attempts") <= max_attempts)

    # Take the earliest non-retryable reply, falling back to the last attempt.
    sort_key = when(col("retryable"), -col("attempts")).otherwise(col("attempts"))
    row_num = row_number().over(point_window.orderBy("retryable", sort_key, "point_no"))
    final_results = ranked.withColumn("place", row_num).filter("place = 1")
    return final_results.drop("reply_id", "point_no", "retryable", "place")
