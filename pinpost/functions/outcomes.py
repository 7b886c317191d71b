"""Lookup outcomes and their status codes, labels and log messages."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring_index, when

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# The service's rate limit in requests per second, the retry delay when a throttled response
# doesn't specify one, and the maximum number of attempts per point.
REQUEST_QUOTA = 15
DEFAULT_RETRY_AFTER_S = 1
MAX_ATTEMPTS = 3

# Values of the ``failure`` column for recorded requests that received no HTTP response.
TIMED_OUT = "timeout"
NO_CONNECTION = "connection"


class Outcome(NamedTuple):
    """A lookup outcome's stored status code, stored label and log message prefix."""

    status: int
    label: str
    message: str | None


# Consumers of the results table and the error log depend on these codes, labels and messages.
MATCH = Outcome(200, "ok", None)
MISS = Outcome(200, "OK", "No se encontro ningun resultado")
TIMEOUT = Outcome(-1, "timeout", "Timeout...")
CONNECTION_ERROR = Outcome(-2, "error de conexion", "Error de conexion: ")
UNEXPECTED_ERROR = Outcome(0, "error inesperado", "Error inesperado: ")


def is_failed() -> Column:
    """Check whether a recorded request received no response or an HTTP error."""
    return expr("failure IS NOT NULL OR coalesce(http_status >= 400, false)")


def is_retryable() -> Column:
    """Check for a retryable failure: no response, throttling or a server error."""
    return expr(
        "failure IS NOT NULL OR coalesce("
        f"http_status = {HTTP_TOO_MANY_REQUESTS} OR http_status BETWEEN 500 AND 599, false)"
    )


def is_http_ok() -> Column:
    """Check whether a recorded request returned HTTP 200, regardless of the response body."""
    return expr(f"failure IS NULL AND http_status <=> {HTTP_OK}")


def status_code_for_label(label: Column, response_status: Column) -> Column:
    """Map a label to its status code. Matches and misses keep the service's response status."""
    status = when(label.isin(MATCH.label, MISS.label), response_status)
    for outcome in (TIMEOUT, CONNECTION_ERROR, UNEXPECTED_ERROR):
        status = status.when(label == outcome.label, outcome.status)
    return status.cast("bigint")


def error_message(label: Column, detail: Column) -> Column:
    """Map a label to its log message, or null for a match. Errors have ``detail`` appended."""
    message = when(label == MISS.label, MISS.message)
    message = message.when(label == TIMEOUT.label, TIMEOUT.message)
    for outcome in (CONNECTION_ERROR, UNEXPECTED_ERROR):
        message = message.when(
            label == outcome.label, concat(lit(outcome.message), detail)
        )
    return message


def error_kind(error: Column | str = "error") -> Column:
    """Return the part of a log message before the first colon."""
    return substring_index(error, ":", 1)
