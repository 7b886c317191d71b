"""Rate-limited postcode service client that runs in Spark tasks and records every response.

The rate limit is split across a fixed number of tasks, so they need no coordination. Python only
handles HTTP calls and throttling; Spark builds the requests and parses the responses.
"""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from pinpost.functions.outcomes import (
    MAX_ATTEMPTS,
    DEFAULT_RETRY_AFTER_S,
    HTTP_TOO_MANY_REQUESTS,
    NO_CONNECTION,
    REQUEST_QUOTA,
    TIMED_OUT,
)
from pinpost.schemas import BULK_REPLIES, REPLY, SINGLE_REPLIES, to_ddl
from pinpost.sources.location import Location
from pinpost.sources.table import Table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_TYPES = {
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_REQUESTS_PER_BATCH = 200


@dataclass(frozen=True)
class RequestPolicy:
    """The rate limit shared by all workers, and per-request timeout and retry settings."""

    requests_per_second: float = REQUEST_QUOTA
    workers: int = 15
    timeout_s: float = 5
    attempts: int = MAX_ATTEMPTS
    pause_s: float = 0.3

    def __post_init__(self) -> None:
        if (
            min(self.requests_per_second, self.workers, self.timeout_s, self.attempts)
            <= 0
        ):
            raise ValueError(
                f"The rate, workers, timeout and attempts must be positive: {self}"
            )

    @property
    def lanes(self) -> int:
        """The number of tasks that send requests."""
        return max(1, min(self.workers, int(self.requests_per_second)))

    @property
    def interval_s(self) -> float:
        """The minimum interval between a task's requests, in seconds.

        Each task's share is rounded down to whole requests, so the rate limit holds in every
        second and not just on average.
        """
        return 1 / (self.requests_per_second // self.lanes or self.requests_per_second)


class HttpReply(NamedTuple):
    """An HTTP response from the service, with any status code."""

    status: int
    retry_after: int | None
    body: str


# Takes a URL, a JSON body or None, and a timeout. Raises ``TimeoutError`` or ``OSError``.
Transport = Callable[[str, str | None, float], HttpReply]


def send_http(url: str, payload: str | None, timeout_s: float) -> HttpReply:
    """Send a GET, or a POST if there is a payload."""
    body = None if payload is None else payload.encode()
    request = urllib.request.Request(url, body, {"Content-Type": "application/json"})
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            header = response.headers.get("Retry-After", "").strip()
            retry_after = (
                int(header) if header.isdecimal() and len(header) < 10 else None
            )
            return HttpReply(
                response.status, retry_after, response.read().decode(errors="replace")
            )
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from None
        raise
    except http.client.HTTPException as error:
        raise ConnectionError(repr(error)) from error


class Clock:
    """An injectable time source for rate limiting."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        time.sleep(max(0.0, timestamp - time.time()))


@dataclass
class _RequestWorker:
    """Sends one partition's requests with throttling and retries. Each task has its own copy."""

    policy: RequestPolicy
    transport: Transport
    clock: Clock
    free_at: float = 0.0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Delay the first request so the rate limit still holds when Spark retries a failed task.
        self.free_at = self.clock.now() + self.policy.interval_s
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                yield self._record(batch.slice(start, _REQUESTS_PER_BATCH))

    def _record(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Send the requests and return one row of pass-through and response columns per attempt."""
        row_indices, responses = [], []
        for row_index, request in enumerate(
            requests.select(["url", "payload"]).to_pylist()
        ):
            for response in self._attempts(**request):
                row_indices.append(row_index)
                responses.append(response)
        output_batch = requests.drop_columns(["url", "payload"]).take(row_indices)
        for name, dtype in REPLY.items():
            values = pa.array(
                [response.get(name) for response in responses], _ARROW_TYPES[dtype]
            )
            output_batch = output_batch.append_column(name, values)
        return output_batch

    def _attempts(self, url: str, payload: str | None) -> Iterator[dict]:
        for _ in range(self.policy.attempts):
            self.clock.wait_until(self.free_at)
            sent_at = self.clock.now()
            response, delay = self._send(url, payload)
            self.free_at = max(
                sent_at + self.policy.interval_s, self.clock.now() + (delay or 0)
            )
            yield {**response, "fetched_at": round(sent_at * 1e6)}
            if delay is None:
                return

    def _send(self, url: str, payload: str | None) -> tuple[dict, float | None]:
        """Send a request and return the response record and retry delay (None if not retryable)."""
        try:
            status, retry_after, body = self.transport(
                url, payload, self.policy.timeout_s
            )
        except OSError as error:
            failure = TIMED_OUT if isinstance(error, TimeoutError) else NO_CONNECTION
            return {
                "failure": failure,
                "detail": str(error) or repr(error),
            }, self.policy.pause_s
        response = {"http_status": status, "retry_after": retry_after, "body": body}
        if status == HTTP_TOO_MANY_REQUESTS:
            return response, (
                DEFAULT_RETRY_AFTER_S if retry_after is None else retry_after
            )
        return response, self.policy.pause_s if 500 <= status <= 599 else None


class PostcodeService:
    """Client for the service at ``base_url``. Stores responses in two tables under ``folder``.

    Responses are written eagerly, so reusing them does not resend requests. A retried task repeats
    its own requests; only the responses from the successful task attempt are stored. Calls with a
    ``load_name`` are idempotent: repeating one returns the stored responses.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        folder: str | Location,
        policy: RequestPolicy | None = None,
        transport: Transport = send_http,
        clock: Clock | None = None,
    ):
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "Turn spark.speculation off: twin tasks would exceed the quota"
            )
        self.endpoint = f"{base_url.rstrip('/')}/postcodes"
        self.policy = policy or RequestPolicy()
        self.single_replies = Table(spark, f"{folder}/single", SINGLE_REPLIES)
        self.bulk_replies = Table(spark, f"{folder}/bulk", BULK_REPLIES)
        self._lane = _RequestWorker(self.policy, transport, clock or Clock())

    def ask(self, points: DataFrame, load_name: str | None = None) -> DataFrame:
        """Send one request per point, and return a row for every attempt."""
        if self.single_replies.has(load_name):
            return self.single_replies.read_load(load_name)
        first_id = self.single_replies.last_serial("reply_id") + 1
        requests = points.select(
            lit(first_id).alias("run_id"),
            "lat",
            "lon",
            concat(lit(f"{self.endpoint}?lat="), "lat", lit("&lon="), "lon").alias(
                "url"
            ),
            lit(None).cast("string").alias("payload"),
        )
        return self.single_replies.append(self._send_all(requests, first_id), load_name)

    def ask_in_bulk(
        self, requests: DataFrame, load_name: str | None = None
    ) -> DataFrame:
        """Send the requests from ``build_bulk_requests``, and return a row for every attempt."""
        if self.bulk_replies.has(load_name):
            return self.bulk_replies.read_load(load_name)
        first_id = self.bulk_replies.last_serial("reply_id") + 1
        post_requests = requests.select(
            (col("first_point_no") + first_id).alias("batch_id"),
            "geolocations",
            lit(self.endpoint).alias("url"),
            "payload",
        )
        return self.bulk_replies.append(
            self._send_all(post_requests, first_id), load_name
        )

    def _send_all(self, requests: DataFrame, first_id: int) -> DataFrame:
        passthrough_schema = {
            name: dtype
            for name, dtype in requests.dtypes
            if name not in ("url", "payload")
        }
        partitioned = requests.repartition(self.policy.lanes)
        responses = partitioned.mapInArrow(
            self._lane, to_ddl({**passthrough_schema, **REPLY})
        )
        return responses.withColumn(
            "reply_id", monotonically_increasing_id() + first_id
        )
