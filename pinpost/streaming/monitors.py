"""Postcode service monitors that consume a stream of recorded single-point responses.

Each response counts once, however late it or its duplicates arrive, and may change earlier results
by merging two outages or clearing an alert. Supporting this in Spark's state store would require
unbounded state. Instead, each monitor appends the columns it needs to a journal partitioned by
period, and recomputes only the time ranges or runs that a micro-batch can affect. Replaying a batch
only appends duplicates, so the results do not change.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.outcomes import is_http_ok, is_retryable
from pinpost.functions.times import HOUR_US, MINUTE_US
from pinpost.operators.service_health import (
    HEALTH_WINDOW_MINUTES,
    RECOVERY_WINDOW_US,
    OutageRule,
    health_windows,
    unrecovered_failures,
)
from pinpost.schemas import SINGLE_REPLIES, Schema
from pinpost.sources.periods import AppendOnlyTable, PeriodTable, Span
from pinpost.sources.scratch import materialize
from pinpost.streaming.pieces import Piece, start_foreach_batch

HEALTH_WINDOWS: Schema = {
    "window_start": "timestamp",
    "request_count": "bigint",
    "timeouts": "bigint",
    "throttled": "bigint",
    "failed_count": "bigint",
    "percent_failed": "double",
}

OUTAGES: Schema = {
    "run_id": "bigint",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "bad_count": "bigint",
}

ALERTS: Schema = {
    name: SINGLE_REPLIES[name]
    for name in ("reply_id", "run_id", "lat", "lon", "fetched_at")
}


class Monitor(ABC):
    """Base class for monitors that maintain ``findings``. Prefer shorter periods for high traffic.

    ``period_hours`` must not change between runs that use the same folder.
    """

    findings: PeriodTable

    def __init__(
        self, spark: SparkSession, folder: str, period_hours: int, *extra_columns: str
    ):
        if period_hours < 1:
            raise ValueError("A period lasts an hour at least")
        self.spark = spark
        self.folder = folder
        self.period_us = period_hours * HOUR_US
        columns = ("reply_id", "fetched_at", "http_status", "failure", *extra_columns)
        schema = {name: SINGLE_REPLIES[name] for name in columns}
        self._journal = AppendOnlyTable(
            spark, f"{folder}/journal", schema, "fetched_at", self.period_us
        )

    def start(
        self, responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on a stream of responses."""
        journal_rows = self._relevant(responses).select(*self._journal.schema)
        return start_foreach_batch(
            journal_rows, self.folder, self._take_in, trigger_interval
        )

    def _take_in(self, batch: Piece) -> None:
        if spans := self._journal.append(batch.rows):
            self._refresh(batch, spans)

    def _relevant(self, responses: DataFrame) -> DataFrame:
        return responses

    @abstractmethod
    def _refresh(self, batch: Piece, spans: list[Span]) -> None:
        """Update ``findings`` after a micro-batch has added responses in the given time spans."""

    def _by_period(self, name: str, schema: Schema, time_column: str) -> PeriodTable:
        return PeriodTable(
            self.spark, f"{self.folder}/{name}", schema, time_column, self.period_us
        )

    def _looking_ahead(
        self, spans: list[Span], lookahead_us: int
    ) -> tuple[list[Span], DataFrame]:
        """Return the spans to recompute for a lookahead window, and the responses they need."""
        responses = self._journal.read(
            [span.widened(lookahead_us, lookahead_us) for span in spans]
        )
        return [span.widened(lookahead_us, 0) for span in spans], responses


class HealthMonitor(Monitor):
    """Tracks the request failure rate over sliding five-minute windows."""

    def __init__(self, spark: SparkSession, folder: str, period_hours: int = 24):
        super().__init__(spark, folder, period_hours)
        self.findings = self._by_period("windows", HEALTH_WINDOWS, "window_start")

    def _refresh(self, batch: Piece, spans: list[Span]) -> None:
        affected_spans, responses = self._looking_ahead(
            spans, HEALTH_WINDOW_MINUTES * MINUTE_US
        )
        self.findings.replace_spans(affected_spans, health_windows(responses))


class RecoveryMonitor(Monitor):
    """Records an alert for each retryable failure with no successful retry within a minute."""

    def __init__(self, spark: SparkSession, folder: str, period_hours: int = 24):
        super().__init__(spark, folder, period_hours, "run_id", "lat", "lon")
        self.findings = self._by_period("alerts", ALERTS, "fetched_at")

    def _relevant(self, responses: DataFrame) -> DataFrame:
        return responses.filter(is_retryable() | is_http_ok())

    def _refresh(self, batch: Piece, spans: list[Span]) -> None:
        affected_spans, responses = self._looking_ahead(spans, RECOVERY_WINDOW_US)
        self.findings.replace_spans(affected_spans, unrecovered_failures(responses))


class OutageMonitor(Monitor):
    """Detects outages by sessionizing retryable failures within each client run."""

    def __init__(self, spark: SparkSession, folder: str, period_hours: int = 24):
        super().__init__(spark, folder, period_hours, "run_id")
        self.findings = self._by_period("outages", OUTAGES, "started_at")
        self._spells = self._by_period("spells", OUTAGES, "started_at")
        self._rule = OutageRule(period_us=self.period_us)

    def _relevant(self, responses: DataFrame) -> DataFrame:
        return responses.filter(is_retryable())

    def _refresh(self, batch: Piece, spans: list[Span]) -> None:
        runs = materialize(
            batch.rows.select(col("run_id").alias("touched")).distinct(), "runs"
        )

        def filter_by_runs(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(runs, col("run_id").eqNullSafe(col("touched")), how)

        # A failure session has no maximum length, so recompute the affected runs for whole periods.
        periods, period_us = self._journal.periods_of(spans), self.period_us
        responses = self._journal.read(
            [Span(p * period_us, (p + 1) * period_us - 1) for p in periods]
        )
        unchanged = filter_by_runs(self._spells.read(periods), "left_anti")
        self._spells.replace(
            periods, unchanged.unionByName(self._rule.spells(filter_by_runs(responses)))
        )

        # An outage can cross several period boundaries, so expand until no new periods are found.
        pending = periods
        while (
            pending := self._rule.periods_in_reach(
                filter_by_runs(self._spells.read(pending))
            )
            - periods
        ):
            periods |= pending
        outages = self._rule.outages(filter_by_runs(self._spells.read(periods)))
        unchanged = filter_by_runs(self.findings.read(periods), "left_anti")
        self.findings.replace(periods, unchanged.unionByName(outages))
