"""Streaming aggregation of the error logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    timestamp_micros,
    try_multiply,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.outcomes import error_kind
from pinpost.functions.times import HOUR_US
from pinpost.schemas import Schema
from pinpost.sources.error_log import parse_log_entries
from pinpost.sources.periods import PeriodTable
from pinpost.sources.scratch import materialize
from pinpost.streaming.pieces import Piece, start_foreach_batch

HOURLY_ERRORS: Schema = {
    "hour_start": "timestamp",
    "error_kind": "string",
    "entry_count": "bigint",
}

_KEY_COLUMNS = ["hour_start", "error_kind"]


class ErrorCounts:
    """Maintains ``counts``, the number of log entries per UTC hour and error kind.

    Spark's state store holds the counts; each micro-batch rewrites only the daily partitions in
    which a count changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.counts = PeriodTable(
            spark, f"{folder}/counts", HOURLY_ERRORS, "hour_start"
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on ``stream_lines`` output. Invalid timestamps get a null hour."""
        microseconds = try_multiply(floor(col("timestamp") / 3600), lit(HOUR_US))
        hour_start = when(isnotnull("logged_at"), timestamp_micros(microseconds))
        counts = (
            parse_log_entries(lines.select("line"))
            .groupBy(hour_start.alias("hour_start"), error_kind().alias("error_kind"))
            .agg(count("*").alias("entry_count"))
        )
        return start_foreach_batch(
            counts, self.folder, self._update, trigger_interval, "update"
        )

    def _update(self, batch: Piece) -> None:
        updates = materialize(batch.rows, "changed-counts")
        days = {
            day for (day,) in updates.select(self.counts.period).distinct().collect()
        }
        existing = self.counts.read(days)
        join_condition = [
            existing[name].eqNullSafe(updates[name]) for name in _KEY_COLUMNS
        ]
        unchanged = existing.join(updates, join_condition, "left_anti")
        self.counts.replace(days, unchanged.unionByName(updates))
