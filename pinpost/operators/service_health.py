"""Health metrics for the postcode service, from recorded single-point replies (deduplicated).

A reply is *bad* (retryable) if the request failed, was throttled or returned a server error.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    unix_micros,
    when,
)

from pinpost.functions import outcomes
from pinpost.functions.times import (
    DAY_US,
    MINUTE_US,
    SECOND_US,
    floor_div,
    period_index,
)
from pinpost.functions.values import percent
from pinpost.operators.cleaning import drop_duplicate_records
from pinpost.operators.joins import lookup_join

HEALTH_WINDOW_MINUTES = 5
RECOVERY_WINDOW_US = MINUTE_US


def health_windows(
    replies: DataFrame, minutes: int = HEALTH_WINDOW_MINUTES
) -> DataFrame:
    """Count total, timed-out, throttled and failed requests in windows that slide by one minute."""
    metrics = {
        "request_count": lit(True),
        "timeouts": col("failure").eqNullSafe(outcomes.TIMED_OUT),
        "throttled": col("http_status").eqNullSafe(outcomes.HTTP_TOO_MANY_REQUESTS),
        "failed_count": outcomes.is_failed(),
    }
    by_minute = (
        replies.select("reply_id", "fetched_at", "failure", "http_status")
        .distinct()
        .groupBy(F.window("fetched_at", "1 minute").start.alias("minute"))
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    window_start = F.window("minute", f"{minutes} minutes", "1 minute").start.alias(
        "window_start"
    )
    windows = by_minute.groupBy(window_start).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return windows.withColumn(
        "percent_failed", percent("failed_count", "request_count")
    )


@dataclass(frozen=True)
class OutageRule:
    """Detect outages: ``least_replies`` or more bad replies in one run, at most ``gap_us`` apart.

    A session of bad replies may last for days, so replies are first sessionized within periods of
    ``period_us``. Only sessions at a period boundary are then merged across periods.
    """

    gap_us: int = SECOND_US // 2
    least_replies: int = 10
    period_us: int = DAY_US

    def spells(self, replies: DataFrame) -> DataFrame:
        """Return the sessions in each period that are outages or could be part of one.

        Replies in the same ``gap_us`` time bucket always share a session and are pre-aggregated,
        which bounds the row count per run and period regardless of request volume.
        """
        failures = replies.filter(outcomes.is_retryable()).select(
            "run_id", "reply_id", "fetched_at"
        )
        period, bucket = (
            period_index("fetched_at", us) for us in (self.period_us, self.gap_us)
        )
        buckets = (
            failures.distinct()
            .groupBy("run_id", period, bucket)
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                count("*").alias("bad_count"),
            )
        )
        sessions = self._united(buckets, period_index("started_at", self.period_us))
        return sessions.filter(
            (col("bad_count") >= self.least_replies) | self._is_at_edge()
        )

    def outages(self, sessions: DataFrame) -> DataFrame:
        """Merge the sessions from ``spells`` across periods and return those that are outages."""
        # A run's boundary sessions share the null group key; every other session gets its own key.
        group_key = when(~self._is_at_edge(), unix_micros("started_at"))
        return self._united(sessions, group_key).filter(
            col("bad_count") >= self.least_replies
        )

    def periods_in_reach(self, sessions: DataFrame) -> set[int]:
        """Return the indices of the periods in which a reply could extend one of the sessions."""
        periods = sessions.select(explode(array(*self._reach()))).distinct()
        return {period for (period,) in periods.collect()}

    def _reach(self) -> tuple[Column, Column]:
        first_period = floor_div(
            unix_micros("started_at") - self.gap_us, self.period_us
        )
        return first_period, floor_div(
            unix_micros("ended_at") + self.gap_us, self.period_us
        )

    def _is_at_edge(self) -> Column:
        first_period, last_period = self._reach()
        return first_period != last_period

    def _united(self, sessions: DataFrame, group_key: Column) -> DataFrame:
        """Merge consecutive sessions at most ``gap_us`` apart within each run and group."""
        window = Window.partitionBy("run_id", "group").orderBy("started_at")
        gap = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
        return (
            sessions.withColumn("group", group_key)
            .withColumn("is_first", gap > self.gap_us)
            .withColumn("spell_no", count_if("is_first").over(window))
            .groupBy("run_id", "group", "spell_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("bad_count").alias("bad_count"),
            )
            .drop("group", "spell_no")
        )


def unrecovered_failures(
    replies: DataFrame, within_us: int = RECOVERY_WINDOW_US
) -> DataFrame:
    """Find bad replies not followed by a success for the same run and point within ``within_us``.

    Time is bucketed into periods of ``within_us``. Only the last success in the failure's period
    and the first in the next period need checking, which avoids a pairwise self-join.
    """
    fetched_us = unix_micros("fetched_at")
    period = floor_div(fetched_us, within_us).alias("period")
    join_keys = ["run_id", "lat", "lon", "period"]
    stack_expr = (
        "stack(2, period, at, NULL, period - 1, NULL, at) AS (period, own, following)"
    )
    recoveries = (
        replies.filter(outcomes.is_http_ok())
        .select("run_id", "lat", "lon", period, fetched_us.alias("at"))
        .selectExpr("run_id", "lat", "lon", stack_expr)
        .groupBy(*join_keys)
        .agg(
            F.max("own").alias("last_own"), F.min("following").alias("first_following")
        )
    )

    columns = ["reply_id", "run_id", "lat", "lon", "fetched_at"]
    failures = drop_duplicate_records(
        replies.filter(outcomes.is_retryable()).select(*columns)
    ).select("*", period)
    joined = lookup_join(failures, recoveries, join_keys, spread_by=["reply_id"])
    is_recovered = (col("last_own") >= fetched_us) | (
        col("first_following") <= fetched_us + within_us
    )
    return joined.filter(~coalesce(is_recovered, lit(False))).select(*columns)
