"""Audit client request rates and retries from the postcode service's single-point reply log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from pinpost.functions.outcomes import (
    DEFAULT_RETRY_AFTER_S,
    HTTP_TOO_MANY_REQUESTS,
    REQUEST_QUOTA,
    is_retryable,
)
from pinpost.functions.times import SECOND_US, floor_div
from pinpost.operators.joins import lookup_join
from pinpost.operators.ordering import number_rows
from pinpost.sources.scratch import materialize
from pinpost.sources.sizes import materialize_for_size_estimate

_TIME_BUCKET_US = 10 * SECOND_US
_ATTEMPTS_PER_TASK = 10_000


def request_rate_audit(replies: DataFrame, quota: int = REQUEST_QUOTA) -> DataFrame:
    """Report each client run's request count, peak load and number of requests over the quota.

    A request's load is its run's request count in the trailing one-second window, itself included.
    Runs are partitioned into ten-second buckets, each of which also includes the preceding second.
    """
    is_throttled = (
        col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).alias("is_throttled")
    )
    timestamp_counts_df = (
        replies.select(
            "reply_id", "run_id", unix_micros("fetched_at").alias("at"), is_throttled
        )
        .distinct()
        .groupBy("run_id", "at")
        .agg(count("*").alias("requests"), count_if("is_throttled").alias("throttled"))
    )
    bucket = floor_div(col("at"), _TIME_BUCKET_US)
    last_bucket = floor_div(col("at") + SECOND_US, _TIME_BUCKET_US)
    bucketed_df = timestamp_counts_df.withColumn(
        "stretch", explode(sequence(bucket, last_bucket))
    )

    # Two cumulative sums cost O(1) per row, whereas a sliding sum would rescan its whole frame.
    bucket_window = Window.partitionBy("run_id", "stretch").orderBy("at")
    running_total, lagged_total = (
        F.sum("requests").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, end)
        )
        for end in (Window.currentRow, -SECOND_US)
    )
    return (
        bucketed_df.withColumn("load", running_total - coalesce(lagged_total, lit(0)))
        .filter(col("stretch") == bucket)
        .groupBy("run_id")
        .agg(
            F.sum("requests").alias("request_count"),
            F.max("load").alias("peak_load"),
            expr(f"sum(IF(load > {quota}, requests, 0)) AS over_quota"),
            F.sum("throttled").alias("throttled"),
            timestamp_micros(F.min("at")).alias("first_at"),
            timestamp_micros(F.max("at")).alias("last_at"),
        )
    )


def retry_wait_audit(replies: DataFrame) -> DataFrame:
    """Report, for each throttled request, how long its run waited before retrying the point.

    Replies for throttled points are numbered by run, point and request order. A retry is then just
    the next row number, regardless of how many replies a point has.
    """
    request_keys = ["run_id", "lat", "lon"]
    required_s = when(
        col("http_status") == HTTP_TOO_MANY_REQUESTS,
        coalesce("retry_after", lit(DEFAULT_RETRY_AFTER_S)),
    )
    requests_df = replies.select(
        *request_keys,
        "reply_id",
        unix_micros("fetched_at").alias("at"),
        required_s.alias("required_s"),
    )
    # A hashed join key is never null, so throttled requests with a null run or position are kept.
    requests_df = requests_df.withColumn("point", xxhash64(*request_keys))
    throttled_points_df = (
        requests_df.filter("required_s IS NOT NULL").select("point").distinct()
    )
    throttled_points_df = materialize_for_size_estimate(
        throttled_points_df, "throttled-points"
    )
    requests_df = lookup_join(
        requests_df, throttled_points_df, ["point"], "left_semi", spread_by=["reply_id"]
    )
    numbered_df = number_rows(
        requests_df.drop("point").distinct(), [*request_keys, "reply_id"], "place"
    ).rows
    retries_df = numbered_df.selectExpr(
        *request_keys, "place - 1 AS place", "reply_id AS retry_id", "at AS retried_at"
    )
    throttled_df = numbered_df.filter("required_s IS NOT NULL")
    return throttled_df.join(retries_df, ["place", *request_keys], "left").selectExpr(
        "reply_id",
        "required_s",
        "retry_id",
        "retried_at - at AS waited_us",
        f"retried_at - at < required_s * {SECOND_US}L AS too_early",
    )


def retry_outcomes_by_attempt(replies: DataFrame) -> DataFrame:
    """Count the points requested, resolved, abandoned and still pending at each attempt number.

    A point's last attempt is its first non-retryable reply, or its last reply if all are retryable.
    Counting points by last attempt gives the totals for every attempt without replaying them.
    """
    point_keys = ["lat", "lon"]
    attempts_df = replies.select(
        *point_keys, "reply_id", is_retryable().alias("is_bad")
    )
    terminal_df = (
        attempts_df.filter("NOT is_bad")
        .groupBy(*point_keys)
        .agg(F.min("reply_id").alias("final_id"))
    )
    terminal_df = materialize(terminal_df, "final-replies")
    retryable_df = lookup_join(
        attempts_df.filter("is_bad").distinct(),
        terminal_df,
        point_keys,
        spread_by=["reply_id"],
    )
    point_outcomes_df = (
        retryable_df.filter("final_id IS NULL OR reply_id < final_id")
        .selectExpr(*point_keys, "false AS settles")
        .union(terminal_df.selectExpr(*point_keys, "true"))
        .groupBy(*point_keys)
        .agg(count("*").alias("last_no"), bool_or("settles").alias("settles"))
    )

    # n replies yield fewer than sqrt(2n) distinct last attempts, so this table is always small.
    outcome_counts_df = point_outcomes_df.groupBy("last_no").agg(
        expr("count_if(settles) AS settled"), expr("count_if(NOT settles) AS given_up")
    )
    attempt_ranges_df = outcome_counts_df.selectExpr(
        "*",
        "sum(settled + given_up) OVER (ORDER BY last_no DESC) AS asked",
        "lead(last_no, 1, 0) OVER (ORDER BY last_no DESC) + 1 AS first_no",
    )

    # One point may account for most replies, so split each range before exploding to avoid skew.
    split_starts = sequence("first_no", "last_no", lit(_ATTEMPTS_PER_TASK))
    attempt_numbers = sequence(
        "start", least(col("start") + (_ATTEMPTS_PER_TASK - 1), "last_no")
    )
    splits_df = attempt_ranges_df.withColumn(
        "start", explode(split_starts)
    ).repartition("start")
    return splits_df.withColumn("no", explode(attempt_numbers)).selectExpr(
        "CAST(no AS INT) AS round_no",
        "asked",
        "IF(no = last_no, settled, 0) AS settled",
        "IF(no = last_no, given_up, 0) AS given_up",
        "asked - IF(no = last_no, settled + given_up, 0) AS still_open",
    )
