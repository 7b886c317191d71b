"""DataFrame size estimates for choosing join strategies and partition counts."""

import math

from pyspark.sql import DataFrame

from pinpost.sources.scratch import materialize

FILE_BYTES = 128 * 2**20
TASK_ROWS = 400_000

_MIN_TASKS = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame; for a table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, num_copies: int = 1) -> bool:
    """Return whether ``num_copies`` copies of the rows fit the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) * num_copies <= threshold


def materialize_for_size_estimate(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows for an accurate size estimate, unless they can already be broadcast.

    Spark estimates a filtered or aggregated table to be as large as its input.
    """
    return rows if fits_broadcast(rows) else materialize(rows, label)


def estimate_write_tasks(table: DataFrame) -> int:
    """Estimate the number of tasks needed to copy a stored table at the target file size."""
    return max(_MIN_TASKS, math.ceil(estimate_size_bytes(table) / FILE_BYTES))


def estimate_sort_tasks(row_count: int) -> int:
    """Estimate the number of tasks needed to sort narrow rows in a few hundred MB per task."""
    return math.ceil(row_count / TASK_ROWS)


def repartition_for_tasks(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into ``tasks`` partitions, rounded up to a core count multiple.

    By default, Spark sizes partitions by compressed shuffle bytes and never exceeds the session's
    shuffle partition count. Rows that fit in one task are returned unchanged.
    """
    if tasks <= 1:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(tasks / cores), *columns)
