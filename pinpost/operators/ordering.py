"""Row numbers, running totals and exact percentiles without shuffling a whole group to one task.

Rows are range-partitioned by their sort order, so a large group can span several partitions.
Each partition then only needs an offset: the total of the partitions before it.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from pinpost.sources.scratch import materialize

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


class RowNumbering(NamedTuple):
    """Maps IDs from ``add_monotonic_id`` to row numbers. Partition n begins at ``starts[n]``."""

    starts: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> Self:
        """Compute partition offsets from the monotonic IDs of a materialized DataFrame."""
        sizes = dict(df.groupBy(shiftright(id_col, _ROW_BITS)).count().collect())
        return cls(
            [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
        )

    @property
    def total(self) -> int:
        return self.starts[-1]

    def number(self, id_col: str) -> Column:
        """Convert a monotonic ID column to consecutive row numbers."""
        offsets = F.expr(f"array({', '.join(f'{start}L' for start in self.starts)})")
        start = offsets[shiftright(id_col, _ROW_BITS).cast("int")]
        return start + col(id_col).bitwiseAND(2**_ROW_BITS - 1)

    def place_of(self, row_number: int) -> int:
        """Convert a row number to its monotonic ID, so filters can skip Parquet files."""
        partition_id = bisect_right(self.starts, row_number) - 1
        return (partition_id << _ROW_BITS) + row_number - self.starts[partition_id]


def add_monotonic_id(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Add an ID that increases with ``order_by``. It is stable only once materialized."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.withColumn(id_col, monotonically_increasing_id())


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str) -> NumberedRows:
    """Assign consecutive row numbers from 0, sorted by ``order_by``, which must be a unique key.

    An empty ``order_by`` skips the sort and numbers the rows in their existing order. The IDs
    are materialized with the rows, so the numbering is stable across repeated reads.
    """
    with_ids = materialize(add_monotonic_id(df, order_by, id_col), "numbered")
    numbering = RowNumbering.of(with_ids, id_col)
    return NumberedRows(
        with_ids.withColumn(id_col, numbering.number(id_col)), numbering.total
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    weights: Sequence[str],
    range_filter: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each weight, grouped by ``group_cols``.

    ``<weight>_before`` is the exclusive running sum ordered by ``order_by``, which must be
    unique within a group. ``<weight>_total`` is the sum over the whole group.

    ``range_filter`` optionally prunes ranges before they are sorted. It is evaluated on one
    aggregated row per group and range, with the weights summed.
    """
    ranges = df.repartitionByRange(*group_cols, order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges, "ranges")
    keys = ["_range", *group_cols]

    group_window = Window.partitionBy(*group_cols)
    range_window = group_window.orderBy("_range")
    range_sums = ranges.groupBy(*keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = range_sums.withColumns(
        {
            f"{weight}_before": _exclusive_running_sum(weight, range_window)
            for weight in weights
        }
        | {f"{weight}_total": F.sum(weight).over(group_window) for weight in weights}
    )
    if range_filter is not None:
        offsets = offsets.filter(range_filter)
    offsets = offsets.drop(*weights).withColumnsRenamed(
        {key: f"_of_{key}" for key in keys}
    )

    row_window = Window.partitionBy(*keys).orderBy(order_by)
    running_sums = {
        f"{weight}_before": col(f"{weight}_before")
        + _exclusive_running_sum(weight, row_window)
        for weight in weights
    }
    same_range = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    # Each range is one file. Partition by ID, since hashing would assign ranges to tasks unevenly.
    range_count = max(1, len(ranges.inputFiles()))
    joined = ranges.join(offsets, same_range).repartitionById(range_count, "_range")
    return joined.withColumns(running_sums).drop(
        "_range", *(f"_of_{key}" for key in keys)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute named percentiles of each group's non-null ``value`` with linear interpolation.

    The same pass computes each group's ``value_count``, ``distinct_count`` and the named ``sums``
    of expressions. Only the few ranges that contain a target rank are sorted.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"A percentile's fraction lies between 0 and 1: {fractions}")
    weights = {"value_count": count("*"), "distinct_count": lit(1)}
    weights |= {name: F.sum(expr) for name, expr in (sums or {}).items()}
    by_value = df.filter("value IS NOT NULL").groupBy(*group_cols, "value")
    weighted = by_value.agg(*(weight.alias(name) for name, weight in weights.items()))

    count_before = col("value_count_before")
    max_rank = col("value_count_total") - 1
    ranks = {name: float(fraction) * max_rank for name, fraction in fractions.items()}
    contains_rank = (
        (count_before <= ceil(rank)) & (floor(rank) < count_before + col("value_count"))
        for rank in ranks.values()
    )
    ranked = running_totals(
        weighted, group_cols, "value", list(weights), reduce(or_, contains_rank)
    )

    def interpolate_at_rank(rank: Column) -> Column:
        bounds = (floor(rank), ceil(rank))
        low, high = (
            F.max(when(count_before <= bound, col("value"))) for bound in bounds
        )
        return low + (high - low) * F.max(rank - floor(rank))

    return ranked.groupBy(*group_cols).agg(
        *(F.max(f"{name}_total").alias(name) for name in weights),
        *(interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()),
    )


def _exclusive_running_sum(weight: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - col(weight)
