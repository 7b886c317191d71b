"""Parquet tables partitioned by time period, so that a stream only touches affected partitions.

Each write to a partition gets its own directory, ``period=<number>/load=<number>``, committed by an
atomic rename. Periods are numbered from the Unix epoch in UTC.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from pinpost.functions.times import DAY_US, period_index
from pinpost.schemas import Schema
from pinpost.sources.location import Location
from pinpost.sources.table import conform_to_schema, read_folders

# Sentinel partition value for rows with a null timestamp.
_NULL_PERIOD = -(2**62)


class Span(NamedTuple):
    """An inclusive time range from ``first`` to ``last``, in epoch microseconds."""

    first: int
    last: int

    def widened(self, before_us: int, after_us: int) -> "Span":
        return Span(self.first - before_us, self.last + after_us)


def in_time_ranges(time_col: str, spans: Iterable[Span]) -> Column:
    """Build a predicate that matches timestamps in any span and can be pushed down to Parquet."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.first <= merged[-1].last:
            span = Span(merged[-1].first, max(merged.pop().last, span.last))
        merged.append(span)
    ranges = ([timestamp_micros(lit(us)) for us in span] for span in merged)
    return reduce(
        or_, (col(time_col).between(*bounds) for bounds in ranges), lit(False)
    )


class _TimePartitionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_col: str,
        period_us: int = DAY_US,
    ):
        self.spark = spark
        self.schema = schema
        self.time = time_col
        self.period_us = period_us
        self.location = Location(spark, path)
        self.period = coalesce(period_index(time_col, period_us), lit(_NULL_PERIOD))

    def periods_of(self, spans: Iterable[Span]) -> set[int]:
        """Return the periods that overlap the spans."""
        period_us = self.period_us
        return {
            period
            for first, last in spans
            for period in range(first // period_us, last // period_us + 1)
        }

    def _parts_in(self, directory: Location) -> set[int]:
        return {int(name.partition("=")[2]) for name in directory.names()}

    def _folders(self, periods: Collection[int] | None) -> list[Location]:
        existing = self._parts_in(self.location)
        selected = existing if periods is None else existing.intersection(periods)
        return [self.location / f"period={period}" for period in sorted(selected)]

    def _draft(self, df: DataFrame) -> Location:
        staging_dir = self.location.new_draft()
        with_period_df = conform_to_schema(df, self.schema).withColumn(
            "period", self.period
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        with_period_df.hint("rebalance", "period").write.partitionBy("period").parquet(
            str(staging_dir)
        )
        return staging_dir

    def _publish(self, staging_dir: Location, suffixes: Mapping[int, str]) -> None:
        for period, suffix in suffixes.items():
            name = f"period={period}"
            partition_dir = self.location / name
            last_load = max(
                (int(load[5:].partition("_")[0]) for load in partition_dir.names()),
                default=0,
            )
            (staging_dir / name).make_folder().move_to(
                partition_dir / f"load={last_load + 1:08d}{suffix}"
            )


class AppendOnlyTable(_TimePartitionedTable):
    """An append-only table. An interrupted append may commit some rows, which a replay duplicates.

    Each load's name ends with its min and max timestamps, so readers can prune unneeded loads.
    """

    def append(self, df: DataFrame) -> list[Span]:
        """Append rows with a non-null timestamp and return the span they cover in each period."""
        staging_dir = self._draft(df.filter(isnotnull(self.time)))
        time_us = unix_micros(self.time)
        by_period = read_folders(self.spark, [staging_dir], self.schema).groupBy(
            self.period
        )
        spans = {
            period: Span(*bounds)
            for period, *bounds in by_period.agg(
                F.min(time_us), F.max(time_us)
            ).collect()
        }
        self._publish(
            staging_dir,
            {period: f"_{first}_{last}" for period, (first, last) in spans.items()},
        )
        return list(spans.values())

    def read(self, spans: Collection[Span]) -> DataFrame:
        """Read the rows within the given spans."""

        def overlaps_spans(load: str) -> bool:
            first, last = map(int, load.split("_")[1:])
            return any(first <= span.last and span.first <= last for span in spans)

        partition_dirs = self._folders(self.periods_of(spans))
        loads = (
            path / load
            for path in partition_dirs
            for load in path.names()
            if overlaps_spans(load)
        )
        return read_folders(self.spark, loads, self.schema).filter(
            in_time_ranges(self.time, spans)
        )


class PeriodTable(_TimePartitionedTable):
    """A table updated by partition overwrite: only the latest load of each period is read."""

    def replace(self, periods: Collection[int], df: DataFrame) -> None:
        """Overwrite the given periods with the matching rows of ``df``, ignoring its other rows."""
        if periods:
            staging_dir = self._draft(df.filter(self.period.isin(*periods)))
            known_periods = self._parts_in(staging_dir) | self._parts_in(self.location)
            self._publish(
                staging_dir, dict.fromkeys(known_periods.intersection(periods), "")
            )

    def replace_spans(self, spans: Collection[Span], df: DataFrame) -> None:
        """Overwrite the spans with the matching rows of ``df``, keeping all other stored rows."""
        periods = self.periods_of(spans)
        in_spans = in_time_ranges(self.time, spans)
        unchanged_df = self.read(periods).filter(~in_spans)
        self.replace(periods, unchanged_df.unionByName(df.filter(in_spans)))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the given periods (default: all)."""
        latest_loads = (
            path / load for path in self._folders(periods) for load in path.names()[-1:]
        )
        return read_folders(self.spark, latest_loads, self.schema)
