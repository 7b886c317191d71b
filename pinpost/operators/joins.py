"""Joins that handle skewed keys through broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pinpost.functions.values import column
from pinpost.sources.sizes import fits_broadcast, repartition_for_tasks

SALT_COLUMN = "_salt"

_BUCKETS_PER_PARTITION = 64
_SPLITS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    weigh_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup``, which has few rows per key.

    Broadcast the lookup if it fits the broadcast threshold; otherwise use ``salt_skewed_keys``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be of type {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    left, right = salt_skewed_keys(df, lookup, on, spread_by, weigh_on)
    return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] | None = None,
    weigh_on: DataFrame | None = None,
    tasks: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides as an extra join key that splits skewed keys in ``df``.

    Join keys are hashed into a fixed number of buckets, and each skewed bucket gets a number of
    salts proportional to its row count. Only ``lookup`` rows in those buckets are replicated.

    ``spread_by`` lists columns that distinguish rows with the same key (default: all). The salt is
    their hash, so partitioning is deterministic across task retries. ``weigh_on`` is an optional,
    cheaper DataFrame with the same keys as ``df``, used to measure skew. The join runs in at
    least ``tasks`` tasks.
    """
    num_partitions = max(
        tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(xxhash64(*on), num_partitions * _BUCKETS_PER_PARTITION)
    bucket_counts = (
        (df if weigh_on is None else weigh_on).groupBy(bucket.alias("_slot")).count()
    )
    # There are only a few buckets per partition, so these tables stay small.
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy())
    salts_needed = ceil(row_fraction * (num_partitions * _SPLITS_PER_PARTITION))
    skewed_buckets = broadcast(
        bucket_counts.select("_slot", salts_needed.alias("_salts")).filter("_salts > 1")
    )

    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*map(column, spread_by or df.columns)), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left, right = (
        side.withColumn("_slot", bucket)
        .join(skewed_buckets, "_slot", "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_slot", "_salts")
        for side, salt in ((df, row_salt), (lookup, all_salts))
    )
    return repartition_for_tasks(left, tasks, *on, SALT_COLUMN), repartition_for_tasks(
        right, tasks, *on, SALT_COLUMN
    )
