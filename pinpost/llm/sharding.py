"""Range-partition records into shards of nearly equal size using sampled splitters.

Keys are sampled with a probability weighted by record size, and split the key space into many more
ranges than there are shards. Exact sizes are then computed for each range. Ranges that are
oversized or span a quantile of the total size are resampled and subdivided until every shard is a
contiguous run of whole ranges. Only samples and range totals are collected to the driver, and no
task sorts more than a few ranges, regardless of shard size. All row processing runs in the JVM.

Records can be grouped to co-locate them in one shard, in which case splitters fall on group
boundaries. A heavy group would skew the shards on either side of such a boundary, so it is pinned
to a shard up front and the quantiles are adjusted for it. Its records still span many ranges.
"""

import itertools
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pinpost.llm.frames import array_literal, text_byte_length, uniform
from pinpost.sources.location import Location
from pinpost.sources.scratch import materialize, get_shuffle_partitions

RECORD_OVERHEAD_BYTES = 8

_RANGES_PER_SHARD = 32
_RANGES_PER_TASK = 8
_SAMPLES_PER_SPLIT = 32
_OVERSIZE_FACTOR = 4
_HEAVY_GROUP_FRACTION = 0.02
_UNPINNED = -1


class _RangeStats(NamedTuple):
    """Statistics for a key range: row count, total and unpinned size, and rows per pinned shard."""

    rows: int
    size: int
    free_size: int
    rows_by_pin: dict[int, int]
    has_several_keys: bool


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a length field."""
    return text_byte_length(text) + RECORD_OVERHEAD_BYTES


def assign_shards(
    records: DataFrame,
    key: Sequence[Column | str],
    size: Column | str,
    num_shards: int,
    tolerance: float = 0.001,
    group: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shards and slots are ordered by ``group`` and then ``key``, whose columns are numeric or string.
    Use a hash as the first column to randomise the order. A shard's total ``size`` deviates from
    the mean by at most the largest record or ``tolerance`` times the mean, whichever is greater.

    Records with the same ``group`` are co-located, which may raise that deviation to 2% of the
    mean. A group larger than both that and the largest record goes to the least-loaded shard, out
    of order; shards stay balanced as long as such groups fit. Only a group larger than the mean
    shard size is split.

    Null keys sort first, and a null size counts as 1. Duplicate keys and rows each get their own
    slot. Small inputs may leave some shards empty, and an empty input returns no rows. Existing
    ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    keyed = records.select(
        _struct_of(*group or [lit(0)]).alias("group"),
        _struct_of(*key, monotonically_increasing_id()).alias("place"),
        greatest(size, lit(1)).cast("long").alias("size"),
        struct("*").alias("record"),
    )
    # Materialize so that the generated tie-breaker id stays the same across passes.
    staged = materialize(keyed, "records")
    staged, pinned_sizes = (
        _pin_heavy_groups(staged, num_shards)
        if group
        else _skip_pinning(staged, num_shards)
    )
    num_partitions = get_shuffle_partitions(records.sparkSession)
    num_ranges = max(num_shards * _RANGES_PER_SHARD, num_partitions * _RANGES_PER_TASK)

    splitters: list[str] = []
    range_stats = _compute_range_stats(staged, splitters)
    quantiles = _compute_boundary_targets(range_stats[0].free_size, pinned_sizes)
    seeds = itertools.count()
    while sample_sizes := _compute_sample_sizes(
        range_stats, quantiles, num_ranges, tolerance
    ):
        splitters = _refine_splitters(
            staged, splitters, range_stats, sample_sizes, next(seeds)
        )
        range_stats = _compute_range_stats(staged, splitters)

    shard_by_range, first_slots = _assign_ranges_to_shards(range_stats, quantiles)
    shard = coalesce(
        nullif("pin", lit(_UNPINNED)), _lookup_by_range(shard_by_range, "int")
    )
    partitioned = _with_range(staged, splitters).repartitionById(
        num_partitions, "range"
    )
    range_window = Window.partitionBy("range", "shard").orderBy("group", "place")
    first_slot_lookup = from_json(
        lit(json.dumps(first_slots)), "array<map<string, long>>"
    )
    first_slot = first_slot_lookup[col("range")][col("shard").cast("string")]
    slot = first_slot + row_number().over(range_window) - 1
    column_names = (
        name for name in records.columns if name.lower() not in ("shard", "slot")
    )
    columns = (col("record")[name].alias(name) for name in column_names)
    return partitioned.withColumn("shard", shard).select(
        *columns, "shard", slot.alias("slot")
    )


def write_shards(sharded_records: DataFrame, path: str) -> None:
    """Publish the result of ``assign_shards`` as Parquet, partitioned by shard."""
    sorted_records = sharded_records.sortWithinPartitions("shard", "slot")
    Location(sharded_records.sparkSession, path).publish_once(
        sorted_records.write.partitionBy("shard").parquet
    )


def _struct_of(*fields: Column | str) -> Column:
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    return struct(*(column.alias(f"part_{i}") for i, column in enumerate(columns)))


def _skip_pinning(records: DataFrame, num_shards: int) -> tuple[DataFrame, list[int]]:
    return (
        records.withColumns({"pin": lit(_UNPINNED), "key": col("place")}),
        [0] * num_shards,
    )


def _pin_heavy_groups(
    records: DataFrame, num_shards: int
) -> tuple[DataFrame, list[int]]:
    """Return the records with ``pin`` and range ``key`` columns, and the pinned size per shard.

    All records in a non-heavy group share a key, so no splitter can separate them.
    """
    total_size, max_record_size = (
        records.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    group_sizes = records.groupBy("group").agg(F.sum("size").alias("size"))
    heavy_groups = group_sizes.filter(
        col("size")
        > max(max_record_size, _HEAVY_GROUP_FRACTION * total_size / num_shards)
    )
    pinned_sizes, pins = [0] * num_shards, []
    # Safe to collect: there are fewer than 50 heavy groups per shard.
    for size, group in sorted(
        heavy_groups.select("size", to_json("group")).collect(), reverse=True
    ):
        smallest_shard = pinned_sizes.index(min(pinned_sizes))
        fits = size * num_shards <= total_size
        pinned_sizes[smallest_shard] += size * fits
        pins.append(
            f'{{"group": {group}, "pin": {smallest_shard if fits else _UNPINNED}}}'
        )
    schema = f"array<struct<group: {records.schema['group'].dataType.simpleString()}, pin: int>>"
    pin_lookup = records.sparkSession.tvf.inline(
        from_json(lit(f"[{','.join(pins)}]"), schema)
    )
    joined = records.join(broadcast(pin_lookup), "group", "left")
    key = _struct_of("group", when(isnotnull("pin"), col("place")))
    return (
        joined.withColumns({"key": key, "pin": coalesce("pin", lit(_UNPINNED))}),
        pinned_sizes,
    )


def _compute_boundary_targets(
    unpinned_size: int, pinned_sizes: Sequence[int]
) -> list[float]:
    """Return the cumulative unpinned size at each boundary, filling least-loaded shards first."""
    cumulative_sizes = itertools.accumulate(sorted(pinned_sizes))
    target_size = min(
        (unpinned_size + size) / count for count, size in enumerate(cumulative_sizes, 1)
    )
    return list(
        itertools.accumulate(max(0, target_size - size) for size in pinned_sizes[:-1])
    )


def _with_range(records: DataFrame, splitters: Sequence[str]) -> DataFrame:
    """Add ``range``, the number of splitters <= the key, using an unrolled binary search."""
    splitter_schema = f"array<{records.schema['key'].dataType.simpleString()}>"
    result = records.withColumn("range", lit(0))
    for depth in reversed(range(len(splitters).bit_length())):
        pivots_json = ",".join(splitters[2**depth - 1 :: 2 ** (depth + 1)])
        pivots = from_json(lit(f"[{pivots_json}]"), splitter_schema)
        branch_bit = when(get(pivots, col("range")) <= col("key"), 1).otherwise(0)
        result = result.withColumn("range", 2 * col("range") + branch_bit)
    return result


def _lookup_by_range(values: Sequence[float], data_type: str) -> Column:
    """Return the element of ``values`` at each row's range index."""
    return array_literal(values, data_type)[col("range")]


def _compute_range_stats(
    records: DataFrame, splitters: Sequence[str]
) -> list[_RangeStats]:
    hashed = _with_range(records, splitters).withColumn("hash", xxhash64("key"))
    totals = hashed.groupBy("range", "pin").agg(
        F.count("*"), F.sum("size"), F.min("hash") != F.max("hash")
    )
    range_stats = [_RangeStats(0, 0, 0, {}, False)] * (len(splitters) + 1)
    for range_id, pin, num_rows, size, has_several_keys in totals.collect():
        stats = range_stats[range_id]
        range_stats[range_id] = _RangeStats(
            stats.rows + num_rows,
            stats.size + size,
            stats.free_size + size * (pin == _UNPINNED),
            stats.rows_by_pin | {pin: num_rows},
            has_several_keys or stats.rows > 0,
        )
    return range_stats


def _compute_sample_sizes(
    range_stats: Sequence[_RangeStats],
    quantiles: Sequence[float],
    num_ranges: int,
    tolerance: float,
) -> dict[int, int]:
    """Return the number of keys to sample from each range that needs subdividing."""
    total_rows = sum(stats.rows for stats in range_stats)
    total_size = sum(stats.size for stats in range_stats)
    sample_sizes, offset = {}, 0
    for range_id, (num_rows, size, unpinned_size, _, has_several_keys) in enumerate(
        range_stats
    ):
        if has_several_keys:
            load_factor = num_ranges * max(size / total_size, num_rows / total_rows)
            spans_boundary = bisect_right(quantiles, offset) < bisect_left(
                quantiles, offset + unpinned_size
            )
            exceeds_tolerance = (
                unpinned_size * (len(quantiles) + 1) > tolerance * total_size
            )
            if load_factor > _OVERSIZE_FACTOR or (spans_boundary and exceeds_tolerance):
                sample_sizes[range_id] = max(_SAMPLES_PER_SPLIT, round(load_factor))
        offset += unpinned_size
    return sample_sizes


def _refine_splitters(
    records: DataFrame,
    splitters: Sequence[str],
    range_stats: Sequence[_RangeStats],
    sample_sizes: dict[int, int],
    seed: int,
) -> list[str]:
    """Sample new splitters from the given ranges and return all splitters as JSON, in key order.

    Half of each range's sample is weighted by size and half is uniform over rows, so that very
    large records are isolated too.
    """
    half_sizes = [
        sample_sizes.get(range_id, 0) / 2 for range_id in range(len(range_stats))
    ]
    byte_rates = [
        half_size / max(stats.size, 1)
        for half_size, stats in zip(half_sizes, range_stats)
    ]
    row_rates = [
        half_size / max(stats.rows, 1)
        for half_size, stats in zip(half_sizes, range_stats)
    ]
    probability = col("size") * _lookup_by_range(
        byte_rates, "double"
    ) + _lookup_by_range(row_rates, "double")
    candidates = _with_range(records, splitters).withColumn(
        "draw", uniform("key", lit(seed))
    )
    sample = candidates.select(
        "range", "key", (col("draw") < probability).alias("chosen")
    )
    sorted_keys = sort_array(collect_list(when(col("chosen"), col("key"))))
    keys_json = transform(sorted_keys, lambda key: to_json(key))
    keys_by_range = defaultdict(list, sample.groupBy("range").agg(keys_json).collect())
    merged = list(dict.fromkeys(keys_by_range[0]))
    for range_id, splitter in enumerate(splitters, 1):
        merged += dict.fromkeys([splitter, *keys_by_range[range_id]])
    return merged


def _assign_ranges_to_shards(
    range_stats: Sequence[_RangeStats], quantiles: Sequence[float]
) -> tuple[list[int], list[dict[int, int]]]:
    """Return the shard containing each range's midpoint, and each range's first slot per shard."""
    shard_by_range = []
    first_slots = []
    rows_by_shard = Counter()
    offset = 0
    for stats in range_stats:
        shard_by_range.append(bisect_right(quantiles, offset + stats.free_size / 2))
        shard_by_pin = {
            pin: shard_by_range[-1] if pin == _UNPINNED else pin
            for pin in stats.rows_by_pin
        }
        first_slots.append(
            {shard: rows_by_shard[shard] for shard in shard_by_pin.values()}
        )
        for pin, num_rows in stats.rows_by_pin.items():
            rows_by_shard[shard_by_pin[pin]] += num_rows
        offset += stats.free_size
    return shard_by_range, first_slots
