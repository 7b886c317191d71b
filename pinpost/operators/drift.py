"""Distribution drift between stored and new data, across their shared numeric columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from pinpost.functions.values import column, is_finite
from pinpost.operators.cleaning import numeric_columns
from pinpost.operators.ordering import running_totals
from pinpost.operators.profiling import QUARTILES

SIDES = ("stored", "new")


def measure_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the count, mean, stddev, range and quartiles per shared numeric column and ``side``.

    ``drift`` is the two-sample Kolmogorov-Smirnov statistic: the maximum difference between the
    two empirical CDFs. Non-finite values are ignored and undefined statistics are null. All
    statistics are exact. Values are aggregated into counts, then range-partitioned and sorted.
    """
    names = [name for name in numeric_columns(stored) if name in numeric_columns(new)]
    if not names:
        raise ValueError(f"{stored.columns} and {new.columns} share no numeric column")
    tables = dict(zip(SIDES, (stored, new)))

    def build_entry(index: int, name: str) -> Column:
        is_integral = all(
            isinstance(t.schema[name].dataType, IntegralType) for t in tables.values()
        )
        # Keep the bigint to distinguish integers beyond 2**53 that cast to the same double.
        int_value = (column(name) if is_integral else lit(0)).cast("bigint")
        key = struct(
            (column(name).cast("double") + 0).alias("value"), int_value.alias("whole")
        )
        return struct(lit(index).alias("place"), key.alias("key"))

    entries = inline(array(*(build_entry(*item) for item in enumerate(names))))
    stored_values, new_values = (
        df.select(entries, lit(side).alias("side")) for side, df in tables.items()
    )
    values = stored_values.union(new_values).filter(is_finite(col("key.value")))
    counts = (count_if(col("side") == side).alias(side) for side in SIDES)
    ranked = running_totals(
        values.groupBy("place", "key").agg(*counts), ["place"], "key", SIDES
    )

    cdfs = [expr(f"try_divide({side}_before + {side}, {side}_total)") for side in SIDES]
    stats = ranked.groupBy("place").agg(
        array(*map(_five_number_summary, SIDES)).alias("sides"),
        F.max(F.abs(cdfs[0] - cdfs[1])).alias("drift"),
    )
    stats = stats.select("place", inline("sides"), "drift")
    moments = values.groupBy("place", "side").agg(
        count("*").alias("value_count"),
        avg("key.value").alias("mean"),
        stddev_samp("key.value").alias("stddev"),
    )
    report = stored.sparkSession.range(1).select(
        posexplode(lit(names)).alias("place", "column_name")
    )
    report = report.withColumn("side", explode(lit(list(SIDES))))
    # Safe to broadcast: both tables have one row per column and side.
    for metrics in (moments, stats):
        report = report.join(broadcast(metrics), ["place", "side"], "left")
    return (
        report.drop("place")
        .fillna(0, "value_count")
        .select("column_name", "side", *moments.columns[2:], *stats.columns[2:])
    )


def _five_number_summary(side: str) -> Column:
    """Compute one side's minimum, quartiles and maximum from its cumulative counts."""
    count_before = col(f"{side}_before")
    max_rank = col(f"{side}_total") - 1

    def interpolate_quantile(fraction: float) -> Column:
        rank = fraction * max_rank
        low, high = (
            F.max(when((col(side) > 0) & (count_before <= bound), col("key.value")))
            for bound in (floor(rank), ceil(rank))
        )
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(rank - floor(rank))
        )

    fractions = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    quantiles = (
        interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return struct(lit(side).alias("side"), *quantiles)
