"""Pairwise correlation of float columns, computed over rows where both values are finite."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pinpost.functions.values import finite_or_null
from pinpost.operators.cleaning import columns_of_type
from pinpost.operators.joins import lookup_join
from pinpost.operators.ordering import running_totals
from pinpost.sources.scratch import materialize

_PAIR_SCHEMA = "struct<column_a: string, column_b: string, pair_count: bigint, correlation: double>"


def pearson_correlation(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson correlations in one scan. A constant column yields null, not an error."""

    def pair_stats(i: int, j: int) -> tuple[Column, Column]:
        a, b = (when(_both_not_null(i, j), col(f"v{idx}")) for idx in (i, j))
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return count(a), when(both_vary, coefficient)

    names = list(columns or columns_of_type(df))
    return _aggregate_pairs(_finite_values(df, names), names, pair_stats)


def spearman_correlation(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Spearman correlations from exact ranks, assigning ties their average rank.

    Ranks depend on the column pair because each pair excludes different rows. Tracking a separate
    count per paired column lets all pairs share a single sort of the distinct values.
    """
    names = list(columns or columns_of_type(df))
    if len(names) < 2:
        return pearson_correlation(df, names)
    values = _finite_values(df, names)
    distinct_df = materialize(values.groupBy(*values.columns).count(), "distinct-rows")
    ranks = materialize(_centred_ranks(distinct_df, len(names)), "ranks")

    ranked = distinct_df
    for i, value_col in enumerate(values.columns):
        other_indices = (j for j in range(len(names)) if j != i)
        column_ranks = ranks.filter(col("place") == i).selectExpr(
            f"value AS {value_col}",
            *(f"rank{j} AS rank{i}_with{j}" for j in other_indices),
        )
        ranked = lookup_join(
            ranked,
            column_ranks,
            [value_col],
            "left",
            values.columns,
            weigh_on=distinct_df,
        )

    def pair_stats(i: int, j: int) -> tuple[Column, Column]:
        a = col(f"rank{i}_with{j}")
        b = col(f"rank{j}_with{i}")
        weight = when(_both_not_null(i, j), col("count")).otherwise(0)
        denominator = sqrt(F.sum(a * a * weight)) * sqrt(F.sum(b * b * weight))
        return coalesce(F.sum(weight), lit(0)), try_divide(
            F.sum(a * b * weight), denominator
        )

    return _aggregate_pairs(ranked, names, pair_stats)


def _finite_values(df: DataFrame, names: list[str]) -> DataFrame:
    """Select the columns as ``v0``, ``v1``, etc., replacing non-finite values with null."""
    return df.select(
        *(finite_or_null(name).alias(f"v{i}") for i, name in enumerate(names))
    )


def _both_not_null(i: int, j: int) -> Column:
    return expr(f"v{i} IS NOT NULL AND v{j} IS NOT NULL")


def _centred_ranks(distinct_df: DataFrame, num_columns: int) -> DataFrame:
    """Return each value's average rank minus the overall mean rank, for every column pair."""
    indices = range(num_columns)
    stack_args = ", ".join(f"{i}, v{i}" for i in indices)
    counts = (
        distinct_df.selectExpr(
            "*", f"stack({num_columns}, {stack_args}) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(*(expr(f"sum(IF(v{i} IS NULL, 0, count)) AS with{i}") for i in indices))
    )
    totals = running_totals(counts, ["place"], "value", [f"with{i}" for i in indices])
    ranks = (
        f"with{i}_before + (with{i} - with{i}_total) / 2 AS rank{i}" for i in indices
    )
    return totals.selectExpr("place", "value", *ranks)


def _aggregate_pairs(
    df: DataFrame,
    names: list[str],
    pair_stats: Callable[[int, int], tuple[Column, Column]],
) -> DataFrame:
    """Aggregate all pairs in one pass; ``pair_stats`` returns a pair's count and coefficient."""
    pairs = [
        struct(lit(names[i]), lit(names[j]), *pair_stats(i, j)).cast(_PAIR_SCHEMA)
        for i, j in combinations(range(len(names)), 2)
    ]
    summary = df.agg(
        count("*"), array(*pairs).cast(f"array<{_PAIR_SCHEMA}>").alias("pairs")
    )
    # Floating-point error can push a perfect correlation slightly outside [-1, 1].
    clamped = expr(
        "IF(abs(correlation) BETWEEN 1 AND 2, sign(correlation), correlation)"
    )
    return summary.select(inline("pairs")).withColumn("correlation", clamped)
