"""Helpers for missing values, percentages and number formatting."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    format_string,
    inline,
    regexp_replace,
    rint,
    struct,
    try_divide,
    when,
)

FLOAT_TYPES = ("double", "float")


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in a float column."""
    return expr(f"nanvl({quote_identifier(name)}, NULL)")


def nan_safe_col(df: DataFrame, name: str) -> Column:
    """Return a column of any type, replacing NaN with null if it is a float column."""
    is_float = df.schema[name].dataType.typeName() in FLOAT_TYPES
    return nan_to_null(name) if is_float else column(name)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above all other numbers."""
    return F.abs(value) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null in a float column."""
    value = column(name)
    return when(is_finite(value), value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half-even to two decimals, or null if the denominator is zero.

    Rounding is done in basis points, where a half is exactly representable in binary.
    """
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return rint(try_divide(numerator * 10_000, denominator)) / 100


def row_count_column(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery. Parquet metadata provides it without a scan."""
    return df.agg(count("*")).scalar()


def format_six_decimals(value: Column) -> Column:
    """Format a float to six decimal places, without scientific notation or negative zero."""
    formatted = regexp_replace(format_string("%.6f", value), r"^-(?=0\.0+$)", "")
    return when(value.isNotNull(), formatted)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown copies a projection's expressions into the filter, but stops at a generator.
    Calling ``inline`` on a single-element array adds that barrier without changing the rows.
    """
    passthrough_cols = [column(name) for name in df.columns if name not in columns]
    computed_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed_struct)))
