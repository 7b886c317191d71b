"""Cleaning steps. Each takes a DataFrame first, so they chain with ``DataFrame.transform``."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    concat,
    count,
    count_if,
    expr,
    isnan,
    lit,
    min_by,
    raise_error,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.functions.times import utc_date
from pinpost.functions.values import (
    FLOAT_TYPES,
    column,
    nan_to_null,
    percent,
    nan_safe_col,
)


def drop_incomplete(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (default: all columns)."""
    conditions = [column(name).isNotNull() for name in columns or rows.columns]
    float_columns = [
        name for name, data_type in rows.dtypes if data_type in FLOAT_TYPES
    ]
    conditions += [
        ~isnan(column(name)) for name in float_columns if not columns or name in columns
    ]
    return rows.filter(reduce(and_, conditions))


def drop_duplicate_records(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that were recorded more than once under the same identifier.

    The identifier must be among the columns. Float columns aren't compared, which preserves signed
    zeros; every other column is a grouping key, which keeps this a hash aggregate.
    """
    return rows.dropDuplicates(
        [name for name, data_type in rows.dtypes if data_type not in FLOAT_TYPES]
    )


def distinct_rows(
    rows: DataFrame, id_column: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, returning each with its smallest identifier and a ``copies`` count.

    The identifier and the ignored columns aren't compared. NaN is treated as null.
    """
    key_columns = [
        name for name in rows.columns if name != id_column and name not in ignore
    ]
    groups = rows.groupBy(
        *(nan_safe_col(rows, name).alias(name) for name in key_columns)
    )
    counts_df = groups.agg(
        F.min(column(id_column)).alias(id_column), count("*").alias("copies")
    )
    return counts_df.select(*map(column, [id_column, *key_columns, "copies"]))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Keep one full row per key: the first by ``order_by``, or an arbitrary one if it is omitted.

    ``keys`` defaults to all columns except ``order_by``. Null and NaN keys are treated as equal.
    """
    keys = keys or [name for name in rows.columns if name != order_by]
    row_struct = struct(*map(column, rows.columns))
    first_row = (
        min_by(row_struct, struct(column(order_by)))
        if order_by
        else any_value(row_struct)
    )
    groups = rows.groupBy(*(nan_safe_col(rows, key) for key in keys))
    return groups.agg(first_row.alias("_first")).select("_first.*")


def convert_columns(
    rows: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns to Spark SQL types; timestamp-to-date casts use UTC.

    A value that can't be cast becomes null, or fails the job if ``strict``. Coordinates need
    ``double``: Spark's 32-bit ``float`` lacks the precision for six decimal places.
    """
    return rows.withColumns(
        {
            name: _convert_column(rows, name, data_type, strict)
            for name, data_type in types.items()
        }
    )


def _convert_column(rows: DataFrame, name: str, data_type: str, strict: bool) -> Column:
    value = column(name)
    if data_type.lower() == "date" and isinstance(
        rows.schema[name].dataType, TimestampType
    ):
        return utc_date(value)
    converted = value.try_cast(data_type)
    if not strict:
        return converted
    error_message = concat(
        lit(f"Can't convert {name} to {data_type}: "), value.cast("string")
    )
    cast_failed = converted.isNull() & nan_safe_col(rows, name).isNotNull()
    return when(cast_failed, raise_error(error_message)).otherwise(converted)


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so two names can be swapped. Unknown names are ignored."""
    return rows.toDF(*(names.get(name, name) for name in rows.columns))


def columns_of_type(rows: DataFrame, data_type: str = "double") -> list[str]:
    """Return the names of the columns with the given Spark SQL type."""
    return [name for name, column_type in rows.dtypes if column_type == data_type]


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_to_box(rows: DataFrame, box: Box = UNITED_KINGDOM) -> DataFrame:
    """Keep the rows whose ``lat`` and ``lon`` are within the bounding box."""
    return rows.filter(box.contains())


def distinct_points(rows: DataFrame, box: Box = UNITED_KINGDOM) -> DataFrame:
    """Return the distinct ``lat``, ``lon`` pairs in the bounding box; -0.0 is normalised to 0.0."""
    return filter_to_box(rows, box).select("lat", "lon").distinct()


def first_seen_points(rows: DataFrame, box: Box = UNITED_KINGDOM) -> DataFrame:
    """Return the distinct points in the bounding box, each with its smallest ``row_id``."""
    points_df = (
        filter_to_box(rows, box)
        .groupBy("lat", "lon")
        .agg(F.min("row_id").alias("row_id"))
    )
    return points_df.select("row_id", "lat", "lon")


def find_duplicate_points(rows: DataFrame) -> DataFrame:
    """Return duplicate points at any location, with their count and first and last ``row_id``."""
    groups = rows.groupBy(
        nan_to_null("lat").alias("lat"), nan_to_null("lon").alias("lon")
    )
    return groups.agg(
        count("*").alias("copies"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    ).filter("copies > 1")


def cleaning_funnel(rows: DataFrame, box: Box = UNITED_KINGDOM) -> DataFrame:
    """Count the rows left after dropping incomplete, then duplicate, then out-of-bounds points."""
    is_complete = "NOT (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon))"
    totals_df = (
        rows.groupBy("lat", "lon")
        .count()
        .agg(
            expr("coalesce(sum(count), 0) AS read"),
            expr(f"coalesce(sum(count) FILTER (WHERE {is_complete}), 0) AS complete"),
            expr(f"count_if({is_complete}) AS points"),
            count_if(box.contains()).alias("in_box"),
        )
    )
    stages_df = totals_df.selectExpr(
        "read",
        """stack(4,
            1, 'read', read, 0L,
            2, 'complete', complete, read - complete,
            3, 'distinct', points, complete - points,
            4, 'in_box', in_box, points - in_box
        ) AS (stage_no, stage, rows_left, rows_removed)""",
    )
    return stages_df.withColumn("percent_left", percent("rows_left", "read")).drop(
        "read"
    )


def deterministic_sample(
    rows: DataFrame, fraction: float, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample keys by hash with probability ``fraction``, regardless of order or partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample's fraction lies between 0 and 1, not at {fraction}")
    key_hash = shiftrightunsigned(xxhash64(*map(column, keys), lit(seed)), 11)
    return rows.filter(key_hash < round(fraction * 2**53))
