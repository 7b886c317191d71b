"""Per-column data quality metrics: null, distinct and duplicate counts, most and least common value.

NaN is treated as null and -0.0 as 0.0. Strings are compared exactly; an empty string is not null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from pinpost.functions.values import (
    FLOAT_TYPES,
    column,
    percent,
    quote_identifier,
    row_count_column,
    format_six_decimals,
    nan_safe_col,
)

# Result columns included in the quality report.
REPORTED_COLUMNS = (
    "postcode",
    "admin_district",
    "region",
    "result_lat",
    "result_lon",
    "estado_api",
    "descripcion_estado",
)


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile the columns (default: all) in one scan, returning a row each even for empty input.

    Aggregates by value before aggregating by column, so frequent values collapse to one row early.
    """
    names = list(columns or df.columns)
    types = [df.schema[name].dataType.simpleString() for name in names]
    slots = {data_type: f"slot_{i}" for i, data_type in enumerate(dict.fromkeys(types))}

    is_not_null = " OR ".join(f"{slot} IS NOT NULL" for slot in slots.values())
    slot_columns = ", ".join(slots.values())
    length = f"length({slots['string']})" if "string" in slots else "CAST(NULL AS INT)"
    counts = _value_counts(df, names, types, slots)
    stats = counts.groupBy("place").agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(IF({is_not_null}, 0, count)) AS null_count"),
        expr(f"count_if({is_not_null}) AS distinct_count"),
        expr(
            f"min(IF({is_not_null}, struct(-count, {slot_columns}), NULL)) AS most_common"
        ),
        expr(
            f"min(IF({is_not_null}, struct(count, {slot_columns}), NULL)) AS least_common"
        ),
        expr(f"min({length}) AS min_length"),
        expr(f"max({length}) AS max_length"),
    )

    def format_stat(stat: str) -> Column:
        strings = (
            _format_value(col(f"{stat}.{slot}"), dtype) for dtype, slot in slots.items()
        )
        return coalesce(*strings).alias(stat)

    return stats.select(
        expr("place + 1 AS column_position"),
        get(lit(names), "place").alias("column_name"),
        get(lit(types), "place").alias("data_type"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        expr("row_count - null_count AS non_null_count"),
        "null_count",
        "distinct_count",
        expr(
            "row_count - distinct_count - IF(null_count > 0, 1, 0) AS duplicate_count"
        ),
        format_stat("most_common"),
        format_stat("least_common"),
        "min_length",
        "max_length",
    )


def _value_counts(
    df: DataFrame, names: list[str], types: list[str], slots: dict[str, str]
) -> DataFrame:
    """Count the occurrences of each value in each column; ``place`` is the column index.

    Each value goes in the slot column for its data type, and the other slots are null. Preserving
    the type lets ties between numbers be broken numerically rather than lexicographically.
    """
    stack_args = []
    for i, (name, col_type) in enumerate(zip(names, types)):
        value = (
            f"nanvl({quote_identifier(name)}, NULL)"
            if col_type in FLOAT_TYPES
            else quote_identifier(name)
        )
        stack_args += [
            str(i),
            *(value if dtype == col_type else "NULL" for dtype in slots),
        ]
    keys = ["place", *slots.values()]
    stacked = df.selectExpr(
        f"stack({len(names)}, {', '.join(stack_args)}) AS ({', '.join(keys)})"
    )

    # A count of zero for each column keeps it in the result when the table is empty.
    column_indices = df.sparkSession.range(0, len(names), numPartitions=1)
    zero_counts = column_indices.selectExpr("CAST(id AS INT) AS place", "0L AS count")
    return (
        stacked.groupBy(*keys)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )


def _format_value(value: Column, data_type: str) -> Column:
    return (
        format_six_decimals(value) if data_type in FLOAT_TYPES else value.cast("string")
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, type, null and distinct counts, and string lengths."""
    return column_statistics(df).drop("duplicate_count", "most_common", "least_common")


def quality_report(
    df: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Return the quality metrics under the column names that report consumers expect.

    Both percentages are relative to the total row count. ``duplicados`` includes repeated nulls,
    and frequency ties go to the smallest value.
    """
    return column_statistics(df, columns).select(
        col("row_count").alias("total_registros"),
        col("column_name").alias("columna"),
        col("null_count").alias("cantidad_nulos"),
        percent("null_count", "row_count").alias("porcentaje_nulos"),
        col("distinct_count").alias("valores_unicos"),
        percent("distinct_count", "row_count").alias("porcentaje_unicos"),
        col("duplicate_count").alias("duplicados"),
        col("most_common").alias("registro_mas_comun"),
        col("least_common").alias("registro_menos_comun"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row count and column count."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's null count and percentage. Unlike the report, it shuffles no values."""
    null_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(nan_safe_col(df, name).isNull()).alias("null_count"),
        )
        for name in columns or df.columns
    ]
    counts = df.agg(array(*null_stats).alias("columns")).select(inline("columns"))
    return counts.withColumn("percent", percent("null_count", "row_count"))


def value_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in the given string columns, with its percentage of all rows."""
    values = df.unpivot([], [column(name) for name in columns], "column_name", "value")
    non_null = values.filter("value IS NOT NULL")
    counts = non_null.groupBy("column_name", "value").agg(
        count("*").alias("frecuencia")
    )
    return counts.withColumn("percent", percent("frecuencia", row_count_column(df)))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows by their combination of null columns; complete rows have an empty pattern."""
    null_columns = (when(nan_safe_col(df, name).isNull(), name) for name in df.columns)
    pattern = concat_ws(",", *null_columns).alias("missing_columns")
    counts = df.groupBy(pattern).agg(count("*").alias("row_count"))
    return counts.withColumn("percent", percent("row_count", row_count_column(df)))
