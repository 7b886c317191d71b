"""Strict JSON parsing using Spark's variant type.

Unlike ``from_json``, a variant distinguishes missing keys from nulls and numbers from strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    when,
)

from pinpost.functions.values import with_columns_no_pushdown

# An arbitrary number that is unlikely to appear in the input.
_END_SENTINEL = 7_204_519_863_310_457


@dataclass(frozen=True)
class JsonPath:
    """A path into a variant column, such as ``JsonPath("body")["result"][0]``.

    Extracting a nested variant copies it, so prefer reading values by their full path.
    """

    column: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonPath:
        return JsonPath(
            self.column, self.path + (f"[{key}]" if isinstance(key, int) else f".{key}")
        )

    def to(self, data_type: str) -> Column:
        """Cast the value to a Spark SQL type, returning null if it is missing or the cast fails."""
        return expr(f"try_variant_get({self.column}, '{self.path}', '{data_type}')")

    def is_present(self) -> Column:
        """Check whether the path exists. A JSON null counts as present."""
        return self.to("variant").isNotNull()

    def is_empty(self) -> Column:
        """Check whether the value is JSON null or empty. Return SQL null if it is missing."""
        return to_json(self.to("variant")).isin("null", "[]", "{}", '""')

    def integer(self) -> Column:
        """Return the value if it is a JSON integer, otherwise null."""
        return self._if_of_type(["BIGINT"], "bigint")

    def number(self) -> Column:
        """Return the value if it is a JSON number, otherwise null."""
        return self._if_of_type(["DECIMAL", "BIGINT", "DOUBLE"], "double")

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return self._if_of_type(["STRING"], "string")

    def _if_of_type(self, json_types: list[str], data_type: str) -> Column:
        json_type = substring_index(schema_of_variant(self.to("variant")), "(", 1)
        return when(json_type.isin(json_types), self.to(data_type))


# Path to the value parsed by ``with_parsed_json``.
DOCUMENT = JsonPath("_document")[0]


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse text into ``DOCUMENT``. Its column is null unless the text is exactly one JSON value.

    Spark's parser stops after the first value and would accept two concatenated records. To detect
    this, the text is wrapped in an array with a sentinel that must parse as the second element.

    For duplicate keys, the last value is used. Spark only accepts them with a session config, so
    this enables that config on the DataFrame's session, from which streaming queries inherit it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = try_parse_json(concat(lit("["), text, lit(f",{_END_SENTINEL}]")))
    valid_pair = when(JsonPath("_pair")[1].to("bigint") == _END_SENTINEL, col("_pair"))
    parsed_df = with_columns_no_pushdown(
        df.withColumn("_pair", pair), {DOCUMENT.column: valid_pair}
    )
    return parsed_df.drop("_pair")
