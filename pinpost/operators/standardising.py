"""Standardise manually edited results so that formatting variants don't split report groups."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    java_method,
    length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from pinpost.functions.values import nan_to_null

_TEXT_COLUMNS = ("postcode", "admin_district", "region")
_POSITION_COLUMNS = ("result_lat", "result_lon")

# Common placeholders for a missing value. Case-insensitive for ASCII letters only.
_NULL_MARKER_PATTERN = r"(?i)\A(?:NA|N/A|NaN|NULL|None|)\z"


def standardise(results: DataFrame) -> DataFrame:
    """Standardise every row and add a ``changed`` flag, without a shuffle.

    Postcodes are uppercased (ASCII only). Postcodes, districts and regions are normalised to
    Unicode NFC and trimmed, and their inner whitespace is collapsed. Null markers become null, as
    does NaN in the matched coordinates. Standardisation is idempotent.
    """
    tracked_values = struct(*_TEXT_COLUMNS, *_POSITION_COLUMNS)
    upper_postcode = translate(
        "postcode", string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        results.withColumns({"_before": tracked_values, "postcode": upper_postcode})
        .withColumns(
            {
                name: _normalise_whitespace(_normalise_nfc(col(name)))
                for name in _TEXT_COLUMNS
            }
        )
        .withColumns(
            {
                name: when(~col(name).rlike(_NULL_MARKER_PATTERN), col(name))
                for name in _TEXT_COLUMNS
            }
        )
        .withColumns({name: nan_to_null(name) for name in _POSITION_COLUMNS})
        .withColumn("changed", ~tracked_values.eqNullSafe(col("_before")))
        .drop("_before")
    )


def _normalise_nfc(text: Column) -> Column:
    """Normalise to Unicode NFC using Spark's bundled ICU library, as there is no built-in."""
    icu = lit("com.ibm.icu.text.Normalizer")
    normalised = java_method(icu, lit("compose"), text, lit(False))
    return when(octet_length(text) > length(text), normalised).otherwise(text)


def _normalise_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))
