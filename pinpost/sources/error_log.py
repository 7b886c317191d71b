"""The error log: JSON Lines with the keys ``lat``, ``lon``, ``error`` and ``timestamp``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros

from pinpost.functions.json_text import DOCUMENT, with_parsed_json
from pinpost.functions.times import SECOND_US
from pinpost.functions.values import with_columns_no_pushdown
from pinpost.schemas import ERROR_LOG, to_ddl
from pinpost.sources.location import Location, generate_unique_name


class ErrorLog:
    """An append-only log directory. Each append is committed atomically as a subdirectory."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.location = Location(spark, path)

    def append(self, entries_df: DataFrame, name: str | None = None) -> None:
        """Append entries. A second append with the same ``name`` is skipped as a replay."""
        writer = entries_df.select(*ERROR_LOG).write.option("ignoreNullFields", False)
        (self.location / (name or generate_unique_name())).publish_once(writer.json)

    def read(self) -> DataFrame:
        """Read all entries. For logs that may have malformed lines, use ``validate_log_lines``."""
        reader = self.spark.read.schema(to_ddl(ERROR_LOG)).option("mode", "FAILFAST")
        return reader.json(str(self.location.must_exist()), recursiveFileLookup=True)


def validate_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the four log fields, ``logged_at`` and an ``is_entry`` flag.

    A valid entry is a single JSON object whose ``error`` is a string and whose other three fields
    are numbers. Its ``logged_at`` is null only outside Spark's timestamp range of 292,000 years.
    Streaming DataFrames are supported.
    """
    # Parse as a decimal so that rounding uses the logged digits, not a double approximation.
    microseconds = DOCUMENT["timestamp"].to("decimal(24, 6)") * SECOND_US
    columns = {
        "lat": DOCUMENT["lat"].number(),
        "lon": DOCUMENT["lon"].number(),
        "error": DOCUMENT["error"].string(),
        "timestamp": DOCUMENT["timestamp"].number(),
        "logged_at": timestamp_micros(microseconds.try_cast("bigint")),
    }
    parsed_df = with_columns_no_pushdown(
        with_parsed_json(lines_df, col("line")), columns
    )
    is_entry = expr(" AND ".join(f"{key} IS NOT NULL" for key in ERROR_LOG))
    return parsed_df.drop(DOCUMENT.column).withColumn("is_entry", is_entry)


def parse_log_entries(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into typed entries, dropping invalid lines."""
    return validate_log_lines(lines_df).filter("is_entry").drop("line", "is_entry")
