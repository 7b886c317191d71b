"""The results store interface and its Parquet implementation."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from pinpost.schemas import STORED, Schema
from pinpost.sources.location import Location
from pinpost.sources.scratch import scratch_scope
from pinpost.sources.table import Table

Transform = Callable[[DataFrame], DataFrame]


class ResultsStore(Protocol):
    """Storage for job results, implemented by ``ResultsTable`` and ``DatabaseResults``."""

    def add(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Append and return the rows, skipping the write if the load is already committed.

        The rows must be numbered from 0 in the ``serial`` column.
        """

    def revise(self, transform: Transform, *flag_cols: str) -> DataFrame:
        """Atomically rewrite the table by applying ``transform``, and return the new rows.

        ``flag_cols`` names boolean columns added by ``transform`` to include in the result.
        """

    def snapshot(self) -> DataFrame:
        """Return a snapshot that is cheap to re-read; empty if the table does not exist yet."""

    def has(self, load_name: str | None) -> bool:
        """Return whether a load with this name has been committed."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def last_id(self) -> int:
        """Return the maximum ``id``, or 0 if the table is empty."""


class ResultsTable(Table):
    """Enriched points with a sequential ``id``, a load timestamp, and any ``further`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        base: str | None = None,
        further: Schema | None = None,
    ):
        extra_schema = {
            name: data_type
            for name, data_type in (further or {}).items()
            if name not in STORED
        }
        super().__init__(spark, path, {**STORED, **extra_schema}, base)

    def snapshot(self) -> DataFrame:
        return self.read()

    @scratch_scope()
    def revise(self, transform: Transform, *flag_cols: str) -> DataFrame:
        flagged_schema = {**self.schema, **dict.fromkeys(flag_cols, "boolean")}
        flagged_table = Table(self.spark, self.location, flagged_schema, self.base)
        flagged_table.rewrite(lambda stored_df: transform(stored_df.drop(*flag_cols)))
        return flagged_table.read()

    def last_id(self) -> int:
        """Return the maximum ``id``, or 0 if the table is empty. Reads only the latest load."""
        return self.last_serial("id")

    def add(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Append rows with ids continuing from the current maximum, and read them back."""
        first_id = self.last_id() + 1
        generated_cols = {
            "id": col("serial") + first_id,
            "created_at": current_timestamp(),
        }
        return self.append(df.withColumns(generated_cols), load_name)
