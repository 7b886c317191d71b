"""Parquet tables with atomic, idempotent writes.

A table consists of plain folders, each committed by a rename once it is fully written::

    version=00000001/
        load=00000001-<name>/     every append adds a load
        load=00000002-<name>/
    version=00000002/             a rewrite starts the next version, and the highest is current

Any Parquet reader can read the current version. Older versions are not removed automatically.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pinpost.schemas import Schema, to_ddl
from pinpost.sources.location import Location, generate_unique_name


def read_folders(
    spark: SparkSession, folders: Iterable[str | Location], schema: Schema
) -> DataFrame:
    """Read the Parquet files under the folders, or return an empty DataFrame if none are given."""
    if paths := [str(folder) for folder in folders]:
        return spark.read.schema(to_ddl(schema)).parquet(
            *paths, recursiveFileLookup=True
        )
    null_columns = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_columns)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype})" for name, dtype in schema.items())
    )


class Table:
    """A single-writer table with a declared schema.

    Writes accept an optional ``load_name`` as an idempotency key. Each name is committed only once,
    so a restarted job can repeat its writes without creating duplicates.

    ``base`` may point to existing Parquet data that serves as the table's initial rows until the
    first rewrite. It is read-only, so a working copy of a large table needs no data to be copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: Schema,
        base: str | Location | None = None,
    ):
        self.spark, self.schema = spark, schema
        self.location = Location(spark, path)
        self.base = Location(spark, base).must_exist() if base else None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read(self.loads())

    def loads(self) -> list[Location]:
        """Return the current version's load folders, oldest first."""
        version = self._version()
        version_dir = self._folder_of(version)
        base_loads = [self.base] if self.base and version == 0 else []
        return base_loads + [version_dir / name for name in version_dir.names()]

    def has(self, load_name: str | None) -> bool:
        """Return whether a load with this name was committed in any version."""
        return load_name is not None and self._find(load_name) is not None

    def read_load(self, load_name: str) -> DataFrame:
        """Return the rows of a named load, or an empty DataFrame if it does not exist."""
        return self._read(filter(None, [self._find(load_name)]))

    def last_serial(self, column: str) -> int:
        """Return the maximum of a column that increases with each load, or 0 for an empty table."""
        for load_dir in reversed(self.loads()):
            (max_value,) = self._read([load_dir]).agg(F.max(column)).collect()[0]
            if max_value is not None:
                return max_value
        return 0

    def append(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Append rows and read them back; return no rows if the load was already committed."""
        if self.has(load_name):
            return self._read([])
        snapshot = self.loads()
        return self._read(
            [self._publish(self._draft(df), snapshot, load_name, replace=False)]
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], load_name: str | None = None
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        if not self.has(load_name):
            snapshot = self.loads()
            self._publish(
                self._draft(transform(self._read(snapshot))),
                snapshot,
                load_name,
                replace=True,
            )

    def take(
        self, staging_dir: Location, load_name: str | None = None, replace: bool = False
    ) -> None:
        """Move staged Parquet files into the table, appending to or replacing its contents."""
        if not self.has(load_name):
            self._publish(staging_dir.make_folder(), self.loads(), load_name, replace)

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        return read_folders(self.spark, folders, self.schema)

    def _versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=(\d+)", name) for name in self.location.names()
        )
        return [int(match[1]) for match in matches if match]

    def _version(self) -> int:
        return max(self._versions(), default=0)

    def _folder_of(self, version: int) -> Location:
        return self.location / f"version={version:08d}"

    def _find(self, load_name: str) -> Location | None:
        if not re.fullmatch(r"[\w.-]+", load_name, re.ASCII):
            raise ValueError(
                f"A load's name takes letters, digits, '_', '.' and '-': {load_name!r}"
            )
        for version_dir in map(self._folder_of, reversed(self._versions())):
            for name in version_dir.names():
                if name.partition("-")[2] == load_name:
                    return version_dir / name
        return None

    def _draft(self, df: DataFrame) -> Location:
        staging_dir = self.location.new_draft()
        conform_to_schema(df, self.schema).write.parquet(str(staging_dir))
        return staging_dir

    def _publish(
        self,
        staging_dir: Location,
        snapshot: Sequence[Location],
        load_name: str | None,
        replace: bool,
    ) -> Location:
        if list(map(str, self.loads())) != list(map(str, snapshot)):
            raise RuntimeError(
                f"Another writer changed {self.location} during this write"
            )
        name = f"load={1 if replace else len(snapshot) + 1:08d}-{load_name or generate_unique_name()}"
        version_dir = self._folder_of(
            self._version() + 1 if replace else self._version()
        )
        if replace:
            # The new version and its data must become visible atomically.
            staged_version_dir = self.location.new_draft()
            staging_dir.move_to(staged_version_dir / name)
            staged_version_dir.move_to(version_dir)
        else:
            staging_dir.move_to(version_dir / name)
        return version_dir / name


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    target: Table,
    quarantine: Table,
    load_name: str | None = None,
) -> None:
    """Write valid rows to ``target`` and the rest to ``quarantine``, in a single pass.

    With a ``load_name``, rows are appended; without one, both tables are overwritten. A column
    declared by only one table is null in the other table's files.
    """
    if target.has(load_name) and quarantine.has(load_name):
        return
    valid_flag = col("_sound")

    def project_column(name: str) -> Column:
        if name in target.schema and name in quarantine.schema:
            return col(name)
        return when(
            valid_flag if name in target.schema else ~valid_flag, col(name)
        ).alias(name)

    staging_dir = target.location.new_draft()
    flagged = df.withColumn("_sound", coalesce(is_valid, lit(False)))
    columns = map(project_column, {**target.schema, **quarantine.schema})
    flagged.select(*columns, valid_flag.alias("sound")).write.partitionBy(
        "sound"
    ).parquet(str(staging_dir))
    quarantine.take(staging_dir / "sound=false", load_name, replace=load_name is None)
    target.take(staging_dir / "sound=true", load_name, replace=load_name is None)
