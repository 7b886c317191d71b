"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so that they survive executor loss.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pinpost.sources.location import Location, generate_unique_name


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinpost-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/pinpost/{label}-{generate_unique_name()}"


class _ScratchTable(Location):
    """A uniquely named directory owned by this run. No other kind of location is ever deleted."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def keep_for(self, scope: list["_ScratchTable"] | None) -> None:
        if scope is None:
            self._files.deleteOnExit(self._path)
        else:
            scope.append(self)


_scoped_tables: ContextVar[list[_ScratchTable] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a scratch table and read it back, giving Spark size statistics.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return _write_scratch_table(df, label, _scoped_tables.get())


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    outer_scope = _scoped_tables.get()
    with scratch_scope():
        return _write_scratch_table(build_df(), label, outer_scope)


def materialize_bucketed(
    df: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that joins on that key don't shuffle it."""
    spark = df.sparkSession
    table_name = f"pinpost_{generate_unique_name()}"
    table = _ScratchTable(spark, label)
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=str(table))
    table.keep_for(_scoped_tables.get())
    # Only the catalog provides the bucket spec. The DataFrame keeps it and its files after DROP.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _write_scratch_table(
    df: DataFrame, label: str, scope: list[_ScratchTable] | None
) -> DataFrame:
    table = _ScratchTable(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(str(table))
    table.keep_for(scope)
    return df.sparkSession.read.schema(df.schema).parquet(str(table))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables materialized in this block so that they don't accumulate."""
    tables: list[_ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.delete()
