"""Helpers for building small test tables and comparing results."""

import csv
import itertools
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinpost.functions.geo import EARTH_RADIUS_M
from pinpost.queries.expected import expected_sql
from pinpost.queries.tables import TABLES
from pinpost.schemas import Schema, to_ddl

NAN = math.nan
INF = math.inf
START = datetime(2024, 3, 4, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: Schema | str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: Schema | str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(directory: Path, tables: Mapping[str, Iterable]) -> str:
    """Write the query input tables as Parquet files and return the data directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def _list_visible_part_files(directory: Path) -> list[Path]:
    parts = sorted(directory.rglob("part-*"))
    return [
        p
        for p in parts
        if not any(n.startswith("_") for n in p.relative_to(directory).parts)
    ]


def read_csv_records(directory: Path) -> list[dict]:
    """Read records from the CSV part files under a directory without using Spark."""
    records = []
    for part in _list_visible_part_files(directory):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_json_records(directory: Path) -> list[dict]:
    """Read records from the JSON Lines part files under a directory without using Spark."""
    lines = (
        line
        for part in _list_visible_part_files(directory)
        for line in part.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows so that floating-point rounding differences don't affect the order."""

    def sort_key(value, precision: int):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.{precision}g}"))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list) else value)
        )

    return sorted(
        map(tuple, rows), key=lambda row: [sort_key(v, n) for n in (9, 17) for v in row]
    )


def assert_rows_equal(
    result: DataFrame, expected: Iterable[tuple] | pa.Table | DataFrame
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual_rows = collect_rows(result)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, pa.Table | DataFrame)
        else sort_rows(expected)
    )

    def values_match(a, b) -> bool:
        if not (isinstance(a, float) and isinstance(b, float)) or a == b:
            return a == b
        # Cap the tolerance so large values, such as epoch seconds, must match to their last decimals.
        tolerance = min(1e-9 * abs(b) + 1e-15, 2e-7 + 1e-16 * abs(b))
        return abs(a - b) <= tolerance or math.isnan(a) and math.isnan(b)

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the output of the named query's reference SQL."""
    assert_rows_equal(result, run_reference_sql(query_name, data_dir, result.columns))


def run_reference_sql(
    query_name: str, data_dir: str | Path, columns: list[str]
) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        expected = conn.sql(expected_sql(query_name)).to_arrow_table()
    assert expected.column_names == columns
    return expected


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(
            math.sqrt(min(1, sin_half_dlat**2 + cos_product * sin_half_dlon**2))
        )
    )


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


def inject_failure(
    monkeypatch, target: object, name: str, fail_on_call: int = 1, after: bool = False
) -> None:
    """Patch a function to raise ``Stop`` on the given call, either before or just after it runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != fail_on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, name, failing_wrapper)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
