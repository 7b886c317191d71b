from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, raise_error, when

from pinpost.functions.times import DAY_US
from pinpost.sources.location import Location
from pinpost.sources.periods import AppendOnlyTable, PeriodTable, Span
from pinpost.sources.scratch import materialize, scratch_scope, get_scratch_root
from pinpost.sources.table import Table, write_with_quarantine
from tests.support import Stop, assert_rows_equal, timestamp_at, make_df, inject_failure

ID_SCHEMA = {"id": "bigint"}
EVENTS_SCHEMA = {"at": "timestamp", "note": "string"}
DAY_S = 86_400
FIRST_DAY = int(timestamp_at(0).timestamp()) * 1_000_000 // DAY_US


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_named_load_is_idempotent_even_after_rewrite(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), ID_SCHEMA)
    assert ids(table) == [] and table.last_serial("id") == 0
    assert table.append(spark.range(2), "first-load").count() == 2
    table.append(spark.range(2, 3), "load")
    table.append(spark.range(0))
    assert table.last_serial("id") == 2

    table.rewrite(lambda df: df.filter("id > 0"))
    assert table.append(spark.range(2), "first-load").isEmpty()
    assert ids(table) == [1, 2]
    assert_rows_equal(table.read_load("load"), [(2,)])


def test_current_version_is_readable_as_plain_parquet(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(5))
    table.rewrite(lambda df: df.filter("id < 2"))
    table.append(spark.range(7, 8))
    current_version_dir = max(tmp_path.glob("version=*"))
    assert duckdb.sql(
        f"SELECT sum(id) FROM '{current_version_dir}/*/*.parquet'"
    ).fetchall() == [(8,)]


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(3))
    failing_col = (
        when(col("id") == 2, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.rewrite(lambda df: df.select(failing_col))
    assert ids(table) == [0, 1, 2]


@pytest.mark.parametrize(
    ("move_no", "after", "expected"), [(1, True, [0, 1]), (2, True, [5])]
)
def test_interrupted_rewrite_is_atomic(
    spark, tmp_path, monkeypatch, move_no, after, expected
):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2))
    inject_failure(monkeypatch, Location, "move_to", move_no, after)
    with pytest.raises(Stop):
        table.rewrite(lambda _: spark.range(5, 6))
    assert ids(table) == expected


def test_rewrite_fails_on_concurrent_append_without_data_loss(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)

    def simulate_concurrent_append(df):
        table.append(spark.range(1))
        return df

    with pytest.raises(RuntimeError, match="Another writer"):
        table.rewrite(simulate_concurrent_append)
    assert ids(table) == [0]


def test_base_dataset_is_never_modified(spark, tmp_path):
    base_path = str(tmp_path / "base")
    spark.range(3).write.parquet(base_path)
    table = Table(spark, str(tmp_path / "table"), ID_SCHEMA, base_path)
    table.append(spark.range(3, 4))
    assert ids(table) == [0, 1, 2, 3]
    table.rewrite(lambda df: df.filter("id > 1"))
    assert ids(table) == [2, 3]
    assert spark.read.parquet(base_path).count() == 3


def test_append_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        Table(spark, str(tmp_path), ID_SCHEMA).append(spark.range(1), "../elsewhere")


def test_write_with_quarantine_routes_each_row_to_exactly_one_table(
    spark, tmp_path, monkeypatch
):
    valid_table, quarantine_table = (
        Table(spark, str(tmp_path / name), ID_SCHEMA) for name in ("sound", "aside")
    )
    is_valid = when(col("id") > 0, col("id") > 1)
    inject_failure(monkeypatch, Table, "take", after=True)
    with pytest.raises(Stop):
        write_with_quarantine(
            spark.range(4), is_valid, valid_table, quarantine_table, "load"
        )
    write_with_quarantine(
        spark.range(4), is_valid, valid_table, quarantine_table, "load"
    )
    assert (ids(valid_table), ids(quarantine_table)) == ([2, 3], [0, 1])

    write_with_quarantine(spark.range(8, 9), is_valid, valid_table, quarantine_table)
    assert (ids(valid_table), ids(quarantine_table)) == ([8], [])


def test_append_only_table_reads_only_requested_time_ranges(spark, tmp_path):
    def make_span(start_s, end_s):
        return Span(
            *((FIRST_DAY * DAY_S + seconds) * 1_000_000 for seconds in (start_s, end_s))
        )

    table = AppendOnlyTable(spark, str(tmp_path), EVENTS_SCHEMA, "at")
    around_midnight_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(timestamp_at(-1), "a"), (timestamp_at(0), "b"), (timestamp_at(5), "later")],
    )
    assert sorted(table.append(around_midnight_df)) == [
        make_span(-1, -1),
        make_span(0, 5),
    ]
    assert table.append(make_df(spark, EVENTS_SCHEMA, [(timestamp_at(1), "c")])) == [
        make_span(1, 1)
    ]
    assert table.append(make_df(spark, EVENTS_SCHEMA, [(timestamp_at(9), "d")])) == [
        make_span(9, 9)
    ]
    assert table.append(make_df(spark, EVENTS_SCHEMA, [])) == []
    selected_df = table.read(
        [make_span(0, 2), make_span(1, 1), make_span(DAY_S, DAY_S + 1)]
    )
    assert_rows_equal(selected_df.select("note"), [("b",), ("c",)])
    assert [f"period={FIRST_DAY}/" in file for file in selected_df.inputFiles()] == [
        True,
        True,
    ]


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), EVENTS_SCHEMA, "at")
    days = [FIRST_DAY + i for i in range(3)]
    table.replace(
        days,
        make_df(
            spark, EVENTS_SCHEMA, [(timestamp_at(i * DAY_S), "old") for i in range(3)]
        ),
    )
    table.replace(
        days[:2],
        make_df(
            spark,
            EVENTS_SCHEMA,
            [(timestamp_at(0), "new"), (timestamp_at(2 * DAY_S), "ignored")],
        ),
    )
    assert_rows_equal(
        table.read(), [(timestamp_at(0), "new"), (timestamp_at(2 * DAY_S), "old")]
    )


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    scratch_root = Path(Location(spark, get_scratch_root(spark)).plain_path)
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope():
        scoped_df = materialize(spark.range(3), "passing")
        assert scoped_df.count() == 3 and list(scratch_root.glob("pinpost/passing-*"))
    assert not list(scratch_root.glob("pinpost/passing-*"))
    assert outer_df.count() == 3
