"""Test that micro-batch streams match the batch results, even after a failure and restart."""

import random
import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from pinpost.functions.geo import Box
from pinpost.plans.enrichment import JobFolder
from pinpost.plans.lookups import gazetteer_lookup
from pinpost.queries.tables import TABLES, table
from pinpost.schemas import ENRICHED, GAZETTEER, POINT, SINGLE_REPLIES
from pinpost.sources.known_points import KnownPointsIndex
from pinpost.sources.periods import AppendOnlyTable, PeriodTable
from pinpost.sources.table import Table
from pinpost.streaming.coordinates import FileIntake, StreamingEnrichment
from pinpost.streaming.monitors import OutageMonitor, RecoveryMonitor
from pinpost.streaming.pieces import stream_lines, stream_table
from pinpost.streaming.results import TopPostcodes
from tests.support import (
    NAN,
    make_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    timestamp_at,
    read_csv_records,
    make_df,
    get_physical_plan,
    collect_rows,
    inject_failure,
    write_files,
)


def stream_table_batches(spark, data_dir, name, input_dir):
    """Write a shuffled table as two files, then a third, each time yielding a one-file-per-trigger stream."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    shuffled_indices = random.Random(11).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    input_dir.mkdir()
    for file_indices in ([0, 1], [2]):
        for i in file_indices:
            pq.write_table(
                arrow_table.take(shuffled_indices[i::3]), input_dir / f"{i}.parquet"
            )
        yield stream_table(spark, str(input_dir), TABLES[name], maxFilesPerTrigger=1)


def stream_file_batches(spark, files, input_dir):
    names = list(files)
    for batch_names in (names[:-1], names[-1:]):
        write_files(input_dir, {name: files[name] for name in batch_names})
        yield stream_lines(
            spark, str(input_dir), maxFilesPerTrigger=max(1, len(names) // 3)
        )


def run_with_restart(start_query, streams):
    """Expect the test's injected failure on the first stream, then run the second stream twice."""
    with pytest.raises(StreamingQueryException, match="Stop"):
        start_query(next(streams)).awaitTermination()
    last_stream = next(streams)
    for _ in range(2):
        start_query(last_stream).awaitTermination()


def load_text_files(spark, data_dir, name):
    lines = collect_rows(table(spark, data_dir, name))
    return {
        file_name: "".join(f"{line}\n" for *_, line in file_rows)
        for file_name, file_rows in groupby(lines, key=lambda row: row[0])
    }


def test_file_ingestion_matches_reference_sql_after_restart(
    spark, small_data, tmp_path, monkeypatch
):
    loader = FileIntake(spark, str(tmp_path / "job"))
    files = load_text_files(spark, small_data, "coord_lines")
    inject_failure(monkeypatch, Table, "take", 3, after=True)
    run_with_restart(loader.start, stream_file_batches(spark, files, tmp_path / "in"))

    counts_df = loader.tally.read()
    assert_matches_reference_sql(counts_df, "stream_ingest_files", small_data)
    totals = counts_df.selectExpr("sum(accepted)", "sum(rejected)").first()
    assert tuple(totals) == tuple(lines.read().count() for lines in loader.lines)


def test_top_postcodes_match_reference_sql_after_restart(
    spark, small_data, tmp_path, monkeypatch
):
    top_postcodes = TopPostcodes(spark, str(tmp_path / "job"))
    inject_failure(monkeypatch, Table, "rewrite", 2, after=True)
    run_with_restart(
        top_postcodes.start,
        stream_table_batches(spark, small_data, "stored_postcodes", tmp_path / "in"),
    )
    assert_matches_reference_sql(
        top_postcodes.report.read(), "stream_top_postcodes", small_data
    )


def track_input_files(monkeypatch, target, method_name):
    """Patch a method and return a list that collects the input files of each DataFrame it returns."""
    files_per_call = []
    original = getattr(target, method_name)

    def wrapper(*args):
        df = original(*args)
        files_per_call.append(df.inputFiles())
        return df

    monkeypatch.setattr(target, method_name, wrapper)
    return files_per_call


def run_micro_batches(spark, start_query, input_dir, schema, batches):
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            make_arrow_table(schema, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        start_query(stream_table(spark, str(input_dir), schema)).awaitTermination()


def test_batch_skips_points_stored_by_earlier_batches_and_other_jobs(
    spark, tmp_path, monkeypatch
):
    job = JobFolder(spark, str(tmp_path / "job"))
    job.results.add(make_df(spark, {"serial": "bigint", **ENRICHED}, [(0, 58.5, 0.0)]))
    stream = StreamingEnrichment(gazetteer_lookup(make_df(spark, GAZETTEER, [])), job)
    points = [(50.5 + i / 64, 0.0) for i in range(600)]
    inject_failure(monkeypatch, KnownPointsIndex, "add", 2)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_micro_batches(spark, stream.start, tmp_path / "in", POINT, [points])
    run_micro_batches(
        spark, stream.start, tmp_path / "in", POINT, [[(52.5, -0.0), (52.6, 0.0)]]
    )
    assert_rows_equal(job.results.read().select(*POINT), [*points, (52.6, 0.0)])
    assert_rows_equal(
        stream.known.near(make_df(spark, POINT, [(52.5, 1.0)])), [(52.5, 0.0)]
    )


def test_batch_with_edge_case_rows_is_sorted_once_without_extra_count(
    spark, tmp_path, monkeypatch, as_if_large
):
    job = JobFolder(spark, str(tmp_path / "job"))
    gazetteer = make_df(spark, GAZETTEER, [])
    stream = StreamingEnrichment(gazetteer_lookup(gazetteer), job)
    plans = []

    def capture_plan(write):
        def wrapper(writer, path):
            plans.append(get_physical_plan(writer._df))
            write(writer, path)

        return wrapper

    for name in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    inject_failure(monkeypatch, type(gazetteer), "count")
    points = [(50.5 + i / 64, 0.0) for i in range(30)]
    edge_cases = [(None, 0.0), (51.0, NAN), (None, None), (50.5, -0.0), (0.0, 0.0)]
    run_micro_batches(
        spark, stream.start, tmp_path / "in", POINT, [edge_cases + points[::-1] * 2]
    )
    assert sum("rangepartitioning" in plan for plan in plans) == 1

    run_micro_batches(
        spark, stream.start, tmp_path / "in", POINT, [[], edge_cases + points]
    )
    assert_rows_equal(job.results.read().select(*POINT), points)
    csv_records = read_csv_records(tmp_path / "job/chunks")
    assert [
        (float(record["lat"]), float(record["lon"])) for record in csv_records
    ] == points


def test_replayed_batch_indexes_only_stored_points(spark, tmp_path, monkeypatch):
    job = JobFolder(spark, str(tmp_path / "job"))
    points = [(51.0, 0.0), (55.0, 0.0)]
    lookup = gazetteer_lookup(make_df(spark, GAZETTEER, []))
    southern_stream = StreamingEnrichment(lookup, job, Box(50, 52, -1, 1))
    inject_failure(monkeypatch, JobFolder, "save_answers", after=True)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_micro_batches(
            spark, southern_stream.start, tmp_path / "in", POINT, [points]
        )
    run_micro_batches(
        spark, StreamingEnrichment(lookup, job).start, tmp_path / "in", POINT, [points]
    )
    assert_rows_equal(job.results.read().select(*POINT), points)


def test_late_reply_merges_outages_and_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_failures(*offsets_s):
        return [
            (int(2 * offset_s), 1, 51.0, 0.0, 500, *[None] * 4, timestamp_at(offset_s))
            for offset_s in offsets_s
        ]

    def make_failure_burst(start_s, end_s):
        return make_failures(*(i / 2 for i in range(2 * start_s, 2 * end_s + 1)))

    monitor = OutageMonitor(spark, str(tmp_path / "job"), period_hours=1)
    initial_failures = make_failure_burst(3_590, 7_210) + make_failure_burst(
        7_211, 7_212
    )
    run_micro_batches(
        spark,
        monitor.start,
        tmp_path / "in",
        SINGLE_REPLIES,
        [initial_failures + make_failures(36_000)],
    )
    files_per_read = track_input_files(monkeypatch, PeriodTable, "read")
    run_micro_batches(
        spark, monitor.start, tmp_path / "in", SINGLE_REPLIES, [make_failures(7_210.5)]
    )
    assert (
        len(
            {
                re.search(r"period=\d+", file)[0]
                for files in files_per_read
                for file in files
            }
        )
        == 3
    )
    assert_rows_equal(
        monitor.findings.read(),
        [(1, timestamp_at(3_590), timestamp_at(7_212), len(initial_failures) + 1)],
    )


def test_late_reply_clears_alert_and_reads_only_affected_time_range(
    spark, tmp_path, monkeypatch
):
    def make_reply(reply_id, seconds, status):
        return (
            reply_id,
            1,
            51.0,
            0.0,
            status,
            None,
            None,
            None,
            None,
            timestamp_at(seconds),
        )

    monitor = RecoveryMonitor(spark, str(tmp_path / "job"))
    files_per_read = track_input_files(monkeypatch, AppendOnlyTable, "read")
    batches = [
        [make_reply(1, 100, 500)],
        [make_reply(2, 5_000, 500)],
        [make_reply(3, 160, 200)],
    ]
    run_micro_batches(spark, monitor.start, tmp_path / "in", SINGLE_REPLIES, batches)
    assert [len(files) for files in files_per_read] == [1, 1, 2]
    assert_rows_equal(monitor.findings.read().select("reply_id"), [(2,)])
