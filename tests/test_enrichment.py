"""Tests for enrichment and reporting job outputs and for recovery after a failure."""

from dataclasses import replace
from functools import partial
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from pinpost.operators.chunking import assign_chunks, chunk_manifest
from pinpost.operators.cleaning import first_seen_points
from pinpost.operators.nearest import PostcodeIndex
from pinpost.plans import enrichment, lookups
from pinpost.plans.enrichment import Chunking, JobFolder, enrich_files, enrich_points
from pinpost.queries.tables import table
from pinpost.schemas import CHUNK_COMMITS, COORDINATES, ENRICHED, GAZETTEER, POINT
from pinpost.sources import sizes
from pinpost.sources.error_log import ErrorLog
from pinpost.sources.location import Location
from pinpost.sources.results import ResultsTable
from pinpost.sources.table import Table
from tests.fake_service import make_fake_service
from tests.support import (
    NAN,
    Stop,
    assert_rows_equal,
    timestamp_at,
    read_csv_records,
    make_df,
    read_json_records,
    get_physical_plan,
    collect_rows,
    inject_failure,
    write_files,
)

# Eight points: even indices match a postcode exactly; odd indices are far east of any postcode.
POINTS = [(50.0 + i, 1.0 if i % 2 else -1.0) for i in range(8)]
SITES = [(f"P{lat}", "Ash", None, lat, lon) for lat, lon in POINTS[::2]]
MATCHES = [(*point, *site, 200, "ok") for point, site in zip(POINTS[::2], SITES)]
RESULTS = sorted(MATCHES + [(*point, *[None] * 5, 200, "OK") for point in POINTS[1::2]])
FOUR_CHUNKS = Chunking(count=4, waves=2)


@pytest.fixture
def lookup(spark):
    return lookups.gazetteer_lookup(make_df(spark, GAZETTEER, SITES))


@pytest.fixture
def delivery(tmp_path):
    lines = [f"{lon},{lat}" for lat, lon in POINTS * 2] + ["NA,1", "0,0", "x"]
    return write_files(tmp_path / "in", {"a.csv": "\n".join(["lon,lat", *lines])})


def assert_complete(job, job_dir):
    assert_rows_equal(job.results.read().select(*ENRICHED), RESULTS)
    chunks = [read_csv_records(job_dir / f"chunks/chunk_{i}.csv") for i in range(4)]
    latitudes = [[float(record["lat"]) for record in chunk] for chunk in chunks]
    assert latitudes == [[50.0, 51.0], [52.0, 53.0], [54.0, 55.0], [56.0, 57.0]]
    errors = sorted(
        (entry["lat"], entry["error"])
        for entry in read_json_records(job_dir / "errors")
    )
    assert errors == [
        (lat, "No se encontro ningun resultado") for lat, _ in POINTS[1::2]
    ]


def test_enrichment_writes_all_outputs_and_is_idempotent(
    spark, tmp_path, delivery, lookup
):
    job_dir = tmp_path / "job"
    job = JobFolder(spark, str(job_dir))
    written_chunks = enrich_files(delivery, lookup, job, chunking=FOUR_CHUNKS)
    assert written_chunks == {"csv": [0, 1, 2, 3], "db": [0, 1, 2, 3]}
    assert enrich_files(delivery, lookup, job) == {"csv": [], "db": []}

    assert_complete(job, job_dir)
    assert collect_rows(job.results.read().select("id", "lat")) == [
        (i + 1, 50.0 + i) for i in range(8)
    ]
    assert ",".join(read_csv_records(job_dir / "chunks/chunk_0.csv")[0]) == (
        "lat,lon,postcode,admin_district,region,latitude,longitude,estado_api,descripcion_estado"
    )
    assert (
        spark.read.parquet(str(max(job_dir.glob("input/quarantine/version=*")))).count()
        == 2
    )


@pytest.mark.parametrize(
    ("owner", "name", "call_no", "after"),
    [
        pytest.param(Location, "write_text", 1, True, id="while planning"),
        pytest.param(JobFolder, "save_answers", 2, True, id="after a lookup"),
        pytest.param(ErrorLog, "append", 1, False, id="before the log"),
        pytest.param(enrichment, "write_chunks", 2, False, id="before the files"),
        pytest.param(ResultsTable, "add", 1, False, id="before the table"),
        pytest.param(enrichment, "per_sink", 1, False, id="before a commit"),
        pytest.param(enrichment, "_store_wave", 1, True, id="between the waves"),
    ],
)
def test_restart_matches_uninterrupted_run_without_repeating_lookups(
    spark, tmp_path, monkeypatch, lookup, owner, name, call_no, after
):
    requested_points = []

    def spy_lookup(points, wave):
        requested_points.extend(collect_rows(points.select("lat", "lon")))
        return lookup.answer(points, wave)

    def run_job():
        job = JobFolder(spark, str(tmp_path))
        enrich_points(
            make_df(spark, POINT, POINTS),
            replace(lookup, answer=spy_lookup),
            job,
            FOUR_CHUNKS,
        )
        return job

    inject_failure(monkeypatch, owner, name, call_no, after)
    with pytest.raises(Stop):
        run_job()
    job = run_job()
    assert_complete(job, tmp_path)
    assert requested_points == POINTS
    assert [row[0] for row in collect_rows(job.results.read())] == list(range(1, 9))
    assert job.commits.read().count() == 8


def test_next_wave_lookup_overlaps_current_wave_write(
    spark, tmp_path, monkeypatch, lookup
):
    second_lookup_started = Event()
    original_write = enrichment.write_chunks

    def spy_lookup(points, wave):
        if wave.name.endswith("-1"):
            second_lookup_started.set()
        return lookup.answer(points, wave)

    def write_after_second_lookup(results, folder):
        assert second_lookup_started.wait(60)
        original_write(results, folder)

    monkeypatch.setattr(enrichment, "write_chunks", write_after_second_lookup)
    job = JobFolder(spark, str(tmp_path))
    enrich_points(
        make_df(spark, POINT, POINTS),
        replace(lookup, answer=spy_lookup),
        job,
        FOUR_CHUNKS,
    )
    assert_complete(job, tmp_path)


def test_default_chunking_matches_manifest_and_restart_skips_committed_chunks(
    spark, tmp_path, monkeypatch, lookup
):
    rows = [(i, 60 - i % 1_003 / 1_000, -1.0) for i in range(1_100)]
    points = first_seen_points(make_df(spark, COORDINATES, rows))
    job = JobFolder(spark, str(tmp_path))
    inject_failure(monkeypatch, JobFolder, "save_answers", 3)
    with pytest.raises(Stop):
        enrich_points(points, lookup, job)
    assert job.commits.read().count() == 2 * 252
    assert enrich_points(points, lookup, job)["csv"] == list(range(252, 502))

    enriched_df = job.answers().join(points, ["lat", "lon"])
    assert_rows_equal(
        chunk_manifest(enriched_df), chunk_manifest(assign_chunks(points).points)
    )
    assert len(list(tmp_path.glob("chunks/chunk_*.csv"))) == 502


@pytest.mark.parametrize(
    ("live", "replies", "requests"),
    [
        (lookups.service_lookup, "single_replies", 8),
        (partial(lookups.bulk_service_lookup, batch_size=2), "bulk_replies", 4),
    ],
    ids=["single", "bulk"],
)
def test_live_lookup_resumes_mid_chunk_without_duplicate_requests(
    spark, tmp_path, monkeypatch, live, replies, requests
):
    service = make_fake_service(
        spark, tmp_path / "replies", workers=1, requests_per_second=1
    )
    lookup = live(service, portion_seconds=requests / 2)
    response_table = getattr(service, replies)
    job = JobFolder(spark, str(tmp_path / "job"))
    points = make_df(spark, POINT, POINTS)
    inject_failure(monkeypatch, Table, "append", after=True)
    with pytest.raises(Stop):
        enrich_points(points, lookup, job, Chunking(count=1))
    assert response_table.read().count() == requests / 2
    enrich_points(points, lookup, job, Chunking(count=1))
    assert response_table.read().count() == requests
    assert_rows_equal(job.results.read().select(*ENRICHED), RESULTS)


def test_recorded_responses_are_read_once_across_waves(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    service = make_fake_service(spark, tmp_path / "replies", workers=1)
    points = make_df(spark, POINT, POINTS)
    responses = service.ask(points).withColumn(
        "body", count_reads.asNondeterministic()("body")
    )
    job = JobFolder(spark, str(tmp_path / "job"))
    enrich_points(points, lookups.recorded_lookup(responses), job, FOUR_CHUNKS)
    assert_complete(job, tmp_path / "job")
    assert read_count.value == len(POINTS)


def test_plan_and_recorded_lookup_results_are_written_once_across_restart(
    spark, tmp_path, monkeypatch
):
    points = make_df(spark, POINT, POINTS)
    writes = []
    original_write = DataFrameWriter.parquet
    responses = make_fake_service(spark, tmp_path / "replies", workers=1).ask(points)

    def spy_write(writer, path):
        original_write(writer, path)
        writes.append((writer._df.columns, spark.read.parquet(path).count()))

    def run_job():
        job = JobFolder(spark, str(tmp_path / "job"))
        enrich_points(points, lookups.recorded_lookup(responses), job, FOUR_CHUNKS)
        return job

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    inject_failure(monkeypatch, enrichment, "_store_wave", after=True)
    with pytest.raises(Stop):
        run_job()
    assert_complete(run_job(), tmp_path / "job")
    # Excluding the results table, points are written once each to the plan and the lookup results.
    assert [
        count for columns, count in writes if "lat" in columns and "id" not in columns
    ] == [8, 8]


def test_large_gazetteer_is_not_shuffled_in_any_wave(spark, tmp_path, as_if_large):
    lookup = lookups.gazetteer_lookup(make_df(spark, GAZETTEER, SITES))
    plans = []

    def spy_lookup(points, wave):
        plans.append(get_physical_plan(result_df := lookup.answer(points, wave)))
        return result_df

    job = JobFolder(spark, str(tmp_path))
    enrich_points(
        make_df(spark, POINT, POINTS),
        replace(lookup, answer=spy_lookup),
        job,
        FOUR_CHUNKS,
    )
    assert_complete(job, tmp_path)
    assert len(plans) == 2 and not spark.catalog.listTables(pattern="pinpost_*")
    for plan in plans:
        assert (
            "Bucketed: true" in plan
            and "Generate" not in plan
            and plan.count("Exchange") == 1
        )


def test_multi_wave_search_handles_dirty_gazetteer_and_is_reused_on_restart(
    spark, tmp_path, monkeypatch
):
    dirty_sites = [
        SITES[0],
        ("A", "", None, None, -1.0),
        ("B", None, "", 51.0, NAN),
        [None] * 5,
    ]
    lookup = lookups.gazetteer_lookup(
        make_df(spark, GAZETTEER, SITES + dirty_sites), waves=2
    )
    job = JobFolder(spark, str(tmp_path))
    points = make_df(spark, POINT, POINTS)
    inject_failure(monkeypatch, enrichment, "_store_wave", after=True)
    inject_failure(monkeypatch, PostcodeIndex, "with_nearest", 2)
    with pytest.raises(Stop):
        enrich_points(points, lookup, job, FOUR_CHUNKS)
    assert enrich_points(points, lookup, job, FOUR_CHUNKS) == {
        "csv": [2, 3],
        "db": [2, 3],
    }
    assert_complete(job, tmp_path)


def test_search_partition_count_scales_with_wave_count(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(sizes, "TASK_ROWS", 4)
    rows = [(i, *point) for i, point in enumerate([*POINTS, (None, None)])]
    points = make_df(spark, {"point_no": "bigint", **POINT}, rows)

    def count_partitions(waves):
        lookup = lookups.gazetteer_lookup(make_df(spark, GAZETTEER, SITES), waves=waves)
        result_df = lookup.answer(points, lookups.Wave("all", 2)).select(*ENRICHED)
        assert_rows_equal(result_df, [*RESULTS, (*[None] * 7, 200, "OK")])
        return result_df.rdd.getNumPartitions()

    assert count_partitions(4) == 4 * count_partitions(1)


def test_planned_points_are_partitioned_evenly_without_counting_or_sampling(
    spark, tmp_path, monkeypatch, as_if_large, lookup
):
    latitudes = [50 + i / 128 for i in range(103)]
    points = make_df(spark, POINT, [(lat, -1.0) for lat in latitudes])
    plans = []
    job = JobFolder(spark, str(tmp_path))
    original_write = DataFrameWriter.csv
    job.commits.append(
        make_df(
            spark,
            CHUNK_COMMITS,
            [(1, "csv", timestamp_at(0)), (2, "csv", timestamp_at(0))],
        )
    )

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", spy_write)
    inject_failure(monkeypatch, type(points), "count")
    enrich_points(points, lookup, job, Chunking(count=5, waves=1))

    assert len(plans) == 1 and "rangepartitioning" not in plans[0]
    written_latitudes = [
        float(record["lat"]) for record in read_csv_records(tmp_path / "chunks")
    ]
    assert written_latitudes == latitudes[:20] + latitudes[60:]
    for partition_id in range(8):
        part_files = tmp_path.glob(f"chunks/chunk_*/part-{partition_id:05d}-*")
        assert sum(len(file.read_text().splitlines()) - 1 for file in part_files) in (
            7,
            8,
        )


def test_writes_only_uncommitted_chunks_to_each_sink(spark, tmp_path, lookup):
    write_files(
        tmp_path, {"chunks/chunk_0.csv": "finished", "chunks/chunk_2.csv": "finished"}
    )
    job = JobFolder(spark, str(tmp_path))
    commits = [(0, "csv"), (0, "db"), (2, "csv"), (3, "db")]
    job.commits.append(
        make_df(
            spark, CHUNK_COMMITS, [(*commit, timestamp_at(0)) for commit in commits]
        )
    )
    written_chunks = enrich_points(
        make_df(spark, POINT, POINTS), lookup, job, FOUR_CHUNKS
    )

    assert written_chunks == {"csv": [1, 3], "db": [1, 2]}
    written_latitudes = [
        float(record["lat"]) for record in read_csv_records(tmp_path / "chunks")
    ]
    assert written_latitudes == [52.0, 53.0, 56.0, 57.0]
    assert_rows_equal(job.results.read().select(*ENRICHED), RESULTS[2:6])
    assert (tmp_path / "chunks/chunk_2.csv").read_text() == "finished"


def test_restart_rejects_different_input_points(spark, tmp_path, lookup):
    job = JobFolder(spark, str(tmp_path))
    enrich_points(make_df(spark, POINT, POINTS[:2]), lookup, job)
    with pytest.raises(ValueError, match="other points"):
        enrich_points(make_df(spark, POINT, POINTS[1:3]), lookup, job)


def test_restart_rereads_input_only_when_files_change(
    spark, tmp_path, delivery, lookup
):
    job = JobFolder(spark, str(tmp_path / "job"))

    def run_and_count_input_versions():
        enrich_files(delivery, lookup, job)
        return len(list(tmp_path.glob("job/input/accepted/version=*")))

    assert [run_and_count_input_versions(), run_and_count_input_versions()] == [1, 1]
    write_files(tmp_path / "in", {"repeat.csv": "lat,lon\n50,-1\n"})
    assert run_and_count_input_versions() == 2
    write_files(tmp_path / "in", {"new.csv": "lat,lon\n59,-1\n"})
    with pytest.raises(ValueError, match="other points"):
        run_and_count_input_versions()


@pytest.mark.parametrize(
    ("live", "recorded", "replies"),
    [
        (lookups.service_lookup, lookups.recorded_lookup, "single_replies"),
        (lookups.bulk_service_lookup, lookups.recorded_bulk_lookup, "bulk_replies"),
    ],
)
def test_live_and_recorded_lookups_match_gazetteer_lookup(
    spark, tmp_path, live, recorded, replies
):
    service = make_fake_service(
        spark, tmp_path / "replies", {50.0: [TimeoutError()]}, workers=2
    )

    def run_and_verify(job_name, lookup):
        job = JobFolder(spark, str(tmp_path / job_name))
        enrich_points(make_df(spark, POINT, POINTS), lookup, job, FOUR_CHUNKS)
        assert_complete(job, tmp_path / job_name)

    run_and_verify("live", live(service))
    run_and_verify("replay", recorded(getattr(service, replies).read()))


def test_failed_bulk_request_writes_result_and_log_entry_per_point(spark, tmp_path):
    service = make_fake_service(
        spark, tmp_path / "replies", {50.0: [TimeoutError()] * 3}, workers=2
    )
    points = make_df(spark, POINT, [(50 + i / 1_000, -1.0) for i in range(250)])
    job = JobFolder(spark, str(tmp_path))
    enrich_points(points, lookups.bulk_service_lookup(service), job, Chunking(count=1))
    status_counts = job.results.read().groupBy("descripcion_estado").count()
    assert_rows_equal(status_counts, [("timeout", 100), ("ok", 150)])
    assert [entry["error"] for entry in read_json_records(tmp_path / "errors")] == [
        "Timeout..."
    ] * 100
