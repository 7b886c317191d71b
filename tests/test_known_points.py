import numpy as np
import pytest

from pinpost.operators.ordering import number_rows
from pinpost.schemas import POINT
from pinpost.sources import known_points
from pinpost.sources.known_points import KnownPointsIndex
from tests.support import make_df, collect_rows, settings


def generate_points(count, seed=0):
    points = np.random.default_rng(seed).uniform((50, -8), (60, 2), (count, 2)).round(6)
    return list(map(tuple, points.tolist()))


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def known(spark, tmp_path):
    return KnownPointsIndex(spark, str(tmp_path))


def test_scattered_batch_scans_small_fraction_of_index(spark, known, monkeypatch):
    monkeypatch.setattr(known_points, "materialize", lambda df, label: df)
    points = generate_points(300_000)
    known.add(make_df(spark, POINT, points), len(points))
    batch = points[::1_000] + generate_points(700, seed=1)
    candidates_df = known.near(make_df(spark, POINT, batch))
    assert set(collect_rows(candidates_df)) >= set(points[::1_000])
    assert count_scanned_rows(candidates_df) < 0.06 * len(points)


def test_data_skipping_works_when_sorted_ranges_share_one_file(
    spark, known, monkeypatch, as_if_large
):
    monkeypatch.setattr(known_points, "materialize", lambda df, label: df)
    points = generate_points(30_000)
    numbered_df, count = number_rows(make_df(spark, POINT, points), list(POINT), "no")
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        known.add(numbered_df, count, sorted_count=count)
    candidates_df = known.near(make_df(spark, POINT, points[::300]))
    assert (
        set(collect_rows(candidates_df)) >= set(points[::300])
        and len(candidates_df.inputFiles()) == 1
    )
    assert count_scanned_rows(candidates_df) < 0.06 * len(points)


def test_finds_all_points_when_batch_has_more_latitudes_than_bands(
    spark, known, monkeypatch
):
    monkeypatch.setattr(known_points, "MOST_BANDS", 20)
    points = [*generate_points(5_000), (0.0, 1e-7), (-1e-7, 0.0), (-89.5, 179.0)]
    known.add(make_df(spark, POINT, points), 1)
    batch = [point for point in points if point[0] < 51]
    assert set(collect_rows(known.near(make_df(spark, POINT, batch)))) == set(batch)
    assert known.near(make_df(spark, POINT, [])).isEmpty()


def test_compaction_limits_number_of_directories_scanned(spark, known):
    points = generate_points(24)
    assert known.last_id() == 0 and known.near(make_df(spark, POINT, points)).isEmpty()
    for last_id in range(2, 25, 2):
        known.add(make_df(spark, POINT, points[last_id - 2 : last_id]), last_id)
    candidates_df = known.near(make_df(spark, POINT, points))
    assert collect_rows(candidates_df) == sorted(points) and known.last_id() == 24
    assert len({file.rpartition("/")[0] for file in candidates_df.inputFiles()}) <= 3
