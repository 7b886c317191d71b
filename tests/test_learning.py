import random

import numpy as np
import pytest

from pinpost.operators.clustering import LON_SCALE, cluster_points
from pinpost.operators.districts import predict_district
from pinpost.queries import matching
from pinpost.queries.preparation import clean_coordinates
from pinpost.queries.tables import table
from pinpost.schemas import GAZETTEER, POINT
from tests.support import assert_rows_equal, make_df, collect_rows

SCALE = np.array([1, LON_SCALE])


def assert_valid_clusters(clusters, points):
    cluster_ids, lats, lons, counts = zip(*collect_rows(clusters))
    assert list(cluster_ids) == list(range(min(20, len(points))))
    assert list(zip(lats, lons)) == sorted(zip(lats, lons))

    centroids = np.column_stack([lats, lons]) * SCALE
    scaled_points = np.array(sorted(points)) * SCALE
    squared_distances = ((scaled_points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert np.bincount(labels).tolist() == list(counts)
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(scaled_points[labels == cluster_id].mean(axis=0) - centroid)
            <= 0.01
        )

    bands = np.array_split(scaled_points, len(centroids))
    baseline_cost = sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands)
    assert squared_distances.min(axis=1).sum() <= baseline_cost * (1 + 1e-9) + 1e-15


def test_centroids_fit_input_points(spark, medium_data):
    points = [
        (lat, lon)
        for _, lat, lon in collect_rows(clean_coordinates(spark, medium_data))
    ]
    assert_valid_clusters(matching.cluster_points(spark, medium_data), points)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(50 + i / 100, 0.0) for i in range(1_000)], id="a line"),
        pytest.param([(52 + i * 1e-6, i % 7 * 1e-6) for i in range(45)], id="a speck"),
        pytest.param([(49.9, -8.6), (60.9, 1.8), (55.0, 0.0)], id="three points"),
    ],
)
def test_centroids_fit_degenerate_inputs(spark, points):
    assert_valid_clusters(cluster_points(make_df(spark, POINT, points)), points)


def test_centroids_are_independent_of_row_order(spark, as_if_large):
    rng = random.Random(6)
    points = [(rng.uniform(50, 60), rng.uniform(-8, 1)) for _ in range(2_000)]
    clusters = cluster_points(make_df(spark, POINT, points))
    clusters_from_reordered = cluster_points(
        make_df(spark, POINT, points[::-1]).repartition(5)
    )
    assert collect_rows(clusters) == collect_rows(clusters_from_reordered)


def test_predicts_districts_of_held_out_postcodes(spark, medium_data):
    labelled_df = table(spark, medium_data, "gazetteer").filter(
        "admin_district IS NOT NULL AND result_lat BETWEEN 49.9 AND 60.9"
        " AND result_lon BETWEEN -8.6 AND 1.8"
    )
    is_held_out = "pmod(xxhash64(postcode), 5) = 0"
    held_out_df = labelled_df.filter(is_held_out).selectExpr(
        "result_lat AS lat", "result_lon AS lon", "admin_district"
    )
    points = held_out_df.select("lat", "lon").distinct()
    predictions = predict_district(points, labelled_df.filter(f"NOT ({is_held_out})"))
    correct_df = held_out_df.join(predictions, ["lat", "lon"]).filter(
        "admin_district = predicted_district"
    )
    assert predictions.count() == points.count()
    assert correct_df.count() >= 0.9 * held_out_df.count()


def test_trains_only_on_non_null_districts_inside_bounding_box(spark):
    sites = [
        ("A", None, None, 50.0, 0.0),
        ("B", "Sea", None, 49.8, 0.0),
        ("C", "Far", None, 60.0, 0.0),
    ]
    points = make_df(spark, POINT, [(50.0, 0.0)])
    assert_rows_equal(
        predict_district(points, make_df(spark, GAZETTEER, sites)), [(50.0, 0.0, "Far")]
    )
    assert_rows_equal(
        predict_district(points, make_df(spark, GAZETTEER, sites[:2])),
        [(50.0, 0.0, None)],
    )
