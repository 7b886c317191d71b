"""Tests for nearest-postcode searches, checked against brute-force distance calculations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pinpost.functions.geo import EARTH_RADIUS_M, UNITED_KINGDOM, Box
from pinpost.operators.nearest import PostcodeIndex, widen_search
from pinpost.operators.repairs import repair_outside_points
from pinpost.operators.site_tree import SiteTree, build_sites, find_nearest_unbounded
from pinpost.schemas import COORDINATES, POINT
from pinpost.sources import sizes
from tests.support import (
    NAN,
    assert_rows_equal,
    make_df,
    haversine,
    get_physical_plan,
    collect_rows,
    settings,
)

SITES_SCHEMA = "postcode string, result_lat double, result_lon double"
DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def generate_points(rng, count, lat, lon, max_offset):
    return [
        (
            lat + rng.uniform(-max_offset, max_offset),
            lon + rng.uniform(-max_offset, max_offset),
        )
        for _ in range(count)
    ]


def assign_postcodes(rng, positions):
    suffixes = rng.sample(range(10_000), len(positions))
    return [(f"P{suffix}", lat, lon) for suffix, (lat, lon) in zip(suffixes, positions)]


def rank_by_distance(point, sites, radius_m=math.inf):
    ranked = sorted(
        (haversine(*point, lat, lon), postcode) for postcode, lat, lon in sites
    )
    return [
        (postcode, distance) for distance, postcode in ranked if distance <= radius_m
    ]


def in_box(lat, lon, box=UNITED_KINGDOM):
    return box.lat_min <= lat <= box.lat_max and box.lon_min <= lon <= box.lon_max


@pytest.fixture
def town():
    """Points and sites around longitude 0 and the box corner, including dense and co-located sites."""
    rng = random.Random(3)
    positions = generate_points(rng, 150, 51.5, 0, 0.01) + generate_points(
        rng, 40, 60.9, 1.8, 0.003
    )
    positions += (
        generate_points(rng, 300, 51.5, 0.002, 0.0004) + [(51.503, -0.004)] * 120
    )
    points = generate_points(rng, 250, 51.5, 0, 0.008) + generate_points(
        rng, 80, 60.9, 1.8, 0.003
    )
    return [*points, (51.503, -0.004)], assign_postcodes(rng, positions)


@pytest.mark.parametrize("cell_capacity", [1_000, 8])
def test_nearest_postcode_matches_brute_force(spark, town, either_size, cell_capacity):
    points, sites = town
    index = PostcodeIndex(
        make_df(spark, SITES_SCHEMA, sites), cell_capacity=cell_capacity
    )
    result_df = index.with_nearest(make_df(spark, POINT, points))
    matches_by_point = {
        point: rank_by_distance(point, sites, 100) if in_box(*point) else []
        for point in points
    }
    assert_rows_equal(
        result_df.drop("result_lat", "result_lon"),
        [
            (*point, *(matches[0] if matches else (None, None)))
            for point, matches in matches_by_point.items()
        ],
    )


@pytest.mark.parametrize("cell_capacity", [1_000, 8])
def test_candidates_are_ranked_by_distance_then_postcode(spark, town, cell_capacity):
    points, sites = town
    index = PostcodeIndex(
        make_df(spark, SITES_SCHEMA, sites), 250, count=10, cell_capacity=cell_capacity
    )
    assert_rows_equal(
        index.with_candidates(make_df(spark, POINT, points)).drop(
            "result_lat", "result_lon"
        ),
        [
            (*point, rank, *candidate)
            for point in points
            if in_box(*point)
            for rank, candidate in enumerate(
                rank_by_distance(point, sites, 250)[:10], 1
            )
        ],
    )


@pytest.mark.parametrize("cell_capacity", [1_000, 1])
def test_preserves_rows_with_duplicate_or_invalid_coordinates(spark, cell_capacity):
    rows = [
        (1, 51.5, -0.0),
        (2, 51.5, 0.0),
        (3, 51.5, 0.0),
        (4, NAN, 0.0),
        (5, None, None),
    ]
    sites = [
        ("B", 51.5, 0.0001),
        ("A", 51.5, -0.0001),
        ("C", 51.5, 0.0001),
        ("0", None, 0.0),
    ]
    index = PostcodeIndex(
        make_df(spark, SITES_SCHEMA, sites), cell_capacity=cell_capacity
    )
    result_df = index.with_nearest(make_df(spark, COORDINATES, rows), key=["row_id"])
    expected = [(*row, "A" if row[0] <= 3 else None) for row in rows]
    assert repr(collect_rows(result_df.select(*COORDINATES, "postcode"))) == repr(
        expected
    )


def test_radius_is_inclusive(spark):
    points = make_df(
        spark,
        POINT,
        [(55 + metres * DEGREES_PER_METRE, -3.0) for metres in (0, 99.999, 100.001)],
    )
    sites = make_df(spark, SITES_SCHEMA, [("A", 55.0, -3.0)])
    for radius_m, expected_count in [(100, 2), (0, 1)]:
        result_df = PostcodeIndex(sites, radius_m).with_nearest(points)
        assert result_df.filter("postcode = 'A'").count() == expected_count


def test_search_uses_equi_joins_and_no_python_udfs(spark, town, either_size):
    points, sites = town
    index = PostcodeIndex(make_df(spark, SITES_SCHEMA, sites), cell_capacity=1_000)
    plan = get_physical_plan(index.with_nearest(make_df(spark, POINT, points)))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_dense_postcodes_and_points_do_not_cause_join_explosion(spark):
    """A cross join of these inputs would compute 2.5 billion distances."""
    grid_df = spark.range(50_000).selectExpr(
        "id", "id % 250 * 1e-6 AS y", "id div 250 * 1e-6 AS x"
    )
    sites = grid_df.selectExpr(
        "string(id) AS postcode", "52 + y AS result_lat", "x AS result_lon"
    )
    points = grid_df.selectExpr("id", "52 + y + 1e-8 AS lat", "x AS lon")
    result_df = PostcodeIndex(sites).with_nearest(points)
    assert (
        result_df.filter(col("postcode") == col("id").cast("string")).count() == 50_000
    )


@pytest.mark.parametrize("box", [Box(80, 90, 0, 1), Box(0, 1, 170, 180)])
def test_rejects_bounding_box_touching_pole_or_antimeridian(spark, box):
    with pytest.raises(ValueError, match="pole|longitude 180"):
        PostcodeIndex(make_df(spark, SITES_SCHEMA, []), box=box)


@pytest.mark.parametrize("count", [1, 5])
def test_tree_search_matches_brute_force_worldwide(spark, either_size, count):
    rng = random.Random(4)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    sites = assign_postcodes(
        rng,
        positions[:200] + [(10.0, 179.99)] * 9 + generate_points(rng, 50, 89.9, 0, 0.1),
    )
    points = positions[200:] + [
        (10.0, -180.0),
        (90.0, 0.0),
        (-90.0, 12.0),
        positions[0],
    ]
    tree = SiteTree(
        build_sites(make_df(spark, SITES_SCHEMA, sites)), count, group_size=6
    )
    result_df = tree.search(make_df(spark, POINT, points))
    assert_rows_equal(
        result_df.select("lat", "lon", "_found.site.postcode", "_found.distance_m"),
        [
            (*point, *neighbour)
            for point in points
            for neighbour in rank_by_distance(point, sites)[:count]
        ],
    )


def test_radius_doubles_until_postcode_is_found(spark):
    radius_by_distance = {
        50: None,
        100.01: 200,
        199.99: 200,
        200.01: 400,
        500_000: 819_200,
    }
    points = make_df(
        spark,
        POINT,
        [(50 + metres * DEGREES_PER_METRE, -3.0) for metres in radius_by_distance],
    )
    result_df = widen_search(points, make_df(spark, SITES_SCHEMA, [("A", 50.0, -3.0)]))
    assert [row[-1] for row in collect_rows(result_df)] == [
        radius for radius in radius_by_distance.values() if radius
    ]


def test_points_are_unmatched_when_no_site_has_valid_coordinates(spark):
    sites = make_df(spark, SITES_SCHEMA, [("A", None, 0.0), ("B", 99.9, 0.0)])
    points = make_df(spark, POINT, [(51.5, 0.0)])
    assert_rows_equal(
        find_nearest_unbounded(points, sites), [(51.5, 0.0, None, None, None, None)]
    )
    assert_rows_equal(
        widen_search(points, sites), [(51.5, 0.0, None, None, None, None, None)]
    )


def test_repairs_swapped_or_sign_flipped_coordinates_only_near_a_postcode(spark):
    index = PostcodeIndex(make_df(spark, SITES_SCHEMA, [("A", 53.0, -3.0)]))
    rows = [
        (1, -3.0, 53.0),
        (2, -53.0, -3.0),
        (3, 53.0, 3.0),
        (4, 54.0, 3.0),
        (5, 53.0, -3.0),
    ]
    repaired_df = repair_outside_points(make_df(spark, COORDINATES, rows), index)
    assert_rows_equal(
        repaired_df.select("row_id", "slip", "lat", "lon"),
        [
            (1, "swapped", 53.0, -3.0),
            (2, "lat_sign", 53.0, -3.0),
            (3, "lon_sign", 53.0, -3.0),
        ],
    )


def test_bucketed_index_salts_hot_cells_and_matches_unbucketed_index(
    spark, as_if_large
):
    sites = [(f"P{i}", 51 + i / 500, -1.0) for i in range(200)]
    points = [(51 + i / 3_000, -1.0) for i in range(1_500)] + [
        (51.1, -1.0),
        (0.0, 0.0),
    ] * 3_000
    gazetteer = make_df(spark, SITES_SCHEMA, sites)
    df = make_df(spark, COORDINATES, [(i, *point) for i, point in enumerate(points)])
    result_df = PostcodeIndex(gazetteer, reused=True).with_nearest(df, ["row_id"])
    assert "Bucketed: true" in get_physical_plan(
        result_df
    ) and "_salt" in get_physical_plan(result_df)
    assert_rows_equal(result_df, PostcodeIndex(gazetteer).with_nearest(df, ["row_id"]))


@pytest.mark.parametrize(
    "broadcast_limit, options",
    [
        ("-1", {}),
        ("100k", {}),
        ("-1", {"reused": True}),
        ("100k", {"cell_capacity": 2}),
    ],
    ids=["salted", "broadcast", "in buckets", "with a tree"],
)
def test_partition_size_stays_bounded_for_large_input(
    spark, monkeypatch, broadcast_limit, options
):
    monkeypatch.setattr(sizes, "TASK_ROWS", 1_000, raising=False)
    sites = [(f"P{i}", 51 + i / 500, -1.0) for i in range(100)]
    gazetteer = make_df(
        spark, SITES_SCHEMA, [*sites, ("Q", 51.1, -1.0), ("R", 51.1, -1.0)]
    )
    # A third of the points share one position. Column `no` identifies each point's nearest postcode.
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 50, id % 100) AS no")
    df = df.selectExpr("id", "no", "51.0001D + no / 500 AS lat", "-1D AS lon")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, spark_conf):
        matches = PostcodeIndex(gazetteer, **options).with_nearest(df, ["id"])
        matches = matches.select(
            "id", "no", "postcode", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.id for row in matches) == list(range(30_000))
    assert all(row.postcode == f"P{row.no}" for row in matches)
    assert max(Counter(row.task for row in matches).values()) < 3_000


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "100k"], ids=["in buckets", "broadcast"]
)
def test_spread_factor_distributes_hot_cell_across_partitions(spark, broadcast_limit):
    df = make_df(spark, COORDINATES, [(i, 51.0001, -1.0) for i in range(8_000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        index = PostcodeIndex(
            make_df(spark, SITES_SCHEMA, [("A", 51.0, -1.0)]), reused=True, spread=4
        )
        matches = index.with_nearest(df, ["row_id"], 8_000)
        matches = matches.select(
            "postcode", spark_partition_id().alias("task")
        ).collect()
    assert [row.postcode for row in matches] == ["A"] * 8_000
    assert max(Counter(row.task for row in matches).values()) < 3_000
