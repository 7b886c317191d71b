"""Test connected areas against a flood-fill reference implementation."""

import random
from itertools import product

from pinpost.operators.areas import CELL_HEIGHT, CELL_WIDTH, connected_areas
from pinpost.schemas import POINT
from tests.support import NAN, assert_rows_equal, make_df


def cell_centre(y, x):
    return (y + 0.5) * CELL_HEIGHT / 1e6, (x + 0.5) * CELL_WIDTH / 1e6


def flood_fill(cells):
    unvisited = set(cells)
    while unvisited:
        area = [unvisited.pop()]
        for y, x in area:
            neighbours = unvisited & set(
                product(range(y - 1, y + 2), range(x - 1, x + 2))
            )
            unvisited -= neighbours
            area += neighbours
        yield (*min(area), len(area))


def assert_matches_flood_fill(spark, cells):
    areas = connected_areas(
        make_df(spark, POINT, [cell_centre(*cell) for cell in cells])
    )
    assert_rows_equal(areas.select("cell_y", "cell_x", "cell_count"), flood_fill(cells))


def test_merges_areas_across_tile_corners_at_every_tile_size(spark):
    rng = random.Random(5)
    corners = [(0, 0), (512, -512), (16_384, 512), (-16_384, 16_384)]
    offsets = list(product(range(-25, 25), repeat=2))
    cells = {
        (y + dy, x + dx) for y, x in corners for dy, dx in rng.sample(offsets, 1_000)
    }
    assert_matches_flood_fill(spark, cells)


def test_connects_cell_chains_spanning_many_tiles(spark):
    u_shape = {(y, x) for y in (0, 2) for x in range(-100, 17_000)} | {(1, 17_000)}
    diagonal = {(10 + step, -step) for step in range(2_000)}
    assert_matches_flood_fill(spark, u_shape | diagonal)


def test_floors_negative_coordinates_and_deduplicates_points(spark):
    points = [
        (-0.000001, -0.0),
        (-0.000001, 0.0),
        (0.001, 0.002),
        (NAN, 0.0),
        (91.0, 0.0),
    ]
    assert_rows_equal(
        connected_areas(make_df(spark, POINT, points)),
        [(-1, 0, 2, 2, -0.000001, 0.001, 0.0, 0.002)],
    )
