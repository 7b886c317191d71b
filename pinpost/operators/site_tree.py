"""Exact nearest-neighbour search at any distance and any postcode density.

Postcodes are sorted along a Z-order curve and packed into a tree of equal-sized nodes. The search
descends from the root with one join per level, pruning nodes that cannot contain a query point's
nearest neighbours. Bounds are chord distances, which give the same ordering as great-circle
distances and need no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    nth_value,
    row_number,
    sqrt,
    struct,
    when,
)

from pinpost.functions.geo import (
    EARTH_RADIUS_M,
    GLOBE,
    Box,
    distance_m,
    unit_vector,
    z_order,
)
from pinpost.functions.times import floor_div
from pinpost.operators.joins import lookup_join
from pinpost.operators.ordering import number_rows
from pinpost.sources.scratch import materialize
from pinpost.sources.sizes import fits_broadcast, materialize_for_size_estimate

GROUP_SIZE = 32

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ("site.result_lat", "site.result_lon")

# Floating-point tolerance for bounds on the unit sphere: about 60 micrometres on the ground.
_DISTANCE_TOLERANCE = 1e-11


def build_sites(gazetteer: DataFrame, bbox: Box = GLOBE) -> DataFrame:
    """Pack each gazetteer row in the bounding box into a ``site`` struct that sorts by postcode."""
    other_columns = [name for name in gazetteer.columns if name != "postcode"]
    in_bounds = gazetteer.filter(bbox.contains("result_lat", "result_lon"))
    return in_bounds.select(struct("postcode", *other_columns).alias("site"))


def candidate_within_radius(radius_m: float) -> Column:
    """Return a (distance_m, site) struct that sorts nearest first, or null outside the radius."""
    distance = distance_m("lat", "lon", *_POSITION_COLUMNS)
    is_within_radius = col("site").isNotNull() & (distance <= radius_m)
    return when(is_within_radius, struct(distance.alias("distance_m"), "site"))


def find_nearest_unbounded(points: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find each distinct valid point's nearest postcode; null only if none has coordinates."""
    tree = SiteTree(build_sites(gazetteer))
    nearest = tree.search(points)
    if tree.is_empty:
        nearest = points.select(
            "lat", "lon", lit(None).cast(nearest.dtypes[-1][1]).alias("_found")
        )
    return nearest.select("lat", "lon", "_found.site.*", "_found.distance_m")


class SiteTree:
    """Spatial index over ``build_sites`` for the ``count`` nearest postcodes to any valid point."""

    def __init__(self, sites: DataFrame, count: int = 1, group_size: int = GROUP_SIZE):
        self.count = count
        # Among postcodes with identical coordinates, only the first ``count`` can be returned.
        row_num = row_number().over(
            Window.partitionBy(*_POSITION_COLUMNS).orderBy("site.postcode")
        )
        eligible = sites.withColumn("place", row_num).filter(col("place") <= count)
        z_indexed = eligible.select(
            "site", "site.postcode", z_order(*_POSITION_COLUMNS).alias("curve")
        )
        numbered, level_size = number_rows(z_indexed, ["curve", "postcode"], "member")
        self.is_empty = level_size == 0

        parent = floor_div(col("member"), group_size).alias("node")
        self._sites = numbered.select(parent, "site")
        self._levels: list[DataFrame] = []
        level = numbered.select(
            "member", *_point_as_group(unit_vector(*_POSITION_COLUMNS))
        )
        while level_size > group_size:
            level = materialize_for_size_estimate(
                _pack_groups(level, group_size), "site-groups"
            )
            self._levels.insert(0, level.select("*", parent))
            level_size = math.ceil(level_size / group_size)

    def search(self, points: DataFrame, radius_m: float = math.inf) -> DataFrame:
        """Return one row per distinct point and neighbour (``_found``); omit points with none."""
        max_chord = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
        vector = unit_vector("lat", "lon")
        frontier = points.repartition("lat", "lon").select(
            "lat",
            "lon",
            *(value.alias(f"own_{axis}") for axis, value in zip(_AXES, vector)),
            lit(max_chord).alias("bound"),
            # With a literal root id, Spark would optimise away the first join's key.
            expr("explode(array(0L)) AS node"),
        )
        for level in self._levels:
            frontier = self._narrow(_expand_frontier(frontier, level))

        pairs = _expand_frontier(frontier, self._sites)
        pairs = pairs.filter(
            _chord_distance(*unit_vector(*_POSITION_COLUMNS))
            <= col("bound") + _DISTANCE_TOLERANCE
        )
        by_distance = Window.partitionBy("lat", "lon").orderBy("_found")
        return (
            pairs.select(
                "lat", "lon", candidate_within_radius(radius_m).alias("_found")
            )
            .filter("_found IS NOT NULL")
            .withColumn("place", row_number().over(by_distance))
            .filter(col("place") <= self.count)
            .drop("place")
        )

    def _narrow(self, pairs: DataFrame) -> DataFrame:
        """Prune nodes that are farther from a point than its ``count``-th nearest known postcode."""
        nearest_in_box = (
            greatest(f"{axis}_min", least(f"{axis}_max", f"own_{axis}"))
            for axis in _AXES
        )
        point_columns = ["lat", "lon", *(f"own_{axis}" for axis in _AXES), "bound"]
        distances = pairs.select(
            *point_columns,
            col("member").alias("node"),
            _chord_distance(*nearest_in_box).alias("to_box"),
            _chord_distance(*map(col, _AXES)).alias("to_example"),
        )
        is_within_bound = col("to_box") <= col("bound") + _DISTANCE_TOLERANCE
        window = Window.partitionBy("lat", "lon").orderBy("to_example")
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_distance = nth_value("to_example", self.count).over(window)
        return (
            distances.filter(is_within_bound)
            .withColumn("bound", least("bound", kth_distance))
            .filter(is_within_bound)
            .select(*point_columns, "node")
        )


def _point_as_group(vector: tuple[Column, ...]) -> list[Column]:
    """Build a leaf node that uses the point as both its bounding box and its representative."""
    return [
        value.alias(name)
        for axis, value in zip(_AXES, vector)
        for name in (axis, f"{axis}_min", f"{axis}_max")
    ]


def _pack_groups(children: DataFrame, group_size: int) -> DataFrame:
    """Pack consecutive nodes into parents with a bounding box, represented by the middle child."""
    centre_offset = F.abs(col("member") % group_size - (group_size / 2 - 0.25))
    return children.groupBy(floor_div(col("member"), group_size).alias("member")).agg(
        *(min_by(axis, centre_offset).alias(axis) for axis in _AXES),
        *(F.min(f"{axis}_min").alias(f"{axis}_min") for axis in _AXES),
        *(F.max(f"{axis}_max").alias(f"{axis}_max") for axis in _AXES),
    )


def _expand_frontier(frontier: DataFrame, level: DataFrame) -> DataFrame:
    """Join each query point to the children of its remaining candidate nodes."""
    if not fits_broadcast(level):
        frontier = materialize(frontier, "search-frontier")
    return lookup_join(frontier, level, ["node"], "inner", spread_by=["lat", "lon"])


def _chord_distance(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean distance from the query point to (x, y, z), in Earth radii."""
    squares = [
        (value - col(f"own_{axis}")) ** 2 for axis, value in zip(_AXES, (x, y, z))
    ]
    return sqrt(squares[0] + squares[1] + squares[2])
