"""Nearest-postcode search using a spatial join against a postcode directory (a gazetteer).

Distances are haversine. The radius is inclusive, ties go to the smallest postcode, and gazetteer
rows without valid coordinates never match. A gazetteer needs a unique ``postcode``, ``result_lat``
and ``result_lon``; its other columns are passed through.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    first,
    floor,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from pinpost.functions.geo import EARTH_RADIUS_M, UNITED_KINGDOM, Box
from pinpost.operators.joins import SALT_COLUMN, lookup_join, salt_skewed_keys
from pinpost.operators.site_tree import (
    SiteTree,
    build_sites,
    candidate_within_radius,
    find_nearest_unbounded,
)
from pinpost.sources.scratch import (
    materialize,
    materialize_bucketed,
    get_shuffle_partitions,
)
from pinpost.sources.sizes import (
    fits_broadcast,
    repartition_for_tasks,
    estimate_sort_tasks,
)

RADIUS_M = 100.0

# Cells with more postcodes than this are searched with a tree instead of the grid join.
CELL_CAPACITY = 64

_POINT_COLUMNS = ("lat", "lon")
_CELLS_PER_SITE = 4
_SKEW_THRESHOLD_POINTS = 1_000
_KEY_HASH_COLUMN = "_key_hash"


class PostcodeIndex:
    """Spatial index for finding up to ``count`` postcodes near each point in a bounding box.

    The box is divided into grid cells twice as wide as the radius. Each postcode is replicated to
    the cells within its radius, so a search is one equi-join on the cell. Postcodes in dense cells
    are indexed in a ``SiteTree`` instead. This keeps results exact while avoiding
    O(points * postcodes) work in dense cities or where many postcodes share the same coordinates.
    The join's task count scales with the number of points and postcodes to keep each task small.

    If the index is ``reused`` and too large to broadcast, its cell table is materialized once,
    bucketed by cell. A search then shuffles only its points, but still scans the whole cell table.
    ``spread`` scales the bucket and task counts when one search replaces that many smaller ones.
    """

    def __init__(
        self,
        gazetteer: DataFrame,
        radius_m: float = RADIUS_M,
        count: int = 1,
        box: Box = UNITED_KINGDOM,
        cell_capacity: int = CELL_CAPACITY,
        reused: bool = False,
        spread: int = 1,
    ):
        if radius_m < 0 or count < 1:
            raise ValueError(
                "The radius must not be negative, and the count must be positive"
            )
        self.gazetteer = gazetteer
        self.radius_m = radius_m
        self.count = count
        self.box = box
        self._grid = _Grid(box, radius_m)
        self._sites = build_sites(gazetteer, self._grid.surroundings)
        self._tree, self._spread = None, spread

        sites_with_cell = self._sites.withColumn(
            "_cell", self._grid.cell_of("site.result_")
        )
        cell_counts = sites_with_cell.groupBy("_cell").count()
        num_sites, max_per_cell = cell_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if num_sites and max_per_cell > cell_capacity:
            dense_cells = cell_counts.filter(col("count") > cell_capacity)
            flagged = lookup_join(
                sites_with_cell, materialize(dense_cells, "overfull-cells"), ["_cell"]
            )
            dense_sites = materialize(
                flagged.filter("count IS NOT NULL").select("site"), "dense-sites"
            )
            self._sites = materialize(
                flagged.filter("count IS NULL").select("site"), "sites"
            )
            self._tree = SiteTree(dense_sites, count)
            tree_cells = (
                self._grid.cells_in_reach(dense_sites).select("_cell").distinct()
            )
            self._tree_cells = materialize(tree_cells, "tree-cells")

        self._cells = self._grid.cells_in_reach(self._sites)
        self._listed = spread * _CELLS_PER_SITE * (num_sites or 0)
        self._buckets = 0
        if reused and not fits_broadcast(self._sites, _CELLS_PER_SITE):
            # Reserve half of each bucket's capacity for the query points.
            num_partitions = get_shuffle_partitions(gazetteer.sparkSession)
            self._buckets = max(num_partitions, estimate_sort_tasks(2 * self._listed))
            self._cells = materialize_bucketed(
                self._cells, "cells", "_cell", self._buckets
            )

    def with_nearest(
        self,
        df: DataFrame,
        key: Sequence[str] = _POINT_COLUMNS,
        row_count: int | None = None,
    ) -> DataFrame:
        """Add the nearest postcode's gazetteer columns and ``distance_m``, or nulls if unmatched.

        The ``key`` columns must uniquely identify a row. Rows outside the bounding box never match.
        Pass ``row_count``, if known, to avoid an extra pass to count the rows.
        """

        def select_nearest(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
            row = first(struct(*df.columns)).alias("_row")
            nearest = pairs.groupBy(*group_cols).agg(
                row, F.min("_found").alias("_found")
            )
            return nearest.select("_row.*", "_found")

        matches = self._search(df, key, select_nearest, row_count)
        return matches.select(*df.columns, "_found.site.*", "_found.distance_m")

    def with_candidates(
        self, df: DataFrame, key: Sequence[str] = _POINT_COLUMNS
    ) -> DataFrame:
        """Return a row per nearby postcode with a 1-based ``candidate_no``; drop unmatched rows."""

        def select_top_k(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
            by_distance = Window.partitionBy(*group_cols).orderBy("_found")
            return (
                pairs.filter("_found IS NOT NULL")
                .withColumn("candidate_no", row_number().over(by_distance))
                .filter(col("candidate_no") <= self.count)
                .select(*df.columns, "candidate_no", "_found")
            )

        matches = self._search(df, key, select_top_k)
        return matches.select(
            *df.columns, "candidate_no", "_found.site.*", "_found.distance_m"
        )

    def _search(
        self,
        df: DataFrame,
        key: Sequence[str],
        select_matches: Callable[[DataFrame, list[str]], DataFrame],
        row_count: int | None = None,
    ) -> DataFrame:
        """Find each row's candidates and reduce them with ``select_matches(pairs, group_cols)``."""
        points = df.withColumn("_cell", when(self.box.contains(), self._grid.cell_of()))
        if row_count is None:
            # Skip the count when the input is small enough to broadcast.
            row_count = df.count() if self._buckets or not fits_broadcast(df) else 0
        tasks = estimate_sort_tasks(row_count + self._listed)
        if self._buckets and tasks <= self._buckets:
            joins = self._joins_in_buckets(points, key, row_count)
        elif fits_broadcast(self._sites, _CELLS_PER_SITE):
            repartitioned = _repartition_by_key_hash(
                points, key, self._tasks_for(row_count)
            )
            pairs, on = self._joined(repartitioned, broadcast(self._cells))
            joins = [(pairs, [_KEY_HASH_COLUMN, *on])]
        else:
            joins = [
                self._joined(
                    *salt_skewed_keys(points, self._cells, ["_cell"], key, tasks=tasks)
                )
            ]
        # The grouping keys include the partitioning keys, which avoids another shuffle.
        grid_matches = reduce(
            DataFrame.unionByName,
            (select_matches(pairs, [*on, *key]) for pairs, on in joins),
        )
        if self._tree is None:
            return grid_matches

        tree_points = lookup_join(
            points, self._tree_cells, ["_cell"], "left_semi", spread_by=key
        )
        tree_points = materialize(tree_points.drop("_cell"), "crowded-rows")
        neighbours = self._tree.search(
            tree_points.select(*_POINT_COLUMNS).distinct(), self.radius_m
        )
        tree_matches = lookup_join(
            tree_points,
            materialize(neighbours, "found"),
            _POINT_COLUMNS,
            "inner",
            spread_by=key,
        )
        combined = grid_matches.select(*df.columns, "_found").unionByName(tree_matches)
        return select_matches(
            _repartition_by_key_hash(
                combined, key, self._tasks_for(row_count * self.count)
            ),
            [_KEY_HASH_COLUMN, *key],
        )

    def _tasks_for(self, row_count: int) -> int:
        return self._spread * estimate_sort_tasks(row_count)

    def _joins_in_buckets(
        self, points: DataFrame, key: Sequence[str], row_count: int
    ) -> list[tuple[DataFrame, list[str]]]:
        """Join points to the bucketed cell table, using a separate salted join for skewed cells."""
        # Bucket size is bounded, so a shuffle hash join is safe and avoids sorting either side.
        cells = self._cells.hint("shuffle_hash")
        rows_per_bucket = row_count / self._buckets
        skewed = (
            points.groupBy("_cell")
            .count()
            .filter(col("count") > rows_per_bucket + _SKEW_THRESHOLD_POINTS)
        )
        if not (hot_cells := dict(skewed.collect())):
            return [self._joined(points, cells)]
        is_hot = col("_cell").isNull() | col("_cell").isin(set(hot_cells) - {None})
        sides = points.filter(is_hot), self._cells.filter(is_hot)
        salted = salt_skewed_keys(
            *sides, ["_cell"], key, tasks=self._tasks_for(sum(hot_cells.values()))
        )
        return [self._joined(points.filter(~is_hot), cells), self._joined(*salted)]

    def _joined(
        self, points: DataFrame, sites: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Left-join points to candidates (``_found``) by cell; return the result and join keys."""
        on = [name for name in ("_cell", SALT_COLUMN) if name in sites.columns]
        sites = sites.withColumnsRenamed({name: f"{name}_of_site" for name in on})
        same_cell = [col(name) == col(f"{name}_of_site") for name in on]
        joined = points.join(sites, [*same_cell, self._grid.is_close()], "left")
        return joined.withColumn("_found", candidate_within_radius(self.radius_m)), on


def _repartition_by_key_hash(
    df: DataFrame, key: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by key hash. With raw float keys, Spark would shuffle again when grouping."""
    return repartition_for_tasks(
        df.withColumn(_KEY_HASH_COLUMN, xxhash64(*key)), tasks, _KEY_HASH_COLUMN
    )


class _Grid:
    """Grid over a bounding box, sized so that a search circle overlaps at most four cells."""

    def __init__(self, box: Box, radius_m: float):
        # Pad by one metre to absorb rounding error and keep the cell size positive at radius zero.
        angle = (radius_m + 1) / EARTH_RADIUS_M
        dlat = math.degrees(angle)
        max_abs_lat = max(abs(box.lat_min), abs(box.lat_max)) + dlat
        if max_abs_lat + dlat >= 90:
            raise ValueError(
                f"A search of {radius_m} m from {box} comes too close to a pole"
            )
        dlon = math.degrees(
            math.asin(math.sin(angle) / math.cos(math.radians(max_abs_lat)))
        )
        if max(abs(box.lon_min), abs(box.lon_max)) + dlon >= 180:
            raise ValueError(
                f"A search of {radius_m} m from {box} crosses longitude 180"
            )
        self.reach = {"lat": dlat, "lon": dlon}
        self.surroundings = Box(
            box.lat_min - dlat,
            box.lat_max + dlat,
            box.lon_min - dlon,
            box.lon_max + dlon,
        )

    def cell_of(self, prefix: str = "") -> Column:
        """Return the cell ID for the coordinates in ``<prefix>lat`` and ``<prefix>lon``."""
        return _cell_id(
            *(self._index(axis, col(prefix + axis)) for axis in _POINT_COLUMNS)
        )

    def cells_in_reach(self, sites: DataFrame) -> DataFrame:
        """Explode each site into one row per cell that its search radius may overlap."""
        for axis, radius_deg in self.reach.items():
            centre = col(f"site.result_{axis}")
            indices = sequence(
                self._index(axis, centre - radius_deg),
                self._index(axis, centre + radius_deg),
            )
            sites = sites.withColumn(axis, explode(indices))
        return sites.select("site", _cell_id(col("lat"), col("lon")).alias("_cell"))

    def is_close(self) -> Column:
        """Return a trigonometry-free prefilter that keeps all point-site pairs within the radius."""
        dlat, dlon = (
            F.abs(col(axis) - col(f"site.result_{axis}")) for axis in _POINT_COLUMNS
        )
        return (dlat <= self.reach["lat"]) & (dlon <= self.reach["lon"])

    def _index(self, axis: str, degrees: Column) -> Column:
        return floor(degrees / (2 * self.reach[axis]))


def _cell_id(row: Column, column: Column) -> Column:
    return shiftleft(row, 32) + column


def widen_search(
    points: DataFrame,
    gazetteer: DataFrame,
    radius_m: int = int(RADIUS_M),
    box: Box = UNITED_KINGDOM,
) -> DataFrame:
    """Find the nearest postcode at any distance for distinct points unmatched within the radius.

    The output ``radius_m`` is the first doubling of the radius that includes the match. It is
    derived from the distance, so a single search replaces repeated searches at doubling radii.
    """
    if radius_m < 1:
        raise ValueError("Only a positive radius can be doubled")
    nearby = PostcodeIndex(gazetteer, radius_m, box=box).with_nearest(
        points.select(*_POINT_COLUMNS)
    )
    unmatched = materialize(
        nearby.filter("postcode IS NULL").select(*_POINT_COLUMNS), "misses"
    )

    doublings = math.ceil(math.log2(math.pi * EARTH_RADIUS_M / radius_m)) + 1
    radii = [radius_m * 2**step for step in range(1, doublings + 1)]
    when_clauses = " ".join(
        f"WHEN distance_m <= {radius} THEN {radius}L" for radius in radii
    )
    return find_nearest_unbounded(unmatched, gazetteer).selectExpr(
        "*", f"CASE {when_clauses} END AS radius_m"
    )
