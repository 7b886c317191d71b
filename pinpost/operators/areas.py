"""Group points into connected areas, such as regions where lookups find no postcode.

Points are aggregated into grid cells, and an area is a connected component of adjacent cells. The
grid is partitioned into tiles, and components are computed within each tile. Only border cells are
passed to the next level of larger tiles. Three passes therefore resolve components of any extent,
and task size is bounded by the tile geometry rather than by the size of an area.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from pinpost.functions.geo import GLOBE, grid_index
from pinpost.functions.outcomes import HTTP_OK
from pinpost.operators.reports import unmatched_rows
from pinpost.schemas import to_ddl
from pinpost.sources.scratch import materialize

# Cell height and width in microdegrees: about 200 m each in Britain.
CELL_HEIGHT = 2_000
CELL_WIDTH = 3_000

# Cell ids are row-major indices into a square grid centred on latitude 0, longitude 0.
_GRID_SIDE = 2**17
_GRID_ORIGIN = _GRID_SIDE // 2
_TILE_SIDES = (2**9, 2**14, _GRID_SIDE)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unmatched_areas(results: DataFrame) -> DataFrame:
    """Return the connected areas of points whose lookup succeeded but found no postcode."""
    return connected_areas(unmatched_rows(results).filter(col("estado_api") == HTTP_OK))


def connected_areas(rows: DataFrame) -> DataFrame:
    """Return one row per connected area of distinct valid points, keyed by its smallest cell."""
    grid_row = grid_index("lat", CELL_HEIGHT).cast("bigint") + _GRID_ORIGIN
    cell_id = grid_row * _GRID_SIDE + grid_index("lon", CELL_WIDTH) + _GRID_ORIGIN
    points_df = rows.filter(GLOBE.contains()).select("lat", "lon").distinct()
    cells_df = points_df.groupBy(cell_id.alias("cell")).agg(
        lit(1).alias("cell_count"),
        count("*").alias("point_count"),
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
    )

    linked_df = _link(cells_df.withColumn("area", col("cell")), _TILE_SIDES[0])
    areas_df = _aggregate_by_area(linked_df, col("linked"))
    for inner_side, side in pairwise(_TILE_SIDES):
        border_df = linked_df.filter(_is_on_border(inner_side)).selectExpr(
            "cell", "linked AS area"
        )
        linked_df = _link(border_df, side)
        area_mapping_df = (
            linked_df.filter("linked <> area").select("area", "linked").distinct()
        )
        areas_df = _aggregate_by_area(
            areas_df.join(area_mapping_df, "area", "left"), coalesce("linked", "area")
        )

    return areas_df.selectExpr(
        f"CAST(area div {_GRID_SIDE} - {_GRID_ORIGIN} AS INT) AS cell_y",
        f"CAST(area % {_GRID_SIDE} - {_GRID_ORIGIN} AS INT) AS cell_x",
        *areas_df.columns[1:],
    )


def _is_on_border(tile_side: int) -> str:
    edges = (0, tile_side - 1)
    return f"cell % {tile_side} IN {edges} OR (cell div {_GRID_SIDE}) % {tile_side} IN {edges}"


def _aggregate_by_area(partial_areas: DataFrame, area_id: Column) -> DataFrame:
    return partial_areas.groupBy(area_id.alias("area")).agg(
        F.sum("cell_count").alias("cell_count"),
        F.sum("point_count").alias("point_count"),
        F.min("lat_min").alias("lat_min"),
        F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"),
        F.max("lon_max").alias("lon_max"),
    )


def _link(cells: DataFrame, tile_side: int) -> DataFrame:
    """Add ``linked``: the smallest ``area`` id connected to each cell's area within its tile."""
    tile_id = expr(
        f"(cell div {_GRID_SIDE * tile_side}) * {_GRID_SIDE} + (cell % {_GRID_SIDE}) div {tile_side}"
    )
    tiled_df = cells.withColumn("tile", tile_id)
    schema = to_ddl({**dict(tiled_df.dtypes), "linked": "bigint"})
    return materialize(
        tiled_df.groupBy("tile")
        .applyInArrow(_merge_areas_in_tile, schema)
        .drop("tile"),
        "areas",
    )


def _merge_areas_in_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("cell")
    cell_ids = tile["cell"].to_numpy()
    area_ids, area_idx = np.unique(tile["area"].to_numpy(), return_inverse=True)

    # Find each edge once, from the smaller cell id: east, north-west, north and north-east.
    edges = []
    for offset in (1, _GRID_SIDE - 1, _GRID_SIDE, _GRID_SIDE + 1):
        neighbour_idx = np.searchsorted(cell_ids, cell_ids + offset).clip(
            max=len(cell_ids) - 1
        )
        has_neighbour = cell_ids[neighbour_idx] == cell_ids + offset
        edges.append((area_idx[has_neighbour], area_idx[neighbour_idx[has_neighbour]]))
    src, dst = map(np.concatenate, zip(*edges))

    # Union-find: attach each edge's larger root to the smaller one, then compress paths.
    parent = np.arange(len(area_ids))
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return tile.append_column("linked", pa.array(area_ids[parent[area_idx]]))
