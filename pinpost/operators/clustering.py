"""Deterministic k-means clustering of points, with bit-identical centroids on every run."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rint, width_bucket

from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.operators.ordering import number_rows
from pinpost.sources.scratch import materialize

# Approximate length of a degree of longitude relative to a degree of latitude in Britain.
LON_SCALE = 0.6

_SUMMARY_GRID_SIDE = 128
_NUM_RESTARTS = 4
_MAX_ITERATIONS = 300
_SCALE = np.array([1.0, LON_SCALE])


def cluster_points(
    points: DataFrame,
    count: int = 20,
    tolerance: float = 0.01,
    box: Box = UNITED_KINGDOM,
) -> DataFrame:
    """Cluster distinct points in the bounding box, returning each centroid and its point count.

    Spark aggregates the points into a fixed-size grid, and the initial centroids are fitted to that
    summary. They are then refined over all points until every cluster is non-empty and its centroid
    is within ``tolerance`` degrees of its mean. One initialisation uses equal-count latitude bands,
    so the result is never worse than that baseline. Row order and partitioning don't affect it.
    """
    numbered_df, point_count = number_rows(
        points.select("lat", "lon"), ["lat", "lon"], "place"
    )
    count = min(count, point_count)
    centroids = (
        _initialise_centres(numbered_df, point_count, count, box)
        if point_count
        else np.zeros((1, 2))
    )

    for _ in range(_MAX_ITERATIONS):
        centroids = centroids[np.lexsort((centroids[:, 1], centroids[:, 0]))]
        assigned_df = _assign_clusters(numbered_df, centroids)
        clusters_df = materialize(
            assigned_df.groupBy("cluster_no").agg(*_count_and_mean()), "clusters"
        )
        means = np.full_like(centroids, np.nan)
        for cluster in clusters_df.collect():
            means[cluster.cluster_no] = cluster.lat, cluster.lon
        if point_count == 0 or np.all(
            np.hypot(*((means - centroids) * _SCALE).T) <= tolerance
        ):
            lat, lon = (lit(axis.tolist())[col("cluster_no")] for axis in centroids.T)
            return clusters_df.select(
                "cluster_no",
                lat.alias("centre_lat"),
                lon.alias("centre_lon"),
                "point_count",
            )
        if (is_empty := np.isnan(means[:, 0])).any():
            # Reseed empty clusters with the points farthest from their assigned centroids.
            farthest_df = assigned_df.orderBy(desc("squared_distance"), "lat", "lon")
            means[is_empty] = farthest_df.select("lat", "lon").take(int(is_empty.sum()))
        centroids = means
    raise RuntimeError(
        f"The centres still moved after {_MAX_ITERATIONS} passes; raise the tolerance"
    )


def _count_and_mean() -> list[Column]:
    """Return aggregate expressions for the point count and mean coordinates.

    Sums use integer nanodegrees because floating-point sums would depend on row order.
    """

    def mean(axis: str) -> Column:
        nanodegrees = rint(col(axis) * 1e9).cast("bigint").cast("decimal(12)")
        return (F.sum(nanodegrees).cast("double") / F.count("*") / 1e9).alias(axis)

    return [F.count("*").alias("point_count"), mean("lat"), mean("lon")]


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances_sql = ", ".join(
        f"pow(lat - {lat!r}D, 2) + pow({LON_SCALE}D * (lon - {lon!r}D), 2)"
        for lat, lon in centroids.tolist()
    )
    return points.withColumn("distances", expr(f"array({distances_sql})")).selectExpr(
        "lat",
        "lon",
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster_no",
        "array_min(distances) AS squared_distance",
    )


def _initialise_centres(
    numbered_points: DataFrame, point_count: int, count: int, box: Box
) -> np.ndarray:
    """Return the best of several grid fits: one seeded by latitude bands, the rest by k-means++."""
    band_size, remainder = divmod(point_count, count)
    band = expr(
        f"IF(place < {remainder * (band_size + 1)}, place div {band_size + 1}, (place - {remainder}) div {band_size})"
    )
    cells_df = numbered_points.groupBy(
        band.alias("band"),
        width_bucket("lat", lit(box.lat_min), lit(box.lat_max), _SUMMARY_GRID_SIDE),
        width_bucket("lon", lit(box.lon_min), lit(box.lon_max), _SUMMARY_GRID_SIDE),
    ).agg(*_count_and_mean())
    summary = np.array(
        sorted(cells_df.select("band", "point_count", "lat", "lon").collect())
    )

    grid = _WeightedCells(summary[:, 2:], summary[:, 1], count)
    rng = np.random.default_rng(0)
    band_centroids = grid.means(summary[:, 0].astype(int), np.zeros((count, 2)))
    initialisations = [
        band_centroids,
        *(grid.spread_out(rng) for _ in range(_NUM_RESTARTS)),
    ]
    return min(map(grid.settled, initialisations), key=grid.cost)


class _WeightedCells:
    """Non-empty summary grid cells, each located at its points' mean and weighted by their count."""

    def __init__(self, positions: np.ndarray, weights: np.ndarray, count: int):
        self.positions = positions
        self.weights = weights
        self.count = count

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        dy = self.positions[:, :1] - centroids[:, 0]
        dx = (self.positions[:, 1:] - centroids[:, 1]) * LON_SCALE
        return dy**2 + dx**2

    def cost(self, centroids: np.ndarray) -> float:
        return float(
            np.sum(self.weights * self.squared_distances(centroids).min(axis=1))
        )

    def means(self, labels: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        totals = np.bincount(labels, self.weights, self.count)[:, None]
        sums = [
            np.bincount(labels, self.weights * axis, self.count)
            for axis in self.positions.T
        ]
        return np.divide(
            np.column_stack(sums), totals, out=fallback.copy(), where=totals > 0
        )

    def spread_out(self, rng: np.random.Generator) -> np.ndarray:
        seed_indices, sampling_weights = [], self.weights
        for _ in range(self.count):
            sampling_weights = (
                sampling_weights if sampling_weights.any() else self.weights
            )
            seed_indices.append(
                rng.choice(
                    len(sampling_weights), p=sampling_weights / sampling_weights.sum()
                )
            )
            sampling_weights = self.weights * self.squared_distances(
                self.positions[seed_indices]
            ).min(axis=1)
        return self.positions[seed_indices]

    def settled(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_ITERATIONS):
            new_centroids = self.means(
                self.squared_distances(centroids).argmin(axis=1), centroids
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids
