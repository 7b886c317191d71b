"""Vector index centroids and a proximity graph for approximate nearest-centroid search."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pinpost.llm.batches import find_run_offsets

_DEGREE = 24
_REFINEMENT_ITERATIONS = 3
# Clusters larger than this multiple of the mean size are split.
_MAX_TO_MEAN_SIZE_RATIO = 2
# Each search step expands 1 / _STEPS_PER_BEAM of the beam, nearest centroids first.
_STEPS_PER_BEAM = 8
_CHUNK_SIZE = 2**20
_INF_DISTANCE_ENTRY = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(
    32
) | np.uint64(1)


class NearestCentroids(NamedTuple):
    """Per vector: ``centroids`` nearest first, ``distances``, and count of ``cosines`` computed."""

    centroids: np.ndarray
    distances: np.ndarray
    cosines: np.ndarray


class CentroidGraph(NamedTuple):
    """Unit-norm ``centroids``; row n of ``edges`` lists the neighbours of centroid n."""

    centroids: np.ndarray
    edges: np.ndarray

    def walk(self, vectors: np.ndarray, beam_width: int) -> NearestCentroids:
        """Find the approximate ``beam_width`` nearest centroids of each unit vector by beam search.

        The search starts from a few entry points spread across the clusters. It keeps only the
        candidates in the beam, and expands the nearest ones until all have been expanded.
        Each beam entry bit-packs a distance, a centroid id and an expanded flag.
        """
        n_centroids = len(self.centroids)
        vectors = vectors.astype(np.float32)
        beams = np.full(
            (len(vectors), min(beam_width, n_centroids)), _INF_DISTANCE_ENTRY
        )
        visited = np.zeros((len(vectors), n_centroids), bool)
        active = np.arange(len(vectors))
        candidates = np.tile(
            np.arange(0, n_centroids, math.isqrt(n_centroids)), (len(vectors), 1)
        )
        while len(active):
            candidates.sort(axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, prepend=-1) > 0
            )
            vector_idx = active[np.nonzero(is_new)[0]]
            centroid_ids = candidates[is_new]
            visited[vector_idx, centroid_ids] = True
            entries = np.full(candidates.shape, _INF_DISTANCE_ENTRY)
            entries[is_new] = self._entries(vectors, vector_idx, centroid_ids)
            merged = np.sort(np.hstack((beams[active], entries)))[:, : beams.shape[1]]

            to_expand = np.argsort(merged & 1 > 0, kind="stable")[
                :, : -(-merged.shape[1] // _STEPS_PER_BEAM)
            ]
            frontier = np.take_along_axis(merged, to_expand, axis=1)
            np.put_along_axis(merged, to_expand, frontier | 1, axis=1)
            beams[active], has_unexpanded = merged, frontier[:, 0] & 1 == 0
            candidates = self.edges[_decode_centroid_ids(frontier)].reshape(
                len(active), -1
            )[has_unexpanded]
            active = active[has_unexpanded]
        distances = (beams >> 32).astype(np.uint32).view(np.float32)
        return NearestCentroids(
            _decode_centroid_ids(beams), distances, np.count_nonzero(visited, axis=1)
        )

    def homes(
        self, nearest: NearestCentroids, replicas: int, ratio: float
    ) -> np.ndarray:
        """Assign each vector its nearest centroid and up to ``replicas - 1`` more; -1 means unused.

        A boundary vector is replicated to every centroid within ``ratio`` times its minimum
        distance, unless that centroid is closer to an already assigned one than to the vector.
        """
        candidates = nearest.centroids[:, :replicas]
        distances = nearest.distances[:, :replicas]
        is_assigned = distances <= ratio * distances[:, :1]
        for rank in range(1, candidates.shape[1]):
            current = self.centroids[candidates[:, rank]]
            previous = self.centroids[candidates[:, :rank]]
            centroid_distances = _cosine_to_distance(
                np.einsum("ij,ikj->ik", current, previous)
            )
            is_assigned[:, rank] &= ~(
                (centroid_distances < distances[:, [rank]]) & is_assigned[:, :rank]
            ).any(axis=1)
        return np.where(is_assigned, candidates, -1)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Compute distances from unit vectors to all centroids by brute force."""
        return _cosine_to_distance(vectors.astype(np.float32) @ self.centroids.T)

    def _entries(
        self, vectors: np.ndarray, vector_idx: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(centroid_ids), np.float32)
        step = max(1, _CHUNK_SIZE // 16 // vectors.shape[1])
        for chunk in (
            slice(start, start + step) for start in range(0, len(centroid_ids), step)
        ):
            operands = vectors.take(vector_idx[chunk], axis=0), self.centroids.take(
                centroid_ids[chunk], axis=0
            )
            cosines[chunk] = np.einsum("ij,ij->i", *operands)
        distance_bits = _cosine_to_distance(cosines).view(np.uint32).astype(np.uint64)
        return distance_bits << 32 | centroid_ids.astype(np.uint64) << 1


def fit_graph(sample: np.ndarray, n_clusters: int) -> CentroidGraph:
    """Group unit vectors into about ``n_clusters`` balanced clusters and link their centroids."""
    sample, n_clusters = sample.astype(np.float32), min(n_clusters, len(sample))
    clusters = _bisect_balanced(sample, np.arange(len(sample)), n_clusters)
    for _ in range(_REFINEMENT_ITERATIONS):
        centroids = np.array(
            [_compute_centroid(sample[cluster]) for cluster in clusters]
        )
        nearest = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _iter_cosine_similarities(sample, centroids)
            ]
        )
        order, clusters = np.argsort(nearest, kind="stable"), []
        for cluster in np.split(order, find_run_offsets(nearest[order])[1:-1]):
            size_ratio = len(cluster) * n_clusters / len(sample)
            clusters += _bisect_balanced(
                sample,
                cluster,
                round(size_ratio) if size_ratio > _MAX_TO_MEAN_SIZE_RATIO else 1,
            )

    centroids = np.array([_compute_centroid(sample[cluster]) for cluster in clusters])
    degree = min(_DEGREE + 1, len(centroids))
    neighbours = [
        np.argpartition(cosines, -degree)[:, -degree:]
        for cosines in _iter_cosine_similarities(centroids, centroids)
    ]
    # Skip links at offsets 1, 4, 16... in bisection order keep the graph connected.
    skip_links = np.arange(len(centroids))[:, None] + 2 ** np.arange(
        0, len(centroids).bit_length(), 2
    )
    return CentroidGraph(
        centroids, np.hstack((np.vstack(neighbours), skip_links % len(centroids)))
    )


def _decode_centroid_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.uint32) >> 1).astype(np.int32)


def _iter_cosine_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // _CHUNK_SIZE)
    return (chunk @ centroids.T for chunk in chunks)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    # The lower bound keeps distance ratios finite and distances above float32 rounding noise.
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-5))


def _compute_centroid(vectors: np.ndarray) -> np.ndarray:
    total = vectors.sum(axis=0)
    return total / norm if (norm := np.linalg.norm(total)) > 0 else vectors[0]


def _bisect_balanced(
    sample: np.ndarray, members: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Recursively bisect with 2-means, choosing each split point to balance cluster sizes."""
    if n_clusters == 1:
        return [members]
    vectors = sample[members]
    split = len(members) * (n_clusters // 2) // n_clusters
    direction = vectors[0] - vectors[(vectors @ vectors[0]).argmin()]
    for _ in range(_REFINEMENT_ITERATIONS):
        order = np.argsort(vectors @ direction, kind="stable")
        direction = vectors[order[split:]].mean(axis=0) - vectors[order[:split]].mean(
            axis=0
        )
    left = members[order[:split]]
    right = members[order[split:]]
    return _bisect_balanced(sample, left, n_clusters // 2) + _bisect_balanced(
        sample, right, n_clusters - n_clusters // 2
    )
