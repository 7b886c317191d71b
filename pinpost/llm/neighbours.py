"""Approximate cosine nearest neighbour search over balanced posting lists (Chen et al., 2021).

A large set of centroids is fitted to a bounded sample. Each vector is assigned to the posting list
of its nearest centroid, and replicated to other lists if it lies near a cluster boundary. A query
runs a best-first search over the centroid graph, then prunes the resulting lists by their distance
relative to its nearest few. The boundary and probe ratios are calibrated together against brute
force to reach the target recall with the fewest cosine computations.

Input rows are (vec_id, embedding) with integer ids. A row is skipped if its id or vector is null,
or if the vector is zero or has a null or non-finite component. Vectors of each dimension are
indexed and searched separately.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exists,
    lit,
    posexplode,
    xxhash64,
)

from pinpost.llm.batches import SharedBroadcast, lengths_to_offsets
from pinpost.llm.centroid_graph import CentroidGraph, fit_graph
from pinpost.llm.frames import uniform
from pinpost.llm.posting_lists import (
    to_scaled_matrix,
    search_posting_lists,
    l2_normalise,
)
from pinpost.llm.vectors import is_finite_vector
from pinpost.sources.scratch import materialize

SAMPLE_VECTORS = 32_768
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97
REPLICAS = 4
BOUNDARY_RATIOS = (1.02, 1.05, 1.1, 1.2)

_SAMPLE_PER_LIST = 8
# A vector pulls its own centroid towards it, so the nearest distance alone is a poor baseline.
_REFERENCE_LISTS = 4
_MIN_BEAM_WIDTH = 32
_ROUTING_BATCH_SIZE = 512
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Routing(NamedTuple):
    """Routes vectors and queries to posting lists."""

    graph: CentroidGraph
    boundary_ratio: float
    probe_ratio: float
    beam: int

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the posting list ids of each unit vector, nearest first; -1 marks an unused slot."""
        nearest = self.graph.walk(vectors, _MIN_BEAM_WIDTH)
        return self.graph.homes(nearest, REPLICAS, self.boundary_ratio)

    def probes(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit query's list ids to probe (-1 if unused) and the number of cosines computed."""
        list_ids, distances, cosine_counts = self.graph.walk(queries, self.beam)
        return (
            np.where(_distance_ratios(distances) <= self.probe_ratio, list_ids, -1),
            cosine_counts,
        )


class PostingLists(NamedTuple):
    """Index for vectors of one dimension. ``postings`` holds each vector with its ``lists``.

    ``sizes`` counts the vectors in each list, excluding replicas. ``recall`` is measured during
    calibration. ``cost`` is the number of cosines computed per query, against both centroids and
    vectors, relative to a full scan.
    """

    postings: DataFrame
    routing: Routing
    sizes: np.ndarray
    recall: float
    cost: float


class VectorIndex(NamedTuple):
    """One index per vector dimension."""

    by_length: dict[int, PostingLists]

    @property
    def recall(self) -> float:
        return min(
            (subindex.recall for subindex in self.by_length.values()), default=1.0
        )

    @property
    def cost(self) -> float:
        return max((subindex.cost for subindex in self.by_length.values()), default=0.0)


def build_index(
    vectors: DataFrame,
    k: int,
    sample_vectors: int = SAMPLE_VECTORS,
    target_recall: float = TARGET_RECALL,
) -> VectorIndex:
    """Index all valid vectors, calibrating top-``k`` searches to reach ``target_recall``.

    For each dimension, centroids are fitted to at most ``sample_vectors`` vectors, with one centroid
    per eight sampled vectors. Ground truth comes from a brute-force search for
    ``CALIBRATION_QUERIES`` vectors. Empty input gives an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    counts = valid_vectors.groupBy(F.size("embedding")).count().collect()
    return VectorIndex(
        {
            dim: _index(
                _filter_by_dimension(valid_vectors, dim),
                count,
                k,
                sample_vectors,
                target_recall,
            )
            for dim, count in counts
        }
    )


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the double-precision cosine similarity of the original vectors,
    and ties go to the smaller id. A query never matches its own id, and gets fewer than ``k`` rows
    only if the index has no more. Rows that share an id are deduplicated, keeping the best score.
    Other columns are ignored.
    """

    def search_subindex(subindex: PostingLists, dim_queries: DataFrame) -> DataFrame:
        sizes = np.append(subindex.sizes, 0)

        def select_probes(routing: Routing, vectors: np.ndarray) -> list[np.ndarray]:
            # Fall back to a full scan if the probed lists are too small to yield k other vectors.
            all_ids = np.arange(len(sizes) - 1)
            return [
                list_ids if sizes[list_ids].sum() > k else all_ids
                for list_ids in routing.probes(vectors)[0]
            ]

        routed = materialize(
            _assign_posting_lists(dim_queries, subindex.routing, select_probes),
            "probes",
        )
        return search_posting_lists(subindex.postings, routed, k, subindex.sizes.mean())

    return _search_each_dimension(index, queries, search_subindex)


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force ``search`` that compares all queries with all vectors, in blocks."""
    return _search_each_dimension(
        index,
        queries,
        lambda subindex, df: _brute_force_search(subindex.postings, df, k),
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact search results that the approximate search also found."""
    hits = approximate.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    (hit_rate,) = joined.agg(avg(coalesce("hit", lit(0.0)))).first()
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = is_finite_vector() & exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = df.filter(col("vec_id").isNotNull() & is_valid)
    return df.withColumn("row", xxhash64("vec_id", "embedding"))


def _filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.filter(F.size("embedding") == dim)


def _search_each_dimension(
    index: VectorIndex,
    queries: DataFrame,
    search_fn: Callable[[PostingLists, DataFrame], DataFrame],
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries)
    subindexes = index.by_length.items()
    results = [
        search_fn(subindex, _filter_by_dimension(valid_queries, dim))
        for dim, subindex in subindexes
    ]
    return reduce(
        DataFrame.union,
        results or [queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)],
    )


def _index(
    vectors: DataFrame,
    vector_count: int,
    k: int,
    sample_size: int,
    target_recall: float,
) -> PostingLists:
    def collect_sample(size: int) -> pa.Table:
        randomised = vectors.withColumn("draw", uniform("row", lit(size)))
        prefiltered = randomised.filter(col("draw") * vector_count <= 2 * size)
        # Identical rows get the same random value, so the prefilter may empty a heavily duplicated table.
        samples = (
            df.orderBy("draw").limit(size).toArrow() for df in (prefiltered, randomised)
        )
        return next(filter(len, samples)).drop_columns("draw")

    sample = np.unique(
        l2_normalise(to_scaled_matrix(collect_sample(sample_size))).astype(np.float32),
        axis=0,
    )
    graph = fit_graph(sample, math.ceil(len(sample) / _SAMPLE_PER_LIST))
    queries, true_neighbours = _build_ground_truth_pairs(
        vectors, collect_sample(CALIBRATION_QUERIES), k
    )
    routing, measured_recall = _calibrate_routing(
        graph, queries, true_neighbours, target_recall
    )

    postings = materialize(
        _assign_posting_lists(vectors, routing, Routing.homes), "postings"
    )
    by_list = postings.select("vec_id", posexplode("lists")).groupBy("col")
    primary_sizes, total_sizes = np.zeros((2, len(graph.centroids) + 1), np.int64)
    for list_id, *counts in by_list.agg(
        count_if(col("pos") == 0), F.count("*")
    ).collect():
        primary_sizes[list_id], total_sizes[list_id] = counts
    probed_lists, cosine_counts = routing.probes(
        queries[::k] if len(queries) else sample[:1]
    )
    cost = float(
        (cosine_counts + total_sizes[probed_lists].sum(axis=1)).mean() / vector_count
    )
    return PostingLists(postings, routing, primary_sizes[:-1], measured_recall, cost)


def _build_ground_truth_pairs(
    vectors: DataFrame, query_sample: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned arrays of unit vectors pairing each query with its ``k`` nearest neighbours."""
    queries = vectors.sparkSession.createDataFrame(query_sample)
    ground_truth = broadcast(
        _brute_force_search(vectors, queries, k).select("query_id", "vec_id")
    )
    query_vectors = broadcast(
        queries.selectExpr("vec_id AS query_id", "embedding AS asking")
    )
    pairs = vectors.join(ground_truth, "vec_id").dropDuplicates(["query_id", "vec_id"])
    pairs = pairs.join(query_vectors, "query_id").toArrow()
    if not pairs.num_rows:
        return np.empty((2, 0, 1))
    pairs = pairs.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
    return l2_normalise(
        to_scaled_matrix(pa.table({"embedding": pairs["asking"]}))
    ), l2_normalise(to_scaled_matrix(pairs))


def _calibrate_routing(
    graph: CentroidGraph,
    queries: np.ndarray,
    true_neighbours: np.ndarray,
    target_recall: float,
) -> tuple[Routing, float]:
    """Find the cheapest routing for the target recall and return it with its measured recall."""
    if not len(queries):
        return Routing(graph, BOUNDARY_RATIOS[0], 1.0, _MIN_BEAM_WIDTH), 1.0
    ratios = _distance_ratios(graph.distances(queries))
    nearest = graph.walk(true_neighbours, _MIN_BEAM_WIDTH)

    def evaluate_boundary(boundary_ratio: float) -> tuple[float, Routing]:
        list_ids = graph.homes(nearest, REPLICAS, boundary_ratio)
        required_ratios = np.where(
            list_ids >= 0, np.take_along_axis(ratios, list_ids, axis=1), np.inf
        ).min(axis=1)
        probe_ratio = max(
            1.0, float(np.quantile(required_ratios, target_recall, method="higher"))
        ) * (1 + 1e-5)
        probe_counts = (ratios <= probe_ratio).sum(axis=1)
        beam_width = max(_MIN_BEAM_WIDTH, int(np.quantile(probe_counts, target_recall)))
        return probe_counts.mean() * (list_ids >= 0).sum(), Routing(
            graph, boundary_ratio, probe_ratio, beam_width
        )

    _, routing = min(
        map(evaluate_boundary, BOUNDARY_RATIOS), key=lambda candidate: candidate[0]
    )
    list_ids = routing.homes(true_neighbours)[:, :, None]
    while True:
        hits = (list_ids >= 0) & (list_ids == routing.probes(queries)[0][:, None])
        measured_recall = float(hits.any(axis=(1, 2)).mean())
        if measured_recall >= target_recall or routing.beam >= len(graph.centroids):
            return routing, measured_recall
        routing = routing._replace(beam=math.ceil(1.5 * routing.beam))


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide each row by the largest of its ``_REFERENCE_LISTS`` smallest distances."""
    reference_rank = min(_REFERENCE_LISTS, distances.shape[1]) - 1
    return distances / np.partition(distances, reference_rank)[:, [reference_rank]]


def _assign_posting_lists(
    vectors: DataFrame,
    routing: Routing,
    select_lists: Callable[[Routing, np.ndarray], Iterable],
) -> DataFrame:
    """Add a ``lists`` column with the ids ``select_lists`` returns for each vector, dropping any -1."""
    routing_broadcast = SharedBroadcast(vectors.sparkSession, routing)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                assignments = [
                    ids[ids >= 0]
                    for ids in select_lists(
                        routing_broadcast.value, l2_normalise(to_scaled_matrix(chunk))
                    )
                ]
                offsets = lengths_to_offsets(list(map(len, assignments)))
                list_ids = np.hstack(assignments, dtype=np.int32)
                yield chunk.append_column(
                    "lists", pa.ListArray.from_arrays(offsets, list_ids)
                )

    return vectors.mapInArrow(
        route_batches, f"{vectors.schema.toDDL()}, lists array<int>"
    )


def _brute_force_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    single_list = {"lists": array(lit(0))}
    return search_posting_lists(
        vectors.withColumns(single_list), queries.withColumns(single_list), k, 1
    )
