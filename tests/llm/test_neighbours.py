import math
from collections import Counter

import numpy as np
import pytest

from pinpost.llm import neighbours, posting_lists
from pinpost.llm import vectors as vector_helpers
from pinpost.llm.centroid_graph import fit_graph
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, make_df


def make_vectors(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    return centres + rng.normal(0, 0.6, (count, 16))


def test_recall_is_high_with_duplicate_vectors_and_multi_block_posting_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_helpers, "BLOCK_NUMBERS", 1_000)
    monkeypatch.setattr(posting_lists, "_SHELF_VECTORS", 400)
    matrix = generate_clustered_vectors(3_000)
    matrix[::3] = matrix[0]
    df = make_vectors(spark, enumerate(matrix.tolist()))
    queries = df.filter("vec_id % 50 = 0")
    index = neighbours.build_index(df, 5, sample_vectors=1_000)
    assert index.by_length[16].postings.count() == 3_000 and index.recall >= 0.95

    expected = []
    for query_id in range(0, 3_000, 50):
        scores = (normalize_rows(matrix) * normalize_rows(matrix)[query_id]).sum(axis=1)
        top_k = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:5]
        expected += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_k, 1)
        ]
    exact_df = neighbours.exact_search(index, queries, 5)
    approx_df = neighbours.search(index, queries, 5)
    assert_rows_equal(exact_df, expected)
    assert (
        approx_df.count() == len(expected)
        and neighbours.recall(approx_df, exact_df) >= 0.95
    )


def test_search_on_unclustered_vectors_costs_less_than_full_scan(spark):
    matrix = np.random.default_rng(0).normal(size=(5_000, 64))
    df = make_vectors(spark, enumerate(matrix.tolist()))
    index = neighbours.build_index(df, 5)
    queries = df.filter("vec_id % 50 = 0")
    exact_df = neighbours.exact_search(index, queries, 5)
    approx_df = neighbours.search(index, queries, 5)
    assert neighbours.recall(approx_df, exact_df) >= 0.93

    subindex = index.by_length[64]
    lengths = Counter(
        list_id for row in subindex.postings.collect() for list_id in row.lists
    )
    probed, centroid_comparisons = subindex.routing.probes(normalize_rows(matrix[::50]))
    comparisons = centroid_comparisons.sum() + sum(
        lengths[list_id] for list_id in probed.ravel()
    )
    assert (
        comparisons / (100 * 5_000) == pytest.approx(index.cost, abs=0.05)
        and index.cost < 0.65
    )
    assert 5_000 < lengths.total() and max(
        lengths.values()
    ) < 3 * lengths.total() / len(lengths)


def test_graph_search_finds_nearest_centroid_with_few_comparisons():
    points = normalize_rows(generate_clustered_vectors(16_000))
    graph = fit_graph(points, 2_000)
    nearest = graph.walk(points, 16)
    assert (
        nearest.centroids[:, 0] == graph.distances(points).argmin(axis=1)
    ).mean() > 0.98
    assert (
        np.diff(nearest.distances) >= 0
    ).all() and nearest.cosines.mean() < 0.15 * 2_000

    assignments = graph.homes(nearest, 4, 1.2)
    assert (assignments[:, 0] >= 0).all() and 0 < (assignments[:, 1:] >= 0).mean() < 0.5
    assert np.bincount(assignments[:, 0]).max() < 3 * len(points) / 2_000


def test_searches_each_dimension_separately(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0])]
    df = make_vectors(spark, [*rows, (4, [3.0, 4.0, 0.0]), (5, [1.0])])
    result_df = neighbours.search(
        neighbours.build_index(df, 1), df.filter("vec_id != 1"), 1
    )
    assert_rows_equal(
        result_df,
        [(0, 1, 2, 0.5**0.5), (2, 1, 0, 0.5**0.5), (3, 1, 4, 0.6), (4, 1, 3, 0.6)],
    )


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    valid = [(0, [1.0, 0.0]), (1, [1e300, 1e300]), (2, [2.0, 2.0]), (2, [2.0, 2.0])]
    valid.append((3, [-1e-300, 0.0]))
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    df = make_vectors(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])])
    queries = df.filter("vec_id NOT IN (1, 2, 3)")
    result_df = neighbours.search(neighbours.build_index(df, 5), queries, 5)
    scores = {
        row.vec_id: row.score for row in result_df.filter("query_id = 0").collect()
    }
    assert scores == pytest.approx({1: 0.5**0.5, 2: 0.5**0.5, 3: -1.0})
    assert result_df.count() == 3


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "one vector"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    df = make_vectors(spark, rows)
    assert neighbours.search(neighbours.build_index(df, 5), df, 5).count() == 0
