import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinpost.llm import whitening
from pinpost.llm.bidiagonal import Bidiagonal, bidiagonalise, principal_directions
from tests.llm.support import with_clashing_columns
from tests.support import make_df
from tests.support import settings as session_settings


def make_vectors(spark, rows, element_type="double"):
    return with_clashing_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def make_matrix_with_spectrum(singular_values, seed=0):
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, *[len(singular_values)] * 2))
    ).Q
    return left * singular_values @ right


def assert_valid_decomposition(matrix):
    values, directions = principal_directions(matrix, 1e-11)
    expected = np.linalg.svd(matrix, compute_uv=False)
    largest = expected[0]
    assert values == pytest.approx(
        expected[expected > 1e-11 * largest], abs=1e-13 * largest
    )
    assert np.allclose(
        directions.T @ directions, np.eye(len(values)), rtol=0, atol=1e-13
    )
    if len(values):
        scaled_matrix = matrix / values[0]
        scaled_values = values / values[0]
        assert (
            np.abs(
                scaled_matrix.T @ scaled_matrix @ directions
                - directions * scaled_values**2
            ).max()
            < 1e-13
        )


def test_bidiagonalisation_preserves_gram_matrix():
    matrix = np.random.default_rng(0).normal(size=(9, 6))
    (diagonal, superdiagonal), basis = bidiagonalise(matrix)
    transformed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ basis.T
    assert np.allclose(transformed.T @ transformed, matrix.T @ matrix)


@pytest.mark.parametrize("step", [1, -1])
def test_tiny_singular_values_have_high_relative_accuracy(step):
    diagonal = (10.0 ** -np.arange(0, 60, 5))[::step]
    superdiagonal = np.sqrt(diagonal[1:] * diagonal[:-1])

    def count_below(threshold):
        """Count singular values below the threshold exactly, using Sylvester's law of inertia."""
        shift = Fraction(threshold) ** 2
        negative_pivots = 0
        correction = -shift
        for diag_entry, superdiag_entry in zip(diagonal, [*superdiagonal, 0.0]):
            pivot = Fraction(diag_entry) ** 2 + correction
            negative_pivots = negative_pivots + (pivot < 0)
            correction = correction * Fraction(superdiag_entry) ** 2 / pivot - shift
        return negative_pivots

    for i, value in enumerate(
        Bidiagonal(diagonal, superdiagonal).singular_values()[::-1]
    ):
        assert (count_below(value * (1 - 1e-14)), count_below(value * (1 + 1e-14))) == (
            i,
            i + 1,
        )


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(100, 64)),
        make_matrix_with_spectrum(np.ones(20)),
        make_matrix_with_spectrum(np.repeat([3.0, 2.0, 1.0, 0.0], 5)),
        make_matrix_with_spectrum(1 + 1e-9 * np.arange(30)),
        make_matrix_with_spectrum(1 + 2e-7 * np.arange(30)),
        make_matrix_with_spectrum(10.0 ** -np.arange(9)) * 1e200,
        np.diag(np.abs(np.arange(-10.0, 11)) + 1) + np.eye(21, k=1),
        np.zeros((3, 3)),
        np.array([[-2.0]]),
    ],
    ids="random equal ties close nearly-close graded twins zero one".split(),
)
def test_decomposition_matches_lapack(matrix):
    assert_valid_decomposition(matrix)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([-1, 0, 0, 0, 1, 2]), min_size=36, max_size=36))
def test_decomposes_small_sparse_matrices_with_ties_and_zeros(entries):
    assert_valid_decomposition(np.array(entries, float).reshape(6, 6))


def test_components_match_numpy_svd_across_many_partitions(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(6_000, 8)) @ make_matrix_with_spectrum(10.0 ** -np.arange(8))
        + 100
    )
    df = make_vectors(
        spark, enumerate([*matrix.tolist(), *[matrix[0].tolist()] * 3_000])
    )
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, multi_partition_conf):
        model = whitening.fit(df, 7)
    centred = (matrix - matrix[0]) - (matrix - matrix[0]).mean(axis=0)
    left, values, _ = np.linalg.svd(centred, full_matrices=False)
    assert model.count == 6_000 and 0 < model.identity_error < 1e-8
    assert model.explained == pytest.approx(
        (values**2 / (values**2).sum())[:7], rel=1e-8, abs=0
    )

    rows = whitening.whiten(df, model).orderBy("vec_id").collect()
    assert len(rows) == 9_000 and rows[0]["size"] == "own size"
    actual = np.array([row.whitened for row in rows[:6_000]])
    assert (
        np.abs(
            actual * np.sign(actual[0] * left[0, :7]) - left[:, :7] * 6_000**0.5
        ).max()
        < 1e-7
    )


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    valid_rows = [(1, [0.0, 0.0, 5.0]), (2, [6.0, 8.0, 5.0]), (2, [6.0, 8.0, 5.0])]
    valid_rows.append((None, [-0.0, 0.0, 5.0]))
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    df = make_vectors(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    actual = (
        whitening.component_report(df, whitening.fit(df, 16))
        .orderBy("vec_id")
        .collect()
    )
    assert [row[:4] for row in actual] == [
        (vec_id, 1, 2, 100.0) for vec_id in (None, 1, 2, 2)
    ]
    assert np.allclose(
        [row[4:] for row in actual], [(sign, 1, 0) for sign in (-1, -1, 1, 1)]
    )


def test_integer_deviations_are_exact_or_null(spark):
    base = 2**60
    df = make_vectors(spark, [(1, [base, 0]), (2, [base + 2**31 + 1, 1])], "long")
    model = whitening.fit(df, 2)
    report_df = whitening.component_report(
        df.union(make_vectors(spark, [(3, [0, 0])], "long")), model
    )
    expected = (2**31 + 1) ** 2 + 1
    assert dict(report_df.select("vec_id", "deviation").collect()) == {
        1: expected,
        2: expected,
        3: None,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])] * 2], ids=["empty", "one vector"]
)
def test_zero_variance_input_has_no_components(spark, rows):
    df = make_vectors(spark, rows)
    assert whitening.component_report(df, whitening.fit(df, 4)).count() == 0


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="1 and 2 components"):
        whitening.fit(make_vectors(spark, [(1, [1.0]), (2, [1.0, 2.0])]), 1)
