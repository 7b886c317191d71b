import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pinpost.llm import vectors as vector_helpers
from pinpost.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pinpost.llm.packed_products import PackedVectors, compute_max_norm
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, make_df


def make_labelled_vectors(spark, rows, label_type="int"):
    df = make_df(
        spark, f"vec_id long, embedding array<double>, label {label_type}", rows
    )
    return with_clashing_columns(df).repartition(3)


def brute_force_negatives(rows, anchor_stride, config=MiningConfig()):
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for anchor_id, anchor_vector, anchor_label in quantized:
        scored = [
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in quantized
            if anchor_id % anchor_stride == 0
            and vec_id != anchor_id
            and len(vector) == len(anchor_vector)
        ]
        ranked = [
            (vec_id, -score, label == anchor_label)
            for score, vec_id, label in sorted(scored)
        ]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][
            : config.positives
        ]:
            lower, upper = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            band = [
                row for row in ranked if not row[2] and lower <= 100 * row[1] <= upper
            ]
            for rank, (negative_id, negative_score, _) in enumerate(
                band[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 29), st.integers(0, 29), st.integers(0, 9), st.integers(1, 70))
def test_packed_dot_products_match_matmul_at_every_bit_width(
    bits, anchor_bits, dim, count
):
    rng = np.random.default_rng(count)
    candidates = rng.integers(-(2**bits), 2**bits, (count, dim), endpoint=True)
    anchors = rng.integers(-(2**anchor_bits), 2**anchor_bits, (3, dim), endpoint=True)
    # These vectors produce scores at both extremes of the packed bit fields.
    candidates[0], anchors[0], anchors[1] = (
        -(2**bits),
        2**anchor_bits,
        -(2**anchor_bits),
    )
    scores = PackedVectors(candidates, compute_max_norm(anchors)).scores(anchors)
    assert scores.tolist() == (anchors @ candidates.T).tolist()


def test_packs_three_unit_vectors_per_machine_word():
    assert (
        PackedVectors(
            np.full((10, 64), -33), compute_max_norm(np.full((1, 64), 33))
        ).fields
        == 3
    )


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 4, 0, 100, 2)],
    ids=["usual", "many ties"],
)
def test_triplets_match_brute_force_with_skewed_labels_across_blocks(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(vector_helpers, "BLOCK_NUMBERS", 500)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 6))
    labels = rng.integers(-4, 6, 600).clip(0)
    matrix[::3] = matrix[0]
    rows = list(zip(range(-100, 500), matrix.tolist(), labels.tolist()))
    expected = list(brute_force_negatives(rows, 10, mining))
    assert len(expected) > 400
    assert_rows_equal(
        mine_hard_negatives(
            make_labelled_vectors(spark, rows), col("vec_id") % 10 == 0, mining
        ),
        expected,
    )


def test_score_band_is_inclusive_and_string_labels_are_supported(spark):
    rows = [(0, [1.0], "a"), (1, [100.0], "a"), (2, [0.0], "a"), (3, [-10.0], "a")]
    rows += [
        (vec_id, [float(x)], "b") for vec_id, x in enumerate((96, 95, 50, 49, 0, -7), 4)
    ]
    result_df = mine_hard_negatives(
        make_labelled_vectors(spark, rows, "string"),
        col("vec_id") == 0,
        MiningConfig(scale=1),
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 5, 100, 95), (0, 1, 2, 6, 100, 50), (0, 2, 1, 8, 0, 0)]
    )


def test_skips_invalid_rows_and_mines_each_dimension_separately(spark):
    valid = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [0.7, 0.0], 2)] * 2
    valid += [
        (10, [1e6], 1),
        (11, [1e6], 1),
        (12, [9e5], 2),
        (20, [], 1),
        (21, [], 1),
        (22, [], 2),
    ]
    invalid = [
        (30, None, 1),
        (31, [0.9, None], 2),
        (32, [math.nan, 0.0], 2),
        (40, [1.0, 0.0], None),
    ]
    invalid += [(33, [0.9, math.inf], 2), (None, [0.9, 0.0], 2)]
    expected = list(brute_force_negatives(valid, 10))
    assert {row[0] for row in expected} == {0, 10, 20}
    assert_rows_equal(
        mine_hard_negatives(
            make_labelled_vectors(spark, valid + invalid), col("vec_id") % 10 == 0
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1), (1, [0.9], 2)]], ids=["empty", "no positive"]
)
def test_returns_no_triplets_without_positives(spark, rows):
    assert (
        mine_hard_negatives(make_labelled_vectors(spark, rows), lit(True)).count() == 0
    )


def test_raises_when_scores_would_overflow_64_bits(spark):
    with pytest.raises(Exception, match="Vector 7 is too long"):
        mine_hard_negatives(make_labelled_vectors(spark, [(7, [1e30], 1)]), lit(True))
