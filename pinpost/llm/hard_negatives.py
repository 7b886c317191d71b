"""Hard negative mining for contrastive training, using exact integer scores.

An anchor's positives are the highest-scoring rows with the same label. A hard negative has a
different label and scores nearly as high as a positive; candidates that score even higher are
likely false negatives and are skipped (Moreira et al., 2024).

Anchors are scored in two blockwise passes: against same-label rows for positives, then against the
rest for negatives. Scores come from Kronecker-packed products, and each block emits only its top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    expr,
    floor,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    size,
    sort_array,
    transform,
    when,
)

from pinpost.llm.frames import block_nested_loop_search
from pinpost.llm.packed_products import MAX_NORM, PackedVectors, compute_max_norm
from pinpost.llm.vectors import row_block_fraction, is_finite_vector, to_matrix
from pinpost.sources.scratch import materialize, materialize_with_cleanup

_SCORES_PER_BATCH = 2**17
_MASKED_SCORE = np.iinfo(np.int64).min
_RESULT_COLUMNS = ("anchor", "positive", "vec_id", "score")
_RESULT_SCHEMA = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)


class MiningConfig(NamedTuple):
    """Positive and negative counts, and a negative's score range in percent of its positive's."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets for the (vec_id, embedding, label) rows selected by ``is_anchor``.

    The columns are ``anchor_id``, ``positive_id``, ``rank`` (one-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Each component x is quantised to floor(scale * x),
    and a score is the inner product with the anchor. Ranking is by descending score, then ascending
    id. A positive with no negative in its score range yields no row, which is always the case when
    its own score is below zero.

    Ids are integers. A row is excluded if its id, label or vector is null, or if a component is
    null or not finite. Only vectors of equal dimension are compared. Duplicate rows each count, but
    no anchor is paired with its own id. Empty input yields no rows, and other columns are ignored.
    A vector whose norm is too large for 64-bit scores fails the job with a hint to lower the scale.
    """
    if min(config.positives, config.negatives, config.scale) < 1:
        raise ValueError(f"The counts and the scale must be positive: {config}")
    if not 0 <= config.least_percent < config.most_percent <= 100:
        raise ValueError(f"The band must lie between 0 and 100 percent: {config}")
    return materialize_with_cleanup(
        lambda: _build_triplets(vectors, is_anchor, config), "triples"
    )


def _build_triplets(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig
) -> DataFrame:
    quantised = materialize(
        _quantise_vectors(vectors, is_anchor, config.scale), "quantised"
    )
    rows = quantised.drop("is_anchor")
    anchors = quantised.filter("is_anchor").drop("is_anchor")
    anchors = materialize(anchors, "anchors")

    def search_top_k(
        queries: DataFrame, on: list[str], search, count: int
    ) -> DataFrame:
        def search_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            empty_result = np.empty((len(_RESULT_COLUMNS), 0), np.int64)
            return pa.table(
                list(np.hstack([empty_result, *search(query_block, row_block, count)])),
                _RESULT_COLUMNS,
            )

        candidates = block_nested_loop_search(
            queries, rows, on, row_block_fraction(), search_block, _RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("anchor", "positive").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= count
        )

    positives = search_top_k(
        anchors, ["length", "label"], _find_positives, config.positives
    )
    positives = positives.filter("score >= 0").selectExpr(
        "anchor",
        "rank - 1 AS positive",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positives = materialize(positives, "positives")
    anchors_with_bounds = materialize(
        anchors.join(_compute_score_bounds(positives, config), "row"), "banded"
    )

    negatives = search_top_k(
        anchors_with_bounds, ["length"], _find_negatives, config.negatives
    )
    anchor_ids = anchors.selectExpr("row AS anchor", "vec_id AS anchor_id")
    triplets = negatives.join(
        positives.join(anchor_ids, "anchor"), ["anchor", "positive"]
    )
    return triplets.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    overflow_message = format_string(
        "Vector %s is too long for 64-bit scores; lower the scale", "vec_id"
    )
    quantised = when(squared_norm < MAX_NORM**2, transform(scaled, lambda x: floor(x)))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite_vector()
    )
    return valid_vectors.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        "label",
        size("embedding").alias("length"),
        quantised.otherwise(raise_error(overflow_message)).alias("embedding"),
        is_anchor.alias("is_anchor"),
    )


def _compute_score_bounds(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute score bounds (``least``, ``most``) for each positive's negatives, by anchor row."""
    score = "CAST(positive_score AS decimal(20, 0))"
    bounds = {
        "least": expr(f"({score} * {config.least_percent} + 99) div 100"),
        "most": expr(f"({score} * {config.most_percent}) div 100"),
    }
    # Both bounds are monotonic in the positive's score, so a descending sort gives rank order.
    bound_arrays = (
        sort_array(collect_list(bound), False).alias(name)
        for name, bound in bounds.items()
    )
    return positives.groupBy(col("anchor").alias("row")).agg(*bound_arrays)


def _find_positives(
    anchors: pa.Table, rows: pa.Table, count: int
) -> Iterator[np.ndarray]:
    rows = rows.sort_by("vec_id")
    for batch, scores in _score_anchor_batches(anchors, rows):
        yield from _select_top_k(scores, batch["row"].to_numpy(), 0, rows, count)


def _find_negatives(
    anchors: pa.Table, rows: pa.Table, count: int
) -> Iterator[np.ndarray]:
    rows = rows.sort_by("vec_id")
    labels = rows["label"].to_numpy()
    for batch, scores in _score_anchor_batches(anchors, rows):
        scores[batch["label"].to_numpy()[:, None] == labels] = _MASKED_SCORE
        min_scores, max_scores = (
            batch[name].combine_chunks() for name in ("least", "most")
        )
        anchor_indices = min_scores.value_parent_indices().to_numpy()
        positive_indices = np.arange(len(anchor_indices)) - np.searchsorted(
            anchor_indices, anchor_indices
        )
        min_scores, max_scores = (
            bounds.flatten().to_numpy()[:, None] for bounds in (min_scores, max_scores)
        )
        for positive_idx in range(positive_indices.max() + 1):
            mask = positive_indices == positive_idx
            candidate_scores = scores[anchor_indices[mask]]
            candidate_scores[candidate_scores > max_scores[mask]] = _MASKED_SCORE
            anchor_row_ids = batch["row"].to_numpy()[anchor_indices[mask]]
            yield from _select_top_k(
                candidate_scores,
                anchor_row_ids,
                positive_idx,
                rows,
                count,
                min_scores[mask, 0],
            )


def _score_anchor_batches(
    anchors: pa.Table, rows: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield anchor batches and their scores against all rows, masking rows with the anchor's id."""
    if not anchors.num_rows or not rows.num_rows:
        return
    ids = rows["vec_id"].to_numpy()
    anchor_matrix = to_matrix(anchors)
    packed = PackedVectors(to_matrix(rows), compute_max_norm(anchor_matrix))
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(anchor_matrix), batch_size):
        batch = anchors.slice(start, batch_size)
        scores = packed.scores(anchor_matrix[start : start + batch_size])
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = _MASKED_SCORE
        yield batch, scores


def _select_top_k(
    scores: np.ndarray,
    anchors: np.ndarray,
    positive_idx: int,
    rows: pa.Table,
    count: int,
    min_score: np.ndarray | int = _MASKED_SCORE + 1,
) -> Iterator[np.ndarray]:
    """Yield ``_RESULT_COLUMNS`` for each anchor's highest scores, breaking ties by row order."""
    ids = rows["vec_id"].to_numpy()
    anchor_indices = np.arange(len(anchors))
    for _ in range(count):
        best_idx = scores.argmax(axis=1)
        result = np.stack(
            (
                anchors,
                np.full_like(anchors, positive_idx),
                ids[best_idx],
                scores[anchor_indices, best_idx],
            )
        )
        yield result[:, result[-1] >= min_score]
        scores[anchor_indices, best_idx] = _MASKED_SCORE
