"""Search the posting lists probed by each query, using exact cosine similarity.

Both inputs have columns (row, vec_id, embedding, lists). Posting lists are numerous and mostly
short, so adjacent lists share a bucket (the ``shelf`` column). A query is shuffled to a bucket
once, regardless of how many of that bucket's lists it probes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, sort_array

from pinpost.llm.batches import find_run_offsets, slice_batches
from pinpost.llm.frames import block_nested_loop_search
from pinpost.llm.vectors import row_block_fraction, to_matrix

_SHELF_VECTORS = 4096
_COSINE_BATCH_SIZE = 2**20
_PROBE_BATCH_SIZE = 2**14
# Matrix product rounding depends on position, so scores this close are recomputed pair by pair.
_SCORE_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Scale the vectors by powers of two so squares cannot overflow; cosines are unchanged."""
    matrix = to_matrix(rows).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def search_posting_lists(
    postings: DataFrame, probes: DataFrame, k: int, avg_list_length: float
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours within the posting lists it probes."""
    lists_per_bucket = math.ceil(_SHELF_VECTORS / avg_list_length)

    def group_probes_by_bucket(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "lists", _PROBE_BATCH_SIZE):
            list_ids = batch["lists"].flatten()
            row_indices = batch["lists"].value_parent_indices().to_numpy()
            bucket_ids = list_ids.to_numpy() // lists_per_bucket
            offsets = np.union1d(
                find_run_offsets(row_indices), find_run_offsets(bucket_ids)
            )
            bucketed = batch.drop_columns("lists").take(row_indices[offsets[:-1]])
            bucketed = bucketed.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids)
            )
            yield bucketed.append_column("shelf", pa.array(bucket_ids[offsets[:-1]]))

    queries = probes.select(
        "row", "vec_id", "embedding", sort_array("lists").alias("lists")
    )
    schema = f"{queries.drop('lists').schema.toDDL()}, lists array<int>, shelf int"
    exploded_df = postings.select(
        "row", "vec_id", "embedding", explode("lists").alias("list")
    )
    matches = block_nested_loop_search(
        queries.mapInArrow(group_probes_by_bucket, schema),
        exploded_df.withColumn(
            "shelf", expr(f"CAST(list div {lists_per_bucket} AS int)")
        ),
        ["shelf"],
        row_block_fraction(),
        lambda query_block, posting_block: _search_bucket(
            query_block, posting_block, k
        ),
        _MATCH_SCHEMA,
    )
    deduplicated_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_bucket(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not postings.num_rows:
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    postings = _drop_excess_duplicates(postings, k)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    query_matrix = to_scaled_matrix(queries)
    posting_matrix = to_scaled_matrix(postings)
    # An id can appear more than once, as replicas or duplicate rows.
    top_n = min(len(vec_ids), k * np.unique_counts(vec_ids).counts.max())

    query_idx, posting_idx = np.hstack(
        [np.empty((2, 0), np.intp), *_iter_top_k_candidates(queries, postings, top_n)]
    )
    scores = np.empty(len(posting_idx))
    step = max(1, _COSINE_BATCH_SIZE // posting_matrix.shape[1])
    for chunk in (
        slice(start, start + step) for start in range(0, len(posting_idx), step)
    ):
        a = query_matrix[query_idx[chunk]]
        b = posting_matrix[posting_idx[chunk]]
        scores[chunk] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    order = np.lexsort((vec_ids[posting_idx], -scores, query_idx))
    top_idx = order[_positions_within_runs(query_idx[order]) < top_n]
    columns = {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[posting_idx],
        "score": scores,
    }
    return pa.table(columns).take(top_idx)


def _iter_top_k_candidates(
    queries: pa.Table, postings: pa.Table, top_n: int
) -> Iterator[np.ndarray]:
    """Yield (query, posting) row indices for vectors in each query's running top ``top_n``."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    query_matrix = l2_normalise(to_scaled_matrix(queries))
    posting_matrix = l2_normalise(to_scaled_matrix(postings))
    list_ids = postings["list"].to_numpy()
    probes = queries["lists"].combine_chunks()
    pairs = np.stack((probes.flatten(), probes.value_parent_indices()))
    probed_lists, row_indices = pairs[:, np.argsort(pairs[0])]

    top_scores = np.full((len(query_matrix), top_n), -2.0)
    run_offsets = find_run_offsets(probed_lists)
    for run_start, run_end in zip(run_offsets, run_offsets[1:]):
        start, end = np.searchsorted(
            list_ids, (probed_lists[run_start], probed_lists[run_start] + 1)
        )
        step = max(1, _COSINE_BATCH_SIZE // (end - start + top_n))
        for query_idx in (
            row_indices[i : min(i + step, run_end)]
            for i in range(run_start, run_end, step)
        ):
            cosines = query_matrix[query_idx] @ posting_matrix[start:end].T
            cosines[query_ids[query_idx, None] == vec_ids[start:end]] = -np.inf
            top_scores[query_idx] = np.partition(
                np.hstack((top_scores[query_idx], cosines)), -top_n
            )[:, -top_n:]
            rows, columns = np.nonzero(
                cosines > top_scores[query_idx, :1] - _SCORE_TOLERANCE
            )
            yield np.stack((query_idx[rows], start + columns))


def _drop_excess_duplicates(postings: pa.Table, k: int) -> pa.Table:
    """Sort postings by list, keeping the lowest k + 1 ids among a list's identical vectors.

    Higher ids can never appear in the results.
    """
    matrix = np.ascontiguousarray(to_matrix(postings))
    vector_codes = np.unique_inverse(
        matrix.view(f"V{matrix[0].nbytes}").ravel()
    ).inverse_indices
    group_ids = (
        postings["list"].to_numpy().astype(np.int64) * len(matrix) + vector_codes
    )
    keys = np.stack((group_ids, postings["vec_id"].to_numpy()), axis=1)
    distinct_idx = np.unique(keys, axis=0, return_index=True)[1]
    return postings.take(
        distinct_idx[_positions_within_runs(group_ids[distinct_idx]) <= k]
    )


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values)) - np.searchsorted(values, values)
