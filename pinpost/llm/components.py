"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from pinpost.llm.frames import skew_safe_join
from pinpost.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` of the integer edges (a, b) to a ``label``: its component's representative.

    Each round contracts every node into the lowest-hashed node in its neighbourhood, shrinking the
    graph by a constant factor. Once at most ``edges_per_task`` edges remain, one task labels them.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_local_components, "node long, label long"
            ),
            "labels",
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a"))
        .otherwise(col("b"))
        .alias("first"),
    )
    representative = min_by("first", xxhash64("first", lit(seed)))
    labels = materialize(
        endpoints.groupBy("node").agg(representative.alias("label")), "moves"
    )
    contracted = with_labels(edges, labels).selectExpr("label_a AS a", "label_b AS b")
    return relabel(labels, connected_components(contracted, edges_per_task, seed + 1))


def with_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_a`` and ``label_b`` to pairs (a, b) from a materialized (node, label) table."""
    for endpoint in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            labels.selectExpr(f"node AS {endpoint}", f"label AS label_{endpoint}"),
            endpoint,
        )
    return pairs


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap ``labels`` through a (node, label) ``mapping``, leaving unmatched labels unchanged."""
    joined = skew_safe_join(
        labels, mapping.selectExpr("node AS label", "label AS merged"), "label", "left"
    )
    return materialize(
        joined.selectExpr("node", "coalesce(merged, label) AS label"), "labels"
    )


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack((batch["a"], batch["b"])) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_idx = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoint_idx = endpoint_idx.reshape(2, -1)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoint_idx])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    yield pa.record_batch({"node": nodes, "label": nodes[parents]})
