"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets collapse into one node, so exact duplicates add no further work.
2. An LSH forest generates candidate pairs by longest common prefix.
3. Candidates are verified against their full sets, highest score first for each node. Pairs already
   in the same component are skipped, so a large cluster needs about one check per member.
4. Oversized regions are then searched for pairs that span components. Nodes that share too few
   shingles with other components to reach the threshold are excluded.

The search is probabilistic. It misses a pair at exactly the threshold with a probability of about
1 in 100,000, and more similar pairs far less often. There are no false positives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from pinpost.llm import lsh_forest, minhash
from pinpost.llm.components import connected_components, relabel, with_labels
from pinpost.llm.frames import skew_safe_join, broadcast_if_small, is_broadcastable
from pinpost.llm.lsh_forest import LshForest
from pinpost.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_QUOTA_GROWTH = 8


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (doc_id, text) row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields
    one shingle. Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent. ``component_id`` is the smallest id in the connected component, and ``kept``
    is true for the document with that id.

    Null or blank texts are never linked. Each row is evaluated on its own text, so duplicate rows
    get the same result. A null id is the smallest only if its component has no other id. Ids may be
    numbers or strings. Empty input returns no rows, and other columns are ignored.
    """
    components = _materialise_components(documents, shingle_words, percent)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    If several rows in a group share that id, as duplicate rows do, only one is kept. All rows with
    null or blank text are kept.
    """
    components = _materialise_components(documents, shingle_words, percent).filter(
        "group IS NOT NULL"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    survivor_group = F.max(when(is_canonical, col("group"))).alias("stays")
    dedup_lookup = materialize(
        components.groupBy("doc_id", "text_hash").agg(survivor_group), "verdicts"
    )
    join_condition = documents["doc_id"].eqNullSafe(dedup_lookup["doc_id"])
    join_condition &= xxhash64(documents["text"]) == dedup_lookup["text_hash"]

    singletons = documents.join(
        broadcast_if_small(dedup_lookup), join_condition, "left_anti"
    )
    survivors = documents.join(
        broadcast_if_small(dedup_lookup).filter("stays IS NOT NULL"), join_condition
    )
    survivors = survivors.select(
        dedup_lookup["stays"], struct(documents["*"]).alias("document")
    )
    return singletons.union(survivors.dropDuplicates(["stays"]).select("document.*"))


def _materialise_components(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Materialize each row's shingle count and ``component_id``; a singleton's ``group`` may be null."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            f"Can't link {shingle_words}-word shingles at {percent} percent"
        )
    texts = documents.select("doc_id", "text")
    return materialize_with_cleanup(
        lambda: _assign_component_ids(texts, shingle_words, percent), "components"
    )


def _assign_component_ids(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    forest = LshForest(percent / 100)
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    sketches = minhash.compute_sketches(
        hashed, shingle_words, forest.trees, forest.depth
    )
    sketches = materialize(sketches, "sketches")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("roots").alias("roots"),
            first("digest").alias("digest"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    labels = _link(texts, nodes, forest, shingle_words, percent)

    assignments = nodes.join(broadcast_if_small(labels), "node", "left")
    assignments = assignments.filter("label IS NOT NULL OR copies > 1")
    group = coalesce("label", "node").alias("group")
    assignments = materialize(
        assignments.select("fingerprint", "first_id", group), "classes"
    )
    component_ids = assignments.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_safe_join(
        assignments, materialize(component_ids, "firsts"), "group"
    ).drop("first_id")
    documents = sketches.select("doc_id", "text_hash", "n_shingles", "fingerprint")
    documents = skew_safe_join(
        documents, materialize(assignments, "classes"), "fingerprint", "left"
    )
    return documents.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    ).drop("fingerprint")


def _link(
    texts: DataFrame,
    nodes: DataFrame,
    forest: LshForest,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Return the component ``label`` of each ``node`` that may have a near-duplicate."""
    pairs, oversized = lsh_forest.find_candidate_pairs(nodes, forest)
    paired_nodes = pairs.select(explode(array("a", "b")).alias("node"))
    candidates = nodes.join(
        paired_nodes.union(oversized.select("node")).distinct(), "node", "left_semi"
    )
    candidates = materialize(
        candidates.select("node", "first_id", "fingerprint"), "wanted"
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates), expr("doc_id <=> first_id")
    )
    shingle_sets = minhash.build_shingle_sets(
        candidate_texts.select("node", "fingerprint", "text"), shingle_words
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["node"]), "sets")

    labels = _merge_components(
        candidates.select("node", col("node").alias("label")),
        pairs,
        shingle_sets,
        percent,
    )
    if oversized.isEmpty():
        return labels
    oversized_labels = materialize(
        labels.join(oversized.select("node").distinct(), "node"), "crowd"
    )
    linkable = _filter_linkable_sets(
        shingle_sets.join(broadcast_if_small(oversized_labels), "node"), percent
    )
    extra_pairs = lsh_forest.search_oversized_regions(
        oversized, shingle_sets.join(broadcast_if_small(linkable), "node"), forest
    )
    if extra_pairs is None or extra_pairs.isEmpty():
        return labels
    edges = materialize(_verify_pairs(extra_pairs, shingle_sets, percent), "links")
    return _united(labels, with_labels(edges, labels))


def _merge_components(
    labels: DataFrame, pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate pairs (a, b, score) and return ``labels`` with linked components merged."""
    rank = row_number().over(Window.partitionBy("a").orderBy(desc("score"), "b"))
    pending = pairs.select("a", "b", rank.alias("turn"))
    node_count, max_rank = labels.count(), 1
    while True:
        pending = materialize(
            with_labels(pending, labels).filter("label_a != label_b"), "pairs"
        )
        pending_count = pending.count()
        if not pending_count:
            return labels
        should_verify = (
            lit(True) if pending_count <= 2 * node_count else col("turn") <= max_rank
        )
        labels = _united(
            labels,
            _verify_pairs(
                pending.filter(should_verify), shingle_sets, percent, hubs="b"
            ),
        )
        if pending_count <= 2 * node_count:
            return labels
        pending = pending.filter(~should_verify).select("a", "b", "turn")
        max_rank = max_rank * _QUOTA_GROWTH


def _united(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return relabel(
        labels, connected_components(edges.selectExpr("label_a AS a", "label_b AS b"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int, hubs: str = "ab"
) -> DataFrame:
    """Filter materialized pairs by exact Jaccard similarity, salting the join keys in ``hubs``."""
    joined = pairs
    for join_key in "ba":
        lookup = shingle_sets.selectExpr(
            f"node AS {join_key}", f"shingles AS shingles_{join_key}"
        )
        if is_broadcastable(pairs):
            lookup = lookup.join(
                broadcast(pairs.select(join_key)), join_key, "left_semi"
            )
        if join_key in hubs:
            joined = skew_safe_join(joined, lookup, join_key, weigh_on=pairs)
        else:
            joined = joined.join(broadcast_if_small(lookup), join_key)
    overlap = F.size(array_intersect("shingles_a", "shingles_b")).cast("long")
    size_sum = F.size("shingles_a").cast("long") + F.size("shingles_b")
    return joined.filter((100 + percent) * overlap >= percent * size_sum).select(
        pairs.columns
    )


def _filter_linkable_sets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Materialize (node, label, size) for every set that could match a set with another label.

    Such a pair can only share shingles that occur under at least two labels. The matching set is
    also at least as large as the smallest set containing any given one of its shingles.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = shingle_sets.select(
        "node", "label", size, explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        (F.min("label") != F.max("label")).alias("shared"),
    )
    shared_shingles = materialize(
        shingle_stats.filter("shared").drop("shared"), "shared"
    )
    shared_counts = (
        skew_safe_join(postings, shared_shingles, "shingle")
        .groupBy("node", "label", "size", "smallest")
        .count()
    )
    max_overlap = F.sum("count").over(Window.partitionBy("node").orderBy("smallest"))
    max_match_size = expr(f"common * {100 + percent} div {percent} - size")
    linkable = shared_counts.withColumn("common", max_overlap).filter(
        max_match_size >= greatest("smallest", "common")
    )
    return materialize(linkable.select("node", "label", "size").distinct(), "hopeful")
