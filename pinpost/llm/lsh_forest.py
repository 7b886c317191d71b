"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures by a different sequence of digits. Signatures that share a tree's
leading digits (its root) form a region, i.e. an LSH bucket. The number of trees is chosen so that
two sets at the similarity threshold almost certainly collide in at least one of them.

``find_candidate_pairs`` splits each oversized region digit by digit until its parts are small, and
pairs neighbours by longest common prefix. A node in a split region is therefore not compared with
every node that shares its root. ``search_oversized_regions`` revisits these nodes at the root level
and searches the nodes they are not yet connected to. It runs several extra hashing rounds with a
prefix length adapted to the region: the more similar its members, the longer the prefixes, and the
more rounds are needed to keep the recall guarantee (Ahle, Aumüller and Pagh, 2017).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pinpost.llm import minhash
from pinpost.llm.batches import lengths_to_offsets, find_run_offsets
from pinpost.llm.frames import (
    skew_safe_join,
    broadcast_if_small,
    block_nested_loop_search,
)
from pinpost.sources.scratch import materialize, get_shuffle_partitions

REGION_SIZE = 8

# False negative probabilities for two sets at the threshold: they share no root, the
# oversized-region search misses them in one region, or the digest filter rejects them.
MISS_PROBABILITY = 6e-6
REGION_MISS_PROBABILITY = 0.02
DIGEST_MISS_PROBABILITY = 1e-6
# The first pass emits only likely pairs from an oversized region. The second pass revisits the rest.
_OVERSIZED_MISS_PROBABILITY = 0.1

# Target probability that two sets at the threshold share a given root.
_ROOT_COLLISION_PROBABILITY = 0.3
_MAX_ROOT_LENGTH = 8
_CHUNK_ROWS = 100_000

# The oversized-region search sizes its blocks by the average rows per task, within these bounds.
_BLOCK_ROWS = (128, 8192)
_PREFIX_DIGITS = np.arange(minhash.WORD_DIGITS + 1)
_SAMPLED_PAIRS = 64
# Cost of sorting one member, relative to one digest comparison.
_SORT_COST = 0.3
_PAIRS_PER_BATCH = 2**14
_PAIR_SCHEMA = "a long, b long, score long"


class LshForest(NamedTuple):
    """LSH forest parameters for a minimum Jaccard ``similarity``."""

    similarity: float

    @property
    def depth(self) -> int:
        """Number of signature digits in a root."""
        ideal_depth = (
            math.log(_ROOT_COLLISION_PROBABILITY, self.similarity)
            if self.similarity < 1
            else _MAX_ROOT_LENGTH
        )
        return min(max(1, round(ideal_depth)), _MAX_ROOT_LENGTH)

    @property
    def trees(self) -> int:
        tree_miss_prob = 1 - self.similarity**self.depth
        return (
            math.ceil(math.log(MISS_PROBABILITY, tree_miss_prob))
            if tree_miss_prob
            else 1
        )


class DescentResult(NamedTuple):
    """Materialized ``pairs`` (a, b, score), and ``crowded`` (node, region) for oversized regions.

    Two sets in a small region form a pair unless their digests rule out a match. ``score`` is the
    number of matching digits. An ``a`` appears in a few pairs per tree, whereas ``b`` may be skewed.
    """

    pairs: DataFrame
    crowded: DataFrame


class _RegionMembers(NamedTuple):
    node: np.ndarray
    label: np.ndarray
    size: np.ndarray
    parity: np.ndarray
    digest: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        scalar_columns = (rows[name].to_numpy() for name in cls._fields[:3])
        return cls(
            *scalar_columns,
            *(minhash.to_uint64_matrix(rows, name) for name in cls._fields[3:]),
        )


class RegionSearch:
    """Finds candidate pairs within a region. Every row must have a long digest."""

    def __init__(self, similarity: float):
        self._similarity = similarity
        num_digits = minhash.LONG_DIGEST_DIGITS
        self._least = minhash.least_agreement(
            num_digits, similarity, DIGEST_MISS_PROBABILITY
        )
        # For each prefix length, find the fewest rounds in which a pair at the threshold likely collides.
        round_counts = np.unique(np.geomspace(1, 2**24, 200).round())
        collision_probs = (np.arange(num_digits + 1) / num_digits) ** _PREFIX_DIGITS[
            :, None
        ]
        match_pmf = minhash.match_count_pmf(num_digits, similarity)
        miss_probs = np.array(
            [(1 - collision_probs) ** count @ match_pmf for count in round_counts]
        )
        self._orders = np.where(
            miss_probs <= REGION_MISS_PROBABILITY, round_counts[:, None], np.inf
        ).min(axis=0)

    def pairs(self, query_rows: pa.Table, member_rows: pa.Table) -> pa.Table:
        """Return pairs with different labels that pass the parity and digest filters."""
        results = [np.empty((3, 0), np.int64)]
        if query_rows.num_rows and member_rows.num_rows:
            queries = _RegionMembers.of(query_rows)
            members = _RegionMembers.of(member_rows)
            main_label = query_rows["main"][0].as_py()
            for a, b in self.neighbours(
                queries.digest, members.digest, abs(query_rows["region"][0].as_py())
            ):
                # A pair of query nodes appears in both directions, so keep only one.
                is_canonical = (members.label[b] == main_label) | (
                    queries.node[a] < members.node[b]
                )
                a, b = (
                    idx[is_canonical & (queries.label[a] != members.label[b])]
                    for idx in (a, b)
                )
                hamming = np.bitwise_count(queries.parity[a] ^ members.parity[b]).sum(
                    axis=1, dtype=int
                )
                size_sum = queries.size[a] + members.size[b]
                a, b = (
                    idx[(size_sum - hamming) / (size_sum + hamming) >= self._similarity]
                    for idx in (a, b)
                )
                scores = minhash.count_matching_digits(
                    queries.digest[a], members.digest[b]
                )
                pairs = np.stack((members.node[b], queries.node[a], scores))
                results.append(pairs[:, scores >= self._least])
        return pa.table(list(np.hstack(results)), ["a", "b", "score"])

    def neighbours(
        self, left: np.ndarray, right: np.ndarray, seed: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of digests that share a prefix of digits sampled anew in each round.

        The cheapest prefix length is chosen from collision rates estimated on a sample of pairs.
        """
        rng = np.random.default_rng(seed)
        sizes = (len(left), len(right))
        sample = (
            digests[rng.integers(len(digests), size=_SAMPLED_PAIRS)]
            for digests in (left, right)
        )
        match_rates = (
            minhash.count_matching_digits(*sample) / minhash.LONG_DIGEST_DIGITS
        )
        expected_collisions = math.prod(sizes) * (
            match_rates ** _PREFIX_DIGITS[:, None]
        ).mean(axis=1)
        prefix_length = (
            self._orders * (_SORT_COST * sum(sizes) + expected_collisions)
        ).argmin()
        for _ in range(int(self._orders[prefix_length])):
            positions = rng.integers(
                minhash.LONG_DIGEST_DIGITS, size=prefix_length, dtype=np.uint64
            )
            yield from _iter_matching_indices(
                _pack_prefixes(left, positions), _pack_prefixes(right, positions)
            )


def find_candidate_pairs(nodes: DataFrame, forest: LshForest) -> DescentResult:
    """Find candidate pairs among materialized sketches, each identified by a ``node`` id."""
    # Most regions are singletons, so drop them before joining the digests.
    memberships = nodes.select("node", posexplode("roots").alias("tree", "region"))
    regions = memberships.groupBy("region").count().filter("count > 1")
    regions = regions.select("region", (col("count") > REGION_SIZE).alias("is_crowded"))
    collisions = materialize(
        skew_safe_join(memberships, materialize(regions, "regions"), "region"),
        "entries",
    )
    entries = collisions.join(nodes.select("node", "digest"), "node")

    # Extend each path with digest digits that are not part of its root.
    word_index = (col("tree") * forest.depth / minhash.WORD_DIGITS + 2).cast(
        "int"
    ) % F.size("digest")
    entries = entries.withColumn(
        "path", when(col("is_crowded"), get("digest", word_index))
    )
    sort_keys = ["region", "path", when(col("is_crowded"), xxhash64("region", "node"))]
    entries = (
        entries.drop("tree")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    pairs = entries.mapInArrow(partial(_generate_candidate_pairs, forest), _PAIR_SCHEMA)
    return DescentResult(
        _each_once(pairs), collisions.filter("is_crowded").select("node", "region")
    )


def search_oversized_regions(
    crowded: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame | None:
    """Materialize cross-label candidate pairs, or return None if no ``crowded`` region mixes labels.

    ``shingle_sets`` holds each ``node`` to search, with its ``label``, ``size`` and ``shingles``.
    """
    members = materialize(minhash.with_long_digest(shingle_sets), "digests")
    entries = crowded.join(broadcast_if_small(members), "node")
    regions = (
        entries.groupBy("region", "label")
        .count()
        .groupBy("region")
        .agg(
            max_by("label", struct("count", "label")).alias("main"),
            when(F.count("*") > 1, F.sum("count")).alias("contested"),
        )
    )
    regions = materialize(regions.dropna(), "regions")
    (total_rows,) = regions.agg(F.sum("contested")).first()
    if not total_rows:
        return None

    # Every pair has a node outside its region's most common label, so only those nodes need to query.
    entries = skew_safe_join(entries, regions.drop("contested"), "region").withColumn(
        "row", col("node")
    )
    block_size = int(
        np.clip(
            total_rows // get_shuffle_partitions(shingle_sets.sparkSession),
            *_BLOCK_ROWS,
        )
    )
    queries = entries.filter("label != main")
    search = RegionSearch(forest.similarity)
    pairs = block_nested_loop_search(
        queries,
        entries,
        ["region"],
        lit(1 / block_size),
        lambda a, b: search.pairs(a, b),
        _PAIR_SCHEMA,
    )
    return _each_once(pairs)


def _each_once(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    deduplicated = grouped.agg(F.max("a").alias("a"), F.max("score").alias("score"))
    return materialize(
        deduplicated.selectExpr("a", "IF(a = low, high, low) AS b", "score"), "pairs"
    )


def _pack_prefixes(digests: np.ndarray, positions: np.ndarray) -> np.ndarray:
    word_indices, digit_offsets = np.divmod(positions, minhash.WORD_DIGITS)
    values = (
        digests[:, word_indices] >> digit_offsets * minhash.DIGIT_BITS
        & 2**minhash.DIGIT_BITS - 1
    )
    return (
        values << np.arange(len(positions), dtype=np.uint64) * minhash.DIGIT_BITS
    ).sum(axis=1)


def _iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (left, right) index pairs with equal values, in batches of bounded size."""
    order = np.argsort(right)
    starts, ends = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    offsets = lengths_to_offsets(ends - starts)
    for batch_start in range(0, offsets[-1], _PAIRS_PER_BATCH):
        pair_indices = np.arange(
            batch_start, min(batch_start + _PAIRS_PER_BATCH, offsets[-1])
        )
        left_indices = np.searchsorted(offsets, pair_indices, "right") - 1
        yield left_indices, order[
            starts[left_indices] + pair_indices - offsets[left_indices]
        ]


def _generate_candidate_pairs(
    forest: LshForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_min_score = partial(
        minhash.least_agreement, minhash.DIGEST_DIGITS, forest.similarity
    )
    for entries in _iter_overlapping_chunks(batches):
        min_scores = np.where(
            entries["is_crowded"],
            get_min_score(_OVERSIZED_MISS_PROBABILITY),
            get_min_score(DIGEST_MISS_PROBABILITY),
        )
        nodes = entries["node"].to_numpy()
        region_offsets = find_run_offsets(entries["region"].to_numpy())
        paths = entries["path"].fill_null(0).to_numpy().view(np.uint64)
        digests = minhash.to_uint64_matrix(entries, "digest")
        for a, b in (
            *find_prefix_neighbours(region_offsets, paths),
            _pair_with_representatives(region_offsets, digests),
        ):
            scores = minhash.count_matching_digits(digests[a], digests[b])
            is_candidate = (scores >= min_scores[a]) & (a != b)
            yield pa.record_batch(
                {
                    "a": nodes[a[is_candidate]],
                    "b": nodes[b[is_candidate]],
                    "score": scores[is_candidate],
                }
            )


def _iter_overlapping_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted entries in bounded chunks that overlap to keep small regions intact."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield (chunk := pa.concat_batches(buffer))
            buffer = [chunk[-REGION_SIZE:]]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def find_prefix_neighbours(
    region_offsets: np.ndarray, paths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of neighbouring sorted entries, given their region offsets and paths.

    Each entry's prefix is extended until at most ``REGION_SIZE`` entries share it, and the entry is
    paired with those. It is also paired with the adjacent entries, which share its longest prefixes
    even if it is alone in its leaf.
    """
    # For each adjacent pair: 0 if the roots differ, otherwise 1 plus the common prefix length.
    adjacent_depths = np.ones(len(paths) - 1, np.int8)
    for shift in range(0, 64, minhash.DIGIT_BITS):
        adjacent_depths += (paths[1:] ^ paths[:-1]) >> np.uint64(shift) == 0
    adjacent_depths[region_offsets[1:-1] - 1] = 0

    leaf_depths = np.ones(len(paths), np.int8)
    for depth in range(1, minhash.WORD_DIGITS + 2):
        sizes = np.diff(
            np.flatnonzero(np.concatenate(([True], adjacent_depths < depth, [True])))
        )
        leaf_depths += np.repeat(sizes > REGION_SIZE, sizes)

    common_depths = adjacent_depths
    for step in range(1, min(REGION_SIZE, len(paths))):
        match_indices = np.flatnonzero(
            common_depths >= (leaf_depths[step:] if step > 1 else 1)
        )
        yield np.stack((match_indices + step, match_indices))
        common_depths = np.minimum(common_depths[:-1], adjacent_depths[step:])


def _pair_with_representatives(
    region_offsets: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    """Pair each member of an oversized region with the member whose digits are most common there.

    Near-duplicates are closer to their original than to each other, so this connects most groups
    in one pass.
    """
    pairs = [np.empty((2, 0), np.int64)]
    for region in np.flatnonzero(np.diff(region_offsets) > REGION_SIZE):
        members = np.arange(region_offsets[region], region_offsets[region + 1])
        bins = digests[members].view(np.uint8) + 256 * np.arange(
            digests[0].nbytes, dtype=np.int32
        )
        representative = members[np.bincount(bins.ravel())[bins].sum(axis=1).argmax()]
        pairs.append(np.stack((members, np.full_like(members, representative))))
    return np.hstack(pairs)
