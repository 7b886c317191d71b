"""Score texts by masked pseudo-likelihood (Salazar et al., 2020).

A small network predicts a masked word from its left and right context. Words too rare to learn (the
tail) are predicted as a single class, whose probability is divided among them according to their
exact corpus counts. A text's score is the sum of these conditional log-probabilities over all its
words.

Each task trains a replica of the network on its own partition, and the replicas are averaged after
each round. Only the network and the most frequent words (the head) are broadcast. Counts for all
other words stay in a DataFrame that is joined to the texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from pinpost.llm.batches import SharedBroadcast, slice_batches, hash_words
from pinpost.llm.frames import skew_safe_join, sum_vectors, vector_to_batch
from pinpost.llm.window_network import WORDS_PER_STEP, Vocabulary, WindowNetwork
from pinpost.sources.scratch import materialize
from pinpost.sources.sizes import estimate_size_bytes

HEAD_WORDS = 2**17
ROUNDS = 3

_LEARNING_RATE = 0.1
_SMOOTHING = 0.5
_COUNT_BUFFER_SIZE = 4_000_000
# Averaging dilutes each replica's updates, so train only as many replicas as the data size requires.
_BYTES_PER_REPLICA = 256 * 2**20


class MaskedModel(NamedTuple):
    """A trained model. ``counts`` holds every hashed ``word`` in the corpus and its ``count``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame
    tail_total: float


def train(
    documents: DataFrame,
    head_words: int = HEAD_WORDS,
    rounds: int = ROUNDS,
    epochs: int = 1,
) -> MaskedModel:
    """Count all words in ``text`` and train on them, using one shard of the texts per round.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased. Null texts have no words.
    """
    texts_df = documents.select("text")
    partial_counts_df = texts_df.mapInArrow(_count_words, "word long, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    head_table = counts_df.orderBy(desc("count"), "word").limit(head_words).toArrow()
    head_counts = head_table["count"].to_numpy()
    total_count, distinct_count = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    # Reserve one smoothing pseudo-count in the tail for unseen words.
    tail_total = (
        total_count
        - head_counts.sum()
        + _SMOOTHING * (distinct_count - len(head_counts) + 1)
    )

    vocabulary = Vocabulary.of_counts(
        head_table["word"].to_numpy(), head_counts, tail_total
    )
    weights = WindowNetwork.untrained(vocabulary).weights

    spark = documents.sparkSession
    max_replicas = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(texts_df) // _BYTES_PER_REPLICA,
    )
    for round_index in range(rounds * epochs):
        shard_df = texts_df.filter(
            pmod(xxhash64("text"), lit(rounds)) == round_index % rounds
        )
        shard_df = shard_df.coalesce(
            min(max_replicas, shard_df.rdd.getNumPartitions() or 1)
        )
        with SharedBroadcast(spark, (vocabulary, weights)) as broadcast_model:
            train_partition = partial(
                _train_replica,
                broadcast_model,
                _LEARNING_RATE / (1 + round_index / rounds),
            )
            deltas_df = shard_df.mapInArrow(train_partition, "vector binary")
            update = sum_vectors(deltas_df, len(weights) + 1, np.float32)
        update /= max(1, update[-1])
        weights += update[:-1]
    return MaskedModel(vocabulary, weights, counts_df, float(tail_total))


def score(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` per (doc_id, text) row.

    Logarithms are natural, and a lower pseudo-perplexity means a more typical text. Texts that are
    null or have no words get a log-likelihood of 0 and a null perplexity. Unseen words get a small
    share of the tail probability. Ids of any type, null ids and duplicate rows are preserved. Empty
    input returns no rows, and other columns are ignored.
    """
    broadcast_model = SharedBroadcast(
        documents.sparkSession, (model.vocabulary, model.weights)
    )
    texts_df = documents.select("doc_id", "text")
    schema = f"{texts_df.drop('text').schema.toDDL()}, n_tokens long, head double, tail array<long>"
    scored_df = texts_df.mapInArrow(partial(_score_head_words, broadcast_model), schema)
    scored_df = materialize(
        scored_df.withColumn("row", monotonically_increasing_id()), "scores"
    )

    tail_words_df = scored_df.select("row", explode("tail").alias("word"))
    tail_words_df = skew_safe_join(tail_words_df, model.counts, "word", "left")
    word_prob = (coalesce("count", lit(0)) + _SMOOTHING) / model.tail_total
    tail_scores_df = tail_words_df.groupBy("row").agg(
        F.sum(log(word_prob)).alias("rest")
    )
    log_likelihood = col("head") + coalesce("rest", lit(0.0))
    return (
        scored_df.drop("tail")
        .join(tail_scores_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(try_divide(-log_likelihood, col("n_tokens"))).alias("perplexity"),
        )
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    buffer = []
    for batch in slice_batches(batches, "text"):
        buffer.append(hash_words(batch["text"])[0])
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _train_replica(
    model: SharedBroadcast, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one pass over a partition; yield the weight delta times the token count, then that count."""
    vocabulary, weights = model.value
    network = WindowNetwork(vocabulary, weights)
    num_tokens = 0
    for batch in slice_batches(batches, "text"):
        hashes, offsets = hash_words(batch["text"])
        ranks = vocabulary.ranks(hashes)
        contexts = vocabulary.neighbours(ranks, offsets)
        shuffled_indices = np.random.default_rng(num_tokens).permutation(len(ranks))
        for start in range(0, len(shuffled_indices), WORDS_PER_STEP):
            minibatch = shuffled_indices[start : start + WORDS_PER_STEP]
            network.learn(contexts.take(minibatch, axis=0), ranks[minibatch], rate)
        num_tokens += len(ranks)
    yield vector_to_batch(
        np.append(network.weights - weights, 1.0) * num_tokens, np.float32
    )


def _score_head_words(
    model: SharedBroadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``tail`` words and its log-likelihood excluding their within-tail terms."""
    vocabulary, weights = model.value
    network = WindowNetwork(vocabulary, weights)
    for batch in slice_batches(batches, "text"):
        hashes, offsets = hash_words(batch["text"])
        ranks = vocabulary.ranks(hashes)
        lengths = np.diff(offsets)
        log_probs = network.log_probabilities(
            vocabulary.neighbours(ranks, offsets), ranks
        )
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        head_scores = np.bincount(doc_indices, log_probs, len(lengths))
        tail_indices = np.flatnonzero(ranks == len(vocabulary.words))
        tail_words = pa.ListArray.from_arrays(
            np.searchsorted(tail_indices, offsets), hashes[tail_indices].view(np.int64)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "head": head_scores.astype(np.float64),
        }
        yield pa.record_batch({**columns, "tail": tail_words})
