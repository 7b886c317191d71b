import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pinpost.llm import likelihood
from pinpost.llm.batches import hash_words
from pinpost.llm.window_network import NUM_CLASSES, WindowNetwork
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, words

WORDS = words(0, 60)


def generate_sentence(seed, length=200):
    """Sample words from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(60)]
    for _ in range(length - 1):
        word_ids.append((7 * word_ids[-1] + rng.choice((1, 2))) % 60)
    return [WORDS[i] for i in word_ids]


CORPUS = [" ".join(generate_sentence(seed)) for seed in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*CORPUS, None, "", "Rare rare rarer"]
    return likelihood.train(
        make_documents(spark, enumerate(texts)), head_words=55, epochs=2
    )


def scores(spark, model, texts):
    return (
        likelihood.score(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    sentence = generate_sentence(-1, 2_000)
    texts = [
        sentence,
        random.Random(0).sample(sentence, len(sentence)),
        words(1, 2_000),
    ]
    results = scores(spark, model, map(" ".join, texts))
    natural, shuffled, out_of_vocab = (row.perplexity for row in results)
    assert natural < 2 and min(shuffled, out_of_vocab) > len(WORDS)


def test_word_counts_match_corpus_and_probabilities_sum_to_one(spark, model):
    counts = Counter(" ".join(CORPUS).split()) + Counter(rare=2, rarer=1)
    assert sorted(row["count"] for row in model.counts.collect()) == sorted(
        counts.values()
    )
    # Single-word texts have only boundary padding as context, so they share one distribution.
    word_scores = scores(spark, model, [*counts, "unseen"])
    assert sum(math.exp(row.log_likelihood) for row in word_scores) == pytest.approx(
        1, abs=1e-4
    )


def test_context_is_bidirectional_and_stays_within_document(model):
    def compute_log_probs(*texts):
        hashes, bounds = hash_words(pa.array([" ".join(text) for text in texts]))
        ranks = model.vocabulary.ranks(hashes)
        network = WindowNetwork(*model[:2])
        return network.log_probabilities(
            model.vocabulary.neighbours(ranks, bounds), ranks
        )

    sentence = generate_sentence(1, 9)
    changed = ~np.isclose(
        compute_log_probs(sentence),
        compute_log_probs([*sentence[:4], "unseen", *sentence[5:]]),
    )
    assert changed.tolist() == [False] * 2 + [True] * 5 + [False] * 2
    assert np.allclose(
        compute_log_probs(sentence, [], sentence),
        np.tile(compute_log_probs(sentence), 2),
        atol=1e-4,
    )


def test_scores_match_reference_forward_pass(spark, model):
    network, (head, head_counts, classes) = WindowNetwork(*model[:2]), model.vocabulary
    embeddings, w1, b1, w2, b2 = network.layers
    text = " ".join([*generate_sentence(3, 40), "rare", "unseen", *WORDS])
    hashes = hash_words(pa.array([text]))[0].view(np.int64)
    counts = dict(model.counts.collect())
    ranks = [[*head, word_hash].index(word_hash) for word_hash in hashes]
    inputs = [-1, -1, *(rank if rank < len(head) else -2 for rank in ranks), -1, -1]
    counts_by_state = head_counts[:, None] * network.shares

    def softmax(logits):
        exp_logits = np.exp(np.maximum(logits - logits.max(), -30))
        return exp_logits / exp_logits.sum()

    total = 0.0
    for i, (word_hash, rank) in enumerate(zip(hashes, ranks)):
        window = np.concatenate(
            [embeddings[inputs[i + offset]] for offset in (4, 3, 1, 0)]
        )
        logits = np.maximum(window.astype(float) @ w1 + b1, 0) @ w2 + b2
        prob_given_state = counts_by_state[rank] / counts_by_state[
            classes == classes[rank]
        ].sum(axis=0)
        total += math.log(softmax(logits[:NUM_CLASSES])[classes[rank]])
        total += math.log(softmax(logits[NUM_CLASSES:]) @ prob_given_state)
        if rank == len(head):
            total += math.log((counts.get(word_hash, 0) + 0.5) / model.tail_total)
    assert scores(spark, model, [text])[0].log_likelihood == pytest.approx(total, 1e-4)


def test_gradient_matches_finite_differences(model):
    hashes, bounds = hash_words(pa.array([" ".join(WORDS)]))
    ranks = model.vocabulary.ranks(hashes)
    examples = model.vocabulary.neighbours(ranks, bounds), ranks
    shares = WindowNetwork(*model[:2]).shares
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(0, 0.3, (2, model.weights.size - shares.size))

    def perturb_network(step):
        return WindowNetwork(
            model.vocabulary, np.append(weights + step * direction, shares)
        )

    gradient, _ = perturb_network(0).slopes(*examples)
    before, after = (
        perturb_network(step).log_probabilities(*examples).sum()
        for step in (-1e-6, 1e-6)
    )
    assert gradient @ direction == pytest.approx((before - after) / 2e-6, 1e-4)


def test_context_predicts_word_within_class(spark):
    vocabulary = words(1, 600)

    def generate_cyclic_text(seed):
        start = random.Random(seed).randrange(600)
        return " ".join(vocabulary[(start + i) % 600] for i in range(300))

    cyclic_model = likelihood.train(
        make_documents(spark, enumerate(map(generate_cyclic_text, range(2_000)))),
        epochs=2,
    )
    # Each class has about 19 words, so predicting only the class gives a perplexity of ~19 at best.
    assert scores(spark, cyclic_model, [generate_cyclic_text(-1)])[0].perplexity < 3


def test_word_hashes_match_only_for_equal_words():
    tokens = [
        "a",
        "b",
        "é",
        "\0",
        "a\0",
        *("x" * size + end for size in range(1, 45) for end in "yz"),
    ]
    texts = [" ".join(tokens), None, "\t\r\n".join(tokens[5:]).upper(), "a"]
    hashes, bounds = hash_words(pa.array(texts))
    assert (
        bounds.tolist() == np.cumsum([0, len(tokens), 0, len(tokens) - 5, 1]).tolist()
    )
    assert len(set(hashes[: len(tokens)])) == len(tokens)
    assert hashes[len(tokens) :].tolist() == [*hashes[5 : len(tokens)], hashes[0]]


def test_scores_edge_case_texts_and_duplicate_rows(spark, model):
    long_text = " ".join(generate_sentence(2, 100_000))
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, long_text), (9, long_text), (None, "rare")]
    results = (
        likelihood.score(make_documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in results] == [1, 0, 0, 0, 1, 5, 3, 100_000, 100_000]
    assert [tuple(row[2:]) for row in results[1:4]] == [(0.0, None)] * 3
    assert results[-1].log_likelihood == pytest.approx(results[-2].log_likelihood)


def test_empty_model_returns_finite_scores(spark):
    empty_model = likelihood.train(make_documents(spark, []))
    assert scores(spark, empty_model, []) == []
    assert math.isfinite(scores(spark, empty_model, ["some words"])[0].log_likelihood)
