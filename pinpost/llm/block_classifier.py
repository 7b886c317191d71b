"""A small neural network that predicts log-odds for page blocks and learns pairwise weights."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from pinpost.llm.batches import sigmoid

# Named feature columns, with one value per block or per pair of linked blocks.
Features = Iterator[tuple[str, np.ndarray]]

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3_000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 1e-4
_FEATURE_CHUNK_SIZE = 32


class BlockClassifier(NamedTuple):
    """A network with one hidden layer. A constant feature replaces the bias terms."""

    first: np.ndarray
    second: np.ndarray
    ties: np.ndarray

    def odds(self, features: Features) -> np.ndarray:
        """Return each block's log-odds, processing features in chunks to limit memory use."""
        chunks = zip(
            batched(features, _FEATURE_CHUNK_SIZE),
            batched(self.first, _FEATURE_CHUNK_SIZE),
        )
        hidden = sum(
            build_feature_matrix(chunk) @ np.array(weights, np.float64)
            for chunk, weights in chunks
        )
        return np.maximum(hidden, 0) @ self.second


def build_feature_matrix(features: Features) -> np.ndarray:
    return np.array([values for _, values in features], np.float32).T


def fit_classifier(
    features: Features, labels: np.ndarray, pairwise_terms: np.ndarray | None = None
) -> BlockClassifier:
    """Fit the classifier by minimising log-loss with Adam (Kingma and Ba, 2015).

    Each block is predicted twice: independently, and with ``pairwise_terms`` from its neighbours'
    true labels. The latter is the pseudo-likelihood of the labelling (Besag, 1975), which trains
    the pairwise weights. These are clipped at zero, since a graph cut needs non-negative weights.
    """
    inputs = np.ascontiguousarray(build_feature_matrix(features))
    rng = np.random.default_rng(0)
    pairwise_terms = (
        np.zeros((len(labels), 0), np.float32)
        if pairwise_terms is None
        else pairwise_terms
    )
    input_weights = rng.normal(0, 0.1, (inputs.shape[1], _HIDDEN_UNITS)).astype(
        np.float32
    )
    model = BlockClassifier(
        input_weights,
        *(np.zeros(n, np.float32) for n in (_HIDDEN_UNITS, pairwise_terms.shape[1])),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1 if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(
            model, inputs[batch_idx], pairwise_terms[batch_idx], labels[batch_idx]
        )
        learning_rate = (
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * (1 - 0.999**step) ** 0.5
        )
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_PENALTY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
        np.maximum(model.ties, 0, out=model.ties)
    return model


def _compute_gradients(
    model: BlockClassifier,
    inputs: np.ndarray,
    pairwise_terms: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ model.first, 0)
    logits = hidden @ model.second
    pairwise_errors = (sigmoid(logits + pairwise_terms @ model.ties) - labels) / len(
        labels
    )
    errors = (sigmoid(logits) - labels) / len(labels) + pairwise_errors
    return (
        inputs.T @ (np.outer(errors, model.second) * (hidden > 0)),
        errors @ hidden,
        pairwise_errors @ pairwise_terms,
    )
