"""A neural network that predicts a masked word from its left and right context.

The output layer has two softmax heads: one over a few word classes and one over a few latent
states. Each word's count is split across the states, and its probability given a class and a state
is its fraction of their count (Saul and Pereira, 1997). Every word's probability therefore depends
on the context, at a cost independent of the vocabulary size.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pinpost.llm.batches import lengths_to_offsets

NUM_CLASSES = 32
NUM_STATES = 16
CONTEXT_RADIUS = 2
WORDS_PER_STEP = 1024

_INPUT_VOCAB_SIZE = 2048
_PADDING_ID = _INPUT_VOCAB_SIZE + NUM_CLASSES
_EMBEDDING_DIM = 12
_HIDDEN_DIM = 32
# Dense parameters, updated on every step. Per-word state shares follow them in the weight vector.
_DENSE_SHAPES = (
    (_PADDING_ID + 1, _EMBEDDING_DIM),
    (2 * CONTEXT_RADIUS * _EMBEDDING_DIM, _HIDDEN_DIM),
    (_HIDDEN_DIM,),
    (_HIDDEN_DIM, NUM_CLASSES + NUM_STATES),
    (NUM_CLASSES + NUM_STATES,),
)
_DENSE_BOUNDS = lengths_to_offsets([np.prod(shape) for shape in _DENSE_SHAPES])
# The per-occurrence step size for a word's shares is this rate / sqrt(word count), up to a cap.
_SHARE_LEARNING_RATE = 4.0
_MAX_STEP_SIZE = 0.2
_MIN_SHARE = 0.002
_INITIAL_CONTRAST = 60
_STEPS_PER_RECOUNT = 128


class Vocabulary(NamedTuple):
    """Top word hashes by descending count. The other arrays add a final out-of-vocabulary entry."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    @classmethod
    def of_counts(cls, words: np.ndarray, counts: np.ndarray, oov_count: float) -> Self:
        """Bin words into equal-frequency classes, so the most frequent words each get their own."""
        classes = (
            lengths_to_offsets(counts)[:-1] * (NUM_CLASSES - 1) // max(1, counts.sum())
        )
        return cls(
            words,
            np.append(counts, float(oov_count)),
            np.append(classes, NUM_CLASSES - 1),
        )

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(
            pa.array(hashes.view(np.int64)), value_set=pa.array(self.words)
        )
        return indices.fill_null(len(self.words)).to_numpy()

    def class_counts(self) -> np.ndarray:
        return np.bincount(self.classes, self.counts)

    def neighbours(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's context ids within its document. Rare words map to their class id."""
        input_ids = _INPUT_VOCAB_SIZE + self.classes
        num_common = min(_INPUT_VOCAB_SIZE, len(self.words))
        input_ids[:num_common] = np.arange(num_common)
        padded = np.insert(
            input_ids.astype(np.int16)[ranks],
            np.repeat(offsets, CONTEXT_RADIUS),
            _PADDING_ID,
        )
        is_word = padded != _PADDING_ID
        context = [
            np.roll(padded, shift)[is_word]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if shift
        ]
        return np.stack(context, axis=1)


class _ForwardPass(NamedTuple):
    """Forward pass results. Probabilities have one column per example.

    ``chances`` holds the softmax outputs, and ``joint`` the unnormalised joint probability of each
    state and the target word.
    """

    classes: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    chances: np.ndarray
    joint: np.ndarray


class WindowNetwork:
    """Embedding, hidden and output layers plus per-word ``shares``, all views into ``weights``."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.vocabulary = vocabulary
        self.weights = weights.copy()
        self._dense, shares = np.split(self.weights, _DENSE_BOUNDS[-1:])
        flat_layers = np.split(self._dense, _DENSE_BOUNDS[1:-1])
        self.layers = [
            layer.reshape(shape) for layer, shape in zip(flat_layers, _DENSE_SHAPES)
        ]
        self.shares = shares.reshape(-1, NUM_STATES)

        in_class_probs = (
            vocabulary.counts / vocabulary.class_counts()[vocabulary.classes]
        )
        self._within = in_class_probs.astype(weights.dtype)
        self._log_within = np.log(in_class_probs)
        self._moves = (
            (_SHARE_LEARNING_RATE / vocabulary.counts**0.5)
            .clip(0, _MAX_STEP_SIZE)
            .astype("f4")
        )
        class_mask = vocabulary.classes[:_INPUT_VOCAB_SIZE, None] == np.arange(
            NUM_CLASSES
        )
        self._common = class_mask * self._within[:_INPUT_VOCAB_SIZE, None]
        self._squares = np.ones_like(self._dense)
        self._steps = 0
        self._recount()

    @classmethod
    def untrained(cls, vocabulary: Vocabulary) -> Self:
        """Initialise small random weights and uniform shares, which predict unigram frequencies."""
        dense = np.random.default_rng(0).normal(0, 0.1, _DENSE_BOUNDS[-1])
        shares = np.full(len(vocabulary.counts) * NUM_STATES, 1 / NUM_STATES)
        network = cls(vocabulary, np.concatenate((dense, shares), dtype=np.float32))
        # An empty class starts with a bias so low that its probability stays negligible.
        counts = vocabulary.class_counts()
        network.layers[-1][:NUM_CLASSES] = np.log(counts / counts.sum() + 1e-30)
        # Make the states context-dependent from the start so they can separate words immediately.
        network.layers[-2][:, NUM_CLASSES:] *= _INITIAL_CONTRAST
        return network

    def log_probabilities(
        self, context_ids: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        log_probs = self._log_within.take(ranks)
        for batch in (
            slice(start, start + WORDS_PER_STEP)
            for start in range(0, len(ranks), WORDS_PER_STEP)
        ):
            forward = self._forward(context_ids[batch], ranks[batch])
            class_probs = (
                forward.chances[forward.classes, np.arange(len(forward.classes))]
                + 1e-30
            )
            log_probs[batch] += np.log(class_probs * forward.joint.sum(axis=0))
        return log_probs

    def learn(
        self, context_ids: np.ndarray, ranks: np.ndarray, learning_rate: float
    ) -> None:
        """Run one AdaGrad step on the layers and one stochastic EM step on these words' shares."""
        gradients, posteriors = self.slopes(context_ids, ranks)
        self._squares += gradients**2
        self._dense -= learning_rate * gradients / np.sqrt(self._squares)
        shares = self.shares.take(ranks, axis=0)
        shares += ((posteriors + _MIN_SHARE - shares.T) * self._moves.take(ranks)).T
        self.shares[ranks] = shares
        self._steps += 1
        self._recount(self._steps % _STEPS_PER_RECOUNT == 0)

    def slopes(
        self, context_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the layers' cross-entropy gradients and each example's posterior over states."""
        embeddings, hidden_weights, _, output_weights, _ = self.layers
        context_ids = context_ids.astype(np.intp)
        forward = self._forward(context_ids, ranks)
        logit_grads = forward.chances
        posteriors = forward.joint / forward.joint.sum(axis=0)
        logit_grads[NUM_CLASSES:] -= posteriors
        logit_grads[forward.classes, np.arange(len(ranks))] -= 1
        hidden_grads = (logit_grads.T @ output_weights.T) * (forward.hidden > 0)
        embedding_grads = np.zeros_like(embeddings)
        input_grads = hidden_grads @ hidden_weights.T
        _scatter_add_rows(
            embedding_grads,
            context_ids.ravel(),
            input_grads.reshape(-1, _EMBEDDING_DIM),
        )
        gradients = (
            embedding_grads,
            forward.inputs.T @ hidden_grads,
            np.ones_like(posteriors[0]) @ hidden_grads,
            forward.hidden.T @ logit_grads.T,
            logit_grads.sum(axis=1),
        )
        return np.concatenate(gradients, axis=None), posteriors

    def _recount(self, refresh_rare: bool = True) -> None:
        """Recompute per-class share totals. Rare-word totals change slowly and may be stale."""
        if refresh_rare:
            class_offsets = np.searchsorted(
                self.vocabulary.classes, np.arange(NUM_CLASSES + 1)
            )
            spans = pairwise(class_offsets.clip(_INPUT_VOCAB_SIZE))
            self._of_rare = np.stack(
                [self._within[a:b] @ self.shares[a:b] for a, b in spans], 1
            )
        self._class_shares = (
            self._of_rare + self.shares[:_INPUT_VOCAB_SIZE].T @ self._common
        )

    def _forward(self, context_ids: np.ndarray, ranks: np.ndarray) -> _ForwardPass:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self.layers
        )
        inputs = embeddings.take(context_ids, axis=0).reshape(len(context_ids), -1)
        hidden = inputs @ hidden_weights
        hidden += hidden_bias
        hidden *= hidden > 0
        outputs = output_weights.T @ hidden.T
        outputs += output_bias[:, None]
        for head in (outputs[:NUM_CLASSES], outputs[NUM_CLASSES:]):
            head -= head.max(axis=0)
            # Clip to avoid subnormal floats, which would slow down all subsequent arithmetic.
            np.exp(head.clip(-30, 0, out=head), out=head)
            head /= head.sum(axis=0)
        classes = self.vocabulary.classes.take(ranks)
        joint = outputs[NUM_CLASSES:] / self._class_shares.take(classes, axis=1)
        joint *= self.shares.take(ranks, axis=0).T
        return _ForwardPass(classes, inputs, hidden, outputs, joint)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the given rows of ``table`` in place.

    ``np.add.at`` is fast only in one dimension, so a complex view updates two columns per call.
    """
    complex_dtype = np.result_type(table, np.complex64)
    for column, updates in zip(
        table.view(complex_dtype).T, values.view(complex_dtype).T
    ):
        np.add.at(column, row_indices, updates)
