"""Estimate labeler reliability from agreement between labelers, without ground truth.

This is the Dawid and Skene (1979) model with one parameter per labeler: each span has a latent
class, and a labeler's reliability is the probability that its vote matches that class. Expectation-
maximisation fits the reliabilities to vote pattern counts, and the number of patterns doesn't grow
with the corpus. Abstentions carry no information, so a labeler that never overlaps with another
keeps its prior reliability.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from pinpost.llm.batches import sigmoid

AGAINST, ABSTAIN, FOR = _VOTES = "-0+"

# The prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabelModel(NamedTuple):
    """The estimated fraction of each labeler's votes that are correct."""

    reliabilities: np.ndarray

    def vote_odds(self) -> np.ndarray:
        """Return the weight that each labeler's vote adds to or subtracts from a span's log-odds."""
        return np.log(self.reliabilities / (1 - self.reliabilities))

    def posteriors(self, patterns: Sequence[str]) -> np.ndarray:
        """Return the posterior probability that a span is PII for each vote pattern."""
        return sigmoid(
            _build_vote_matrix(patterns, len(self.reliabilities)) @ self.vote_odds()
        )


def fit_label_model(pattern_counts: Mapping[str, int], num_labelers: int) -> LabelModel:
    """Fit the maximum a posteriori model from the number of spans with each vote pattern."""
    patterns = sorted(pattern_counts)
    votes = _build_vote_matrix(patterns, num_labelers)
    span_counts = np.array([pattern_counts[p] for p in patterns])
    model = LabelModel(np.full(num_labelers, _PRIOR_RELIABILITY))
    for _ in range(_MAX_ITERATIONS):
        posteriors = sigmoid(votes @ model.vote_odds())
        correct_votes = (span_counts * posteriors) @ (votes > 0) + (
            span_counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = span_counts @ (votes != 0) + _PRIOR_VOTES
        prev_model = model
        model = LabelModel(
            (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / total_votes
        )
        if np.abs(model.reliabilities - prev_model.reliabilities).max() < _TOLERANCE:
            break
    return model


def _build_vote_matrix(patterns: Sequence[str], num_labelers: int) -> np.ndarray:
    votes = [_VOTES.index(vote) - 1 for pattern in patterns for vote in pattern]
    return np.array(votes).reshape(-1, num_labelers)
