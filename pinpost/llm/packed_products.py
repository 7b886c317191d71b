"""Compute several exact integer inner products per multiplication using Kronecker substitution."""

import numpy as np

# Inner products of vectors with a norm below this fit in a signed 64-bit integer.
MAX_NORM = 2.0**31

_WORD_BITS = 64


class PackedVectors:
    """Candidate vectors with biased components packed into separate bit fields of 64-bit words.

    Each word holds the same component of ``fields`` candidates, so multiplying it by an anchor's
    component updates all of their inner products at once. Intermediate results may overflow a word
    or borrow across fields, but every step is linear, so only the final scores must fit their
    fields. The Cauchy-Schwarz inequality bounds those scores for anchors whose norm is at most
    ``anchor_norm``.
    """

    def __init__(self, candidates: np.ndarray, anchor_norm: float):
        self._count = len(candidates)
        self._reach = int(anchor_norm * compute_max_norm(candidates) * (1 + 1e-9)) + 1
        self._bias = -int(candidates.min(initial=0))
        field_bits = max(
            2 * self._reach, int(candidates.max(initial=0)) + self._bias
        ).bit_length()
        if field_bits > _WORD_BITS:
            raise ValueError("The inner products of these vectors don't fit 64 bits")
        self.fields = _WORD_BITS // field_bits
        self._mask = np.uint64(2**field_bits - 1)
        self._shifts = np.arange(self.fields, dtype=np.uint64)[:, None] * np.uint64(
            field_bits
        )

        word_count = -(-self._count // self.fields)
        biased = np.zeros((self.fields * word_count, candidates.shape[1]), np.uint64)
        biased[: self._count] = candidates + self._bias
        field_values = biased.reshape(self.fields, word_count, candidates.shape[1])
        self._words = np.bitwise_or.reduce(field_values << self._shifts[:, :, None])

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per candidate."""
        multipliers = anchors.astype(np.uint64)
        packed_sums = np.einsum("ad,wd->aw", multipliers, self._words)
        # Remove the bias term from each field and add an offset that keeps every score non-negative.
        offsets = np.uint64(self._reach) - np.uint64(self._bias) * multipliers.sum(
            axis=1
        )
        packed_sums += (offsets * (np.uint64(1) << self._shifts).sum())[:, None]
        fields = packed_sums[:, None, :] >> self._shifts
        fields &= self._mask
        fields -= np.uint64(self._reach)
        return fields.view(np.int64).reshape(len(anchors), -1)[:, : self._count]


def compute_max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0))
