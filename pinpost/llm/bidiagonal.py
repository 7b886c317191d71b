"""Singular values and right singular vectors of a small matrix via bidiagonalisation.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The dqds
algorithm computes its singular values to high relative accuracy (Fernando and Parlett, 1994), and
a twisted factorisation at each value yields its singular vector (Dhillon and Parlett, 2004).
"""

from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Twisted factorisations may return the same vector for values with a smaller relative gap.
_MIN_GAP = 1e-7
# Replacement for a zero pivot, assuming the matrix's largest entry is about 1.
_TINY_PIVOT = 1e-120


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix, stored as its ``diagonal`` and superdiagonal (``above``)."""

    diagonal: np.ndarray
    above: np.ndarray

    def singular_values(self) -> np.ndarray:
        """Return all singular values in descending order, each to high relative accuracy."""
        eigenvalues = []
        pending_blocks = [((self.diagonal**2).tolist(), (self.above**2).tolist(), 0.0)]
        while pending_blocks:
            q, e, total_shift = pending_blocks.pop()
            if e:
                pending_blocks += _iterate_until_split(q, e, total_shift)
            else:
                eigenvalues.append(total_shift + q[0])
        return np.sqrt(sorted(eigenvalues, reverse=True))

    def right_vectors(self, values: np.ndarray) -> np.ndarray:
        """Return the unit right singular vectors for the given singular values, as columns.

        B'B shifted by the squared value is factorised top-down and bottom-up. The twist index is
        the row with the smallest twisted pivot, and the vector is solved outwards from that row.
        """
        size, eigenvalues = len(self.diagonal), values**2
        q = self.diagonal**2
        e = self.above**2
        off_diagonal = self.diagonal[:-1] * self.above
        forward, backward = np.zeros((2, size, len(values)))
        lower, upper = np.zeros((2, size - 1, len(values)))
        forward[0], backward[-1] = -eigenvalues, q[-1] - eigenvalues
        for row in range(size - 1):
            pivot = _clamp_pivots(q[row] + forward[row])
            lower[row], forward[row + 1] = (
                off_diagonal[row] / pivot,
                forward[row] / pivot * e[row] - eigenvalues,
            )
        for row in reversed(range(size - 1)):
            pivot = _clamp_pivots(e[row] + backward[row + 1])
            upper[row], backward[row] = (
                off_diagonal[row] / pivot,
                backward[row + 1] / pivot * q[row] - eigenvalues,
            )

        twist_indices = np.abs(forward + backward + eigenvalues).argmin(axis=0)
        vectors = (np.arange(size)[:, None] == twist_indices).astype(np.float64)
        for row in reversed(range(size - 1)):
            vectors[row] -= (row < twist_indices) * lower[row] * vectors[row + 1]
        for row in range(size - 1):
            vectors[row + 1] -= (row >= twist_indices) * upper[row] * vectors[row]
        return vectors / np.linalg.norm(vectors, axis=0)


def bidiagonalise(matrix: np.ndarray) -> tuple[Bidiagonal, np.ndarray]:
    """Return B and V such that ``matrix`` = U B V'. Requires at least as many rows as columns."""
    work = matrix.astype(np.float64)
    basis = np.eye(matrix.shape[1])
    for k in range(matrix.shape[1]):
        left = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(2 * left, left @ work[k:, k:])
        right = _householder_vector(work[k, k + 1 :])
        for submatrix in (work[k:, k + 1 :], basis[:, k + 1 :]):
            submatrix -= np.outer(submatrix @ right, 2 * right)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy()), basis


def principal_directions(
    matrix: np.ndarray, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return singular values above ``rtol`` times the largest, descending, with vectors as columns.

    Each pass takes one value from any cluster too tight to resolve its vectors. The next pass uses
    the orthogonal complement of the vectors so far, so even repeated values get orthogonal vectors.
    """
    scale = (
        np.linalg.norm(matrix / (max_abs := np.abs(matrix).max() or 1.0)) * max_abs
        or 1.0
    )
    values = np.empty(0)
    directions = np.empty((matrix.shape[1], 0))
    complement = np.eye(matrix.shape[1])
    while complement.shape[1]:
        bidiagonal, basis = bidiagonalise(matrix / scale @ complement)
        new_values, vectors = _find_separated_singular_pairs(
            bidiagonal, values.max(initial=0), rtol
        )
        if not len(new_values):
            break
        rotated = complement @ basis @ np.linalg.qr(vectors, mode="complete").Q
        values = np.append(values, new_values)
        directions = np.hstack((directions, rotated[:, : len(new_values)]))
        complement = rotated[:, len(new_values) :]
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, directions[:, order]


def _find_separated_singular_pairs(
    matrix: Bidiagonal, max_value: float, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's well-separated singular values above the tolerance, and their vectors."""
    size = len(matrix.diagonal)
    offsets = [0, *(np.flatnonzero(np.abs(matrix.above) <= EPSILON) + 1), size]
    spans = list(zip(offsets, offsets[1:]))
    blocks = [
        Bidiagonal(matrix.diagonal[a:b], matrix.above[a : b - 1]) for a, b in spans
    ]
    spectra = [block.singular_values() for block in blocks]
    threshold = rtol * max(max_value, *(values[0] for values in spectra))

    selected_values, vectors = [], []
    for (start, end), block, values in zip(spans, blocks, spectra):
        is_separated = np.append(True, values[1:] < values[:-1] * (1 - _MIN_GAP))
        selected_values.append(values[is_separated & (values > threshold)])
        vectors.append(
            np.pad(
                block.right_vectors(selected_values[-1]), ((start, size - end), (0, 0))
            )
        )
    return np.concatenate(selected_values), np.hstack(vectors)


def _iterate_until_split(
    q: list[float], e: list[float], total_shift: float
) -> list[tuple[list[float], list[float], float]]:
    """Apply dqds steps until an off-diagonal entry is negligible, then split into two blocks there.

    A step's minimum pivot is an upper bound on the smallest eigenvalue, as is a failed shift.
    Each shift is a fraction of that bound, and the fraction increases while steps succeed.
    """
    bound, fraction = None, 0.5
    while True:
        for i in reversed(range(len(e))):
            if e[i] <= EPSILON**2 * (total_shift + (q[-1] if i == len(e) - 1 else 0.0)):
                return [
                    (q[: i + 1], e[:i], total_shift),
                    (q[i + 1 :], e[i + 1 :], total_shift),
                ]
        shift = fraction * bound if bound and bound > EPSILON * total_shift else 0.0
        if step_result := _dqds_step(q, e, shift):
            q, e, min_pivot = step_result
            bound = min_pivot if bound is None else min(min_pivot, bound - shift)
            total_shift = total_shift + shift
            fraction = min(0.999, (1 + fraction) / 2)
        else:
            bound, fraction = shift, 0.5


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Return the shifted qd arrays and the minimum pivot, or None if a pivot is negative."""
    next_q, next_e = [], []
    pivot = min_pivot = q[0] - shift
    for q_value, e_value in zip(q[1:], e):
        if pivot < 0:
            return None
        next_q.append(total := pivot + e_value)
        next_e.append(q_value * (e_value / total))
        pivot = q_value * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*next_q, pivot], next_e, min_pivot)


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that zeroes ``vector[1:]``, or zeros if already zero."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _clamp_pivots(pivots: np.ndarray) -> np.ndarray:
    return np.where(np.abs(pivots) < _TINY_PIVOT, -_TINY_PIVOT, pivots)
