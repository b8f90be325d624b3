"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory.

The matrix is brought to tridiagonal form by Householder reflections.  Counts of
eigenvalues below a value (Sturm sequences) then bisect for the wanted ones,
and inverse iteration finds their vectors.  Only as many vectors are computed
as asked for.
"""

from __future__ import annotations

import numpy as np

# eigenvalues closer than this share of the matrix norm belong to one cluster, whose vectors are made orthogonal
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q with ``matrix = Q T Q'``."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if np.linalg.norm(v[1:]) <= EPS * length * 1e-3 or length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        # both sides of the reflection at once: a - v w' - w v'
        w = 2 * (a[k + 1:, k + 1:] @ v)
        w -= v * (v @ w)
        a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def counts_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each value, how many eigenvalues of the tridiagonal matrix are smaller."""
    least = max(np.abs(beside).max(initial=0) * EPS**2, np.finfo(float).tiny / EPS)
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - at - e * (e / pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected to the last bits."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = (diagonal - around).min(), (diagonal + around).max()
    room = EPS * len(diagonal) * max(abs(low), abs(high), np.finfo(float).tiny)
    low, high = np.full(count, low - room), np.full(count, high + room)
    wanted = len(diagonal) - 1 - np.arange(count)
    for _ in range(1100):
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = counts_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return low + (high - low) / 2


def leading_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one per column, of falling eigenvalues."""
    size = len(diagonal)
    dense = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = max(np.abs(dense).sum(axis=0).max(), np.finfo(float).tiny)
    random = np.random.default_rng(5)
    vectors = np.zeros((size, len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        cluster = vectors[:, first:k]
        # rounding errors of its own keep each system from being exactly singular
        shifted = dense - np.eye(size) * value + np.diag(random.uniform(1, 3, size) * EPS * norm)
        v = random.standard_normal(size)
        for _ in range(6):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v - cluster @ (cluster.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return vectors


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns."""
    count = min(count, len(matrix))
    if not count or not np.any(matrix):
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_values(diagonal, beside, count)
    return values, q @ leading_vectors(diagonal, beside, values)
