"""Leading eigenpairs of a symmetric matrix by contour integration.

The spectrum is cut into intervals.  The number of eigenvalues above a cut is the number of
positive pivots after moving the matrix by it (its inertia), so each interval's count is known
before anything is solved.  Inside an interval, a quadrature of complex shifted solves round
its ends keeps only the wanted eigenvectors of a random block; a small Rayleigh-Ritz problem
gives the pairs, and the block is filtered again until they are exact and complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Points on the half circle round an interval, eigenvalues in one, and filter passes.
POINTS, IN_INTERVAL, PASSES = 8, 8, 40
#: Largest residual of a pair, and narrowest interval, as shares of the spectrum's width.
EXACT, NARROW = 1e-13, 1e-9


def above(matrix: np.ndarray, cut: float) -> int:
    """Number of eigenvalues above ``cut``: the positive pivots of the moved matrix.

    Pivots are single entries, or blocks of two with one eigenvalue of each sign."""
    rest = matrix - cut * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        i, (r, s) = int(size.diagonal().argmax()), np.unravel_index(size.argmax(), size.shape)
        if size[r, s] == 0:
            break
        pivot = [i] if size[i, i] >= 0.64 * size[r, s] else [r, s]
        positive += rest[i, i] > 0 if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def _intervals(matrix: np.ndarray, low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the highest down, with their counts, until they hold ``wanted`` eigenvalues."""
    width, found = high - low, 0
    waiting = [(low, high, above(matrix, low), 0)]
    while waiting and found < wanted:
        low, high, over_low, over_high = waiting.pop()
        inside = over_low - over_high
        if inside > IN_INTERVAL and high - low > NARROW * width:
            # The cut lies where a band around it is free of eigenvalues, if there is such a place.
            for share in (0.5, 0.42, 0.58, 0.34, 0.66, 0.5):
                cut, band = low + share * (high - low), 0.01 * (high - low)
                over = above(matrix, cut)
                if above(matrix, cut - band) == above(matrix, cut + band):
                    break
            waiting += [(low, cut, over_low, over), (cut, high, over, over_high)]
        elif inside:
            found += inside
            yield low, high, inside


def _pairs_inside(matrix: np.ndarray, low: float, high: float, count: int,
                  width: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between ``low`` and ``high``, rising."""
    size = len(matrix)
    block = np.random.default_rng(size).normal(size=(size, min(size, 2 * count + 6)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    circle = (high - low) / 2 * np.exp(0.5j * np.pi * (1 - nodes))
    centre = (high + low) / 2
    for _ in range(PASSES):
        filtered = sum(weight * (step * np.linalg.solve((centre + step) * np.eye(size) - matrix, block)).real
                       for weight, step in zip(weights, circle)) / 2
        basis, _ = np.linalg.qr(filtered)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ small
        inside = (values > low) & (values <= high)
        wrong = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0)
        if inside.sum() == count and wrong.max() <= EXACT * width * size:
            return values[inside], block[:, inside]
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, {inside.sum()} found")


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive.  A smaller matrix gives all of its pairs."""
    if not len(matrix) or not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    reach = np.abs(matrix).sum(axis=1).max() * 1.01 + np.finfo(float).tiny
    found = [_pairs_inside(matrix, *interval, 2 * reach)
             for interval in _intervals(matrix, -reach, reach, min(count, len(matrix)))]
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([x for _, x in found], axis=1)
    best = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, best]
    return values[best], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(best))])
