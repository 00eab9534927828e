"""Largest eigenpairs of a covariance matrix by contour integration.

The FEAST method (Polizzi, "Density-matrix-based algorithm for solving eigenvalue
problems", 2009): solving with the matrix shifted to points of a circle in the complex
plane, and summing the solutions by quadrature, projects any block of vectors onto the
eigenvectors whose eigenvalues lie inside the circle.  Rayleigh-Ritz extracts them from
that block.  The number to find is known beforehand from the inertia of the matrix
shifted to the ends of the interval, so none is missed.

Eigenvalues may differ by many orders of magnitude, so they are sought in intervals
whose ends differ by a factor of 8 at most and lie in gaps of the spectrum.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of the circle.
POINTS = 8
#: Ratio of an interval's ends, and relative distance that eigenvalues should keep from them.
RATIO, GAP = 8.0, 1e-3
SEED = 11


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix.

    A pivot too small to divide by stands for a shift that hits an eigenvalue of a
    leading block; it is moved off zero by a rounding error's worth.
    """
    a = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * (np.abs(matrix).max() + abs(shift)) or 1.0
    positive = 0
    for k in range(len(a)):
        pivot = a[k, k] if abs(a[k, k]) > least else -least
        positive += pivot > 0
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :]) / pivot
    return positive


def lower_end(matrix: np.ndarray, high: float, count: int) -> float:
    """Where an interval below ``high`` ends: with ``count`` eigenvalues above, if ``RATIO`` allows, and in a gap."""
    low = high / RATIO
    if count_above(matrix, low) >= count:
        none = high
        for _ in range(12):
            middle = (low + none) / 2
            low, none = (middle, none) if count_above(matrix, middle) >= count else (low, middle)
    for step in range(50):
        end = low * (1 - 2 * GAP) ** step
        if count_above(matrix, end * (1 - GAP)) == count_above(matrix, end * (1 + GAP)):
            return end
    return low


def filtered(matrix: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """``block`` projected onto the eigenvectors of the interval by quadrature around it."""
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    out = np.zeros_like(block)
    for node, weight in zip(nodes, weights):
        turn = radius * np.exp(0.5j * np.pi * (1 + node))
        solved = np.linalg.solve((centre + turn) * np.eye(len(matrix)) - matrix, block.astype(complex))
        out += weight / 2 * (turn * solved).real
    return out


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, worst = len(matrix), np.inf
    block = np.random.default_rng(SEED).normal(size=(size, min(size, count + count // 2 + 4)))
    for _ in range(100):
        basis = np.linalg.qr(filtered(matrix, block, low, high))[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        found = (values > low) & (values <= high)
        if found.sum() == count:
            error = np.linalg.norm(matrix @ block - block * values, axis=0)[found].max()
            # Done once rounding errors are all that is left.
            if error < 1e-12 * size * high and error >= worst / 2:
                return block[:, found]
            worst = error
    raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues between {low} and {high}")


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` of the largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues.  Those that rounding errors
    hide, relative to the largest, are left out.
    """
    size, scale = len(matrix), float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((size, 0))
    matrix = matrix / scale
    high = float(np.abs(matrix).sum(1).max()) * (1 + 1e-6)
    least, above, parts = size * np.finfo(float).eps * high, 0, []
    while above < min(count, size) and high > least:
        low = max(lower_end(matrix, high, count), least)
        now = count_above(matrix, low)
        if now > above:
            parts.append(inside(matrix, low, high, now - above))
        high, above = low, now
    basis = np.linalg.qr(np.concatenate(parts, 1))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count] * scale, (basis @ turned)[:, ::-1][:, :count]
