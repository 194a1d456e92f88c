"""Eigendecompositions that take in one vector at a time.

A ``Spectrum`` holds the scatter matrix of the vectors seen so far as eigenvalues
and eigenvectors.  A new vector changes it by a rank-one matrix, so the new
eigenvalues are the roots of a secular equation between the old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` as the nearest pole of each and the distance from it.

    ``poles`` rise strictly and ``weights`` are positive, so one root lies between
    each two poles and the last within ``sum(weights)`` above the last pole.
    """
    count = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = ends - poles
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(1)
    # Distances are kept from the pole nearer to the root, where they have all their digits.
    upper = (middle < 0) & (np.arange(count) < count - 1)
    origin = np.arange(count) + upper
    away = poles - poles[origin][:, None]
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, np.where(middle < 0, gaps, gaps / 2))
    low = np.where(~upper & (middle < 0), gaps / 2, low)
    first, second = np.where(upper, -gaps, 0.0), np.where(upper, 0.0, gaps)
    left = np.tri(count, dtype=bool)
    at = (low + high) / 2
    for _ in range(60):
        apart = away - at[:, None]
        terms = weights / apart
        value = 1 + terms.sum(1)
        open_ = np.abs(value) > 4 * _EPS * (1 + np.abs(terms).sum(1))
        if not open_.any():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slopes = terms / apart
        below = np.where(left, slopes, 0.0).sum(1)
        above = slopes.sum(1) - below
        # Solved instead: a rational function with the two poles around the root and the same slopes.
        d1, d2 = first - at, second - at
        a = (d1 + d2) * value - d1 * d2 * (below + above)
        b = d1 * d2 * value
        c = value - d1 * below - d2 * above
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            # No pole follows the last root.
            step[-1] = d1[-1] + d1[-1] ** 2 * below[-1] / (value[-1] - d1[-1] * below[-1])
        aim = at + step
        aim = np.where((aim > low) & (aim < high), aim, (low + high) / 2)
        at = np.where(open_, aim, at)
    return origin, at


@dataclass
class Spectrum:
    """``count`` vectors with their exact ``sums`` and ``vectors @ diag(values) @ vectors.T`` as scatter about the mean."""

    count: int
    sums: np.ndarray  # int64
    values: np.ndarray  # rising
    vectors: np.ndarray  # in columns

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        """Take in an integer vector that occurs ``times`` times."""
        if self.count:
            # Exact as long as count * vector fits 64 bits; the division comes last.
            off = (self.count * vector - self.sums) / self.count
            self.update(off, self.count * times / (self.count + times))
        self.count += times
        self.sums = self.sums + times * vector

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one of its eigenvectors at a time."""
        if self.count and other.count:
            off = other.sums / other.count - self.sums / self.count
            self.update(off, self.count * other.count / (self.count + other.count))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector, value)
        self.count += other.count
        self.sums = self.sums + other.sums

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight * outer(vector, vector)`` to the scatter."""
        z = self.vectors.T @ vector
        size = np.abs(self.values).max() + weight * (z @ z)
        if size == 0:
            return
        near = 8 * _EPS * size
        # Deflation, first kind: of equal eigenvalues, all but one are turned out of the vector's way.
        starts = np.append(np.flatnonzero(np.append(True, np.diff(self.values) > near)), len(z))
        for group in np.flatnonzero(np.diff(starts) > 1):
            start, end = starts[group], starts[group + 1]
            length = np.linalg.norm(z[start:end])
            if length > 0:
                mirror = z[start:end].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                own = self.vectors[:, start:end]
                own -= 2 * np.outer(own @ mirror, mirror)
                z[start:end] = 0
                z[end - 1] = self.vectors[:, end - 1] @ vector
        # Second kind: directions that the vector hardly has stay as they are.
        live = np.flatnonzero(weight * np.abs(z) * np.linalg.norm(z) > near)
        if not len(live):
            return
        poles, part = self.values[live], z[live]
        origin, at = secular_roots(poles, weight * part * part)
        apart = poles[:, None] - poles[origin] - at  # pole in rows, root in columns
        # The vector for which these roots are exact; with it the eigenvectors are orthogonal (Gu and Eisenstat).
        differences = poles[:, None] - poles
        np.fill_diagonal(differences, 1.0)
        ratios = -apart / differences
        exact = np.sqrt(np.abs(np.prod(ratios, axis=1)))
        turned = np.copysign(exact, part)[:, None] / apart
        turned /= np.linalg.norm(turned, axis=0)
        self.values[live] = poles[origin] + at
        self.vectors[:, live] = self.vectors[:, live] @ turned
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]
