"""SetSketch (Ertl 2021): a compact sketch that supports HyperLogLog-style merging and MinHash-style comparison."""

import math
from dataclasses import dataclass

import numpy as np

from quotewell.llm.arrays import segment_ids, salted_hash

_MAX_REGISTER_VALUE = 2**16 - 1
_ESTIMATE_STEPS = 20
_MAX_POINTS_AT_ONCE = 64


@dataclass(frozen=True)
class SetSketch:
    """A sketch in which each register stores `floor(1 - log(x, base))`, where x is its minimum point.

    A base near 1 makes register collisions between unrelated sets rare, so bands of registers can be
    used as LSH buckets. With the defaults, 16 bits cover cardinalities from 1 to 10**20.
    """

    n_registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers for each set of 64-bit hashes concatenated in `elements`.

        Each element samples increasing points with exponential spacing and assigns each to a random register.
        Sampling stops once its points exceed all minima of its set, so most elements of a large set need only one.
        """
        minima = np.full((len(sizes), self.n_registers), np.inf)
        row_indices = segment_ids(sizes)
        last_points = np.zeros(len(elements))
        n_sampled = 0
        while elements.size:
            n_points = min(n_sampled // 2 + 1, _MAX_POINTS_AT_ONCE)
            hashes = salted_hash(
                elements, np.arange(n_sampled, n_sampled + n_points)[:, None]
            )
            points = np.log(((hashes >> 16).view(np.int64) + 0.5) * 2.0**-48) / (
                -self.rate * self.n_registers
            )
            points[0] += last_points
            for i in range(1, n_points):
                points[i] += points[i - 1]
            flat_indices = row_indices * self.n_registers + (
                (hashes.view(np.int64) & 0xFFFF) * self.n_registers >> 16
            )
            np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[row_indices])
            elements = elements[active]
            row_indices = row_indices[active]
            last_points = points[-1][active]
            n_sampled = n_sampled + n_points
        return np.clip(
            np.floor(1 - np.log(minima) / math.log(self.base)), 0, _MAX_REGISTER_VALUE
        ).astype("<u2")

    @staticmethod
    def union(registers: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(registers, other)

    def band_width(self, similarity: float, false_negative_rate: float) -> int:
        """Return the largest LSH band width that meets `false_negative_rate` at this similarity, or 1 if none does."""
        widths = range(1, self.n_registers + 1)
        return max(
            (
                w
                for w in widths
                if (1 - similarity**w) ** (self.n_registers // w) <= false_negative_rate
            ),
            default=1,
        )


class JointLikelihood:
    """Likelihood of each pair of sketches as a function of Jaccard similarity, given both set cardinalities.

    It depends on how many registers of the first sketch are greater than, less than and equal to the second's.
    """

    def __init__(
        self,
        sketch: SetSketch,
        registers: np.ndarray,
        other: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._base = sketch.base
        self._shares = sizes / sizes.sum(axis=0)
        self._counts = np.stack(
            [
                (registers > other).sum(axis=1),
                (registers < other).sum(axis=1),
                (registers == other).sum(axis=1),
            ]
        )
        self._highest = sizes.min(axis=0) / sizes.max(axis=0)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = np.maximum(
            self._shares - self._shares[::-1] * similarity, 0
        )
        p_greater = -np.log1p(
            -exclusive_fractions * (self._base - 1) / self._base
        ) / math.log(self._base)
        probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
        return (self._counts * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        similarity = self._highest / 2
        step = self._highest / 4
        for _ in range(_ESTIMATE_STEPS):
            is_increasing = self.log_at(similarity + step / 1000) > self.log_at(
                similarity - step / 1000
            )
            similarity = similarity + np.where(is_increasing, step, -step)
            step = step / 2
        return similarity

    def may_reach(self, similarity: float, false_negative_rate: float) -> np.ndarray:
        """Return False for pairs a likelihood-ratio test puts below `similarity`, within `false_negative_rate`."""
        estimate = self.estimate()
        return (estimate >= similarity) | (
            self.log_at(similarity) - self.log_at(estimate)
            >= math.log(false_negative_rate)
        )
