"""SetSketch (Ertl, VLDB 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates exponentially spaced points, each assigned to a random register. A register stores its
minimum point, quantized to a power of ``BASE``.
"""

from collections.abc import Sequence

import numpy as np

from tenderlake.llm.hashing import GOLDEN_GAMMA, mix64

# With these parameters, two-byte registers support cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")


def sketch_sets(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set gives all zeros."""
    minima = np.full((len(sets), n_registers), np.inf)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        random_bits = mix64(elements + (draws * GOLDEN_GAMMA)[:, None])
        uniform = ((random_bits >> 16).view(np.int64) + 1) / 2.0**48
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (RATE * n_registers)
        registers = ((random_bits & 0xFFFF).view(np.int64) * n_registers) >> 16
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        # An element's points only increase, so drop it once it can no longer lower any minimum in its set.
        active_idx = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        last_points = points[-1, active_idx]
        n_drawn += len(draws)
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


class JointEstimate:
    """Vectorized Jaccard similarity likelihood for pairs of sketches of non-empty sets with known cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ) -> None:
        self._counts = [
            compare(first, second).sum(axis=1)
            for compare in (np.greater, np.less, np.equal)
        ]
        self._first_share = first_size / (first_size + second_size)
        self._greatest = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._first_share, 1 - self._first_share
        diff_fractions = (u - v * similarity, v - u * similarity)
        p_greater, p_less = (
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
            for fraction in diff_fractions
        )
        probabilities = (p_greater, p_less, 1 - p_greater - p_less)
        return sum(
            count * np.log(np.maximum(p, 1e-300))
            for count, p in zip(self._counts, probabilities)
        )

    def most_likely(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search, which relies on the log-likelihood being concave."""
        low = np.zeros_like(self._greatest)
        high = self._greatest
        for _ in range(24):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, alpha: float = 1e-7) -> np.ndarray:
        """Return False for pairs below the threshold by a likelihood-ratio test with an error rate of about ``alpha``."""
        estimate = self.most_likely()
        return (estimate >= threshold) | (
            self.log_likelihood(threshold) - self.log_likelihood(estimate)
            > np.log(alpha)
        )
