"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., NeurIPS 2015).

Each vector is pseudo-randomly rotated and hashed to the nearest signed axis. A table's bucket id combines
several such hashes, and queries also probe nearby buckets (multi-probe LSH).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each row. The row length must be a power of two."""
    n_rows, width = vectors.shape
    columns = np.array(vectors.T, order="C")
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> level + 1, 2, n_rows << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns.T / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """``n_tables`` hash tables of ``2 ** bits`` buckets each, for vectors of dimension ``width`` (a power of two).

    Bucket ids are unique across tables.
    """

    width: int
    n_tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        bucket_ids = np.tile(np.arange(self.n_tables), (len(vectors), 1))
        for table in range(self.n_tables):
            for scores in self._closeness_to_axes(vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] * scores.shape[
                    1
                ] + scores.argmax(axis=1)
        return bucket_ids

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to contain neighbours, per vector and table, best first."""
        return np.stack(
            [
                self._probes_in(vectors, table, n_probes)
                for table in range(self.n_tables)
            ],
            axis=1,
        )

    def _probes_in(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        buckets = np.full((len(vectors), 1), table)
        costs = np.zeros((len(vectors), 1))
        for scores in self._closeness_to_axes(vectors, table):
            axes = np.argsort(-scores, axis=1, kind="stable")
            axis_costs = (
                scores.max(axis=1, keepdims=True)
                - np.take_along_axis(scores, axes, axis=1)
            ) ** 2
            # Prune candidates: the i-th best prefix with the j-th best axis is dominated by i * j - 1 others.
            ranks = np.outer(
                np.arange(1, costs.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            prefix, axis = np.nonzero(ranks <= n_probes)
            buckets = buckets[:, prefix] * axes.shape[1] + axes[:, axis]
            costs = costs[:, prefix] + axis_costs[:, axis]
            top_k = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            costs = np.take_along_axis(costs, top_k, axis=1)
        return buckets

    def _closeness_to_axes(
        self, vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the rotated components and their negations for each hash in a table. The last may use fewer axes."""
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            rotated = vectors
            for signs in rng.choice([-1.0, 1.0], (3, self.width)):
                rotated = hadamard_transform(rotated * signs)
            rotated = rotated[:, : 1 << remaining_bits - 1]
            yield np.hstack([rotated, -rotated])
