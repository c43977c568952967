"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from collections.abc import Iterator

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation, given enough dimensions.
_ROUNDS = 3
_MIN_AXES = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n)."""
    size, half = len(columns), 1
    columns = np.ascontiguousarray(columns * size**-0.5)
    while half < size:
        upper, lower = columns.reshape(size // (2 * half), 2, -1).transpose(1, 0, 2)
        upper[:], lower[:] = upper + lower, upper - lower
        half *= 2
    return columns


class CrossPolytopeHash:
    """LSH tables of `2**bits` buckets, keyed by the nearest signed axis under each of several rotations.

    The last rotation of a table uses only as many axes as the remaining bits allow. Bucket ids are unique
    across tables.
    """

    def __init__(self, dimensions: int, bits: int, n_tables: int, seed: int) -> None:
        self.bits, self.n_tables = bits, n_tables
        self._n_axes = max(1 << (dimensions - 1).bit_length(), _MIN_AXES)
        n_full_rotations, remaining_bits = divmod(bits, self._n_axes.bit_length())
        self._axes_used = [self._n_axes] * n_full_rotations + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (n_tables, len(self._axes_used), _ROUNDS, self._n_axes, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def buckets(self, unit_vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return ids of shape (vector, table, probe): each vector's own bucket, then its likeliest neighbour buckets."""
        tables = []
        for table in range(self.n_tables):
            scores = np.zeros((len(unit_vectors), 1))
            buckets = np.full((len(unit_vectors), 1), table)
            for similarities in self._nearness(unit_vectors, table):
                candidate_scores = (
                    scores[:, :, None] + similarities[:, None, :]
                ).reshape(len(unit_vectors), -1)
                if n_probes == 1:
                    top_idx = candidate_scores.argmax(axis=1, keepdims=True)
                else:
                    top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[
                        :, :n_probes
                    ]
                prefix_idx, vertex = np.divmod(top_idx, similarities.shape[1])
                scores = np.take_along_axis(candidate_scores, top_idx, axis=1)
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1)
                    * similarities.shape[1]
                    + vertex
                )
            tables.append(buckets)
        return np.stack(tables, axis=1)

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each rotation of a table, yield the cosine similarity of every vector to every signed axis."""
        for signs, n_used in zip(self._signs[table], self._axes_used):
            rotated = np.zeros((self._n_axes, len(unit_vectors)), np.float32)
            rotated[: unit_vectors.shape[1]] = unit_vectors.T
            for round_signs in signs:
                rotated = hadamard_transform(rotated * round_signs)
            yield np.concatenate([rotated[:n_used], -rotated[:n_used]]).T
