"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that bucket vectors by their nearest signed axis under each pseudo-rotation.

    Attributes:
        signs: Random signs indexed by table, rotation, round and dimension. Dimensions are padded
            to a power of two.
        axes: Number of axes used by each rotation. The last rotation may use only a subset.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def create(
        cls, dimensions: int, bits: int, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create tables of `2 ** bits` buckets each, with a minimum of one full cross-polytope."""
        width = 1 << (max(2, dimensions) - 1).bit_length()
        full_polytopes, extra_bits = divmod(
            max(bits, width.bit_length()), width.bit_length()
        )
        axes = (width,) * full_polytopes + (
            (1 << extra_bits - 1,) if extra_bits else ()
        )
        shape = (tables, len(axes), _ROUNDS, width)
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def tables(self) -> range:
        return range(len(self.signs))

    @property
    def width(self) -> int:
        return self.signs.shape[-1]

    @property
    def buckets_per_table(self) -> int:
        return int(np.prod([2 * count for count in self.axes]))

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket id. Bucket ids are unique across tables."""
        buckets = np.full(len(vectors), table)
        for projections in self._nearness(vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """Return each vector's top `count` buckets by summed projection, its own bucket first."""
        buckets, scores = np.full((len(vectors), 1), table), np.zeros((len(vectors), 1))
        for projections in self._nearness(vectors, table):
            axes = np.argsort(-projections, axis=1, kind="stable")
            # The i-th best prefix combined with the j-th best axis ranks no better than i * j.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            prefix_idx, axis_idx = np.nonzero(min_ranks <= count)
            buckets = buckets[:, prefix_idx] * axes.shape[1] + axes[:, axis_idx]
            scores = scores[:, prefix_idx] + np.take_along_axis(
                projections, axes[:, axis_idx], axis=1
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            buckets, scores = (
                np.take_along_axis(x, top_idx, axis=1) for x in (buckets, scores)
            )
        return buckets

    def _nearness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each rotation, yield the normalized vectors' projections onto every signed axis."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        columns = np.ascontiguousarray(unit_vectors.T, np.float32)
        for rotation_signs, n_axes in zip(self.signs[table], self.axes):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard(rotated * signs[:, None])
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> level + 1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) * width**-0.5
