"""Binary quantization of unit vectors, for unbiased inner product estimates with error bounds.

Based on Gao and Long, "RaBitQ" (2024): a vector is randomly rotated, and only its signs are stored,
along with a correction factor, the inner product of the vector and its normalised signs. The signs
divided by that factor equal the vector plus an error of known norm and random direction.

Each vector is encoded under two independent rotations. The product of one vector's first code and
another's second is then also unbiased, so both sides of a comparison can be shuffled as codes.
Low-dimensional vectors get extra codes, so an index has at least ``MIN_SIGNS`` bits to sample from.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_BITS = 128
MIN_SIGNS = 512


class _RandomRotation:
    """A random rotation whose memory use is linear in its size rather than quadratic.

    Each round permutes the coordinates, flips random signs, and applies a uniformly random rotation
    to every block. A single block needs one round; longer vectors get enough rounds to mix all
    coordinates twice.
    """

    def __init__(self, size: int, rng: np.random.Generator):
        self._rounds = []
        for _ in range(1 + 2 * math.ceil(math.log(size // BLOCK_BITS, BLOCK_BITS))):
            rotation, upper_triangular = np.linalg.qr(
                rng.standard_normal((BLOCK_BITS, BLOCK_BITS))
            )
            rotation = (rotation * np.sign(np.diagonal(upper_triangular))).astype(
                np.float32
            )
            signs = rng.choice(np.float32([-1, 1]), size)
            self._rounds.append((rng.permutation(size), signs, rotation))

    def forward(self, vectors: np.ndarray) -> np.ndarray:
        for permutation, signs, rotation in self._rounds:
            blocks = (vectors.take(permutation, axis=1) * signs).reshape(-1, BLOCK_BITS)
            vectors = (blocks @ rotation).reshape(vectors.shape)
        return vectors

    def backward(self, vectors: np.ndarray) -> np.ndarray:
        for permutation, signs, rotation in reversed(self._rounds):
            unrotated = (vectors.reshape(-1, BLOCK_BITS) @ rotation.T).reshape(
                vectors.shape
            )
            vectors = (unrotated * signs).take(np.argsort(permutation), axis=1)
        return vectors


class BinaryQuantizer:
    """Quantizes fixed-dimension vectors. The same arguments give the same codes on any machine.

    Args:
        n_bits: Bits per code. Must be a multiple of ``BLOCK_BITS`` and at least the dimension.
    """

    def __init__(self, dimension: int, n_bits: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        n_codes = max(2, math.ceil(MIN_SIGNS / n_bits))
        self._rotations = [_RandomRotation(n_bits, rng) for _ in range(n_codes)]
        self.dimension, self._n_bits = dimension, n_bits

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed codes and the correction factors of its first two codes."""
        padded = np.pad(
            unit_vectors.astype(np.float32),
            ((0, 0), (0, self._n_bits - self.dimension)),
        )
        rotated = np.stack(
            [rotation.forward(padded) for rotation in self._rotations], axis=1
        )
        factors = np.abs(rotated[:, :2]).sum(axis=2) / math.sqrt(self._n_bits)
        return np.packbits(rotated.reshape(len(unit_vectors), -1) > 0, axis=1), factors

    def estimates(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        other_codes: np.ndarray,
        other_factors: np.ndarray,
    ) -> np.ndarray:
        """Estimate the pairwise inner products between two sets of encoded vectors."""
        return (
            self._restore(codes, factors, 0)
            @ self._restore(other_codes, other_factors, 1).T
        )

    def deviations(
        self, factors: np.ndarray, other_factors: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return an upper bound on each estimate's standard deviation.

        The bound holds if the true inner product is at least ``min_similarity``. Each code's error
        is orthogonal to its vector, so its projection onto a similar vector is small. The remaining
        term is the product of the two errors.
        """
        squared_errors = (1 / factors[:, 0] ** 2 - 1).clip(0)[:, None]
        other_squared_errors = (1 / other_factors[:, 1] ** 2 - 1).clip(0)
        variance = (squared_errors + other_squared_errors) * (
            1 - min_similarity**2
        ) + squared_errors * other_squared_errors
        return np.sqrt(variance / (self._n_bits - 1))

    def _restore(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        bits = np.unpackbits(
            np.split(codes, len(self._rotations), axis=1)[code_index], axis=1
        )
        restored = self._rotations[code_index].backward(bits * np.float32(2) - 1)[
            :, : self.dimension
        ]
        return restored / (factors[:, code_index, None] * math.sqrt(self._n_bits))
