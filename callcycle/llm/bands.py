"""LSH banding over binary codes, to find similar vectors without an all-pairs comparison.

A band is a random sample of code bits, and two vectors are a candidate pair if they match on all
bits of any band. Wider bands give smaller buckets, but more bands are needed for a similar pair to
collide. Each set of vectors uses the cheapest width for its size and distribution, with the same
recall guarantee at every width.
"""

from __future__ import annotations

import math

import numpy as np

from callcycle.llm.binary_codes import MIN_SIGNS

# Bands sample from the leading code bits, which every vector is guaranteed to have.
POOL_BITS = MIN_SIGNS
_MAX_BAND_WIDTH = 48
_MAX_BANDS = 1024


class LshBands:
    """LSH bands for a similarity threshold. The same arguments give the same bands on any machine.

    Args:
        false_negative_rate: The accepted probability that a pair exactly at the threshold shares
            no bucket. With 0, a single zero-width band puts all vectors in the same bucket.
    """

    def __init__(self, threshold: float, false_negative_rate: float, seed: int):
        # Each sign bit differs between two vectors with probability angle / pi.
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(POOL_BITS + 1)
        binomial_coeffs = np.array([float(math.comb(POOL_BITS, n)) for n in distances])
        distance_probs = (
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (POOL_BITS - distances)
        )
        band_counts = [1]
        collision_probs = np.ones(len(distances))
        for width in range(_MAX_BAND_WIDTH if false_negative_rate else 0):
            collision_probs *= np.maximum(POOL_BITS - distances - width, 0) / (
                POOL_BITS - width
            )
            miss_probs = (1 - collision_probs) ** np.arange(_MAX_BANDS + 1)[
                :, None
            ] @ distance_probs
            if miss_probs[-1] > false_negative_rate:
                break
            band_counts.append(int(np.argmax(miss_probs <= false_negative_rate)))
        self.counts = np.array(band_counts)
        bit_indices = np.tile(
            np.arange(POOL_BITS, dtype=np.int16), (band_counts[-1], 1)
        )
        self._positions = np.random.default_rng(seed).permuted(bit_indices, axis=1)[
            :, : len(band_counts)
        ]

    def cheapest_widths(
        self, sizes: np.ndarray, bit_match_probs: np.ndarray, fare: float
    ) -> np.ndarray:
        """Return the lowest-cost band width for each set of vectors.

        Args:
            bit_match_probs: The probability that two vectors in a set match on a bit. It exceeds
                0.5 when they share a direction, as real embeddings do, which calls for wider bands.
            fare: The cost of shuffling a vector to one bucket, measured in comparisons.
        """
        bucket_sizes = sizes[:, None] * bit_match_probs[:, None] ** np.arange(
            len(self.counts)
        )
        return (self.counts * (fare + bucket_sizes)).argmin(axis=1)

    def cells(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Return each code's bucket id in every band of the given width."""
        bits = np.unpackbits(codes, axis=1, count=POOL_BITS)
        bucket_ids = np.zeros((len(codes), self.counts[width]), np.int64)
        for positions in self._positions[: self.counts[width], :width].T:
            bucket_ids = bucket_ids << 1 | bits[:, positions]
        return bucket_ids
