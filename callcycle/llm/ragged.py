"""Ragged arrays: variable-length sequences in one flat numpy array for vectorised operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the offsets cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive sequences of the given lengths."""
        return cls(values, counts_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.from_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:stop] for start, stop in pairwise(self.offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``. Duplicate indices are allowed."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = counts_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return RaggedArray(self.values[value_indices], offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence of integers or booleans."""
        return np.diff(counts_to_offsets(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; over-budget items each get their own."""
    cumulative_costs = counts_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            np.searchsorted(cumulative_costs, cumulative_costs[start] + budget, "right")
            - 1,
        )
        yield slice(start, stop)
        start = stop
