"""Deterministically shuffle a table into shards whose row counts differ by at most one."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from callcycle.operators.ordering import with_row_numbers
from callcycle.relational import unique_column_name

_FEISTEL_ROUNDS = 6


class Permutation:
    """A seeded permutation of the integers 0 to ``size - 1``, computed without a lookup table.

    A Feistel network permutes the integers below the next power of four. Cycle walking reapplies
    it to out-of-range results until they are in range, which takes under four passes on average.
    """

    def __init__(self, size: int, seed: int):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(hashlib.sha512(str(seed).encode()).digest(), "<u8")[
            :_FEISTEL_ROUNDS
        ]

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self._size):
            raise ValueError(f"numbers must be from 0 to {self._size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        return right << self._half_bits | left


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def assign_shards(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within each shard.

    Rows are numbered by ``order``, nulls first, and the row numbers are permuted. Position p maps
    to slot ``p // n_shards`` of shard ``p % n_shards``, so a loader can compute the mapping in
    either direction from the seed and row count. The result is independent of input partitioning.
    Each row gets a unique (shard, slot) pair; rows that tie on ``order`` get the same set of pairs
    in every run. A row occupies one slot regardless of text length and is never split. Empty input
    produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    position_col = unique_column_name("position", df)
    numbered_df = with_row_numbers(df, order, position_col)
    permutation = Permutation(numbered_df.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    shard_cols = {
        "shard": (col(position_col) % n_shards).cast("int"),
        "slot": expr(f"{position_col} div {n_shards}"),
    }
    return (
        numbered_df.withColumn(position_col, permute(position_col))
        .withColumns(shard_cols)
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=N``.

    Reading a shard's files in filename order yields its rows in slot order. Range partitioning
    splits slots across tasks, so a shard can be far larger than a single task could write.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
