"""Exact joins and deduplication that use a bitmap pre-filter to shuffle only candidate rows.

The relevant keys are hashed into a fixed-size broadcast bitmap, a single-hash Bloom filter. A row
whose bit isn't set can't match and skips the shuffle. The rest go through the regular, exact
operation. More keys raise the false positive rate and shuffle more rows, but never change a result.

Every function reads its input more than once, so the input should be cheap to scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from callcycle.relational import is_broadcastable, union_by_name, unique_column_name
from callcycle.storage.scratch import keep

# Bitmap size in 64-bit words.
N_WORDS = 1 << 19


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` join with a lookup that few rows match.

    The lookup should be materialized, and the join key must have the same types on both sides.
    """
    if is_broadcastable(lookup):
        return rows.join(lookup, list(key), how)
    candidates, non_candidates = _split_by_key_hash(
        rows, key, lookup.select(xxhash64(*key).alias("hash"))
    )
    joined = candidates.join(lookup, list(key), how)
    return (
        union_by_name([joined, non_candidates]) if how in ("left", "anti") else joined
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is guaranteed to be unique."""
    hash_counts = rows.groupBy(xxhash64(*key).alias("hash")).count()
    return _split_by_key_hash(rows, key, hash_counts.filter("count > 1"))


def _split_by_key_hash(
    rows: DataFrame, key: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may match a ``hash`` in ``key_hashes``, and the rest."""
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)
    hashes_by_word = key_hashes.groupBy(
        pmod(shiftright("hash", 6), lit(N_WORDS)).alias(word_col)
    )
    bitmap = keep(
        hashes_by_word.agg(
            expr("bit_or(shiftleft(1L, int(hash & 63)))").alias(bits_col)
        ),
        "bitmap",
    )
    key_hash = xxhash64(*key)
    word_matches = pmod(shiftright(key_hash, 6), lit(N_WORDS)) == col(word_col)
    is_bit_set = word_matches & (
        getbit(bits_col, key_hash.bitwiseAND(63).cast("int")) == 1
    )
    return tuple(
        rows.join(broadcast(bitmap), is_bit_set, how) for how in ("semi", "anti")
    )
