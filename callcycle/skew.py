"""Salting utilities for joins and aggregations on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from callcycle.relational import unique_column_name
from callcycle.session import get_shuffle_partitions

_MAX_BUCKETS = 16_384
_MIN_PART_ROWS = 100


class HotKeys:
    """Keys with too many rows for a single task, detected eagerly on construction.

    Rows are first counted per hash bucket, which avoids a large shuffle, and keys are then counted
    only in oversized buckets. The number of buckets bounds both results regardless of table size.
    Keys are identified by hash, so columns passed to the methods must have the original key types.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._n_buckets = min(
            2 * get_shuffle_partitions(rows.sparkSession), _MAX_BUCKETS
        )
        hashes = rows.select(xxhash64(*key).alias("hash"))
        bucket = self._bucket(col("hash"))
        bucket_sizes = dict(hashes.groupBy(bucket).count().collect())
        rows_per_salt = max(
            sum(bucket_sizes.values()) / self._n_buckets, _MIN_PART_ROWS
        )
        self._parts: dict[int, int] = {}
        if skewed_buckets := [
            idx for idx, size in bucket_sizes.items() if size > 2 * rows_per_salt
        ]:
            key_counts = (
                hashes.filter(bucket.isin(skewed_buckets)).groupBy("hash").count()
            )
            hot_keys = key_counts.filter(col("count") > rows_per_salt).collect()
            self._parts = {
                key_hash: math.ceil(size / rows_per_salt) for key_hash, size in hot_keys
            }

    def __bool__(self) -> bool:
        return bool(self._parts)

    def contain(self, key: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(*key).isin(list(self._parts))

    def salt(self, key: Sequence[str], salt_columns: Sequence[str]) -> Column:
        """Return each row's salt. It is deterministic, so task retries produce the same value."""
        return pmod(F.hash(*salt_columns), self._n_parts(key))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: Sequence[str],
        salt_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join, replicating hot-key lookup rows once per salt."""
        if not self:
            return rows.join(lookup, list(key), how)
        salt = unique_column_name("salt", rows, lookup)
        replicated = lookup.withColumn(
            salt, explode(sequence(lit(0), self._n_parts(key) - 1))
        )
        salted = rows.withColumn(salt, self.salt(key, salt_columns))
        return salted.join(replicated, [*key, salt], how).drop(salt)

    def _bucket(self, key_hash: Column) -> Column:
        return pmod(key_hash, lit(self._n_buckets)).cast("int")

    def _n_parts(self, key: Sequence[str]) -> Column:
        # Use an array for constant-time indexing; Spark map lookups are linear scans.
        salts_per_bucket = [1] * self._n_buckets
        for key_hash, n_salts in sorted(
            self._parts.items(), key=lambda entry: entry[1]
        ):
            salts_per_bucket[key_hash % self._n_buckets] = n_salts
        salt_counts = expr(f"array({','.join(map(str, salts_per_bucket))})")
        return when(
            self.contain(key), salt_counts[self._bucket(xxhash64(*key))]
        ).otherwise(1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting any hot keys. ``rows`` should be cheap to scan.

    Args:
        salt_columns: Columns hashed into the salt; they should distinguish rows with the same key.
    """
    return HotKeys(rows, key).join(rows, lookup, key, salt_columns, how)
