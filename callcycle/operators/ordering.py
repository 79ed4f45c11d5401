"""Skew-tolerant ``row_number`` and ``lag`` for groups of any size.

A window sorts each group in one task, which is the cheapest plan until a group holds a large part
of the table, such as a stuck phone's events, a depot's visits or the sales head's store list. These
oversized groups are range-partitioned across tasks instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from callcycle.relational import create_local_df, named, unique_column_name
from callcycle.storage.scratch import keep

MAX_GROUP_ROWS_SETTING = "spark.callcycle.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
_BUCKETS_PER_LIMIT = 4


class GroupOrder:
    """A total ordering within groups. Oversized groups are detected once, at construction.

    Methods accept the rows passed to the constructor or any subset of them. Group columns must not
    be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_columns: Sequence[str],
        order: Sequence[Column | str],
    ):
        self._group = list(group_columns)
        self._order = list(order)
        self._window = Window.partitionBy(*group_columns).orderBy(*order)
        self._crowded = _find_oversized_groups(rows, self._group)

    def numbered(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(self._window).cast("long")
        return self._apply(
            rows,
            {output_column: row_number},
            lambda df: self._number_by_range(df, output_column),
        )

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add each column's lagged value as ``previous_<column>``, null for a group's first row."""

        def lag_by_self_join(oversized_rows: DataFrame) -> DataFrame:
            numbered = self._number_by_range(oversized_rows, "position")
            shifted = numbered.selectExpr(
                *self._group,
                "position + 1 AS position",
                *(f"{column} AS previous_{column}" for column in columns),
            )
            return numbered.join(shifted, [*self._group, "position"], "left").drop(
                "position"
            )

        lag_exprs = {
            f"previous_{column}": lag(column).over(self._window) for column in columns
        }
        return self._apply(rows, lag_exprs, lag_by_self_join)

    def _apply(
        self,
        rows: DataFrame,
        window_exprs: dict[str, Column],
        transform_oversized: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self._crowded is None:
            return rows.withColumns(window_exprs)
        regular_rows = rows.join(self._crowded, self._group, "left_anti").select(
            rows.columns
        )
        oversized_rows = rows.join(self._crowded, self._group, "left_semi")
        return regular_rows.withColumns(window_exprs).unionByName(
            transform_oversized(oversized_rows)
        )

    def _number_by_range(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Number rows within groups using a range-partitioned sort and per-partition offsets."""
        sort_key = [*self._group, *self._order]
        # Materialize the result, because range boundaries are resampled on each recomputation.
        sorted_rows = keep(
            rows.repartitionByRange(*sort_key)
            .sortWithinPartitions(*sort_key)
            .withColumn("slice", spark_partition_id())
            .withColumn("slot", monotonically_increasing_id()),
            "sorted_groups",
        )
        group_partition_key = [*self._group, "slice"]
        running_count = F.sum("size").over(
            Window.partitionBy(*self._group).orderBy("slice")
        )
        offsets = (
            sorted_rows.groupBy(*group_partition_key)
            .agg(*named(size="count(*)", last_slot="max(slot)"))
            .select(
                *group_partition_key, (running_count - col("last_slot")).alias("shift")
            )
        )
        return sorted_rows.join(offsets, group_partition_key).selectExpr(
            *rows.columns, f"slot + shift AS {output_column}"
        )


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers using a distributed sort. Ties are ordered arbitrarily."""
    partition_column = unique_column_name("part", rows)
    # Break ties by input partition ID so that a large run of equal rows is also split across tasks.
    partitioned = rows.withColumn(
        partition_column, spark_partition_id()
    ).repartitionByRange(*order, partition_column)
    id_exprs = {
        partition_column: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    sorted_rows = keep(
        partitioned.sortWithinPartitions(*order).withColumns(id_exprs), "sorted_rows"
    )
    partition_stats = (
        sorted_rows.groupBy(partition_column)
        .agg(F.min(output_column), count("*"))
        .collect()
    )
    offsets, running_count = [], 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, running_count - first_id))
        running_count += n_rows
    offset_column = unique_column_name("shift", sorted_rows)
    offsets_df = create_local_df(
        rows.sparkSession, offsets, f"{partition_column} int, {offset_column} long"
    )
    joined = sorted_rows.join(broadcast(offsets_df), partition_column)
    return joined.withColumn(
        output_column, col(output_column) + col(offset_column)
    ).drop(partition_column, offset_column)


def assign_sparse_numbers(
    keys: DataFrame, previous_numbers: DataFrame | None, limit: int
) -> DataFrame:
    """Assign each key a sparse ``number`` below ``limit`` that increases in key order.

    ``keys`` must be a single column of distinct values. Existing keys retain their
    ``previous_numbers``, and new keys are numbered in the gaps between them. All keys are
    renumbered only when a gap is too small.
    """
    (key,) = keys.columns
    if previous_numbers is None:
        ranked = with_row_numbers(keys, [key], "rank")
        return ranked.selectExpr(
            key, f"(rank + 1) * {limit // (ranked.count() + 1)} AS number"
        )
    ranked = with_row_numbers(keys.join(previous_numbers, key, "left"), [key], "rank")
    indexed = with_row_numbers(ranked, [isnull("number"), key], "place")
    n_keys, n_existing = indexed.selectExpr("count(*)", "count(number)").first()
    existing_keys = indexed.filter("number IS NOT NULL")
    # Each gap is identified by the count of existing keys before it.
    lower_bounds = existing_keys.selectExpr(
        "place + 1 AS gap", "rank AS low_rank", "number AS low"
    )
    upper_bounds = existing_keys.selectExpr(
        "place AS gap", "rank AS high_rank", "number AS high"
    )
    new_keys = keep(
        indexed.filter("number IS NULL")
        .selectExpr(key, "rank", f"rank - (place - {n_existing}) AS gap")
        .join(lower_bounds, "gap", "left")
        .join(upper_bounds, "gap", "left")
        .fillna({"low_rank": -1, "low": 0, "high_rank": n_keys, "high": limit})
        .selectExpr("*", "(high - low) div (high_rank - low_rank) AS room")
    )
    if not new_keys.filter("room = 0").isEmpty():
        return assign_sparse_numbers(keys, None, limit)
    # Future keys tend to sort after the newest one, so leave most of the gap free above it.
    number_sql = "low + (rank - low_rank) * greatest(room div 16, 1) AS number"
    return existing_keys.select(key, "number").union(
        new_keys.selectExpr(key, number_sql)
    )


def _find_oversized_groups(
    rows: DataFrame, group_columns: list[str]
) -> DataFrame | None:
    """Return the keys of groups too large to sort in one task, or ``None`` if none can exist.

    Counting every group would require a shuffle as large as the window's. Instead, rows are first
    counted per hash bucket, and groups are counted only within buckets that exceed the row limit.
    There are at most ``n_rows / limit`` such buckets.
    """
    limit = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    n_rows = rows.count()
    if n_rows <= limit:
        return None
    n_buckets = _BUCKETS_PER_LIMIT * n_rows // limit
    keys = rows.select(
        *group_columns, pmod(xxhash64(*group_columns), lit(n_buckets)).alias("bucket")
    )
    oversized_buckets = (
        keys.groupBy("bucket").count().filter(f"count > {limit}").collect()
    )
    if not oversized_buckets:
        return None
    candidates = keys.filter(
        col("bucket").isin([row.bucket for row in oversized_buckets])
    )
    oversized_groups = (
        candidates.groupBy(*group_columns).count().filter(f"count > {limit}")
    )
    return keep(oversized_groups.drop("count"), "crowded_groups")
