"""Pair each document with the next in descending id order, using one shuffle and no global sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from callcycle.llm.text import count_below, null_to_empty
from callcycle.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def with_next_document(
    docs: DataFrame,
    derive_columns: Callable[[DataFrame, Callable[[str], Column]], DataFrame],
) -> DataFrame:
    """Derive columns from each document and the one with the next smaller ``doc_id``.

    The smallest id wraps around to the largest, and a single document is paired with itself. Null
    ids are treated as the smallest, ties are broken deterministically, and null text is treated as
    empty. Other columns are ignored, and empty input returns an empty result.

    Args:
        derive_columns: Called with a DataFrame of ``doc_id``, ``text`` and helper columns that it
            must preserve, and a function that returns any column of the next document, including
            newly added ones.
    """
    window = Window.partitionBy("range").orderBy(
        "guest", desc_nulls_last("doc_id"), "tie"
    )
    derived = derive_columns(
        _partition_with_overlap(docs), lambda name: lead(name).over(window)
    )
    return derived.filter("guest = 0").drop("range", "guest", "tie")


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Assign id ranges, copying each range's upper-bound document to the next as ``guest = 1``."""
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    fractions = expr(
        f"array({','.join(f'{n / n_ranges}D' for n in range(1, n_ranges))})"
    )
    quantiles, max_id = docs.agg(
        percentile_approx("doc_id", fractions, 10 * n_ranges), F.max("doc_id")
    ).first()
    upper_bounds = sorted({*quantiles, max_id}) if quantiles else []
    bounds_array = expr(f"array({','.join(map(str, upper_bounds))})").cast(
        "array<long>"
    )
    range_id = count_below(bounds_array, col("doc_id"))
    docs_with_range = docs.select(
        "doc_id", null_to_empty("text").alias("text"), range_id.alias("own")
    )
    is_upper_bound = get(bounds_array, "own").eqNullSafe(col("doc_id"))
    range_offsets = when(is_upper_bound, lit([0, 1])).otherwise(lit([0]))
    window_columns = {
        "range": expr(f"(own + guest) % {max(len(upper_bounds), 1)}"),
        "tie": xxhash64("text"),
    }
    return (
        docs_with_range.withColumn("guest", explode(range_offsets))
        .withColumns(window_columns)
        .drop("own")
    )
