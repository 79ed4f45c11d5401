"""Mix sources to target weights by upsampling and downsampling their documents.

The steps are separate so that callers can supply their own weights::

    sizes = source_sizes(docs, word_count("text"))
    weighted = assign_round_robin_weights(sizes, [5, 2, 1])
    rates = compute_repetition_rates(weighted, total_share=1.5, max_rate=2)
    mixed = resample_documents(docs, rates)

A null source is treated like any other source. Duplicate rows are counted and emitted once per
occurrence. Documents are never truncated, regardless of length. Empty input returns an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from callcycle.operators.ordering import with_row_numbers
from callcycle.relational import unique_column_name
from callcycle.skew import salted_join
from callcycle.storage.scratch import keep

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 100


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Return the total token count of each ``source`` as ``source_size``, treating null as 0."""
    total = coalesce(F.sum(size), lit(0)).cast("long")
    return keep(docs.groupBy("source").agg(total.alias("source_size")), "source_sizes")


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights to sources round-robin, ordered by source name with nulls last."""
    ranked = with_row_numbers(sizes, [col("source").asc_nulls_last()], "rank")
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.withColumn("weight", weights[col("rank") % len(weight_cycle)]).drop(
        "rank"
    )


def compute_repetition_rates(
    sources: DataFrame, total_share: float, max_rate: float
) -> DataFrame:
    """Add each source's ``target`` token count and the repetition ``rate`` needed to reach it.

    Targets are proportional to the weights and capped at ``max_rate`` times the source size. Any
    excess is redistributed to the other sources by weight, or left unallocated if all are capped.
    A source with no tokens or no positive weight gets a target of zero.

    Args:
        sources: One row per ``source``, with ``source_size`` and ``weight``.
        total_share: The size of the mix as a multiple of the combined size of all sources.
    """
    if total_share < 0 or max_rate < 0:
        raise ValueError("total_share and max_rate must not be negative")
    size = col("source_size").cast("double")
    weight = greatest("weight", lit(0.0))
    max_tokens = size * max_rate
    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= max_tokens
        remaining_budget = F.sum(size) * total_share - F.sum(
            when(is_capped, max_tokens).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = least(weight * tokens_per_weight, max_tokens)
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return keep(sources.withColumns({"target": target, "rate": rate}), "source_rates")


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
    copy_column: str | None = None,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling hashes the seed and ``key_columns``, so it is deterministic across reruns and task
    retries, and rows with the same key get the same random draw. Sources without a rate are
    dropped. All columns pass through unchanged.

    Args:
        copy_column: Optional output column for the zero-based copy index. If set, unsampled
            documents are emitted once with a null index. Replaces any column of the same name.
    """
    rate_column = unique_column_name("rate", docs)
    docs_with_rates = join_source_metadata(
        docs, rates.select("source", col("rate").alias(rate_column)), key_columns
    )
    random_draw = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(
        1 << 53
    )
    base_copies = floor(rate_column)
    n_copies = (
        base_copies + (random_draw < col(rate_column) - base_copies).cast("int")
    ).cast("int")
    copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    if copy_column:
        return docs_with_rates.withColumn(
            copy_column, explode_outer(copy_indices)
        ).drop(rate_column)
    return docs_with_rates.withColumn(rate_column, explode(copy_indices)).drop(
        rate_column
    )


def join_source_metadata(
    rows: DataFrame, metadata: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Left join a metadata table that has one row per ``source``.

    The metadata is broadcast to avoid a shuffle if its estimated size is at most
    ``MAX_BROADCAST_BYTES``. Otherwise a salted join splits large sources by ``salt_columns``.
    Metadata columns replace existing columns of the same name.
    """
    join_key = unique_column_name("source_key", rows, metadata)
    # Wrap the key in a struct to make the join null-safe.
    keyed_rows = rows.drop(*metadata.drop("source").columns).withColumn(
        join_key, struct("source")
    )
    lookup = metadata.withColumn(join_key, struct("source")).drop("source")
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    estimated_bytes = (
        metadata.agg(F.sum(name_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return keyed_rows.join(broadcast(lookup), join_key, "left").drop(join_key)
    return salted_join(keyed_rows, lookup, [join_key], salt_columns, "left").drop(
        join_key
    )
