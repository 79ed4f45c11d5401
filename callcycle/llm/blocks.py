"""Split the buckets of a similarity index into blocks small enough to compare in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
)

from callcycle.skew import HotKeys
from callcycle.storage.scratch import keep


def in_blocks(
    rows: DataFrame,
    bucket: Sequence[str],
    identity: str,
    member: Column,
    block_size: int,
) -> DataFrame:
    """Materialize each bucket as arrays of at most ``block_size`` members, keeping every row.

    Hot buckets are salted across several tasks, so no task processes an entire hot bucket.

    Returns:
        The bucket columns, a unique ``block`` id, ``members``, and ``divided``, which is
        false if the block is the only one in its bucket.
    """
    hot_keys = HotKeys(rows, bucket)
    row_index = (
        row_number().over(Window.partitionBy(*bucket, "salt").orderBy(identity)) - 1
    )
    has_multiple_blocks = count("*").over(Window.partitionBy(*bucket, "salt")) > 1
    blocks = (
        rows.withColumn("salt", hot_keys.salt(bucket, [identity]))
        .withColumn("run", floor(row_index / block_size))
        .groupBy(*bucket, "salt", "run")
        .agg(collect_list(member).alias("members"))
        .select(
            *bucket,
            "members",
            (has_multiple_blocks | hot_keys.contain(bucket)).alias("divided"),
        )
    )
    return keep(blocks.withColumn("block", monotonically_increasing_id()), "blocks")


def build_tiles(
    blocks: DataFrame, pairs: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Build comparison tiles: each block with itself, plus each (``block``, ``partner``) pair.

    Args:
        candidate_blocks: The blocks that can appear in a pair. Only these are shuffled.

    Returns:
        The columns of the first block, then ``partner`` and its members as ``others``.
    """
    partner_cols = ["block AS partner", "members AS others"]
    cross_block_tiles = pairs.join(candidate_blocks, "block").join(
        candidate_blocks.selectExpr(*partner_cols), "partner"
    )
    return (
        blocks.filter("size(members) > 1")
        .selectExpr("*", *partner_cols)
        .unionByName(cross_block_tiles)
    )
