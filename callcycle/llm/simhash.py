"""SimHash near-duplicate detection, using deletion-variant signatures for exact Hamming search.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance d has a
segment that differs in at most one bit. Each segment value is indexed by its single-bit wildcard
variants, and an equi-join on those variants finds every such pair. Candidates are then verified
against the full distance.

Exact duplicates share a fingerprint, and fingerprints share one index entry per segment value, so
the join produces block pairs rather than document pairs. Each task reduces its verified edges to a
spanning forest. Fingerprints in hot buckets (very common segment values) are reindexed with their
bits permuted into different segments. Buckets are never truncated, so no matches are lost. Empty
input produces an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
)

from callcycle.llm.blocks import in_blocks, build_tiles
from callcycle.llm.groups import (
    EDGE_SCHEMA,
    find_component_roots,
    build_spanning_edges,
    with_component_id,
)
from callcycle.llm.ragged import RaggedArray, slices_by_cost
from callcycle.llm.text import null_to_empty
from callcycle.relational import named, union_by_name, unique_column_name
from callcycle.skew import salted_join
from callcycle.storage.scratch import keep

HASH_SEED = 42
BLOCK_SIZE = 1024
CROWD_SIZE = 8192
N_PERMUTATIONS = 3
BYTES_PER_STEP = 1 << 20
MAX_BROADCAST_IDS = 2_000_000
_BUCKET_KEY = ["segment", "value"]
_PAIRS_PER_BATCH = 1 << 19
_WHITESPACE_PATTERN = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` consecutive words is joined with spaces and hashed with XXH64. An output bit
    is set if it is set in more than half of the hashes. A text with fewer words forms a single
    shingle. Null text, or text with no words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest non-null id in the connected component, so it is null only if
    all ids in the component are null. Texts with no words are matched like any others. Duplicate
    rows are preserved, and other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(keep(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    distinct = keep(
        fingerprints.select("fingerprint").distinct(), "distinct_fingerprints"
    )
    roots = find_component_roots(keep(_build_edges(distinct, max_distance), "links"))
    lookup = roots.withColumnRenamed("node", "fingerprint")
    joined_df = salted_join(fingerprints, lookup, ["fingerprint"], ["doc_id"], "left")
    doc_roots = joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(lower, fingerprint) AS root"
    )
    return with_component_id(doc_roots, "doc_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are treated as one document and deduplicated to the row whose text sorts
    first, breaking ties by the row's JSON representation. Rows with a null id cannot be referenced
    and are always kept.

    Near-duplicates are identified from ids and fingerprints alone. Texts are shuffled only if
    their id is duplicated, or if more than ``MAX_BROADCAST_IDS`` ids have rows to drop.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    join_key = unique_column_name("judged_id", docs)
    id_summary = groups.groupBy(col("doc_id").alias(join_key)).agg(
        *named(stays="bool_or(doc_id = component_id)", n_rows="count(*)")
    )
    affected_ids = keep(
        id_summary.filter("NOT stays OR n_rows > 1").drop("n_rows"), "losing_ids"
    )
    n_affected, n_duplicate_ids = affected_ids.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()
    join_condition = col("doc_id") == col(join_key)
    if n_affected > MAX_BROADCAST_IDS:
        # Remove duplicate and null ids before the join, since either could be a hot key.
        deduplicated_df = _deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
        canonical_df = deduplicated_df.join(
            affected_ids.filter("NOT stays").hint("merge"), join_condition, "anti"
        )
        return canonical_df.union(docs.filter("doc_id IS NULL"))
    unaffected_df = docs.join(broadcast(affected_ids), join_condition, "anti")
    duplicates_df = docs.join(
        broadcast(affected_ids.filter("stays")), join_condition, "semi"
    )
    return (
        unaffected_df.union(_deduplicate_by_id(duplicates_df))
        if n_duplicate_ids
        else unaffected_df
    )


def build_candidate_tiles(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Build tiles of ``members`` and ``others`` that cover every pair within ``max_distance``.

    ``distinct`` is a materialised DataFrame of unique fingerprints. A segment value with more than
    ``CROWD_SIZE`` fingerprints is a hot bucket. Any segmentation of the bits finds all matching
    pairs, so pairs with both fingerprints in hot buckets are deferred to the next permutation,
    which spreads their shared bits across all segments. The last pass compares all that remain.
    """
    n_segments = max(2, max_distance // 2 + 1)
    width = math.ceil(64 / n_segments)
    tile_dfs = []
    for permutation_index in range(N_PERMUTATIONS):
        blocks = _build_segment_blocks(distinct, n_segments, width, permutation_index)
        sizes = (
            blocks.filter("divided")
            .groupBy(_BUCKET_KEY)
            .agg(*named(size="sum(size(members))"))
        )
        hot_buckets = sizes.filter(col("size") > CROWD_SIZE)
        # Use a sort-merge join: there are about two blocks per fingerprint, each far larger in
        # memory than on disk.
        hinted_blocks = blocks.hint("merge")
        if permutation_index == N_PERMUTATIONS - 1 or hot_buckets.count() == 0:
            tile_dfs.append(
                build_tiles(
                    blocks,
                    _find_candidate_block_pairs(blocks, blocks, width),
                    hinted_blocks,
                )
            )
            break
        hot_blocks, normal_blocks = (
            blocks.join(hot_buckets, _BUCKET_KEY, how) for how in ("semi", "anti")
        )
        join_sides = [(normal_blocks, blocks), (hot_blocks, normal_blocks)]
        pairs = union_by_name(
            _find_candidate_block_pairs(left, right, width)
            for left, right in join_sides
        )
        tile_dfs.append(build_tiles(normal_blocks, pairs, hinted_blocks))
        hot_fingerprints = hot_blocks.select(explode("members").alias("fingerprint"))
        distinct = keep(hot_fingerprints.distinct(), "crowded_fingerprints")
    return union_by_name(df.select("members", "others") for df in tile_dfs)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id. Spark also applies the rank filter map-side, which shrinks hot keys."""
    rank_col = unique_column_name("rank", docs)
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), to_json(struct("*"))
    )
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles in batches, processing the text one chunk at a time."""
    words, start = [], 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + BYTES_PER_STEP)
        stop = boundary.end() if boundary else len(text)
        if chunk_words := text[start:stop].lower().split():
            words = words[max(0, len(words) - size + 1) :] + chunk_words
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        start = stop
    if 0 < len(words) < size:
        yield iter([b" ".join(words)])


def _build_edges(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, others = map(RaggedArray.from_lists, batch.columns)
            yield from _verify_candidate_pairs(members, others, max_distance)

    return build_candidate_tiles(distinct, max_distance).mapInArrow(
        verify_batches, EDGE_SCHEMA
    )


def _build_segment_blocks(
    distinct: DataFrame, n_segments: int, width: int, permutation_index: int
) -> DataFrame:
    """Group fingerprints into blocks by segment value, permuting bits on all but the first pass."""
    if permutation_index:
        bit_order = enumerate(np.random.default_rng(permutation_index).permutation(64))
        bits_sql = " | ".join(
            f"shiftleft(shiftright(fingerprint, {src}) & 1, {dst})"
            for dst, src in bit_order
        )
    else:
        bits_sql = "fingerprint"
    segment_values = [
        shiftrightunsigned("bits", segment_index * width).bitwiseAND((1 << width) - 1)
        for segment_index in range(n_segments)
    ]
    segments = distinct.withColumn("bits", expr(bits_sql)).select(
        "fingerprint", posexplode(array(*segment_values)).alias(*_BUCKET_KEY)
    )
    return in_blocks(
        segments, _BUCKET_KEY, "fingerprint", col("fingerprint"), BLOCK_SIZE
    )


def _find_candidate_block_pairs(
    left: DataFrame, right: DataFrame, width: int
) -> DataFrame:
    """Return the unique pairs of blocks whose segment values differ in at most one bit.

    When values differ at the wildcard position, the block from ``left`` has a 0 there and the
    block from ``right`` has a 1. A wildcard one position past the segment matches equal values.
    """

    def explode_variants(blocks: DataFrame, bit: int, block_col: str) -> DataFrame:
        return (
            blocks.select("*", explode(lit(list(range(width + 1)))).alias("wildcard"))
            .filter(f"if(wildcard < {width}, getbit(value, wildcard) = {bit}, divided)")
            .selectExpr(
                "shiftleft(bigint(segment * 64 + wildcard), 40) | value | shiftleft(1L, wildcard)"
                " AS signature",
                f"block AS {block_col}",
            )
        )

    # Force a sort-merge join. Spark estimates size from the blocks before the explode and would
    # otherwise broadcast millions of variants.
    right_variants = explode_variants(right, 1, "partner").hint("merge")
    matches = explode_variants(left, 0, "block").join(right_variants, "signature")
    values_differ = shiftright("signature", 40) % 64 < width
    return matches.filter(values_differ | (col("block") < col("partner"))).drop(
        "signature"
    )


def _verify_candidate_pairs(
    members: RaggedArray, others: RaggedArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    tile_indices = members.owners
    for batch_slice in slices_by_cost(others.lengths[tile_indices], _PAIRS_PER_BATCH):
        candidates = others.take(tile_indices[batch_slice])
        left = np.repeat(members.values[batch_slice], candidates.lengths)
        right = candidates.values
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield build_spanning_edges(left[is_match], right[is_match])
