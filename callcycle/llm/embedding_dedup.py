"""Near-duplicate detection for embeddings, with binary-code filtering and exact verification.

1. Identical vectors within a label are deduplicated into one point, which is stored with its binary
   codes and correction factors.
2. Points within a label are bucketed by LSH bands of their code bits. The bands are tuned to each
   label's size and spread, with enough of them for a near-duplicate pair to share a bucket.
3. Only codes are shuffled to the buckets. A pair is pruned if the upper confidence bound of its
   estimated similarity is below the threshold.
4. Full vectors are fetched for the remaining candidate pairs, which are verified in double
   precision. Each task returns link counts and a spanning forest instead of the pairs.

There are no false positives. With the default settings, the false negative rate for a pair exactly
at the threshold is at most about one in a million, regardless of label size, and is far lower for
more similar pairs. ``**EXACT_OPTIONS`` eliminates false negatives, at the cost of comparing all of
a label's vectors block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from callcycle.llm.bands import POOL_BITS, LshBands
from callcycle.llm.binary_codes import BLOCK_BITS, BinaryQuantizer
from callcycle.llm.blocks import in_blocks, build_tiles
from callcycle.llm.groups import (
    find_component_roots,
    find_tile_components,
    with_component_id,
)
from callcycle.llm.ragged import RaggedArray
from callcycle.relational import named
from callcycle.skew import salted_join
from callcycle.storage.scratch import keep

BLOCK_SIZE = 1024
EXACT_OPTIONS = {"confidence": math.inf, "band_miss": 0}
_SKETCH_SCHEMA = "struct<code: binary, factors: array<float>>"
_VECTOR_SPACE_KEY = ["label", "dimension"]
_TILE_KEY = ("block", "partner", "width", "band")
_CANDIDATE_SCHEMA = """block long, partner long, width long, band int, point long, in_block boolean,
               in_partner boolean"""
# Number of leading code bytes used to estimate the spread of a label's vectors.
_PROBE_BYTES = 7
_LINK_COUNT_SCHEMA = "node long, lower long, n_links long"


def find_near_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    confidence: float = 5.0,
    band_miss: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return the link count and group for each row of ``vec_id``, ``embedding`` and ``label``.

    Two vectors are linked if they have the same label and dimension and their cosine similarity is
    at least the threshold. A row has no links if its label is null, or its vector is null, empty,
    zero, or contains a null or non-finite component. Duplicate rows count as separate vectors. Null
    ids are ignored when choosing a group's id. Vectors may have any dimension, and memory use grows
    linearly with it. Other columns are ignored, and empty input returns an empty result.

    Args:
        confidence: How many standard deviations below the threshold an estimate must be for its
            pair to be pruned.
        band_miss: The acceptable probability that a pair exactly at the threshold shares no bucket.

    Returns:
        ``vec_id``, ``n_links`` (number of other vectors linked directly), ``component_id`` (the
        smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    """
    if not 0 < threshold < 1 or not 0 <= band_miss < 1:
        raise ValueError(
            "threshold must be between 0 and 1, and band_miss from 0 to under 1"
        )
    rows = vectors.select("vec_id", "label", "embedding")
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    ).eqNullSafe(True)
    valid_rows = rows.filter(is_valid)
    similarity_filter = _SimilarityFilter(
        threshold, confidence, LshBands(threshold, band_miss, seed), seed
    )

    distinct_vectors = valid_rows.groupBy("label", "embedding").agg(
        *named(copies="count(*)")
    )
    sketch = arrow_udf(similarity_filter.sketch, _SKETCH_SCHEMA)("embedding")
    # Join rows back to their points on a 128-bit hash to avoid shuffling the vectors twice.
    hash_keys = {f"hash_{n}": xxhash64(lit(n), "label", "embedding") for n in range(2)}
    points = keep(
        distinct_vectors.withColumn("sketch", sketch)
        .selectExpr("*", "sketch.*", "size(embedding) AS dimension")
        .withColumns({"point": monotonically_increasing_id(), **hash_keys})
        .drop("sketch"),
        "points",
    )
    link_counts = keep(_count_links(points, similarity_filter), "link_tallies")
    roots = find_component_roots(
        link_counts.filter("node != lower").select("node", "lower")
    )
    totals = (
        link_counts.groupBy("node")
        .agg(*named(n_links="sum(n_links)"))
        .join(roots, "node", "left")
    )
    point_stats = points.join(totals, col("point") == col("node"), "left").select(
        *hash_keys,
        *named(
            n_links="coalesce(n_links, 0) + copies - 1", root="coalesce(lower, point)"
        ),
    )
    hashed_rows = keep(
        valid_rows.select("vec_id", *named(**hash_keys)), "vector_identities"
    )
    members = salted_join(hashed_rows, point_stats, list(hash_keys), ["vec_id"])
    grouped = with_component_id(members.select("vec_id", "n_links", "root"), "vec_id")
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return grouped.unionByName(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _explode_bands(points: DataFrame, bands: LshBands) -> DataFrame:
    """Return one row per point and LSH band, with the point's codes and bucket (``cell``)."""
    shuffle_cost = BLOCK_SIZE / 2

    @arrow_udf("long")
    def choose_band_width(sizes: pa.Array, agreement: pa.Array) -> pa.Array:
        return pa.array(
            bands.cheapest_widths(sizes.to_numpy(), agreement.to_numpy(), shuffle_cost)
        )

    @arrow_udf("array<long>")
    def assign_buckets(codes: pa.Array, widths: pa.Array) -> pa.Array:
        codes = RaggedArray.from_bytes(codes).values.reshape(len(codes), -1)
        widths = widths.to_numpy()
        n_bands = bands.counts[widths]
        buckets = np.empty(n_bands.sum(), np.int64)
        band_widths = widths.repeat(n_bands)
        for width in np.unique(widths):
            buckets[band_widths == width] = bands.cells(
                codes[widths == width], width
            ).ravel()
        return RaggedArray.from_lengths(buckets, n_bands).to_lists()

    probe = f"bigint(conv(hex(substring(code, 1, {_PROBE_BYTES})), 16, 10))"
    squared_biases = [
        f"pow(avg(getbit(probe, {bit})) - 0.5, 2)" for bit in range(8 * _PROBE_BYTES)
    ]
    agreement = expr(
        f"0.5 + 2 * ({' + '.join(squared_biases)}) / {len(squared_biases)}"
    )
    spaces = points.withColumn("probe", expr(probe)).groupBy(*_VECTOR_SPACE_KEY)
    space_stats = spaces.agg(*named(size="count(*)", agreement=agreement))
    widths = keep(
        space_stats.select(
            *_VECTOR_SPACE_KEY, choose_band_width("size", "agreement").alias("width")
        )
    )
    codes = points.select(*_VECTOR_SPACE_KEY, "point", "code", "factors")
    bucketed = salted_join(codes, widths, _VECTOR_SPACE_KEY, ["point"]).withColumn(
        "cells", assign_buckets(substring("code", 1, POOL_BITS // 8), "width")
    )
    return keep(bucketed, "cells").select(
        "*", posexplode("cells").alias("band", "cell")
    )


def _count_links(points: DataFrame, similarity_filter: _SimilarityFilter) -> DataFrame:
    """Return each linked point's link count and smallest reachable point, per tile."""
    bucket_key = [*_VECTOR_SPACE_KEY, "width", "band", "cell"]
    entries = _explode_bands(points, similarity_filter.bands)
    blocks = in_blocks(
        entries, bucket_key, "point", struct("point", "code", "factors"), BLOCK_SIZE
    )
    split_blocks = blocks.filter("divided")
    partners = split_blocks.selectExpr(*bucket_key, "block AS partner")
    same_bucket_pairs = split_blocks.select(*bucket_key, "block").join(
        partners, bucket_key
    )
    block_pairs = same_bucket_pairs.filter("block < partner").select("block", "partner")
    tiles = build_tiles(blocks, block_pairs, split_blocks).drop(
        "label", "cell", "divided"
    )
    candidates = tiles.mapInArrow(similarity_filter.suspects, _CANDIDATE_SCHEMA)
    full_vectors = points.select("point", "code", "factors", "embedding", "copies")
    candidate_vectors = candidates.join(full_vectors, "point")
    return candidate_vectors.groupBy("block", "partner").applyInArrow(
        lambda tile: similarity_filter.recompute(tile), _LINK_COUNT_SCHEMA
    )


class _SimilarityFilter:
    """Vectorized encoding, candidate filtering and exact verification, run on executors."""

    def __init__(self, threshold: float, confidence: float, bands: LshBands, seed: int):
        self._threshold = threshold
        self._confidence = confidence
        self._seed = seed
        self.bands = bands
        self._last_coder: BinaryQuantizer | None = None

    def sketch(self, embeddings: pa.Array) -> pa.Array:
        """Return the binary codes and correction factors for each vector."""
        vectors = RaggedArray.from_lists(embeddings)
        sketches = [None] * len(embeddings)
        for dimension in np.unique(vectors.lengths).tolist():
            indices = np.flatnonzero(vectors.lengths == dimension)
            matrix, norms = _scale_vectors(
                vectors.take(indices).values.reshape(-1, dimension)
            )
            encoded = self._coder(dimension).encode(matrix / norms[:, None])
            for index, code, factors in zip(indices, *encoded):
                sketches[index] = {"code": code.tobytes(), "factors": factors}
        return pa.array(sketches)

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the points in each tile that belong to at least one candidate pair."""
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            left = tile["members"].values
            right = tile["others"].values
            candidate_mask = self._open_pairs(
                left, right, tile["dimension"].as_py(), tile
            )
            left_ids = _get_point_ids(left)[candidate_mask.any(axis=1)]
            right_ids = _get_point_ids(right)[candidate_mask.any(axis=0)]
            if len(points := np.union1d(left_ids, right_ids)):
                yield pa.record_batch(
                    {name: pa.repeat(tile[name], len(points)) for name in _TILE_KEY}
                    | {"point": points}
                    | {
                        "in_block": np.isin(points, left_ids),
                        "in_partner": np.isin(points, right_ids),
                    }
                )

    def recompute(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs with exact cosine similarity and count the links."""
        rows = tile.to_struct_array().combine_chunks()
        left, right = (
            rows.filter(rows.field(side)) for side in ("in_block", "in_partner")
        )
        left_vectors, left_norms = _scale_vectors(_to_matrix(left, "embedding"))
        right_vectors, right_norms = _scale_vectors(_to_matrix(right, "embedding"))
        links = self._open_pairs(left, right, left_vectors.shape[1], rows[0])
        for vector, norm, row in zip(left_vectors, left_norms, links):
            row[row] = (
                right_vectors[row] @ vector / (right_norms[row] * norm)
                >= self._threshold
            )

        nodes, roots = find_tile_components(
            _get_point_ids(left), _get_point_ids(right), links
        )
        n_links = np.zeros(len(nodes), np.int64)
        for side, other_side, adjacency in (
            (left, right, links),
            (right, left, links.T),
        ):
            counts = np.einsum(
                "ij,j->i", adjacency, other_side.field("copies").to_numpy()
            )
            n_links[np.searchsorted(nodes, _get_point_ids(side)[counts > 0])] += counts[
                counts > 0
            ]
        return pa.table({"node": nodes, "lower": roots, "n_links": n_links})

    def _open_pairs(
        self, left: pa.Array, right: pa.Array, dimension: int, tile: pa.StructScalar
    ) -> np.ndarray:
        """Return a mask of pairs that may reach the threshold and share no earlier band."""
        quantizer = self._coder(dimension)
        threshold = self._threshold
        left_codes = _get_code_matrix(left)
        left_factors = _to_matrix(left, "factors")
        right_codes = _get_code_matrix(right)
        right_factors = _to_matrix(right, "factors")
        estimates = quantizer.estimates(
            left_codes, left_factors, right_codes, right_factors
        )

        # The tile's widest error margin prunes nearly all pairs; only the rest need per-pair margins.
        min_factors = (
            side.min(axis=0, keepdims=True) for side in (left_factors, right_factors)
        )
        candidate_mask = (
            estimates
            >= threshold
            - self._confidence * quantizer.deviations(*min_factors, threshold)
        )
        if tile["block"] == tile["partner"]:
            candidate_mask &= _get_point_ids(left)[:, None] < _get_point_ids(right)
        rows, columns = (
            np.flatnonzero(candidate_mask.any(axis=axis)) for axis in (1, 0)
        )
        deviations = quantizer.deviations(
            left_factors[rows], right_factors[columns], threshold
        )
        refined_mask = (
            estimates[np.ix_(rows, columns)] + self._confidence * deviations
            >= threshold
        )

        width = tile["width"].as_py()
        band = tile["band"].as_py()
        buckets = (
            self.bands.cells(side, width).T
            for side in (left_codes[rows], right_codes[columns])
        )
        for left_buckets, right_buckets in islice(zip(*buckets), band):
            refined_mask &= left_buckets[:, None] != right_buckets
        candidate_mask[np.ix_(rows, columns)] &= refined_mask
        return candidate_mask

    def _coder(self, dimension: int) -> BinaryQuantizer:
        if not self._last_coder or self._last_coder.dimension != dimension:
            n_bits = BLOCK_BITS * math.ceil(dimension / BLOCK_BITS)
            self._last_coder = BinaryQuantizer(dimension, n_bits, self._seed)
        return self._last_coder


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as doubles, scaled exactly so squares can't overflow, and their norms."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _get_point_ids(rows: pa.Array) -> np.ndarray:
    return rows.field("point").to_numpy()


def _get_code_matrix(rows: pa.Array) -> np.ndarray:
    return RaggedArray.from_bytes(rows.field("code")).values.reshape(len(rows), -1)


def _to_matrix(rows: pa.Array, field: str) -> np.ndarray:
    return RaggedArray.from_lists(rows.field(field)).values.reshape(len(rows), -1)
