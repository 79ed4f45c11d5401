"""Test embedding deduplication against NumPy brute force, and the prefilter's cosine estimates."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callcycle.llm import embedding_dedup, queries
from callcycle.llm.bands import LshBands
from callcycle.llm.binary_codes import BinaryQuantizer
from callcycle.llm.embedding_dedup import BLOCK_SIZE, EXACT_OPTIONS
from callcycle.relational import create_local_df
from tests.llm.support import find_connected_components, read_sample_rows
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(ids, vectors, labels) -> list[tuple]:
    matrix, ids, labels = (
        normalize_vectors(np.array(vectors, float)),
        np.array(ids),
        np.array(labels),
    )
    adjacency = (
        (matrix @ matrix.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (i, n, roots[i], i == roots[i])
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.mark.parametrize(
    "cosine, dimension, n_bits",
    [*((c, 40, 128) for c in (0.0, 0.5, 0.98, 1.0)), (0.98, 300, 384)],
)
def test_cosine_estimates_are_unbiased_and_within_error_bounds(
    cosine, dimension, n_bits
):
    pair = np.zeros((2, dimension))
    pair[0, 0], pair[1, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    errors, deviations = [], []
    for seed in range(300):
        quantizer = BinaryQuantizer(dimension, n_bits, seed)
        codes, factors = quantizer.encode(pair)
        errors.append(
            quantizer.estimates(codes, factors, codes, factors)[0, 1] - cosine
        )
        deviations.append(quantizer.deviations(factors, factors, cosine)[0, 1])
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(300)
    assert np.std(errors) < 1.1 * np.mean(deviations)


def make_correlated_vectors(rng, n_vectors: int, mean_cosine: float) -> np.ndarray:
    noise = normalize_vectors(rng.normal(size=(n_vectors, 64)))
    return normalize_vectors(
        np.sqrt(mean_cosine) * normalize_vectors(np.ones(64))
        + np.sqrt(1 - mean_cosine) * noise
    )


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("mean_cosine, most_work", [(0, 0.05), (0.7, 0.25)])
def test_lsh_bands_prune_most_comparisons_and_meet_recall_guarantee(
    mean_cosine, most_work
):
    rng = np.random.default_rng(2)
    quantizer = BinaryQuantizer(64, 128, 0)
    bands = LshBands(0.98, 1e-6, 0)
    vectors = make_correlated_vectors(rng, 100_000, mean_cosine)
    codes, near_codes = (
        quantizer.encode(side)[0]
        for side in (vectors, rotate_vectors(rng, vectors, 0.98))
    )
    bit_means = np.unpackbits(codes, axis=1).mean(axis=0)
    bit_match_prob = np.mean(bit_means**2 + (1 - bit_means) ** 2, keepdims=True)
    (width,) = bands.cheapest_widths(
        np.array([len(vectors)]), bit_match_prob, fare=BLOCK_SIZE / 2
    )
    buckets = bands.cells(codes, width)
    # Every pair is exactly at the threshold; the expected number of false negatives is 0.1.
    assert (buckets != bands.cells(near_codes, width)).all(axis=1).sum() <= 2
    comparisons = sum((np.unique_counts(band).counts ** 2).sum() for band in buckets.T)
    assert comparisons < most_work * len(vectors) ** 2


def test_band_width_is_chosen_per_label_without_missing_matches(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SIZE", 40)
    rng = np.random.default_rng(3)
    vectors = make_correlated_vectors(rng, 1500, 0.5)
    vectors = np.vstack([vectors, rotate_vectors(rng, vectors[:300], 0.9801)])
    ids = list(range(len(vectors)))
    labels = [int(n % 300 == 0) for n in range(len(vectors))]
    df = create_local_df(spark, zip(ids, vectors.tolist(), labels), VECTOR_SCHEMA)
    with patch.object(
        embedding_dedup, "in_blocks", wraps=embedding_dedup.in_blocks
    ) as in_blocks_spy:
        assert rows(
            embedding_dedup.find_near_duplicate_groups(df)
        ) == brute_force_dedup(ids, vectors, labels)
    widths = dict(
        rows(in_blocks_spy.call_args.args[0].select("label", "width").distinct())
    )
    assert widths[0] > 5 and widths[1] == 0


def test_deduplicates_high_dimensional_vectors(spark):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(1, 50_000)))
    vectors = [
        *base,
        *rotate_vectors(rng, base, 0.981),
        *rotate_vectors(rng, base, 0.979),
        [1.0, 2.0],
    ]
    df = create_local_df(
        spark, [(n, list(vector), 1) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicate_groups(df)
    assert rows(result_df, "n_links component_id") == [(0, 2), (0, 3), (1, 0), (1, 0)]


@pytest.mark.parametrize(
    "block_size, options", [(BLOCK_SIZE, {}), (40, {}), (150, EXACT_OPTIONS)]
)
def test_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, monkeypatch, block_size, options
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SIZE", block_size)
    rng = np.random.default_rng(1)
    centre, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
    # Cluster pairs fall on both sides of the threshold; on the arc, only adjacent vectors match.
    cluster = centre + rng.normal(scale=0.03, size=(400, 24))
    arc = [
        3 * (np.cos(angle) * centre + np.sin(angle) * orthogonal)
        for angle in np.arange(1, 5, 0.19)
    ]
    vectors = np.vstack([cluster, arc, [cluster[0]] * 400, rng.normal(size=(400, 24))])
    ids = rng.permutation(len(vectors)).tolist()
    labels = [int(n % 9 == 8) for n in range(len(vectors))]
    df = create_local_df(spark, zip(ids, vectors.tolist(), labels), VECTOR_SCHEMA)
    result_df = embedding_dedup.find_near_duplicate_groups(df, **options)
    assert rows(result_df) == brute_force_dedup(ids, vectors, labels)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
    ]
    matched = [(20, [1e300, 0.0], 1), (21, [1e-300, -0.0], 1), (21, [1e-300, 0.0], 1)]
    df = create_local_df(
        spark, [*unmatched, *matched, (None, [1.0, 0.1], 1)], VECTOR_SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicate_groups(
        df.withColumn("n_links", lit("clash"))
    )
    assert rows(result_df) == [
        *((n, 0, n, True) for n in range(15)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)),
    ]
    assert embedding_dedup.find_near_duplicate_groups(df.limit(0)).isEmpty()


def test_sample_data_matches_brute_force(spark, data_dir):
    sample = read_sample_rows(data_dir, "embeddings", "sf0.1")
    expected = brute_force_dedup(*zip(*(row.values() for row in sample)))
    assert (
        rows(queries.find_embedding_groups(spark, str(data_dir / "sf0.1"))) == expected
    )
