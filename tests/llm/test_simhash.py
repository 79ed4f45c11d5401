"""Test SimHash fingerprints and groups against a pure Python reference and brute-force comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from callcycle.llm import groups, queries, simhash
from callcycle.relational import create_local_df
from callcycle.storage.scratch import keep
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    find_connected_components,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import rows


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * votes.count("1") > len(bit_strings)] for votes in zip(*bit_strings)
        ),
        2,
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return find_connected_components(fingerprints, ids[np.argwhere(adjacency)].tolist())


@pytest.mark.parametrize("step", [simhash.BYTES_PER_STEP, 3])
def test_fingerprints_match_reference(spark, monkeypatch, step):
    monkeypatch.setattr(simhash, "BYTES_PER_STEP", step)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one   TWO        ",
        "É é\xa0x\x1cy\x0bz",
        "a b c d",
    ]
    texts.append(generate_text(1, 5000))
    docs_df = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    for doc_id, row in collect_by_id(
        docs_df.withColumn("print", simhash.fingerprint("text"))
    ).items():
        assert row.print % 2**64 == reference_simhash(texts[doc_id])


@pytest.mark.parametrize(
    "max_distance, block_size, crowd_size",
    [
        (3, simhash.BLOCK_SIZE, simhash.CROWD_SIZE),
        (3, 16, simhash.CROWD_SIZE),
        (5, 16, simhash.CROWD_SIZE),
        (3, 16, 20),
    ],
)
def test_groups_match_brute_force(
    spark, monkeypatch, max_distance, block_size, crowd_size
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(simhash, "CROWD_SIZE", crowd_size)
    monkeypatch.setattr(groups, "EDGES_PER_TASK", block_size * 10)
    rng = random.Random(3)

    def flip_random_bits(value: int, n_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    base_values = [rng.getrandbits(64) for _ in range(400)]
    variants = [flip_random_bits(base, 1 + n % 7) for n, base in enumerate(base_values)]
    # Two skewed buckets, each sharing an upper half; the two halves differ by one bit.
    skewed_values = [
        flip_random_bits(base_values[0] ^ n % 3 // 2 << 63, 4, bit_width=26)
        for n in range(900)
    ]
    chain = [0]
    for _ in range(100):
        chain.append(flip_random_bits(chain[-1], max_distance))
    values = [*base_values, *variants, *skewed_values, *chain, *[base_values[1]] * 700]
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    actual = rows(
        simhash.group_fingerprints(fingerprints_df, max_distance), "doc_id component_id"
    )
    assert actual == sorted(brute_force_clusters(fingerprints, max_distance).items())


def test_skewed_buckets_avoid_all_pairs_comparison_without_missing_pairs(spark):
    rng = np.random.default_rng(4)
    # Two skewed buckets whose upper halves differ by one bit, each with a small neighboring bucket.
    bucket_sizes = {0b0001: 300, 0b0011: 9000, 0b0111: 9000, 0b1111: 300}
    buckets = [
        upper << 32 | rng.integers(1 << 26, size=n) for upper, n in bucket_sizes.items()
    ]
    fingerprints = np.unique(np.concatenate(buckets))

    def find_near_pairs(
        left_values: np.ndarray, right_values: np.ndarray
    ) -> set[frozenset]:
        return {
            frozenset((left, right))
            for left in left_values
            for right in right_values[np.bitwise_count(left ^ right_values) <= 3]
            if left != right
        }

    fingerprints_df = create_local_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    tiles = [
        tuple(map(np.array, row))
        for row in simhash.build_candidate_tiles(fingerprints_df, 3).collect()
    ]
    expected = find_near_pairs(fingerprints, fingerprints)
    assert len({frozenset(value >> 32 for value in pair) for pair in expected}) >= 7
    assert set().union(*(find_near_pairs(*tile) for tile in tiles)) == expected
    assert (
        sum(len(left_values) * len(right_values) for left_values, right_values in tiles)
        < len(fingerprints) ** 2 / 40
    )


@pytest.fixture(params=["few ids lose rows", "many ids lose rows"])
def any_number_of_losers(request, monkeypatch):
    if request.param == "many ids lose rows":
        monkeypatch.setattr(simhash, "MAX_BROADCAST_IDS", 0)


def test_deduplication_keeps_one_row_per_group(spark, any_number_of_losers):
    text = generate_text(5, 3000)
    docs = [
        (4, text),
        (2, text.upper()),
        (2, text.upper()),
        (7, text + " more"),
        (9, generate_text(6, 50)),
    ]
    docs += [(5, None), (6, ""), (None, text)]
    docs_df = create_local_df(spark, docs, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: lit(0) for name in ("fingerprint", "rank", "kept_id")}
    )
    actual = rows(simhash.near_duplicate_groups(docs_df), "doc_id component_id")
    assert actual == [(2, 2), (2, 2), (4, 2), (5, 5), (6, 5), (7, 2), (9, 9), (None, 2)]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id rank") == [(2, 0), (5, 0), (9, 0), (None, 0)]


def test_duplicate_id_tie_break_is_independent_of_row_order(
    spark, any_number_of_losers
):
    first, second, third = sorted(generate_text(seed, 80) for seed in range(3))
    docs = [(1, first, "b"), (1, first, "a"), (1, second, "a"), (1, None, "a")]
    docs += [
        (2, first, "a"),
        (2, first, "b"),
        (3, third, None),
        *[(None, third, "c")] * 2,
    ]
    expected = [(1, first, "a"), (3, third, None), *[(None, third, "c")] * 2]
    for ordered_docs in (docs, docs[::-1]):
        docs_df = create_local_df(
            spark, ordered_docs, "doc_id long, text string, stays string"
        )
        docs_df = docs_df.withColumns({name: lit(0) for name in ("judged_id", "a.b")})
        assert (
            rows(simhash.drop_near_duplicates(docs_df), "doc_id text stays") == expected
        )


def test_texts_with_distinct_ids_are_not_shuffled(spark, data_dir):
    docs_df = queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    plan = (
        simhash.drop_near_duplicates(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_empty_input_returns_empty_result(spark):
    assert simhash.drop_near_duplicates(
        create_local_df(spark, [], DOCUMENT_SCHEMA)
    ).isEmpty()


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    component_ids = brute_force_clusters(fingerprints, 3)
    assert len(set(component_ids.values())) < len(component_ids)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        rows(queries.find_simhash_groups(spark, str(data_dir / "sf0.01"))) == expected
    )


@pytest.fixture(scope="module")
def index_joins(spark):
    """Return the (join strategy, join key) pairs in the physical plan for a small index."""
    fingerprints_df = keep(spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"))
    plan = (
        simhash.build_candidate_tiles(fingerprints_df, 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    return re.findall(r"(\w+Join) \[(\w+)#", plan)


def test_small_index_variants_are_not_broadcast(index_joins):
    assert [
        strategy for strategy, join_key in index_joins if join_key == "signature"
    ] == ["SortMergeJoin"]


def test_small_index_blocks_are_not_broadcast(index_joins):
    assert [
        strategy for strategy, join_key in index_joins if join_key != "signature"
    ] == ["SortMergeJoin"] * 2
