"""Test the Feistel permutation and the shard assignment derived from it."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from callcycle.llm import queries
from callcycle.llm.sharding import Permutation, assign_shards, write_shards
from callcycle.relational import create_local_df
from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, read_sample_rows
from tests.support import rows, settings


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


def reference_position(index: int, size: int, seed: int) -> int:
    """Apply six Feistel rounds in pure Python, cycle-walking until the result is in range."""
    key_bytes = hashlib.sha512(str(seed).encode()).digest()
    half_modulus = 2
    while half_modulus * half_modulus < size:
        half_modulus *= 2
    while True:
        left, right = divmod(index, half_modulus)
        for offset in range(0, 48, 8):
            round_hash = right ^ int.from_bytes(
                key_bytes[offset : offset + 8], "little"
            )
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                round_hash = (round_hash ^ round_hash >> shift) * factor % 2**64
            left, right = right, left ^ round_hash % half_modulus
        if (index := right * half_modulus + left) < size:
            return index


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_permutation_is_pseudorandom_for_small_and_large_sizes():
    indices = np.arange(10_000)
    for size in (10_000, 10**15):
        positions_a, positions_b = (
            Permutation(size, seed).forward(indices) for seed in (0, 1)
        )
        assert (
            np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
            < 0.05
        )
        assert positions_a.mean() == pytest.approx(size / 2, rel=0.05)


def test_assignment_is_reproducible_from_seed_regardless_of_partitioning(spark):
    docs_df = spark.range(1000).selectExpr("id * 7 AS doc_id").repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(assign_shards(docs_df, 7, seed=5), "doc_id shard slot")
    positions = [reference_position(index, 1000, 5) for index in range(1000)]
    assert actual == [
        (index * 7, position % 7, position // 7)
        for index, position in enumerate(positions)
    ]


def test_null_and_duplicate_rows_get_unique_positions(spark):
    docs_df = create_local_df(
        spark, [(None, None, None)] * 50 + [(1, "", "a")] * 50, DOCUMENT_SCHEMA
    )
    conflicting_columns = {
        name: lit(name) for name in ("position", "part", "shift", "slot")
    }
    sharded_df = assign_shards(docs_df.withColumns(conflicting_columns), 3)
    assert rows(sharded_df, "shard slot") == expected_shard_positions(100, 3)
    assert set(rows(sharded_df, "position part shift")) == {
        ("position", "part", "shift")
    }
    assert assign_shards(docs_df.limit(0), 3).isEmpty()


def test_long_document_occupies_one_slot_without_splitting(spark):
    docs_df = spark.range(4).selectExpr(
        "id AS doc_id", "repeat('é', if(id = 0, 5000000, 1)) AS text"
    )
    sharded_df = assign_shards(docs_df, 2).withColumn("length", length("text"))
    assert rows(sharded_df, "shard slot") == expected_shard_positions(4, 2)
    assert rows(sharded_df, "length") == [1, 1, 1, 5_000_000]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            assign_shards(spark.range(500).toDF("doc_id"), 2), str(tmp_path / "shards")
        )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(250))


def test_sample_data_is_sharded_evenly(spark, data_dir):
    rows_by_id = collect_by_id(queries.shard_documents(spark, str(data_dir / "sf0.01")))
    docs = read_sample_rows(data_dir, "documents")
    assert sorted(
        (row.shard, row.slot) for row in rows_by_id.values()
    ) == expected_shard_positions(len(docs), 40)
    for doc in docs:
        content = doc["text"].encode()
        assert rows_by_id[doc["doc_id"]][1:4] == (
            len(content) + 16,
            zlib.crc32(content),
            "rows",
        )
