"""Test per-source token targets, repetition rates and document resampling."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from callcycle.llm import mixing, queries
from callcycle.relational import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    collect_by_id,
    get_physical_plan,
    read_sample_rows,
    split_words,
)
from tests.support import rows


def targets(spark, sources, total_share=1.5, max_rate=2):
    sources_df = create_local_df(
        spark, sources, "source string, source_size long, weight double"
    )
    return dict(
        rows(
            mixing.compute_repetition_rates(sources_df, total_share, max_rate),
            "source target",
        )
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # With a budget of 300, a's share of 187.5 is capped at 20, then b's 186.7 of the remaining 280 at 80.
    sources = [("a", 10, 5.0), ("b", 40, 2.0), ("c", 150, 1.0)]
    assert targets(spark, sources) == {"a": 20, "b": 80, "c": 200}


def test_sources_without_tokens_or_weight_get_zero_despite_unused_budget(spark):
    sources = [("a", 0, 5.0), ("b", 100, None), ("c", 100, 0.0), ("d", 10, 1.0)]
    assert targets(spark, sources) == {"a": 0, "b": 0, "c": 0, "d": 20}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    source_names = ["é", None, "a", "B", ""]
    docs_df = create_local_df(
        spark, [(1, "x y", name) for name in source_names], DOCUMENT_SCHEMA
    )
    weights = dict(rows(queries.compute_source_rates(docs_df), "source weight"))
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


@pytest.mark.parametrize("broadcast_bytes", [mixing.MAX_BROADCAST_BYTES, 0])
def test_resampling_replicates_integer_rate_and_samples_fractional_part(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    source_expr = (
        "CASE WHEN id < 4000 THEN 'hot' WHEN id < 4100 THEN 'unlisted' END AS source"
    )
    docs_df = spark.range(6100).selectExpr("id AS doc_id", "'x' AS text", source_expr)
    rates_df = create_local_df(
        spark, [("hot", 2.25), (None, 0.5)], "source string, rate double"
    )
    resampled_ids = rows(mixing.resample_documents(docs_df, rates_df), "doc_id")
    copy_counts = Counter(resampled_ids)
    assert {copy_counts[doc_id] for doc_id in range(4000)} == {2, 3}
    assert sum(copy_counts[doc_id] for doc_id in range(4000)) == pytest.approx(
        9000, abs=120
    )
    assert not any(copy_counts[doc_id] for doc_id in range(4000, 4100))
    assert sum(copy_counts[doc_id] for doc_id in range(4100, 6100)) == pytest.approx(
        1000, abs=100
    )
    assert (
        rows(mixing.resample_documents(docs_df.repartition(5), rates_df), "doc_id")
        == resampled_ids
    )
    assert (
        rows(mixing.resample_documents(docs_df, rates_df, seed=1), "doc_id")
        != resampled_ids
    )


def test_preserves_edge_case_rows_and_conflicting_columns_without_shuffle(spark):
    docs_df = create_local_df(
        spark, [(None, None, None), (1, "a", None), (1, "a", None)], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("RATE", "source_key", "target", "a.b")}
    )
    resampled_df = mixing.resample_documents(
        docs_df, create_local_df(spark, [(None, 2.0)], "source string, rate double")
    )
    assert resampled_df.columns == docs_df.columns
    assert Counter(resampled_df.collect()) == Counter(docs_df.collect() * 2)
    assert "Exchange hashpartitioning" not in get_physical_plan(resampled_df)


def test_empty_input_returns_empty_result(spark):
    docs_df = create_local_df(spark, [], DOCUMENT_SCHEMA)
    assert mixing.resample_documents(
        docs_df, queries.compute_source_rates(docs_df)
    ).isEmpty()


def test_added_columns_overwrite_existing_columns(spark):
    docs_df = create_local_df(spark, [(1, "a", "s")], DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' rate", "'x' copy"
    )
    rates_df = create_local_df(spark, [("s", 2.0)], "source string, rate double")
    assert rows(
        mixing.resample_documents(docs_df, rates_df, copy_column="copy"), "rate copy"
    ) == [("x", 0), ("x", 1)]
    assert rows(
        mixing.join_source_metadata(docs_df, rates_df, ["doc_id"]), "rate copy"
    ) == [(2, "x")]


def reference_targets(source_sizes: Counter) -> dict[str, float]:
    weights = dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped_targets.values())
        allocations = {
            name: remaining_budget * weights[name] / sum(weights.values())
            for name in weights
        }
        if not (
            over_cap := [
                name
                for name in allocations
                if allocations[name] > 2 * source_sizes[name]
            ]
        ):
            return allocations | capped_targets
        for name in over_cap:
            capped_targets[name] = 2 * source_sizes[name]
            del weights[name]


def test_resampled_sizes_approximate_targets_on_sample_data(spark, data_dir):
    result_df = queries.mix_sources(spark, str(data_dir / "sf0.1"))
    assert_no_python_udfs(result_df)
    rows_by_id = collect_by_id(result_df)
    docs = read_sample_rows(data_dir, "documents", "sf0.1")
    source_sizes = Counter()
    resampled_sizes = Counter()
    target_sizes = {}
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert row.size == len(split_words(doc["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        source_sizes[doc["source"]] += row.size
        resampled_sizes[doc["source"]] += row.taken
        target_sizes[doc["source"]] = row.target
    assert all(
        rows_by_id[doc["doc_id"]].source_size == source_sizes[doc["source"]]
        for doc in docs
    )
    assert sum(target_sizes.values()) == pytest.approx(1.5 * source_sizes.total())
    assert target_sizes == pytest.approx(reference_targets(source_sizes))
    assert dict(resampled_sizes) == pytest.approx(target_sizes, rel=0.2)
