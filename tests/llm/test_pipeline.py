"""Test each stage of the corpus pipeline."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from callcycle.llm import queries
from callcycle.relational import create_local_df
from callcycle.storage.scratch import keep
from tests.llm.support import generate_text, read_sample_rows, split_words
from tests.support import rows


def collect_stage_results(spark, docs_df, input_dir) -> list[list]:
    results = []
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        result_df = keep(stage(spark, docs_df, str(input_dir)), name)
        assert (
            stage_number == len(corpus_pipeline.STAGES)
            or result_df.dtypes == docs_df.dtypes
        )
        results.append(result_df.collect())
        docs_df = result_df
    return results


def test_each_stage_produces_expected_output(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    docs_df = queries.read_table(spark, str(input_dir), "documents")
    filtered, deduplicated, mixed, encoded = collect_stage_results(
        spark, docs_df, input_dir
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = read_sample_rows(data_dir, "labels")
    assert sum(
        (row["doc_id"] in retained_ids) != row["quality"] for row in labels
    ) <= 0.02 * len(labels)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    expected = sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == expected
    assert (
        rows(corpus_pipeline.run(spark, str(input_dir)), "doc_id decoded_sha256")
        == expected
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(data_dir, "labels") if row["quality"]
    }
    high_quality_texts = [
        doc["text"]
        for doc in read_sample_rows(data_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    edge_case_rows = [
        (None, None, None),
        (1, "", ""),
        (2, generate_text(0, 100_000), "a"),
        *[(3, "tie", None)] * 2,
    ]
    edge_case_rows.append((4, high_quality_texts[0], None))
    docs_df = create_local_df(
        spark, edge_case_rows, "doc_id long, text string, source string"
    ).withColumns(
        {
            name: lit(name)
            for name in "score size rate fingerprint component_id token_ids".split()
        }
    )
    *stage_results, encoded = (
        stage(spark, docs_df, input_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert {row for result in stage_results for row in result} <= set(docs_df.collect())
    filtered_counts, deduplicated_counts, mixed_counts = (
        Counter(row.doc_id for row in result) for result in stage_results
    )
    assert (
        filtered_counts[4] == 1
        and filtered_counts[None] == filtered_counts[1]
        and filtered_counts[3] in (0, 2)
    )
    assert deduplicated_counts == dict.fromkeys([None, 1, 2, 3, 4], 1)
    # The small null source is upsampled at the maximum rate; the "" source has no words to sample.
    assert mixed_counts == {None: 2, 3: 4, 4: 2, 2: mixed_counts[2]} and mixed_counts[
        2
    ] in (1, 2)
    assert len(encoded) == len(edge_case_rows)


def test_empty_input_returns_empty_result(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels"):
        df = queries.read_table(spark, str(data_dir / "sf0.001"), table_name)
        df.limit(0).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
