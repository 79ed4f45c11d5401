"""Pre-filtering preserves results and keeps unaffected rows out of shuffles."""

from unittest.mock import patch

import pytest

from callcycle import sieve
from callcycle.operators import ingest
from callcycle.plans import staging
from callcycle.relational import create_local_df
from callcycle.sources.landing import COLUMNS, Landing, get_schema_ddl
from callcycle.storage.scratch import keep
from tests.support import rows, settings

N_LINES = 5000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def lines(spark):
    """Return synthetic check-in rows where the last ten duplicate the first ten."""
    column_exprs = {
        "row_id": "id",
        "source_file": "if(id < 10, 'b/checkins/early.csv', 'b/checkins/late.csv')",
        "login": "'ANA'",
        "event_time": "'05/10/2026 09:00:00'",
        "store_code": f"1 + id % {N_LINES}",
        "event_kind": "'CHECKIN'",
    }
    columns = COLUMNS["checkin_log"].items()
    cast_exprs = [
        f"cast({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in columns
    ]
    return keep(spark.range(0, N_LINES + 10, 1, 2).selectExpr(*cast_exprs))


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("n_words", [sieve.N_WORDS, 1])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, n_words):
    monkeypatch.setattr(sieve, "N_WORDS", n_words)
    large_df = spark.range(600).selectExpr(
        "nullif(id % 200, 7) AS key", "id AS word", "id AS bits"
    )
    small_df = spark.range(40).selectExpr(
        "nullif(id % 35 * 7, 7) AS key", "id AS found"
    )
    assert rows(sieve.sparse_join(large_df, small_df, ["key"], how)) == rows(
        large_df.join(small_df, "key", how)
    )


def test_row_status_shuffles_only_duplicate_candidates(spark, lines):
    parsed_df = keep(ingest.CHECKINS.parse(lines))
    (status_df,) = ingest.with_row_status({ingest.CHECKINS: parsed_df}).values()
    actual = rows(status_df, "row_id kept_row_id")
    assert actual == [(n, None) for n in range(N_LINES)] + [
        (N_LINES + n, n) for n in range(10)
    ]
    assert 0 < count_shuffled_rows(status_df) < 100


def test_raw_cell_lookup_shuffles_only_rejected_rows(spark, lines):
    rejected_df = lines.filter("row_id < 3").selectExpr(
        "'checkin_log' AS source_table", "row_id"
    )
    quarantine_df = ingest.with_raw_cells(rejected_df, lambda _: lines)
    assert rows(quarantine_df, "row_id raw_cells.store_code") == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
    ]
    assert 0 < count_shuffled_rows(quarantine_df) < 100


def test_tracing_withdrawn_rows_does_not_shuffle_unaffected_rows(
    spark, lines, tmp_path
):
    lines.write.parquet(str(tmp_path / "checkin_log.parquet"))
    create_local_df(spark, [], get_schema_ddl("order_log")).write.parquet(
        f"{tmp_path}/order_log.parquet"
    )
    sources = (ingest.CHECKINS, ingest.ORDERS)
    withdrawn_files = [("checkin_log", "b/checkins/early.csv")]
    before, after = (
        staging.stage_sources(
            Landing(spark, tmp_path, withdrawn_df), tmp_path / "out", sources
        )
        for withdrawn_df in (
            None,
            create_local_df(
                spark, withdrawn_files, "source_table string, source_file string"
            ),
        )
    )
    with patch("callcycle.relational._BYTES_WORTH_A_TASK", 1):
        replacements_df = staging.trace_withdrawn_rows(before, after)
    actual = rows(replacements_df, "row_id action new_row_id")
    assert actual == [(n, "replaced", N_LINES + n) for n in range(10)]
    assert rows(after.accepted(ingest.CHECKINS), "row_id") == list(
        range(10, N_LINES + 10)
    )
    assert 0 < count_shuffled_rows(replacements_df) < 200


def test_deduplication_shuffles_only_duplicate_candidates(spark, lines):
    first_row_df = lines.filter("row_id = 0")
    annotated_df = first_row_df.withColumns(
        {"row_id": first_row_df.row_id - 1, "other_cells": first_row_df.login}
    )
    raw_df = keep(lines.union(annotated_df))
    with patch("callcycle.relational._BYTES_WORTH_A_TASK", 1):
        events_df = ingest.CHECKINS.ingested(raw_df)
    actual = rows(events_df)
    assert len(actual) == N_LINES + 1
    assert actual == rows(ingest.CHECKINS.accepted(ingest.CHECKINS.parse(raw_df)))
    assert 0 < count_shuffled_rows(events_df) < 100
