"""Tests for the daily refresh, its reconciliation checks and its CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from callcycle import DataQualityError, Rules
from callcycle.cli import main
from callcycle.operators import facts, kpis
from callcycle.plans import curated, reviews
from callcycle.plans.model import ACTIVITY_TABLES, NAMED_ORG_TABLES, ORG_TABLES, Model
from callcycle.quality import integrity
from callcycle.queries import checks
from callcycle.sources.landing import Landing
from callcycle.storage.linked import LinkedTable
from tests.builders import (
    IN,
    OUT,
    make_billing_row,
    make_event_row,
    make_five_store_dataset,
    make_listing_row,
    make_backlog_row,
    make_order_row,
    make_plan_row,
    target,
)
from tests.support import (
    get_parquet_mtimes,
    collect_json_rows,
    rows,
    read_text_lines,
)


def read_run_summaries(output_dir):
    summaries = [
        json.loads(path.read_text())
        for path in (output_dir / "summaries").glob("*.json")
    ]
    return sorted(summaries, key=lambda summary: summary["started"])


def collect_all_outputs(results):
    tables = {name: results.read(name).drop("run_id") for name in results.schemas}
    tables |= {name: LinkedTable(results, name).read() for name in results.links}
    exported_lists = {
        path.name: set(read_text_lines(path))
        for path in Path(results.path, "lists").iterdir()
    }
    return {name: collect_json_rows(df) for name, df in tables.items()} | exported_lists


def make_two_month_dataset():
    tables = make_five_store_dataset()
    tables["route_plan"].append(make_plan_row(1, 8, month=9))
    september_events = [("9:00", IN), ("9:45", OUT), ("9:50", "PAUSA")]
    tables["checkin_log"] += [
        make_event_row(1, 8, *event, month=9) for event in september_events
    ]
    tables["file_listing"].append(
        make_listing_row(
            "b1/checkins/9.csv", modified=datetime(2026, 10, 1, 7, 0, 0, 1)
        )
    )
    return tables


def get_written_partitions(version, folder="curated"):
    root = Path(version.path, folder)
    return {str(file.parent.relative_to(root)) for file in get_parquet_mtimes(root)}


def test_rebuilds_only_curated_partitions_with_changed_inputs(spark, landing, tmp_path):
    tables = make_two_month_dataset()

    def build(folder="updated"):
        model = Model.from_landing(spark, landing(**tables), details=None)
        model.share(*NAMED_ORG_TABLES, "events", "orders", "dim_store", "dim_rep")
        return curated.build_curated(model, tmp_path / folder)

    first_version = build()
    assert build().number == first_version.number

    tables["order_log"].append(make_order_row(9, 1, 8, 25, month=9))
    tables["store_registry"][1]["store_name"] = "Renamed"
    tables["org_base"][-1]["n2_code"] = "21000"
    second_version = build()
    assert get_written_partitions(second_version) == {
        *(
            f"{table}/month=2026-09"
            for table in ("fact_order", "store_month", "rep_daily")
        ),
        *(f"{table}/month=2026-10" for table in ("fact_plan", "store_month")),
        *curated.SNAPSHOT_TABLES,
    }
    assert rows(curated.compare_monthly_figures(first_version, second_version)) == [
        ("2026-09", "rebuilt", 1, 1, 1, 1, 1, 0, 25),
        ("2026-10", "kept", 0, 4, 4, 3, 3, 200, 200),
    ]

    tables |= {
        name: make_five_store_dataset()[name]
        for name in ("route_plan", "checkin_log", "order_log")
    }
    incremental = build()
    full_rebuild = build("fresh")
    for name in full_rebuild.schemas:
        assert rows(incremental.read(name).drop("run_id")) == rows(
            full_rebuild.read(name).drop("run_id")
        )


def test_invalid_rules_file_exits_with_usage_error(tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"week_weights": {"S1": 100}}')
    with pytest.raises(SystemExit):
        main(["refresh", "in", "out", "--rules", str(tmp_path / "rules.json")])
    assert "each week band" in capsys.readouterr().err


def test_off_day_visits_reconcile_under_window_rule(spark, scenario):
    model = Model.from_landing(spark, scenario, Rules(order_rule="window"), timed=False)
    result_df = curated.reconcile_model_rollups(
        model.share(*ACTIVITY_TABLES, *ORG_TABLES, "activity")
    )
    assert set(rows(result_df, "verdict")) == {"ok"}


def test_strict_run_fails_without_writing_results(spark, scenario, tmp_path):
    assert main(["refresh", scenario, str(tmp_path), "--strict"]) == 1
    (summary,) = read_run_summaries(tmp_path)
    assert summary["status"] == "failed" and "no_login" in summary["error"]
    assert not (tmp_path / "runs").exists()


def test_live_publishing_fails_fast(spark, scenario, tmp_path):
    assert main(["refresh", scenario, str(tmp_path), "--publish", "live"]) == 1
    assert not any(tmp_path.iterdir())


def test_reconciliation_detects_missing_and_duplicate_rows(model):
    corrupted_facts = (
        model.fact_plan.union(model.fact_plan.filter("store_id = '1'")),
        model.fact_visit.filter("store_id != '2'"),
        model.fact_order.withColumn("order_total", expr("order_total + 0.002")),
    )
    sources = (model.plan, model.events, model.orders)
    result_df = integrity.reconcile_facts(
        sources, corrupted_facts, model.dim_store.filter("store_id != '9'")
    )
    assert rows(result_df.filter("verdict != 'ok'"), "table_name measure") == [
        ("fact_order", "order_value"),
        ("fact_plan", "repeated_keys"),
        ("fact_plan", "rows"),
        ("fact_visit", "events"),
        ("fact_visit", "unknown_stores"),
    ]


def test_failed_reconciliation_writes_no_curated_tables(
    spark, scenario, tmp_path, monkeypatch
):
    original_fact_order = facts.fact_order
    monkeypatch.setattr(
        facts, "fact_order", lambda *args: original_fact_order(*args).filter("on_plan")
    )
    model = Model.from_landing(spark, scenario, details=None).share(
        "plan", "events", "orders"
    )
    with pytest.raises(DataQualityError, match="conservation"):
        curated.build_curated(model, tmp_path)
    assert not any(tmp_path.iterdir())


def test_additivity_check_raises_on_rollup_mismatch(spark, scenario, monkeypatch):
    original_org_rollup = kpis.org_rollup

    def drop_supervisor_from_rollup(*args):
        return original_org_rollup(*args).filter("org_code != '2310'")

    monkeypatch.setattr(kpis, "org_rollup", drop_supervisor_from_rollup)
    with pytest.raises(DataQualityError, match='"cut":"N3"'):
        checks.check_additivity(spark, scenario)


def test_billing_mismatches_are_reported_as_warnings(spark, landing, tmp_path, caplog):
    tables = make_five_store_dataset()
    tables["sellin_backlog"] += [
        make_backlog_row(8, 3, 7),
        make_backlog_row(9, 1, 0.05),
    ]
    tables["sellin_summary"].append(
        make_billing_row(1, year_month="2026/09", source_file="b2/sellin/s.xlsx")
    )
    tables["store_targets"] = [target(store, 100) for store in (1, 2, 4, 5, 77)]
    landing_zone = Landing(spark, landing(**tables))
    summary_df = reviews.reconcile_billing(landing_zone, tmp_path / "out", strict=True)
    columns = "off_plan_revenue backlog_diffs budget_diffs target_budget"
    assert rows(summary_df, columns) == [(500, 1, 2, 400)]
    differences = read_text_lines(tmp_path / "out/version=1/lists/sellin_diffs")
    assert "2026-10;3;backlog;True;0,0000;7,0000" in differences
    assert "sellin_without_plan" in caplog.text
