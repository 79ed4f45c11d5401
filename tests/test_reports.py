"""Tests for manager report contents and the audits that detect invalid reports."""

import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from callcycle import Rules
from callcycle.operators import ingest, timelines
from callcycle.operators.views import VIEW_KEY
from callcycle.plans import reports
from callcycle.plans.model import Model
from callcycle.sources.landing import Landing
from callcycle.storage.scratch import keep
from callcycle.storage.versions import VersionStore
from tests.builders import (
    IN,
    make_event_row,
    make_five_store_dataset,
    make_hierarchy_row,
    make_plan_row,
    position,
    make_store_row,
)
from tests.support import assert_row, rows, settings, read_text_lines


@pytest.fixture(scope="module")
def built(model):
    assembled = reports.assemble_reports(model, reports.compute_report_metrics(model))
    return reports.Reports(*map(keep, vars(assembled).values()))


def test_report_contains_only_rows_from_its_view(spark, model, tmp_path):
    reports.build_reports(model, tmp_path)
    version = VersionStore(spark, tmp_path).latest()
    assert version.read("failed_views").isEmpty()
    report_df = spark.read.parquet(
        f"{version.path}/reports/view_level=N3/view_code=2110"
    )

    def get_section(name):
        return report_df.filter(col("section") == name).select(f"{name}.*")

    assert rows(get_section("stores"), "store_id") == list("1234")
    for name in ("roster", "kpis", "hours", "entries"):
        assert set(rows(get_section(name), "rep_id")) == {"101"}
    is_future_by_day = dict(rows(get_section("days"), "label future"))
    assert is_future_by_day == {"05/10": False, "06/10": False, "09/10": True}
    assert_row(
        get_section("totals"),
        "true",
        total_date=date(2026, 10, 6),
        planned=3,
        budget=400,
    )


def test_totals_roll_up_to_top_level(built):
    assert_row(
        built.totals, "view_level = 'N1'", n_reps=2, n_stores=5, budget=500, backlog=60
    )


def override_in_view_2110(column, value):
    return expr(f"if(view_code = '2110', {value}, {column})")


def with_leak(built):
    leaked_df = built.stores.filter("view_code = '2310'").withColumn(
        "view_code", lit("2110")
    )
    return replace(built, stores=built.stores.union(leaked_df))


def with_lost_kpi_row(built):
    return replace(
        built, kpis=built.kpis.filter("NOT (view_code = '2110' AND scope = 'span')")
    )


def with_stale_timelines(built):
    return replace(
        built, entries=built.entries.filter("view_code != '2110' OR kind != 'visit'")
    )


def with_foreign_entries(built):
    leaked_df = built.entries.filter("view_code = '2310'").withColumn(
        "view_code", lit("2110")
    )
    return replace(built, entries=built.entries.union(leaked_df))


@pytest.mark.parametrize(
    "spoil, failed_audits",
    [
        (with_leak, ["detail", "isolation", "store_count"]),
        (with_lost_kpi_row, ["kpi_rows"]),
        (with_stale_timelines, ["detail"]),
        (with_foreign_entries, ["isolation"]),
    ],
)
def test_audit_failure_excludes_only_affected_view(
    spark, model, built, tmp_path, spoil, failed_audits
):
    with VersionStore(spark, tmp_path).new() as version:
        reports.write_reports(
            spoil(built), reports.failed_views(spoil(built), model), version
        )
    failed_views_df = version.read("failed_views")
    assert rows(failed_views_df, "view_code audit") == [
        ("2110", audit) for audit in failed_audits
    ]
    written_partitions = {
        path.name for path in Path(version.path).glob("reports/*/view_code=*")
    }
    assert written_partitions == {
        f"view_code={code}" for code in (20, 21000, 23000, 2310)
    }


def test_closed_months_use_historical_reps_and_names(spark, landing, any_group_size):
    tables = make_five_store_dataset()
    tables["route_plan"] += [
        make_plan_row(1, 7, month=9),
        make_plan_row(7, 8, 999, 9, rep_name="Ana da época"),
    ]
    tables["rep_positions"].append(position(999, closed_on=date(2026, 9, 30)))
    tables["org_base"].append(make_hierarchy_row(7, 999))
    model = Model.from_landing(
        spark, landing(**tables), Rules(view_levels=("N3",)), details=None
    )
    roster_df = model.roster.filter("view_code != '2310'")
    assert rows(roster_df, "month list_no display_name uses_app") == [
        ("2026-09", 1, "Ana Da Época", False),
        ("2026-09", 2, "Rep 101", False),
        ("2026-10", 1, "Rep 101", True),
    ]


def test_high_volume_store_has_one_complete_timeline_row(
    spark, landing, any_group_size
):
    checkins = [
        make_event_row(1, day, "9:00", IN, login=f"L{n}")
        for day in (6, 5)
        for n in range(6000)
    ]
    landing_dir = landing(
        route_plan=[make_plan_row(1, 5), make_plan_row(2, 5)], checkin_log=checkins
    )
    model = Model.from_landing(spark, landing_dir)
    timelines_df = timelines.build_nested_timelines(model.plan, model.timeline_entries)
    assert rows(
        timelines_df, "store_id visits.entry_no visits.day_of_month orders"
    ) == [
        ("1", list(range(1, 12_001)), [5] * 6000 + [6] * 6000, []),
        ("2", [], [], []),
    ]


def test_rebuild_omits_reports_for_removed_views(spark, model, built, tmp_path):
    with VersionStore(spark, tmp_path).new() as first_version:
        first_version.write("reports", built.as_one_table(), VIEW_KEY)
    single_team_model = model.with_sources(
        {ingest.POSITIONS: model.positions.filter("rep_id = '101'")}
    )
    reports.build_reports(single_team_model.share(*reports.SHARED_TABLES), tmp_path)
    partition_dirs = Path(VersionStore(spark, tmp_path).latest().path).glob(
        "reports/*/view_code=*"
    )
    assert {path.name for path in partition_dirs} == {
        f"view_code={code}" for code in (20, 21000, 2110)
    }


def test_exported_documents_contain_full_report(
    spark, scenario, model, built, tmp_path
):
    reports.export_documents(
        model, Landing(spark, scenario).read("file_listing"), tmp_path
    )
    lines = read_text_lines(
        tmp_path / "version=1/documents/view_level=N3/view_code=2110"
    )
    month, rep, stores, timeline = (json.loads(line)["content"] for line in lines)

    assert (month["title"], month["view"]["name"]) == (
        "outubro/2026",
        "Supervisor 2110",
    )
    assert [day["weekday"] for day in month["days"]] == ["seg", "ter", "sex"]
    assert rep["hours"][0] == {
        "work_date": "2026-10-05",
        "start": "09:00",
        "end": "15:05",
    }
    assert [store["name"] for store in stores] == [f"Store {n}" for n in range(1, 5)]
    assert [(e["store_id"], e["amount"]) for e in timeline[:2]] == [
        ("1", 50),
        ("1", -10),
    ]

    cube_rows = built.kpis.filter("view_code = '2110'").collect()
    periods = [(p["scope"], p["start_date"], p["end_date"]) for p in month["periods"]]
    assert len(periods) == len(cube_rows) and len(rep["kpis"]) == 19
    for row in cube_rows:
        period_index = periods.index(
            (row.scope, str(row.start_date), str(row.end_date))
        )
        assert all(
            values[period_index] == row[name] for name, values in rep["kpis"].items()
        )


def test_gzip_export_preserves_document_content_and_order(
    spark, scenario, model, tmp_path
):
    listings_df = Landing(spark, scenario).read("file_listing")
    exported_df = reports.export_documents(model, listings_df, tmp_path, gzip=True)
    expected_df = exported_df.filter("view_code = '2110'").orderBy(
        "month", "section", "page", "rep_id"
    )
    part_files = sorted(
        tmp_path.glob("version=1/documents/view_level=N3/view_code=2110/part-*")
    )
    lines = (
        b"".join(gzip.decompress(part.read_bytes()) for part in part_files)
        .decode()
        .splitlines()
    )
    assert len(lines) == 4 and lines == [row.document for row in expected_df.collect()]
