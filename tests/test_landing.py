"""Tests for ingesting source files into landing tables and through to KPIs. All files are synthetic."""

import json
from datetime import date, datetime

import pytest

from callcycle import DataQualityError, Rules
from callcycle.cli import main
from callcycle.operators import ingest
from callcycle.operators.ordering import assign_sparse_numbers
from callcycle.plans import files
from callcycle.plans.files import land_files
from callcycle.plans.model import Model
from callcycle.quality import extracts
from callcycle.relational import create_local_df
from callcycle.sources.inbox import read_folder
from callcycle.sources.landing import Landing, get_schema_ddl
from callcycle.sources.layouts import LANDING_LAYOUTS, layouts_from_json
from callcycle.storage.versions import VersionStore
from tests import builders as make
from tests.builders import (
    IN,
    build_source_file,
    build_source_files,
    make_five_store_dataset,
    make_order_row,
    make_plan_row,
    write_files,
)
from tests.support import assert_row, rows, stopping_before_commit


@pytest.fixture
def land(spark, tmp_path):
    def write_and_land(contents, **options):
        write_files(tmp_path / "in", contents)
        inbox_df = read_folder(spark, tmp_path / "in")
        return land_files(
            inbox_df, tmp_path / "landing", datetime(2026, 11, 3), **options
        )

    return write_and_land


def accepted(version, source):
    return source.load(Landing(version.spark, version.path))


def test_classifies_every_file_and_ignores_archived_copies(land):
    invoices = build_source_file(
        "sellin/invoices", [make.make_invoice_row(1, 1, 5, 10)]
    )
    cases = {
        "b/orders/o.csv": (
            build_source_file("orders", [make_order_row(1, 1, 5, 40, "Cancelado")]),
            "landed",
        ),
        "b/orders/archive/o.csv": (
            build_source_file("orders", [make_order_row(1, 1, 5, 100)]),
            "misplaced",
        ),
        "b/orders/_late.csv": (
            build_source_file("orders", [make_order_row("", "", 5, 0)]),
            "landed",
        ),
        "b/orders/_versions/o.csv": (
            build_source_file("orders", [make_order_row(1, 1, 5, 7)]),
            "landed",
        ),
        "b/orders/2026-10/o.csv": (b"", "misplaced"),
        "b/orders/empty.csv": (b"", "unreadable"),
        "b/orders/other.csv": (b"a;b", "bad_header"),
        "b/orders/notes.txt": (b"a;b", "unknown_file"),
        "b/sellin/2026-10/invoices.xlsx": (invoices, "landed"),
        "b/sellin/old/invoices.xlsx": (invoices, "misplaced"),
        "b/sellin/invoices (1).xlsx": (invoices, "unknown_file"),
        "b/sellin/~$invoices.xlsx": (b"x", "lock_file"),
    }
    version = land({path: content for path, (content, _) in cases.items()})
    assert rows(version.read("files"), "file_path verdict landed_rows") == sorted(
        (path, verdict, int(verdict == "landed"))
        for path, (_, verdict) in cases.items()
    )
    assert rows(accepted(version, ingest.ORDERS), "order_status order_total") == [
        ("Cancelado", 40)
    ]
    with pytest.raises(DataQualityError, match=r"unusable_files \(7\)"):
        land({}, strict=True)


def test_deduplication_also_compares_unmapped_columns(land):
    fields = LANDING_LAYOUTS["checkins"].headers
    headers = list(fields.values())
    values = list(map(make.make_event_row(1, 5, "9:00", IN).get, fields))
    first_rows = [
        [*headers, "Aparelho", "Rede"],
        [*values, "A", "4G"],
        [*values, "B", "4G"],
        [*values, "A"],
    ]
    second_rows = [
        ["rede", *headers, " APARELHO", "Extra"],
        ["4G", *values, "A", ""],
        ["A", *values, "4G"],
    ]
    version = land(
        {
            f"b/checkins/{n}.csv": make.build_csv_bytes(r)
            for n, r in enumerate([first_rows, second_rows])
        }
    )
    events_df = accepted(version, ingest.CHECKINS)
    assert rows(events_df, "source_file") == ["b/checkins/0.csv"] * 3 + [
        "b/checkins/1.csv"
    ]


def test_parses_text_dates_and_reports_unreadable_cells(land):
    closed_on_values = ["30/09/2026", "2026-09-29", "em aberto", " "]
    positions = [
        make.position(n, closed_on=text)
        for n, text in enumerate(closed_on_values, start=1)
    ]
    version = land(
        build_source_files(
            {"rep_positions": positions, "store_targets": [make.target(1, "R$ 5")]}
        )
    )
    assert rows(accepted(version, ingest.POSITIONS), "rep_id closed_on") == [
        ("1", date(2026, 9, 30)),
        ("2", date(2026, 9, 29)),
        ("3", None),
        ("4", None),
    ]
    assert rows(version.read("unreadable_cells"), "row_no field cell") == [
        (2, "amount", "R$ 5"),
        (4, "closed_on", "em aberto"),
    ]
    assert rows(version.read("files"), "unreadable_cells") == [1, 1]
    assert [finding["check"] for finding in version.notes["findings"]] == [
        "unreadable_cells"
    ]


def test_row_ids_are_stable_for_unchanged_files_and_ordered_by_path(land):
    def land_and_get_row_ids(*names):
        contents = {
            f"b/orders/{n[0]}.csv": build_source_file(
                "orders", [make_order_row(n, 1, 5, 1)]
            )
            for n in names
        }
        version = land(contents)
        return dict(
            rows(
                Landing(version.spark, version.path).read("order_log"),
                "order_no row_id",
            )
        )

    before = land_and_get_row_ids("b", "d")
    after = land_and_get_row_ids("a", "b again", "c", "e")
    assert after["d"] == before["d"]
    assert sorted(after, key=after.get) == ["a", "b again", "c", "d", "e"]


def get_decoded_files(version):
    return rows(version.read("files").filter("decoded"), "file_path")


def test_incremental_load_decodes_only_changed_files_and_matches_full_load(
    spark, tmp_path
):
    def land(contents, folder="updated"):
        inbox_rows = [
            tuple(make.make_inbox_row(*file).values()) for file in contents.items()
        ]
        inbox_df = create_local_df(spark, inbox_rows, get_schema_ddl("inbox_files"))
        return land_files(inbox_df, tmp_path / folder, datetime(2026, 11, 3))

    def build_orders_file(*order_numbers):
        return build_source_file(
            "orders", [make_order_row(order_no, 1, 5, 1) for order_no in order_numbers]
        )

    unchanged_files = build_source_files({"store_targets": [make.target(1, "R$ 5")]})
    unchanged_files |= {
        "b/orders/a.csv": build_orders_file(1),
        "b/orders/bad.csv": b"a;b",
    }
    removed_files = {"b/orders/c.csv": build_orders_file(3)} | build_source_files(
        {"rep_positions": [make.position(1)]}
    )
    initial = land(
        unchanged_files | removed_files | {"b/orders/b.csv": build_orders_file(2)}
    )
    with stopping_before_commit("updated/version="):
        land(unchanged_files | {"b/orders/a.csv": build_orders_file(9)})
    latest_files = unchanged_files | {"b/orders/b.csv": build_orders_file(2, 4)}
    incremental = land(latest_files)
    full_load = land(latest_files, "fresh")

    assert (
        get_decoded_files(incremental) == ["b/orders/b.csv"]
        and get_decoded_files(land(latest_files)) == []
    )
    status_columns = "file_path verdict landed_rows unreadable_cells"
    assert rows(incremental.read("files"), status_columns) == rows(
        full_load.read("files"), status_columns
    )
    assert rows(incremental.read("unreadable_cells"), "cell") == ["R$ 5"]
    assert rows(accepted(incremental, ingest.ORDERS), "order_id") == ["1", "2", "4"]
    assert rows(accepted(initial, ingest.ORDERS), "order_id") == ["1", "2", "3"]
    assert not Landing(spark, incremental.path).has("rep_positions")


def test_sheet_name_or_reader_change_reprocesses_affected_files(land, monkeypatch):
    renamed_layouts = layouts_from_json('{"plan": {"sheet": "Folha 1"}}')
    aliased_layouts = layouts_from_json(
        '{"plan": {"sheet": ["Base de Clientes", "Folha 1"]}}'
    )
    source_files = build_source_files(
        {
            "route_plan": [make_plan_row(1, 5)],
            "order_log": [make_order_row(1, 1, 5, 1)],
        },
        renamed_layouts,
    )
    assert accepted(land(source_files), ingest.PLAN).isEmpty()
    corrected = land({}, layouts=aliased_layouts)
    assert get_decoded_files(corrected) == ["b1/plan/10.xlsx"]
    assert rows(accepted(corrected, ingest.PLAN), "store_id") == ["1"]

    monkeypatch.setattr(files, "code_version", lambda *args: "next release")
    assert get_decoded_files(land({}, layouts=aliased_layouts)) == sorted(source_files)


def test_keys_are_renumbered_only_when_gap_is_exhausted(spark):
    previous_df = create_local_df(
        spark, [("a", 10), ("d", 12)], "key string, number long"
    )

    def assign_numbers(keys):
        return rows(
            assign_sparse_numbers(
                create_local_df(spark, keys, "key string"), previous_df, 100
            ),
            "number",
        )

    assert assign_numbers("abd") == [10, 11, 12]
    assert assign_numbers("abcd") == [20, 40, 60, 80]


def test_auto_linking_applies_only_to_files_without_rep_codes(spark, landing):
    no_code_fields = {"rep_code": None, "source_file": "b2/plan/10.xlsx"}
    landing_dir = landing(
        rep_positions=[make.position(1)],
        org_base=[
            make.make_hierarchy_row(1, 1, supervisor=70),
            make.make_hierarchy_row(3, 1, supervisor=71),
        ],
        route_plan=[
            make_plan_row(1, 5, rep=1),
            make_plan_row(2, 5, rep=1, rep_code=None),
            make_plan_row(3, 5, rep=1, **no_code_fields),
            make_plan_row(4, 5, rep=9, **no_code_fields),
        ],
    )
    model = Model.from_landing(spark, landing_dir, Rules(link_plan_by="auto"))
    assert rows(model.fact_plan, "store_id rep_id name_link n3_id") == [
        ("1", "1", None, "70"),
        ("3", "1", "linked", "70"),
        ("4", "NONE", "unknown", None),
    ]


def test_end_to_end_run_with_custom_plan_layout_and_no_rep_codes(spark, tmp_path):
    layout_overrides = json.dumps(
        {"plan": {"sheet": "2027", "headers": {"sales_curr": ["Net Sales 27"]}}}
    )
    (tmp_path / "layouts.json").write_text(layout_overrides)
    tables = make_five_store_dataset()
    tables["route_plan"] = [row | {"rep_code": None} for row in tables["route_plan"]]
    tables["route_plan"][2]["rep_name"] = "Nobody"
    write_files(
        tmp_path / "in", build_source_files(tables, layouts_from_json(layout_overrides))
    )

    folders = [str(tmp_path / name) for name in ("in", "out")]
    assert main(["run", *folders, "--layouts", str(tmp_path / "layouts.json")]) == 0
    results = VersionStore(spark, tmp_path / "out/runs").latest()
    assert_row(
        results.read("month_totals"), "true", planned=3, visited_to_date=3, n_events=9
    )
    assert rows(results.read("curated/fact_plan"), "rep_id") == ["101"] * 3 + [
        "136",
        "NONE",
    ]
    findings_df = results.read("findings")
    assert_row(
        findings_df, "check = 'unlinked_rep_names'", subject="NOBODY", severity="fatal"
    )


def test_expected_values_are_configured_by_rules(spark, landing):
    landing_dir = landing(
        order_log=[
            make_order_row(1, 1, 5, 1, "Novo"),
            make_order_row(2, 1, 5, 1, "Aberto"),
        ],
        store_targets=[make.target(1, 5, kind="RECEITA")],
    )
    rules = Rules(expected_statuses=("Novo",), target_types={"RECEITA": "revenue"})
    parsed = {
        s: s.parsed(Landing(spark, landing_dir), rules)
        for s in extracts.DOMAIN_CHECKED_SOURCES
    }
    assert rows(extracts.find_unexpected_values(parsed, rules), "found_value") == [
        "Aberto"
    ]
    assert rows(ingest.TARGETS.accepted(parsed[ingest.TARGETS]), "metric") == [
        "revenue"
    ]


@pytest.mark.parametrize(
    "changes", [{"plans": {}}, {"plan": {"headers": {"sales": "Sales"}}}]
)
def test_rejects_unknown_layout_keys(changes):
    with pytest.raises(ValueError):
        layouts_from_json(json.dumps(changes))
