"""Staging: accepted, dropped and quarantined rows, and strict-mode failures.

The invalid rows are synthetic test data.
"""

import pytest

from callcycle import DataQualityError
from callcycle.operators import ingest
from callcycle.operators.parsing import CONTROL_MEASURES
from callcycle.plans.staging import stage_sources
from callcycle.queries import deliveries, extracts
from callcycle.sources.landing import Landing
from tests import builders as make
from tests.builders import IN, make_event_row, make_footer_row, make_order_row
from tests.support import assert_row, rows


@pytest.fixture
def stage(spark, landing, tmp_path):
    def run_staging(source, raw_rows, strict=False):
        zone = Landing(spark, landing(**{source.table: raw_rows}))
        return stage_sources(zone, tmp_path / "staging", [source], strict=strict)

    return run_staging


def test_checkins_are_filtered_deduplicated_and_quarantined(stage):
    valid_row = make_event_row(1, 5, "9:00", IN, event_note="x")
    invalid_row = make_event_row(1, 5, "9:00", "PAUSA")
    staged = stage(
        ingest.CHECKINS,
        [
            valid_row,
            valid_row,
            valid_row | {"login": " aaa"},
            valid_row | {"event_note": None, "latitude": "x"},
            valid_row | {"login": "testertm"},
            invalid_row,
            invalid_row,
            valid_row | {"event_time": "2026-10-05 09:00"},
            valid_row | {"login": "OLD", "source_file": "b1/checkins/_versions/10.csv"},
        ],
    )
    accepted_df = staged.accepted(ingest.CHECKINS)
    assert rows(accepted_df, "row_id") == [1, 3, 4]
    assert not {"store_address", "event_note", "latitude", "longitude"} & set(
        accepted_df.columns
    )
    assert rows(staged.quarantine(), "row_id reason raw_cells.event_kind") == [
        (6, "unknown_value", "PAUSA"),
        (8, "missing_required", IN),
    ]
    assert_row(
        staged.profile(),
        "true",
        rows_read=8,
        repeats=2,
        test_rows=1,
        rejected=2,
        kept=3,
    )


def test_invalid_and_duplicate_orders_are_quarantined(stage):
    staged = stage(
        ingest.ORDERS,
        [
            make_order_row("01/a", 1, 5, "oops"),
            make_order_row("01/a", 1, 5, "1.000,50", "Novo", tax_id="ZZ1"),
            make_order_row("01/A ", 2, 6, 2000),
            make_footer_row("3.000,55", 3),
        ],
    )
    accepted_df = staged.accepted(ingest.ORDERS)
    assert rows(accepted_df, "order_id order_total order_status") == [
        ("01/A", 1000.5, "Novo")
    ]
    assert "tax_id" not in accepted_df.columns
    assert rows(staged.quarantine(), "row_id reason kept_row_id") == [
        (1, "missing_required", None),
        (3, "repeated_key", 2),
    ]
    assert set(rows(staged.findings(), "check")) == {"rejected_rows", "domains"}


def test_registry_uses_latest_snapshot_and_deduplicates_matching_rows(stage):
    staged = stage(
        ingest.REGISTRY,
        [
            make.make_store_row(
                1, "Old", source_file="shared/registry/stores_20260101.xlsx"
            ),
            make.make_store_row(1, "Same"),
            make.make_store_row("001", " same"),
            make.make_store_row(2, None),
            make.make_store_row(2, "Other"),
        ],
    )
    assert rows(
        staged.accepted(ingest.REGISTRY), "store_id store_name n_rows name_conflict"
    ) == [
        ("1", "SAME", 2, False),
        ("2", None, 2, True),
    ]
    assert rows(staged.quarantine(), "row_id kept_row_id") == [(5, 4)]


def test_billing_footers_are_stripped_and_reconciled(stage):
    blank_row = {"source_file": "b1/sellin/invoices.xlsx"}
    export_rows = [
        make.make_invoice_row(1, 1, 5, 100.5),
        make.make_invoice_row(1, 1, 6, -20),
        blank_row | {"year_month": "Total", "revenue": 80.5},
        blank_row,
        blank_row | {"year_month": "Filtros aplicados:\nnenhum"},
    ]
    staged = stage(ingest.INVOICES, export_rows, strict=True)
    assert rows(staged.accepted(ingest.INVOICES), "revenue") == [-20, 100.5]
    assert staged.findings().isEmpty()


def test_strict_mode_does_not_fail_on_warnings(stage, caplog):
    staged = stage(ingest.ORDERS, [make_order_row(1, 1, 5, 10, "Novo")], strict=True)
    assert rows(staged.findings(), "check severity") == [
        *[("control_totals", "warning")] * len(CONTROL_MEASURES["order_log"]),
        ("domains", "warning"),
    ]
    assert "no_footer" in caplog.text


BLOCKING_CHECK_CASES = [
    (ingest.CHECKINS, "rejected_rows", [make_event_row(1, 5, "9:00", None)]),
    (
        ingest.CHECKINS,
        "month_ownership",
        [
            make_event_row(1, 5, "9:00", IN),
            make_event_row(1, 6, "9:00", IN, source_file="b1/checkins/copy.csv"),
        ],
    ),
    (
        ingest.ORDERS,
        "control_totals",
        [make_order_row(1, 1, 5, 10), make_footer_row("10,06", 1)],
    ),
    (
        ingest.PLAN,
        "month_ownership",
        [
            make.make_plan_row(1, 5),
            make.make_plan_row(1, 5, month=9, source_file="b1/plan/10.xlsx"),
        ],
    ),
    (
        ingest.PLAN,
        "dependencies",
        [make.make_plan_row(1, 5), make.make_plan_row(2, 5, rep_name="Other")],
    ),
    (ingest.POSITIONS, "rejected_rows", [make.position(1), make.position("01")]),
    (
        ingest.ORG_BASE,
        "dependencies",
        [make.make_hierarchy_row(1, 1), make.make_hierarchy_row(2, 1, n4_name="Other")],
    ),
    (
        ingest.ORG_BASE,
        "snapshot_name",
        [make.make_hierarchy_row(1, 1, source_file="s/org/org (1).xlsx")],
    ),
    (ingest.TARGETS, "no_revenue_targets", [make.target(1, 5, kind="VOLUME (KG)")]),
    (
        ingest.SUMMARY,
        "rejected_rows",
        [make.make_billing_row(1, year_month="Subtotal")],
    ),
]


@pytest.mark.parametrize(
    "source, check, raw_rows",
    BLOCKING_CHECK_CASES,
    ids=[f"{s.table}-{check}" for s, check, _ in BLOCKING_CHECK_CASES],
)
def test_strict_mode_fails_before_writing(stage, tmp_path, source, check, raw_rows):
    with pytest.raises(DataQualityError, match=f"failed checks: {check}"):
        stage(source, raw_rows, strict=True)
    assert not (tmp_path / "staging").exists()


def test_strict_quarantine_error_includes_file_name_and_sample_row(spark, landing):
    landing_dir = landing(
        order_log=[
            make_order_row(1, 1, 5, "R$ 5", tax_id="ZZ1"),
            make_order_row(2, 1, 5, "R$ 6"),
        ]
    )
    with pytest.raises(
        DataQualityError, match=r"b1/orders/10.csv: 2, such as .*R\$ 5"
    ) as exc_info:
        extracts.rejected_rows(spark, landing_dir, strict=True)
    assert "ZZ1" not in str(exc_info.value)


def test_flags_incomplete_and_inconsistent_billing_folders(spark, landing):
    def make_export_rows(folder, month, tables=("summary", "backlog", "invoices")):
        return [
            (
                f"sellin_{table}",
                {"source_file": f"{folder}/{table}", "year_month": month},
            )
            for table in tables
        ]

    export_rows = [
        *make_export_rows("a/sellin", "2026/10"),
        *make_export_rows("a/sellin/2026-10", "2026/10"),
        *make_export_rows("a/sellin/2026-09", "2026/08"),
        *make_export_rows("a/sellin/2026-08", "2026/08", ["summary"]),
        *make_export_rows("b/sellin", "Total"),
        *make_export_rows("b/sellin", "2026/10", ["summary"]),
        *make_export_rows("c/sellin", "2026/10"),
        *make_export_rows("c/sellin", "Filtros aplicados: x", ["backlog"]),
    ]
    landing_dir = landing(
        **{
            name: [row for t, row in export_rows if t == name]
            for name, _ in export_rows
        }
    )
    assert rows(extracts.sellin_month_sets(spark, landing_dir), "folder verdict") == [
        ("a/sellin", "ok"),
        ("a/sellin/2026-08", "incomplete"),
        ("a/sellin/2026-09", "wrong_month"),
        ("a/sellin/2026-10", "also_in_root"),
        ("b/sellin", "months_differ"),
        ("c/sellin", "filters_differ"),
    ]
    with pytest.raises(DataQualityError, match=r"billing_folders \(3\)"):
        extracts.sellin_month_sets(spark, landing_dir, strict=True)


def test_strict_mode_fails_on_missing_but_not_stale_deliveries(spark, landing):
    complete_listing = [
        make.make_listing_row(f"b1/{kind}/x", day=24)
        for kind in ("plan", "checkins", "orders")
    ]
    preflight_df = deliveries.preflight_sources(
        spark, landing(file_listing=complete_listing), strict=True
    )
    assert rows(preflight_df, "source_kind age_hours verdict") == [
        ("checkins", 58, "stale"),
        ("orders", 58, "stale"),
        ("plan", 58, "ok"),
    ]
    listing_with_lock_file = [
        make.make_listing_row("b1/plan/~$x", day=24),
        *complete_listing[1:],
    ]
    with pytest.raises(DataQualityError, match="missing"):
        deliveries.preflight_sources(
            spark, landing(file_listing=listing_with_lock_file), strict=True
        )
