"""Tests for exception reports and cross-source checks, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from callcycle.queries import checks, deliveries, star
from tests import builders as make
from tests.builders import (
    IN,
    OUT,
    make_billing_row,
    make_event_row,
    make_order_row,
    make_hierarchy_row,
    make_plan_row,
    position,
    make_store_row,
)
from tests.support import rows


def make_visit_events(store, day, start, end, **overrides):
    return [
        make_event_row(store, day, start, IN, **overrides),
        make_event_row(store, day, end, OUT, **overrides),
    ]


@pytest.fixture(scope="module")
def suspicious(tmp_path_factory):
    """Write a landing zone with ten visits; stores 1-8 and 99 each cover a different edge case."""
    return make.write_landing(
        tmp_path_factory.mktemp("suspicious"),
        route_plan=[
            *(make_plan_row(n, 5) for n in range(1, 8)),
            make_plan_row(8, 5, 103, channel="TELEFONE"),
        ],
        rep_positions=[*map(position, range(101, 105), ["AAA", "BBB", "CCC", None])],
        org_base=[make_hierarchy_row(8, 103)],
        store_registry=[make_store_row(2, "Quick stop")],
        checkin_log=[
            *make_visit_events(1, 5, "9:00", "9:01"),
            *make_visit_events(2, 5, "9:00:00", "9:00:30"),
            *make_visit_events(3, 6, "9:00", "11:00"),
            *make_visit_events(4, 6, "9:00:00", "11:00:30"),
            make_event_row(5, 6, "9:00", OUT),
            *make_visit_events(6, 10, "9:00", "9:10"),
            *make_visit_events(7, 6, "9:00", "9:20", login="BBB"),
            make_event_row(8, 6, "9:00", IN),
            make_event_row(99, 6, "9:00", IN, login="ZZZ"),
            make_event_row(1, 6, "9:00", IN, login="ZZZ"),
            make_event_row(1, 6, "9:05", IN, login="ZZZ"),
        ],
        order_log=[
            make_order_row(1, 1, 6, 10),
            make_order_row(2, 3, 5, 10),
            make_order_row(3, 4, 7, 10),
            make_order_row(4, 5, 5, 10, "Cancelado"),
            make_order_row(5, 99, 5, 10),
        ],
    )


def test_visit_exceptions_flag_each_reason_but_not_boundary_durations(
    spark, suspicious
):
    exceptions_df = checks.visit_exceptions(spark, suspicious)
    assert rows(exceptions_df, "store_id reason minutes store_name") == [
        ("1", "unpaired", None, None),
        ("2", "short", 0.5, "QUICK STOP"),
        ("4", "long", 120.5, None),
        ("5", "unpaired", None, None),
        ("6", "non_business_day", 10, None),
        ("7", "other_rep", 20, None),
        ("8", "other_rep", None, None),
        ("8", "unpaired", None, None),
        ("99", "off_plan", None, None),
        ("99", "unpaired", None, None),
    ]


def test_quality_metrics(spark, suspicious):
    # The six paired visits last 0.5, 1, 10, 20, 120 and 120.5 minutes.
    assert dict(rows(checks.quality_report(spark, suspicious))) == {
        "visits": 10,
        "counted_visits": 9,
        "checkout_only": 1,
        "multi_checkin": 1,
        "median_minutes": 15,
        "mean_minutes": pytest.approx(272 / 6),
        "unpaired": 4,
        **dict.fromkeys(["short", "long", "off_plan", "non_business_day"], 1),
        "other_rep": 2,
        "untracked_visits": 1,
        "unmapped_logins": 1,
        "reps_without_checkins": 2,
        "orders_outside_window": 1,
        "plan_orders": 4,
        "excluded_orders": 1,
        "tracked_stores": 7,
        "untracked_stores": 1,
        "status_0": 5,
        **dict.fromkeys(["status_1", "status_2", "status_3"], 1),
    }


def test_reps_without_checkins_include_unused_and_missing_logins(spark, suspicious):
    assert rows(checks.reps_without_checkins(spark, suspicious)) == [
        ("103", "103 - REP 103", "2110 - SUPERVISOR 2110", "CCC", True, 1, 0),
        ("104", "104 - ", None, None, True, 0, 0),
    ]


def test_unmapped_logins_break_likely_rep_ties_by_lexicographic_id(spark, landing):
    stores_by_login = {"ZZZ": (1, 2, 99), "TWICE": (1, 2, 3), "AWAY": (99,)}
    landing_dir = landing(
        route_plan=[
            make_plan_row(1, 5, rep=9),
            make_plan_row(2, 5, rep=10),
            make_plan_row(3, 5, rep=9),
        ],
        rep_positions=[
            position(9, "TWICE"),
            position(10, "TWICE"),
            position(11, "AAA"),
        ],
        checkin_log=[
            make_event_row(1, 5, "9:00", IN),
            *(
                make_event_row(n, 5, "9:00", IN, login)
                for login, stores in stores_by_login.items()
                for n in stores
            ),
        ],
    )
    assert rows(checks.unmapped_logins(spark, landing_dir)) == [
        ("AWAY", "", 1, 0, None, 0),
        ("TWICE", "", 3, 3, "9", 2),
        ("ZZZ", "", 3, 2, "10", 1),
    ]


def test_owner_mismatches(spark, landing):
    landing_dir = landing(
        route_plan=[
            *(make_plan_row(n, 5) for n in (1, 2, 3, 4)),
            make_plan_row(2, 7, month=9),
        ],
        org_base=[
            make_hierarchy_row(1, 101),
            make_hierarchy_row(2, 102, supervisor=70),
            make_hierarchy_row(3, 101, n4_code=None),
        ],
    )
    assert rows(checks.owner_mismatches(spark, landing_dir)) == [
        ("2", "101", True, "102", "REP 102", "70", "20", 2),
        ("3", "101", True, None, "REP 101", "2110", "20", 1),
        ("4", "101", False, None, None, None, None, 1),
    ]


def test_rep_name_drift_compares_normalized_name_from_first_plan_row(spark, landing):
    names = [
        (1, " joão  sá"),
        (1, "Later name"),
        (2, "Ana"),
        (2, "Rep 2"),
        (3, "Bia"),
        (4, "Caio"),
    ]
    landing_dir = landing(
        route_plan=[
            make_plan_row(n, 5, rep, rep_name=name)
            for n, (rep, name) in enumerate(names, 1)
        ],
        rep_positions=[position(rep) for rep in (1, 2, 3)],
        org_base=[
            make_hierarchy_row(1, 1, n4_name="JOAO SA"),
            make_hierarchy_row(3, 2),
        ],
    )
    assert rows(checks.rep_name_drift(spark, landing_dir)) == [
        ("2", "ANA", "REP 2"),
        ("3", "BIA", None),
    ]


def test_link_plan_by_name_reports_linked_unknown_and_ambiguous(spark, landing):
    names = [(1, " joão "), (2, "João"), (1, "Joao"), (2, "[vago]")]
    landing_dir = landing(
        route_plan=[
            make_plan_row(n, 5, rep, rep_name=name)
            for n, (rep, name) in enumerate(names, 1)
        ],
        rep_positions=[
            position(1),
            position(2),
            position(3, closed_on=date(2026, 1, 1)),
        ],
        org_base=[
            make_hierarchy_row(1, 1, n4_name="João"),
            *(make_hierarchy_row(n, n, n4_name="[VAGO]") for n in (2, 3)),
        ],
    )
    linked_df = star.link_plan_by_name(spark, landing_dir)
    assert rows(linked_df, "store_id verdict linked_rep_id n3_id agrees") == [
        ("1", "linked", "1", "2110", True),
        ("2", "linked", "1", "2110", False),
        ("3", "unknown", None, None, None),
        ("4", "ambiguous", None, None, None),
    ]


def test_name_coverage_counts_code_points_and_distinct_stores(spark, landing):
    names = {1: "Açaí", 2: None, 4: "Four", 5: "Two", 6: None}
    landing_dir = landing(
        route_plan=[
            *(make_plan_row(n, 5) for n in (1, 2, 3)),
            make_plan_row(1, 7, month=9),
        ],
        store_registry=[make_store_row(*entry) for entry in names.items()],
    )
    assert checks.name_coverage(spark, landing_dir).first().asDict() == {
        "registry_stores": 5,
        "planned_stores": 3,
        "planned_named": 1,
        "planned_unnamed": 2,
        "named_off_plan": 2,
        "max_name_length": 4,
        "n_at_max_length": 2,
    }


def test_key_overlap_matches_stores_planned_in_any_month(spark, landing):
    landing_dir = landing(
        route_plan=[
            make_plan_row(1, 5),
            make_plan_row(2, 7, month=9),
            make_plan_row(3, 5),
        ],
        checkin_log=[
            make_event_row("001", 5, "9:00", IN),
            *make_visit_events(2, 5, "9:00", "9:10"),
            *(make_event_row(9, 5, "9:00", IN, month=month) for month in (8, 7)),
        ],
        order_log=[make_order_row(1, "3.0", 5, 1, "Cancelado")],
    )
    assert rows(checks.key_overlap(spark, landing_dir)) == [
        ("checkins", 3, 2, 1, 3, 2, 1, "2026-07,2026-08"),
        ("orders", 1, 1, 0, 1, 0, 2, ""),
    ]


def test_sellin_coverage_compares_rep_codes_as_strings_in_overlapping_months(
    spark, landing
):
    landing_dir = landing(
        route_plan=[
            *(make_plan_row(n, 5) for n in (1, 2, 3)),
            make_plan_row(7, 7, month=8),
        ],
        rep_positions=[position(101)],
        sellin_summary=[
            make_billing_row(1),
            make_billing_row(2, rep="0101", revenue=5),
            make_billing_row(9, revenue=-7),
            make_billing_row(8, rep=555, year_month="2026/09"),
        ],
    )
    assert rows(checks.sellin_coverage(spark, landing_dir)) == [
        ("2026-10", "no_sellin", "3", "101", None, None),
        ("2026-10", "off_plan", "9", None, "101", -7),
        ("2026-10", "other_rep", "2", "101", "0101", 5),
        ("2026-10", "unknown_rep", "0101", None, None, None),
    ]


def test_late_arriving_row_updates_freshness_of_its_event_month(spark, landing):
    modified_days = {
        "plan/9.xlsx": 1,
        "checkins/10.csv": 8,
        "orders/10.csv": 9,
        "sellin/invoices.xlsx": 20,
    }
    landing_dir = landing(
        route_plan=[make_plan_row(1, 7, month=9), make_plan_row(1, 7, month=8)],
        checkin_log=[
            make_event_row(1, 30, "9:00", IN, month=9, source_file="b1/checkins/10.csv")
        ],
        order_log=[make_order_row(1, 1, 6, 1), make_order_row(2, 1, 2, 1)],
        sellin_invoices=[
            make.make_invoice_row(1, 1, 5, 1, invoice_date=date(2026, 11, 2))
        ],
        file_listing=[
            *(
                make.make_listing_row(
                    f"b1/{name}", modified=datetime(2026, 10, modified_days[name])
                )
                for name in modified_days
            ),
            make.make_listing_row("b1/plan/8.xlsx", day=21),
        ],
    )
    assert rows(deliveries.month_freshness(spark, landing_dir)) == [
        ("2026-08", None, None, None, None),
        ("2026-09", datetime(2026, 10, 8), date(2026, 9, 30), None, None),
        ("2026-10", datetime(2026, 10, 9), None, date(2026, 10, 6), date(2026, 11, 2)),
    ]
