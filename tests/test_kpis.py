"""Tests for route KPIs, sell-in KPIs and the rep cube."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from callcycle import Rules
from callcycle.operators import calendar, kpis, revenue, stores
from callcycle.plans.model import Model
from callcycle.relational import create_local_df
from callcycle.storage.scratch import keep
from tests.builders import (
    IN,
    make_billing_row,
    make_event_row,
    make_five_store_dataset,
    make_order_row,
    make_plan_row,
    target,
)
from tests.support import assert_row, rows


def make_periods_df(spark, **day_sets):
    period_dates = [
        (name, date(2026, 10, day)) for name, days in day_sets.items() for day in days
    ]
    return calendar.build_periods_from_dates(
        create_local_df(spark, period_dates, "name string, day date"), ["name"]
    )


def test_store_month_aggregates(model):
    columns = "store_id off_days window_orders window_value window_qty month_value store_status"
    assert rows(model.store_month, columns) == [
        ("1", 0, 1, 100, 10, 100, 3),
        ("2", 1, 0, 0, 0, 0, 0),
        ("3", 0, 0, 0, 0, 0, 2),
        ("4", 0, 0, 0, 0, 70, 0),
        ("5", 0, 1, 30, 3, 30, 1),
    ]


def test_route_kpis_with_month_rule(spark, model):
    periods_df = make_periods_df(spark, week=range(5, 10), month=range(1, 13), idle=[2])
    result_df = keep(kpis.compute_route_kpis(model.activity, periods_df))
    assert_row(
        result_df,
        "name = 'week'",
        planned=4,
        with_order=1,
        order_value=100,
        visited_to_date=3,
        visit_and_order=1,
        no_contact=1,
    )
    assert_row(
        result_df,
        "name = 'month'",
        with_order=2,
        order_value=170,
        no_contact=0,
        phone_with_order=1,
        pct_adherence=75,
    )
    assert_row(result_df, "name = 'idle'", planned=0, order_value=0, pct_adherence=None)


def test_route_kpis_with_window_rule(spark, model):
    periods_df = make_periods_df(spark, day=[5], days=[5, 6, 7])
    result_df = keep(
        kpis.compute_route_kpis(
            model.activity, periods_df, rules=Rules(order_rule="window")
        )
    )
    assert_row(
        result_df,
        "name = 'day'",
        planned=2,
        visited_on_day=1,
        with_order=1,
        no_contact=1,
    )
    assert_row(
        result_df, "name = 'day'", phone_planned=1, phone_with_order=1, phone_value=30
    )
    assert_row(
        result_df, "name = 'days'", planned=3, off_day=1, total_visited=3, missed=1
    )


@pytest.mark.parametrize("day, due, visited", [(5, 2, 1), (7, 3, 3)])
def test_month_adherence(spark, model, day, due, visited):
    months_df = create_local_df(
        spark, [("2026-10", date(2026, 10, day))], "month string, as_of date"
    )
    result_df = kpis.month_adherence(
        kpis.due_stores(model.plan, model.visit_months, months_df)
    )
    assert rows(result_df, "due_stores visited_stores") == [(due, visited)]


def test_rep_daily_totals_and_working_hours(model):
    daily_df = keep(model.rep_daily)
    assert rows(
        daily_df.groupBy().sum("planned", "phone_planned", "visited_on_day")
    ) == [(4, 1, 2)]
    (monday,) = daily_df.filter("rep_id = '101' AND day(route_date) = 5").collect()
    assert f"{monday.first_checkin:%H:%M}-{monday.last_checkout:%H:%M}" == "09:00-15:05"
    assert monday.mean_minutes == 30


def test_store_service_status(model):
    assert rows(
        stores.with_service_status(model.activity, model.months), "store_id situation"
    ) == [
        ("1", "served"),
        ("2", "served"),
        ("3", "served"),
        ("4", "upcoming"),
        ("5", "served"),
    ]


def test_order_window_is_capped_at_month_end(spark, landing):
    landing_dir = landing(
        route_plan=[make_plan_row(1, 30, month=9), make_plan_row(2, 5, channel=None)],
        order_log=[
            make_order_row(1, 1, 1, 10),
            make_order_row(2, 2, 6, 0, status=None),
        ],
    )
    model = Model.from_landing(spark, landing_dir, details=None)
    assert rows(model.fact_order, "order_id tracked valid in_window") == [
        ("1", None, True, False),
        ("2", True, True, True),
    ]
    assert rows(model.store_month, "store_id store_status") == [("1", 0), ("2", 1)]


@pytest.mark.parametrize("timed", [True, False])
@pytest.mark.parametrize("order_rule", ["month", "window"])
def test_route_kpis_match_python_reference_for_random_periods(
    spark, landing, order_rule, timed
):
    rng, month_days = random.Random(11), range(1, 32)
    plan = {
        n: (rng.choice(month_days), rng.randint(1, 6), n % 5 > 0) for n in range(1, 61)
    }
    visits = [(rng.randint(1, 70), rng.choice(month_days)) for _ in range(150)] * 2
    visits += [(store, day) for store, (day, *_) in plan.items() if store % 3 == 0]
    orders = [
        (rng.randint(1, 70), rng.choice(month_days), value) for value in range(-10, 140)
    ]
    day_sets = {
        f"set{n}": rng.sample(month_days, rng.randint(1, 12)) for n in range(12)
    }

    expected = defaultdict(Counter)
    for name, days in day_sets.items():
        for store, (planned_day, rep, tracked) in plan.items():
            visit_days = {day for visit_store, day in visits if visit_store == store}
            eligible_days = range(1, max(days) + 1)
            visited = bool(visit_days.intersection(eligible_days))
            if order_rule == "window":
                eligible_days, visited = (
                    range(planned_day, planned_day + 4),
                    planned_day in visit_days,
                )
            order_values = [
                value
                for order_store, day, value in orders
                if order_store == store and day in eligible_days
            ]
            if tracked and visit_days.intersection(days) - {planned_day}:
                expected[name, str(rep)].update(off_day=1)
            if planned_day in days and tracked:
                expected[name, str(rep)].update(
                    planned=1,
                    visited_on_day=planned_day in visit_days,
                    visited_to_date=visited,
                    with_order=bool(order_values),
                    visit_and_order=visited and bool(order_values),
                    no_contact=not visited and not order_values,
                    order_value=sum(order_values),
                    order_qty=len(order_values),
                )
            elif planned_day in days:
                expected[name, str(rep)].update(
                    phone_planned=1,
                    phone_with_order=bool(order_values),
                    phone_value=sum(order_values),
                    phone_qty=len(order_values),
                )

    landing_dir = landing(
        route_plan=[
            make_plan_row(store, day, rep, channel=None if tracked else "TELEFONE")
            for store, (day, rep, tracked) in plan.items()
        ],
        checkin_log=[make_event_row(store, day, "9:00", IN) for store, day in visits],
        order_log=[
            make_order_row(order_no, *order)
            for order_no, order in enumerate(orders, start=1)
        ],
    )
    rules = Rules(order_rule=order_rule, window_days=3, days_off=())
    activity_df = Model.from_landing(spark, landing_dir, rules, timed=timed).activity
    actual = kpis.compute_route_kpis(
        activity_df, make_periods_df(spark, **day_sets), ["rep_id"], rules
    ).collect()
    assert {
        (r.name, r.rep_id): [r[kpi] for kpi in kpis.ADDITIVE_KPIS] for r in actual
    } == {
        group: [counts[kpi] for kpi in kpis.ADDITIVE_KPIS]
        for group, counts in expected.items()
    }


def test_cube_revenue(model):
    cube_df = keep(model.rep_cube(model.periods))

    def assert_cube_row(rep, scope, day, **expected):
        condition = f"rep_id = '{rep}' AND scope = '{scope}' AND day(end_date) = {day}"
        assert_row(cube_df, condition, **expected)

    assert_cube_row(
        101,
        "month",
        6,
        n_stores=4,
        budget=400,
        target=120,
        invoiced=80,
        invoiced_stores=2,
    )
    assert_cube_row(
        101,
        "month",
        6,
        backlog=40,
        planned=3,
        visited_on_day=2,
        with_order=1,
        order_value=100,
    )
    assert_cube_row(
        101, "month", 9, target=240, invoiced=70, paired_visits=2, minutes_sum=40
    )
    assert_cube_row(
        101, "week", 9, target=120, invoiced=-10, backlog=0, invoiced_stores=0
    )
    assert_cube_row(101, "span", 9, planned=4, invoiced=70, target=240, backlog=0)
    assert_cube_row(136, "month", 6, backlog=20)
    assert_cube_row(
        136, "day", 9, n_stores=1, planned=0, phone_value=0, minutes_sum=0, target=0
    )


@pytest.mark.parametrize(
    "absent, budget", [("sellin_invoices", 400), ("sellin_summary", 0)]
)
def test_sellin_kpis_with_missing_export(spark, landing, absent, budget):
    model = Model.from_landing(
        spark, landing(**make_five_store_dataset() | {absent: []}), timed=False
    )
    result_df = revenue.compute_sellin_kpis(
        model.plan, model.billing, calendar.select_total_periods(model.periods)
    )
    assert_row(result_df, "rep_id = '101'", n_stores=4, budget=budget, invoiced=0)


def test_budget_source_is_resolved_per_month(spark, landing):
    landing_dir = landing(
        sellin_summary=[
            make_billing_row(1, budget=7),
            make_billing_row(3, budget=9),
            make_billing_row(1, year_month="2026/09"),
        ],
        store_targets=[
            target(1, 100),
            target(1, -10, category="B"),
            target(2, 50),
            target(1, 5, period="2026-09", kind="VOLUME (KG)"),
            target(1, 5, period="2026-11"),
        ],
    )
    model = Model.from_landing(spark, landing_dir)
    assert rows(revenue.resolve_store_budget(model.targets, model.summary)) == [
        ("2026-09", "1", 0, "summary"),
        ("2026-10", "1", 90, "targets"),
        ("2026-10", "2", 50, "targets"),
    ]
    rules = Rules(budget_source="summary")
    assert rows(
        revenue.resolve_store_budget(model.targets, model.summary, rules), "budget"
    ) == [0, 7, 9]
