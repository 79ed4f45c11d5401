"""Tests for the calendar dimension, report months and report periods."""

from datetime import date

import pytest

from callcycle import DataQualityError, Rules, WeekBand
from callcycle.functions import dates
from callcycle.operators import calendar
from callcycle.plans.model import Model
from callcycle.queries import star
from callcycle.relational import create_local_df
from tests.builders import IN, make_event_row, make_order_row, make_plan_row
from tests.support import assert_row, rows


def get_periods_ending_on(model, day, rules):
    periods_df = calendar.build_report_periods(model.months, rules).filter(
        f"day(end_date) = {day}"
    )
    return rows(
        periods_df.selectExpr("scope", "day(start_date) AS start", "target_pct")
    )


def test_dim_calendar_with_week_bands(model):
    days = {row.cal_date.day: row for row in model.dim_calendar.collect()}
    assert len(days) == 31
    assert {day: row.cycle_day for day, row in days.items() if row.route_day} == {
        5: 1,
        6: 2,
        9: 3,
    }
    assert [days[day].week_name for day in (7, 8, 31)] == ["S1", "S2", "S4"]
    assert (days[4].weekday_name, days[4].business_day, days[4].cycle_length) == (
        "dom",
        False,
        3,
    )


def test_monday_weeks_cross_month_boundaries_only_in_dim_calendar(model):
    rules = Rules(week_mode="monday")
    calendar_df = calendar.dim_calendar(model.plan, rules)
    assert_row(
        calendar_df, "day(cal_date) = 1", week_name=None, week_start=date(2026, 9, 28)
    )
    assert_row(
        calendar_df,
        "day(cal_date) = 7",
        week_start=date(2026, 10, 5),
        week_end=date(2026, 10, 11),
    )
    assert get_periods_ending_on(model, 9, rules) == [
        ("day", 9, 0),
        ("month", 1, 0),
        ("week", 5, 0),
    ]


def test_report_periods_and_target_percentages(model):
    assert get_periods_ending_on(model, 6, Rules()) == [
        ("day", 6, 0),
        ("month", 1, 30),
        ("week", 1, 30),
    ]
    assert get_periods_ending_on(model, 9, Rules()) == [
        ("day", 9, 0),
        ("month", 1, 60),
        ("span", 1, 60),
        ("week", 8, 30),
    ]
    assert set(rows(model.periods.filter("future"), "end_date")) == {date(2026, 10, 9)}


def test_custom_week_bands_with_monthly_weight_overrides(model):
    rules = Rules(
        week_bands=(WeekBand("A", 1, 5), WeekBand("B", 6, 31)),
        week_weights={"A": 50, "B": 50},
        month_weights={"2026-10": {"A": 12.5, "B": 87.5}, "2026-11": {"A": 1, "B": 99}},
    )
    assert get_periods_ending_on(model, 6, rules) == [
        ("day", 6, 0),
        ("month", 1, 100),
        ("span", 1, 100),
        ("week", 6, 87.5),
    ]


@pytest.mark.parametrize("limit, first", [(12, 1), (3, 7), (0, 10)])
def test_report_months_include_latest_closed_months(spark, landing, limit, first):
    landing_dir = landing(
        route_plan=[make_plan_row(1, 20, month=month) for month in range(1, 12)],
        checkin_log=[make_event_row(7, 3, "9:00", IN)],
        order_log=[make_order_row(1, 7, 2, 5, "Cancelado", month=11)],
    )
    model = Model.from_landing(
        spark, landing_dir, Rules(closed_months=limit), timed=False
    )
    months = sorted(model.months.collect())
    assert [row.month for row in months] == [
        f"2026-{month:02}" for month in range(first, 11)
    ]
    assert [row.as_of for row in months if not row.closed] == [date(2026, 10, 3)]
    assert all(row.as_of.day >= 28 for row in months if row.closed)
    assert_row(
        calendar.select_total_periods(model.periods),
        "future",
        end_date=date(2026, 10, 20),
    )


@pytest.mark.parametrize(
    "orders", [[], [make_order_row(1, 1, 5, 5, month=9)]], ids=["no feed", "no plan"]
)
def test_report_months_are_empty_without_current_month(spark, landing, orders):
    plan = [make_plan_row(1, 5), make_plan_row(1, 5, month=8)]
    landing_dir = landing(
        route_plan=plan,
        checkin_log=[make_event_row(1, 5, "9:00", IN)],
        order_log=orders,
    )
    assert star.report_months(spark, landing_dir).isEmpty()
    with pytest.raises(DataQualityError):
        star.report_months(spark, landing_dir, strict=True)


def test_previous_business_day_skips_consecutive_non_business_days(spark):
    rules = Rules(holidays=(date(2026, 9, 4), date(2026, 9, 7)))
    days_df = create_local_df(
        spark, [(date(2026, 9, day),) for day in (4, 6, 8, 9, 14)], "day date"
    )
    actual = days_df.select(dates.previous_business_day("day", rules)).collect()
    assert [previous_date.day for (previous_date,) in actual] == [3, 3, 3, 8, 11]
