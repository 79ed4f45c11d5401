"""Pairing check-in and check-out events into stays and aggregating them into visits."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from callcycle import Rules
from callcycle.functions import flags
from callcycle.operators import visits
from callcycle.plans.model import Model
from callcycle.relational import create_local_df
from tests.builders import IN, OUT, make_event_row
from tests.support import assert_row, rows

EVENT_SCHEMA = "row_id int, login string, store_id string, ts timestamp_ntz, kind string, event_date date"


def reference_stay_minutes(events: list[tuple]) -> list[float]:
    """Return each stay's duration in minutes by pairing check-outs with the open check-in."""
    durations, checkin_ts = [], None
    for ts, _, kind in sorted(events):
        if kind == IN:
            checkin_ts = ts
        elif checkin_ts:
            durations.append((ts - checkin_ts).total_seconds() / 60)
            checkin_ts = None
    return durations


def test_event_pairing_matches_reference_for_all_short_sequences(spark, any_group_size):
    rng = random.Random(7)
    sequences = [
        kinds for length in range(1, 8) for kinds in product((IN, OUT), repeat=length)
    ]
    row_ids = iter(rng.sample(range(10**6), sum(map(len, sequences))))
    events_by_store = {}
    for store, kinds in enumerate(sequences):
        offsets = sorted(rng.choices(range(0, 600, 75), k=len(kinds)))
        timestamps = [
            datetime(2026, 10, 5, 9) + timedelta(seconds=offset) for offset in offsets
        ]
        events_by_store[str(store)] = [
            (ts, next(row_ids), kind) for ts, kind in zip(timestamps, kinds)
        ]
    event_rows = [
        (row_id, "A", store, ts, kind, ts.date())
        for store, events in events_by_store.items()
        for ts, row_id, kind in events
    ]
    events_df = create_local_df(
        spark, rng.sample(event_rows, len(event_rows)), EVENT_SCHEMA
    )
    expected_minutes = {
        store: reference_stay_minutes(events)
        for store, events in events_by_store.items()
    }

    assert rows(
        visits.pair_visit_events(events_df), "store_id pair_no minutes"
    ) == sorted(
        (store, *stay)
        for store, minutes in expected_minutes.items()
        for stay in enumerate(minutes, start=1)
    )
    assert rows(
        visits.build_store_visits(events_df), "store_id n_pairs minutes"
    ) == sorted(
        (store, len(minutes), max(minutes, default=None))
        for store, minutes in expected_minutes.items()
    )


def test_visit_duration_equals_longest_stay(model):
    assert rows(model.visits, "store_id n_checkins n_checkouts minutes counted") == [
        ("1", 3, 2, 30.0, True),
        ("2", 1, 0, None, True),
        ("3", 0, 1, None, True),
        ("9", 1, 1, 10.0, True),
    ]


def test_pairing_breaks_ties_by_row_id_and_does_not_span_dates_or_logins(
    spark, landing
):
    event_rows = [
        make_event_row(1, 5, "9:00", IN),
        make_event_row(1, 5, "9:00", OUT, user_name="Later"),
        make_event_row(2, 5, "9:00", OUT, user_name="First"),
        make_event_row(2, 5, "9:00", IN, user_name="Second"),
        make_event_row(3, 5, "23:50", IN),
        make_event_row(3, 6, "0:10", OUT),
        make_event_row(4, 5, "9:00", IN),
        make_event_row(4, 5, "9:30", OUT, login="BBB"),
    ]
    visits_df = Model.from_landing(
        spark, landing(checkin_log=event_rows), details=["user_name"]
    ).visits
    assert rows(visits_df, "store_id minutes user_name") == [
        ("1", 0.0, "Later"),
        ("2", None, "First"),
        *[("3", None, None)] * 2,
        *[("4", None, None)] * 2,
    ]


@pytest.mark.parametrize(
    "days_off, counted",
    [
        (("saturday", "sunday", "holiday"), [False, False, True]),
        (("saturday", "sunday"), [False, True, True]),
        ((), [True, True, True]),
    ],
)
def test_visits_on_days_off_are_not_counted(spark, days_off, counted):
    saturday_holiday_tuesday = [(date(2026, 9, day),) for day in (5, 7, 8)]
    dates_df = create_local_df(spark, saturday_holiday_tuesday, "visit_date date")
    actual = dates_df.select(flags.is_valid_visit(Rules(days_off=days_off))).collect()
    assert [is_valid for (is_valid,) in actual] == counted


@pytest.mark.parametrize(
    "rules, stores",
    [
        (Rules(counting_events=(IN,)), ["1", "2", "9"]),
        (Rules(counting_events=(OUT,)), ["1", "3", "9"]),
        (Rules(minimum_minutes=10), ["1", "9"]),
        (Rules(minimum_minutes=10.5), ["1"]),
    ],
)
def test_rules_filter_visits_by_event_kind_and_minimum_duration(model, rules, stores):
    assert rows(model.visits.filter(flags.is_valid_visit(rules)), "store_id") == stores


def test_attributes_visits_to_store_owner_and_time_to_login(model):
    assert_row(
        model.fact_visit, "store_id = '2'", owner_rep_id="101", on_planned_day=False
    )
    assert_row(
        model.fact_visit,
        "store_id = '9'",
        on_plan=False,
        tracked=None,
        login_rep_id="101",
    )
    assert_row(
        model.workdays,
        "day(work_date) = 6",
        n_stores=2,
        paired_visits=1,
        minutes_sum=10,
    )
