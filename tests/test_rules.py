"""Tests for Rules validation at construction, JSON round-tripping and fingerprints."""

from datetime import date

import pytest

from callcycle import Rules, WeekBand


@pytest.mark.parametrize(
    "mistake",
    [
        {"days_off": ("sabado",)},
        {"order_rule": "week"},
        {"counting_events": ()},
        {"closed_months": -1},
        {"name_precedence": ("crm",)},
        {"week_weights": {"S1": 30, "S2": 30, "S3": 20, "S4": 21}},
        {"week_weights": {"S1": 50, "S2": 30, "S3": 20}},
        {"month_weights": {"2026-12": {"S1": 100}}},
        {"month_weights": {"december": {"S1": 40, "S2": 30, "S3": 20, "S4": 10}}},
    ],
    ids=str,
)
def test_rejects_invalid_rules(mistake):
    with pytest.raises(ValueError):
        Rules(**mistake)


@pytest.mark.parametrize("second_half", [(17, 31), (15, 31), (16, 30)])
def test_week_bands_must_cover_each_day_exactly_once(second_half):
    bands = (WeekBand("A", 1, 15), WeekBand("B", *second_half))
    with pytest.raises(ValueError, match="exactly once"):
        Rules(week_bands=bands, week_weights={"A": 50, "B": 50})


def test_json_round_trip():
    rules = Rules(
        holidays=(date(2027, 1, 1),), minimum_minutes=2.5, order_rule="window"
    )
    assert Rules.from_json(rules.to_json()) == rules
    assert Rules.from_json('{"days_off": []}') == Rules(days_off=())


def test_fingerprint_is_deterministic_and_changes_with_rules():
    assert (
        Rules().fingerprint()
        == Rules().fingerprint()
        != Rules(window_days=2).fingerprint()
    )
