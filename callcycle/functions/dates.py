"""Date expressions for months, business days and weeks in the configured calendar."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    date_sub,
    element_at,
    expr,
    last_day,
    least,
    lit,
    map_from_arrays,
    trunc,
    try_element_at,
    weekday,
    when,
)

from callcycle.rules import WEEKDAYS, Rules

_SATURDAY = WEEKDAYS.index("saturday")


def month_of(day: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def first_day(month: str) -> Column:
    """Return the first date of a ``yyyy-MM`` month."""
    return expr(f"try_cast({month} || '-01' AS date)")


def is_weekend(day: str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY


def is_holiday(day: str, rules: Rules) -> Column:
    """Return whether the date is a configured holiday."""
    return col(day).isin(list(rules.holidays))


def is_business_day(day: str, rules: Rules) -> Column:
    """Return whether the date falls on Monday to Friday and is not a holiday."""
    return ~is_weekend(day) & ~is_holiday(day, rules)


def is_day_off(day: str, rules: Rules) -> Column:
    """Return whether the date is a configured day off, on which visits don't count."""
    weekdays = [
        number for number, name in enumerate(WEEKDAYS) if name in rules.days_off
    ]
    is_off = weekday(day).isin(weekdays)
    return is_off | is_holiday(day, rules) if "holiday" in rules.days_off else is_off


def previous_business_day(day: str, rules: Rules) -> Column:
    """Return the last business day before the date."""
    offset_days = expr(f"CASE weekday({day}) WHEN 0 THEN 3 WHEN 6 THEN 2 ELSE 1 END")
    previous_weekday = date_sub(day, offset_days)
    if not rules.holidays:
        return previous_weekday
    fallback_dates = {}
    for holiday in rules.holidays:
        candidate = holiday
        while candidate in rules.holidays or candidate.weekday() >= _SATURDAY:
            candidate -= timedelta(days=1)
        fallback_dates[holiday] = candidate
    lookup = map_from_arrays(
        lit(list(fallback_dates)), lit(list(fallback_dates.values()))
    )
    return coalesce(try_element_at(lookup, previous_weekday), previous_weekday)


def band_number(day: str, rules: Rules) -> Column:
    """Return the 1-based index of the week band containing the date."""
    boundaries = [band.first_day for band in rules.week_bands[1:]]
    return expr(
        " + ".join(["1", *(f"int(day({day}) >= {start})" for start in boundaries)])
    )


def week_name(day: str, rules: Rules) -> Column:
    """Return the name of the date's week band, or null in ``monday`` week mode."""
    if rules.week_mode == "monday":
        return lit(None).cast("string")
    return element_at(
        lit([band.name for band in rules.week_bands]), band_number(day, rules)
    )


def week_start(day: str, rules: Rules) -> Column:
    """Return the week's start date, which can be in the previous month only in ``monday`` mode."""
    if rules.week_mode == "monday":
        return trunc(day, "week")
    return _date_in_band(day, [band.first_day for band in rules.week_bands], rules)


def week_end(day: str, rules: Rules) -> Column:
    """Return the week's end date, which can be in the next month only in ``monday`` mode."""
    if rules.week_mode == "monday":
        return date_add(trunc(day, "week"), 6)
    band_end = _date_in_band(day, [band.last_day for band in rules.week_bands], rules)
    return least(band_end, last_day(day))


def band_weights(month: str, rules: Rules) -> Column:
    """Return the month's budget percentages as an array in band order."""

    def to_band_array(weights: Mapping[str, float]) -> Column:
        return lit([weights[band.name] for band in rules.week_bands])

    overrides = [
        when(col(month) == override_month, to_band_array(weights))
        for override_month, weights in rules.month_weights.items()
    ]
    return coalesce(*overrides, to_band_array(rules.week_weights))


def _date_in_band(day: str, day_per_band: list[int], rules: Rules) -> Column:
    day_of_month = element_at(lit(day_per_band), band_number(day, rules))
    return date_add(trunc(day, "month"), day_of_month - 1)
