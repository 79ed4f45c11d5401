"""Row-level flags and ratios derived from the business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, expr, lit

from callcycle.functions import dates
from callcycle.rules import CHECKIN, CHECKOUT, Rules


def is_tracked(rules: Rules) -> Column:
    """Return whether a planned store needs an in-person visit; true for null or unknown channels."""
    return ~coalesce(col("channel").isin(list(rules.untracked_channels)), lit(False))


def is_valid_order(rules: Rules) -> Column:
    """Return whether an order is valid; true for null or unknown statuses."""
    return ~coalesce(col("order_status").isin(list(rules.invalid_statuses)), lit(False))


def is_in_window(day: str, rules: Rules) -> Column:
    """Return whether a date is 0 to ``window_days`` days after the planned date; false on nulls."""
    delay = datediff(day, "planned_date")
    return coalesce(delay.between(0, rules.window_days), lit(False))


def is_valid_visit(rules: Rules) -> Column:
    """Return whether a visit counts towards the KPIs."""
    is_valid = ~dates.is_day_off("visit_date", rules)
    if CHECKOUT not in rules.counting_events:
        is_valid &= col("n_checkins") > 0
    if CHECKIN not in rules.counting_events:
        is_valid &= col("n_checkouts") > 0
    if rules.minimum_minutes is not None:
        is_valid &= coalesce(col("minutes") >= rules.minimum_minutes, lit(False))
    return is_valid


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero."""
    return expr(f"try_divide(100 * double({numerator}), double({denominator}))")


def rag_status(numerator: str, denominator: str, thresholds: tuple[int, int]) -> Column:
    """Classify a ratio as green, amber or red; return null if the denominator is zero.

    The percentage thresholds are compared by cross-multiplying, so a ratio exactly at a threshold
    is never rounded below it.
    """
    green, amber = thresholds
    scaled = f"100 * if(({denominator}) < 0, -({numerator}), {numerator})"
    return expr(f"""CASE WHEN ({denominator}) = 0 THEN NULL
                 WHEN {scaled} >= {green} * abs({denominator}) THEN 'green'
                 WHEN {scaled} >= {amber} * abs({denominator}) THEN 'amber'
                 ELSE 'red' END""")
