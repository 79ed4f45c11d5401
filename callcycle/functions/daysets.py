"""Sets of days within a month, encoded as integer bitmasks (day 1 is the least significant bit).

A store's whole month fits in one compact row, and checking for a visit in any period, contiguous
or not, is a single bitwise AND. Daily amounts are stored as running totals with one element per
day in the set, so a month-to-date total takes only a bit count and an array lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, lit


def from_date(day: str) -> Column:
    """Return a bitmask containing only this date, or null for a null date."""
    return F.expr(f"shiftleft(1L, day({day}) - 1)")


def days_before(day: str) -> Column:
    """Return a bitmask of the days of the month before this date."""
    return F.expr(f"shiftleft(1L, day({day}) - 1) - 1")


def days_through(day: str) -> Column:
    """Return a bitmask of the days of the month up to and including this date."""
    return F.expr(f"shiftleft(1L, day({day})) - 1")


def between(start_date: str, end_date: str) -> Column:
    """Return a bitmask of an inclusive date range within one month."""
    return days_through(end_date) - days_before(start_date)


def days_from(day: str, length: int) -> Column:
    """Return a bitmask of ``length`` days from this date. Bits past month end match no date."""
    return F.expr(f"shiftleft({2 ** min(length, 31) - 1}L, day({day}) - 1)")


def collect(day: str) -> Column:
    """Aggregate a group's non-null dates into a bitmask."""
    return coalesce(bit_or(from_date(day)), lit(0))


def to_dates(day_mask: str, reference_date: str) -> Column:
    """Decode a bitmask into an ascending array of dates in the month of ``reference_date``."""
    return F.expr(
        f"filter(sequence(trunc({reference_date}, 'month'), last_day({reference_date})),"
        f" candidate -> getbit({day_mask}, day(candidate) - 1) = 1)"
    )


def collect_running_totals(day: str, **measures: tuple[str, str]) -> Column:
    """Aggregate into an array of running totals: a zero entry, then one entry per non-null date.

    Each group must have at most one row per date.

    Args:
        measures: Maps each output field to its SQL expression and SQL data type.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, (expr, _) in measures.items())
    zeros = ", ".join(
        f"cast(0 AS {dtype}) AS {name}" for name, (_, dtype) in measures.items()
    )
    sums = ", ".join(
        f"cast(element_at(totals, -1).{name} + entry.{name} AS {dtype}) AS {name}"
        for name, (_, dtype) in measures.items()
    )
    return F.expr(
        f"aggregate(sort_array(collect_list(nvl2({day}, struct({day}, {fields}), NULL))),"
        f" array(struct({zeros})), (totals, entry) -> array_append(totals, struct({sums})))"
    )


def total_between(
    totals: str, field: str, day_mask: str, before_mask: str, through_mask: str
) -> str:
    """Build SQL for the change in a running total between two bitmasks that start on day 1."""
    start_total, end_total = (
        f"{totals}[bit_count({day_mask} & ({prefix_mask}))].{field}"
        for prefix_mask in (before_mask, through_mask)
    )
    return f"({end_total} - {start_total})"
