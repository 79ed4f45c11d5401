"""Route-execution KPIs for any set of days and any grouping.

A period's *cohort* is the set of stores planned on any of its days. Under the month rule, a cohort
store is evaluated on all activity from day 1 to the period's end, so most KPIs are not additive
across days and each period is computed from store-level rows. All are additive across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from callcycle.functions import flags
from callcycle.operators import calendar
from callcycle.operators.calendar import DAY_SET_KEY
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.org import with_managers
from callcycle.operators.stores import window_total_sql
from callcycle.relational import (
    MONEY,
    colocate_groups,
    money_sum,
    named,
    union_by_name,
    sum_measures,
)
from callcycle.rules import DEFAULT_RULES, Rules

ADDITIVE_KPIS = {
    "planned": "bigint",
    "visited_on_day": "bigint",
    "visited_to_date": "bigint",
    "with_order": "bigint",
    "visit_and_order": "bigint",
    "no_contact": "bigint",
    "order_value": MONEY,
    "order_qty": MONEY,
    "phone_planned": "bigint",
    "phone_with_order": "bigint",
    "phone_value": MONEY,
    "phone_qty": MONEY,
    "off_day": "bigint",
}
# Maps each rate to its numerator. Rates are percentages of planned stores.
RATES = {
    "pct_on_day": "visited_on_day",
    "pct_adherence": "visited_to_date",
    "pct_ordering": "with_order",
}
KPIS = [*ADDITIVE_KPIS, "missed", "total_visited", *RATES]
ORG_CODES = {"N4": "rep_id", "N3": "n3_id", "N2": "n2_id", "N1": "n1_id"}


def compute_route_kpis(
    activity: DataFrame,
    periods: DataFrame,
    by: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the 18 KPIs for each period and group that has a cohort store or an off-day visit.

    Without ``by``, all stores form one group and every period has a row.

    Args:
        activity: Output of ``build_store_activity``, including the grouping columns.
        periods: Periods from :mod:`callcycle.operators.calendar`. Their columns are preserved.
    """
    counts = compute_additive_kpis(activity, periods, by, rules)
    if not by:
        counts = sum_measures(
            union_by_name([counts, periods.select(DAY_SET_KEY)]),
            DAY_SET_KEY,
            ADDITIVE_KPIS,
        )
    return with_rates(calendar.join_periods(counts, periods))


def compute_additive_kpis(
    activity: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the additive KPIs per group and day set.

    Each store is joined to its relevant periods and aggregated within the same stage, so the
    store-period pairs are never materialized or shuffled.
    """
    # Choose the bitmasks of days whose visits and orders count for a period, and the order totals.
    if rules.order_rule == "month":
        visit_mask = order_mask = "days_to_end"
        running_total = "order_totals[bit_count(order_days & days_to_end)]"
        value_sql = f"{running_total}.value"
        quantity_sql = f"{running_total}.qty"
    else:
        visit_mask, order_mask = "planned_day", "window"
        value_sql = window_total_sql("value")
        quantity_sql = window_total_sql("qty")
    store_periods = (
        activity.selectExpr(
            "*", "if(tracked, visit_days & ~planned_day, 0) AS stray_days"
        )
        .join(calendar.get_distinct_day_sets(periods), "month")
        .filter("(planned_day | stray_days) & days != 0")
        .selectExpr(
            "*",
            "tracked AND planned_day & days != 0 AS due",
            "NOT tracked AND planned_day & days != 0 AS due_by_phone",
            f"visit_days & {visit_mask} != 0 AS visited",
            f"order_days & {order_mask} != 0 AS ordered",
        )
    )
    return store_periods.groupBy(*by, *DAY_SET_KEY).agg(
        *named(
            planned="count_if(due)",
            visited_on_day="count_if(due AND visited_on_day)",
            visited_to_date="count_if(due AND visited)",
            with_order="count_if(due AND ordered)",
            visit_and_order="count_if(due AND visited AND ordered)",
            no_contact="count_if(due AND NOT visited AND NOT ordered)",
            order_value=money_sum(value_sql, where="due AND ordered"),
            order_qty=money_sum(quantity_sql, where="due AND ordered"),
            phone_planned="count_if(due_by_phone)",
            phone_with_order="count_if(due_by_phone AND ordered)",
            phone_value=money_sum(value_sql, where="due_by_phone AND ordered"),
            phone_qty=money_sum(quantity_sql, where="due_by_phone AND ordered"),
            off_day="count_if(stray_days & days != 0)",
        )
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the five KPIs derived from the additive ones."""
    return counts.select(
        "*",
        *named(
            missed="planned - visited_on_day", total_visited="visited_on_day + off_day"
        ),
        *named(
            **{
                rate: flags.percent(numerator, "planned")
                for rate, numerator in RATES.items()
            }
        ),
    )


def repartition_by_group_month(rows: DataFrame, by: str = "rep_id") -> DataFrame:
    """Colocate rows by group and month before aggregating over many periods per month.

    With a group's month in one task, its rows are partially aggregated before the next shuffle,
    which then carries one row per group and period instead of one per store and period. Unlike a
    plain repartition, a rebalance can still split a very large group across tasks.
    """
    return colocate_groups(rows, by, "month")


def org_rollup(
    activity: DataFrame,
    chains: DataFrame,
    periods: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the 18 KPIs per rep, supervisor, manager and head, plus an ``ALL`` total.

    Stores are read once and aggregated per rep. Higher levels are rolled up from those rows.
    """
    rep_kpis = with_managers(
        compute_additive_kpis(activity, periods, ["rep_id"], rules), chains
    )
    stack_args = ", ".join(f"'{level}', {code}" for level, code in ORG_CODES.items())
    unpivoted = rep_kpis.selectExpr(
        "*", f"stack(5, {stack_args}, 'ALL', 'ALL') AS (org_level, org_code)"
    )
    counts = sum_measures(
        unpivoted, [*DAY_SET_KEY, "org_level", "org_code"], ADDITIVE_KPIS
    )
    return with_rates(calendar.join_periods(counts, periods))


def due_stores(
    plan: DataFrame,
    visit_months: DataFrame,
    months: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count tracked stores due by ``as_of``, and those visited by then, per rep and report month."""
    return (
        plan.filter(flags.is_tracked(rules))
        .join(broadcast(months.select("month", "as_of")), "month")
        .filter("planned_date <= as_of")
        .join(visit_months, STORE_MONTH_KEY, "left")
        .groupBy("rep_id", "month")
        .agg(
            *named(
                due_stores="count(*)", visited_stores="count_if(first_visit <= as_of)"
            )
        )
    )


def month_adherence(due_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of due stores visited per month and group from :func:`due_stores`."""
    counts = sum_measures(
        due_counts, ["month", *by], {"due_stores": "bigint", "visited_stores": "bigint"}
    )
    return counts.withColumn(
        "pct_adherence", flags.percent("visited_stores", "due_stores")
    )
