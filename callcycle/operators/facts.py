"""Plan, visit and order fact tables. Each enriches its source rows without dropping any.

Visits and orders are attributed to the rep who owns the store in that month's plan. Rows for
unplanned stores are kept and flagged as off plan. A frequently visited store is a hot key in these
joins, so pass a materialized plan to let adaptive query execution split the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callcycle.functions import dates, flags
from callcycle.operators.org import CHAIN_IDS, with_login_rep
from callcycle.relational import is_month_of
from callcycle.rules import DEFAULT_RULES, Rules

STORE_MONTH_KEY = ["store_id", "month"]


def fact_plan(
    plan: DataFrame, chains: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich planned stores with the rep's management chain and a visit-tracking flag."""
    rep_chains = chains.selectExpr("rep_id", "true AS has_position", *CHAIN_IDS)
    return (
        plan.withColumn("tracked", flags.is_tracked(rules))
        .join(rep_chains, "rep_id", "left")
        .fillna(False, "has_position")
    )


def fact_visit(
    visits: DataFrame,
    plan: DataFrame,
    positions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich visits with the owning rep, the rep who checked in, and plan and calendar day flags.

    The calendar only covers planned months, so holidays are unknown outside them.
    """
    is_known_holiday = dates.is_holiday("visit_date", rules) & is_month_of(plan)
    day_flags = {
        "on_planned_day": expr("visit_date <=> planned_date"),
        "business_day": ~dates.is_weekend("visit_date") & ~is_known_holiday,
        "excluded_day": dates.is_day_off("visit_date", rules),
    }
    return with_login_rep(with_owner(visits, plan, rules), positions).withColumns(
        day_flags
    )


def fact_order(
    orders: DataFrame, plan: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich orders with the owning rep and flags for validity and the planned day's order window.

    An order is joined only to its own month's plan, so the window never crosses a month boundary.
    """
    return with_owner(orders, plan, rules).withColumns(
        {
            "valid": flags.is_valid_order(rules),
            "in_window": flags.is_in_window("issue_date", rules),
        }
    )


def with_owner(
    activity: DataFrame, plan: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``on_plan``, plus the store's rep, planned date and tracking flag (null if off plan)."""
    owners = plan.withColumn("tracked", flags.is_tracked(rules)).selectExpr(
        *STORE_MONTH_KEY,
        "true AS on_plan",
        "rep_id AS owner_rep_id",
        "planned_date",
        "tracked",
    )
    return activity.join(owners, STORE_MONTH_KEY, "left").fillna(False, "on_plan")
