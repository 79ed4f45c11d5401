"""Rep and store behaviour relative to the plan, and KPI sensitivity to the business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, get, lit, sequence

from callcycle.functions import dates, flags
from callcycle.operators import kpis, stores
from callcycle.operators.calendar import DAY_SET_KEY, join_periods
from callcycle.operators.facts import STORE_MONTH_KEY, with_owner
from callcycle.relational import named, union_by_name, sum_measures
from callcycle.rules import CHECKIN, DEFAULT_RULES, Rules


def build_rule_variants(rules: Rules = DEFAULT_RULES) -> dict[str, Rules]:
    """Return the given rules and the most commonly proposed alternatives, keyed by name."""
    return {
        "default": rules,
        "lenient": replace(rules, days_off=(), invalid_statuses=("Cancelado",)),
        "checkin_required": replace(rules, counting_events=(CHECKIN,)),
        "minimum_stay": replace(rules, minimum_minutes=1),
    }


def compute_kpis_per_rule_set(
    plan: DataFrame,
    visits: DataFrame,
    orders: DataFrame,
    periods: DataFrame,
    rule_sets: Mapping[str, Rules],
) -> DataFrame:
    """Compute overall KPIs per period and rule set in a single pass over visits and orders.

    Raises:
        ValueError: If the rule sets differ in ``order_rule``, which changes what the KPIs mean.
    """
    variants = list(rule_sets.values())
    if len({rules.order_rule for rules in variants}) != 1:
        raise ValueError("rule sets can only be compared under one order rule")
    monthly_visits = stores.visit_months(visits, *variants)
    monthly_orders = stores.order_months(orders, *variants)
    activity = stores.build_store_activity(
        plan, monthly_visits, monthly_orders, *variants
    )
    counts = kpis.compute_additive_kpis(activity, periods, ["rule_no"], variants[0])
    rule_no = explode(lit(list(range(len(variants))))).alias("rule_no")
    dense_counts = union_by_name([counts, periods.select(*DAY_SET_KEY, rule_no)])
    sums = sum_measures(dense_counts, ["rule_no", *DAY_SET_KEY], kpis.ADDITIVE_KPIS)
    sums = sums.withColumn("rule_set", get(lit(list(rule_sets)), "rule_no")).drop(
        "rule_no"
    )
    return kpis.with_rates(join_periods(sums, periods))


def compute_app_usage_impact(
    due_stores: DataFrame, app_users: DataFrame, by: str
) -> DataFrame:
    """Compute adherence including and excluding reps with no app events in the month.

    Their stores appear unvisited whether or not a visit took place, so the gap between the two
    rates reflects app usage rather than field performance.

    Args:
        due_stores: Output of ``kpis.due_stores``, including the grouping column.
    """
    app_user_filter = "FILTER (WHERE uses_app)"
    return (
        due_stores.join(app_users, ["rep_id", "month"], "left")
        .groupBy("month", by)
        .agg(
            *named(
                due_stores="sum(due_stores)",
                silent_due_stores="sum(if(uses_app, 0, due_stores))",
                silent_reps="count_if(uses_app IS NULL)",
                pct_adherence=flags.percent("sum(visited_stores)", "sum(due_stores)"),
                pct_adherence_users=flags.percent(
                    f"sum(visited_stores) {app_user_filter}",
                    f"sum(due_stores) {app_user_filter}",
                ),
            )
        )
    )


def compute_visit_timing(
    visits: DataFrame, plan: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise early, on-time and late visits against the planned date, per month and owner."""
    return (
        _aggregate_daily_tracked_visits(visits, plan, rules)
        .withColumn("delay", datediff("visit_date", "planned_date"))
        .groupBy("month", "rep_id")
        .agg(
            *named(
                early_visits="sum(if(delay < 0, n_visits, 0))",
                on_day_visits="sum(if(delay = 0, n_visits, 0))",
                late_visits="sum(if(delay > 0, n_visits, 0))",
                mean_offset_days="sum(delay * n_visits) / sum(n_visits)",
                max_late_days="greatest(max(delay), 0)",
            )
        )
    )


def compute_visit_order_conversion(
    visits: DataFrame, orders: DataFrame, plan: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the visit-to-order conversion rate per month and owner.

    A visit day converts if the store orders between that day and the next business day. Each order
    is exploded into the few visit dates it could convert, turning a range join into an equi-join.
    """
    lookback = sequence(
        dates.previous_business_day("issue_date", rules), col("issue_date")
    )
    conversion_dates = (
        orders.filter(flags.is_valid_order(rules))
        .select("store_id", explode(lookback).alias("visit_date"))
        .groupBy("store_id", "visit_date")
        .agg(*named(converted="true"))
    )
    return (
        _aggregate_daily_tracked_visits(visits, plan, rules)
        .join(conversion_dates, ["store_id", "visit_date"], "left")
        .groupBy("month", "rep_id")
        .agg(*named(visit_days="count(*)", converted_days="count(converted)"))
        .withColumn("pct_conversion", flags.percent("converted_days", "visit_days"))
    )


def _aggregate_daily_tracked_visits(
    visits: DataFrame, plan: DataFrame, rules: Rules
) -> DataFrame:
    """Count valid visits per tracked store and date, aggregating before the join to the plan."""
    daily_visits = (
        visits.filter(flags.is_valid_visit(rules))
        .groupBy(*STORE_MONTH_KEY, "visit_date")
        .agg(*named(n_visits="count(DISTINCT login)"))
    )
    tracked_visits = with_owner(daily_visits, plan, rules).filter("tracked")
    return tracked_visits.withColumnRenamed("owner_rep_id", "rep_id")
