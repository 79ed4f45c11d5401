"""Sell-in measures for planned stores: budget, invoiced revenue and order backlog.

A month only has sell-in if the billing summary covers it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from callcycle.functions import dates, daysets
from callcycle.operators import calendar
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.kpis import repartition_by_group_month
from callcycle.relational import (
    MONEY,
    filter_to_months_of,
    is_month_of,
    money_sum,
    named,
    union_by_name,
)
from callcycle.rules import DEFAULT_RULES, Rules

REP_DAY_SET = ["rep_id", *calendar.DAY_SET_KEY]
SELLIN_MEASURES = {
    "n_stores": "bigint",
    "budget": MONEY,
    "invoiced": MONEY,
    "backlog": MONEY,
    "invoiced_stores": "bigint",
}
SELLIN_COLUMNS = [
    "n_stores",
    "budget",
    "target",
    "invoiced",
    "backlog",
    "invoiced_stores",
]


@dataclass(frozen=True)
class Billing:
    """Accepted rows from the three billing exports and the target file."""

    summary: DataFrame
    backlog: DataFrame
    invoices: DataFrame
    targets: DataFrame


def sum_revenue_targets(targets: DataFrame) -> DataFrame:
    """Sum revenue targets across categories into a ``budget`` per store and month."""
    revenue_targets = targets.filter("metric = 'revenue'")
    return revenue_targets.groupBy(*STORE_MONTH_KEY).agg(
        *named(budget=money_sum("amount"))
    )


def has_targets(targets: DataFrame) -> Column:
    """Return a predicate that is true if any store has a revenue target for the row's month."""
    return is_month_of(targets, where="metric = 'revenue'")


def resolve_store_budget(
    targets: DataFrame, summary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's monthly budget from the target file, falling back to the billing summary.

    The source is chosen per month, not per store, so a total never mixes the two.
    """
    summary_budgets = summary.selectExpr(
        "month",
        "store_id",
        f"cast(coalesce(budget, 0) AS {MONEY}) AS budget",
        "'summary' AS budget_source",
    )
    if rules.budget_source == "summary":
        return summary_budgets
    target_budgets = sum_revenue_targets(filter_to_months_of(targets, summary))
    return summary_budgets.filter(~has_targets(targets)).unionByName(
        target_budgets.withColumn("budget_source", lit("targets"))
    )


def sum_daily_invoices(invoices: DataFrame) -> DataFrame:
    """Sum net revenue per store and day, excluding invoices dated outside their billing month."""
    return (
        invoices.filter(dates.month_of("invoice_date") == col("month"))
        .groupBy(*STORE_MONTH_KEY, "invoice_date")
        .agg(*named(n_invoices="count(*)", revenue=money_sum("revenue")))
    )


def compute_sellin_kpis(
    plan: DataFrame, billing: Billing, periods: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute sell-in per report period and rep over the month's planned stores in all channels."""
    return expand_to_periods(aggregate_sellin(plan, billing, periods, rules), periods)


def aggregate_sellin(
    plan: DataFrame, billing: Billing, periods: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate sell-in measures per day set for every rep with stores in that month."""
    store_reps = plan.select(*STORE_MONTH_KEY, "rep_id")
    invoiced = _aggregate_invoiced_revenue(
        store_reps, filter_to_months_of(billing.invoices, billing.summary), periods
    )
    rep_day_sets = _aggregate_monthly_measures(store_reps, billing, rules).join(
        calendar.get_distinct_day_sets(periods), "month"
    )
    return rep_day_sets.drop("days_to_end").join(invoiced, REP_DAY_SET, "left")


def expand_to_periods(totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Expand measures per rep and day set to one row per rep and period, filling nulls with 0.

    The backlog is a current snapshot with no dates to split it by, so it is only reported for
    month-scope periods.
    """
    measures = (
        f"coalesce({name}, 0) AS {name}" for name in totals.drop(*REP_DAY_SET).columns
    )
    period_totals = calendar.join_periods(
        totals.selectExpr(*REP_DAY_SET, *measures), periods
    )
    return with_target(
        period_totals.withColumn("backlog", expr("if(scope = 'month', backlog, 0)"))
    )


def with_target(totals: DataFrame) -> DataFrame:
    """Add ``target``, the share of the budget due in each row's period."""
    return totals.withColumn("target", expr("double(budget * target_pct) / 100"))


def _aggregate_monthly_measures(
    store_reps: DataFrame, billing: Billing, rules: Rules
) -> DataFrame:
    """Aggregate store count, budget and backlog per rep and month."""
    budgets = resolve_store_budget(billing.targets, billing.summary, rules).select(
        *STORE_MONTH_KEY, "budget"
    )
    backlog = filter_to_months_of(billing.backlog, billing.summary).select(
        *STORE_MONTH_KEY, "backlog"
    )
    amount_aggs = named(budget=money_sum("budget"), backlog=money_sum("backlog"))
    return (
        union_by_name([store_reps, budgets, backlog])
        .groupBy(*STORE_MONTH_KEY)
        .agg(*named(rep_id="max(rep_id)"), *amount_aggs)
        .filter("rep_id IS NOT NULL")
        .groupBy("rep_id", "month")
        .agg(*named(n_stores="count(*)"), *amount_aggs)
    )


def _aggregate_invoiced_revenue(
    store_reps: DataFrame, invoices: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sum revenue per rep and day set. A store counts as invoiced if positive net of returns."""
    invoice_aggs = named(
        invoice_days=daysets.collect("invoice_date"),
        running=daysets.collect_running_totals("invoice_date", net=("revenue", MONEY)),
    )
    stores = store_reps.join(
        sum_daily_invoices(invoices).groupBy(*STORE_MONTH_KEY).agg(*invoice_aggs),
        STORE_MONTH_KEY,
    )
    net_revenue_sql = daysets.total_between(
        "running", "net", "invoice_days", "days_to_end - days", "days_to_end"
    )
    return (
        repartition_by_group_month(stores)
        .join(calendar.get_distinct_day_sets(periods), "month")
        .filter("invoice_days & days != 0")
        .withColumn("net", expr(net_revenue_sql))
        .groupBy(*REP_DAY_SET)
        .agg(*named(invoiced=money_sum("net"), invoiced_stores="count_if(net > 0)"))
    )
