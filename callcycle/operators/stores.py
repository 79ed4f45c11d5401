"""Aggregate visits and orders to one row per planned store and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    explode,
    lit,
    struct,
    when,
)

from callcycle.functions import daysets, flags
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.relational import MONEY, money_sum, named
from callcycle.rules import DEFAULT_RULES, Rules

_VISIT_COLUMNS = ("first_visit", "last_visit", "visit_days")
_ORDER_COLUMNS = ("first_order", "order_days", "order_totals")


def _with_suffixes(rule_sets: Sequence[Rules]) -> list[tuple[str, Rules]]:
    """Pair each rule set with its column name suffix, which is empty for the first."""
    return [
        (f"_{n}" if n else "", rules)
        for n, rules in enumerate(rule_sets or [DEFAULT_RULES])
    ]


def visit_months(visits: DataFrame, *rule_sets: Rules) -> DataFrame:
    """Compute ``last_event`` and the days with valid visits per store and month.

    All rule sets are evaluated in a single pass.
    """
    monthly_aggs = {"last_event": "max(visit_date)"}
    for suffix, rules in _with_suffixes(rule_sets):
        day_col = f"counted_day{suffix}"
        visits = visits.withColumn(
            day_col, when(flags.is_valid_visit(rules), col("visit_date"))
        )
        rule_aggs = (F.min(day_col), F.max(day_col), daysets.collect(day_col))
        monthly_aggs |= {
            name + suffix: expr for name, expr in zip(_VISIT_COLUMNS, rule_aggs)
        }
    return visits.groupBy(*STORE_MONTH_KEY).agg(*named(**monthly_aggs))


def order_months(orders: DataFrame, *rule_sets: Rules) -> DataFrame:
    """Compute ``last_order`` and the days and running totals of valid orders per store and month.

    All rule sets are evaluated in a single pass.
    """
    daily_aggs = {}
    monthly_aggs = {"last_order": "max(issue_date)"}
    for suffix, rules in _with_suffixes(rule_sets):
        valid_col = f"valid{suffix}"
        day_sql = f"if(n_orders{suffix} > 0, issue_date, NULL)"
        orders = orders.withColumn(valid_col, flags.is_valid_order(rules))
        measures = {
            "n_orders": (f"count_if({valid_col})", "bigint"),
            "value": (money_sum(rules.value_column, where=valid_col), MONEY),
            "qty": (money_sum("quantity", where=valid_col), MONEY),
        }
        daily_aggs |= {name + suffix: expr for name, (expr, _) in measures.items()}
        amounts = {
            name: (name + suffix, dtype) for name, (_, dtype) in measures.items()
        }
        running_totals = daysets.collect_running_totals(day_sql, **amounts)
        rule_aggs = (f"min({day_sql})", daysets.collect(day_sql), running_totals)
        monthly_aggs |= {
            name + suffix: expr for name, expr in zip(_ORDER_COLUMNS, rule_aggs)
        }
    daily_orders = orders.groupBy(*STORE_MONTH_KEY, "issue_date").agg(
        *named(**daily_aggs)
    )
    return daily_orders.groupBy(*STORE_MONTH_KEY).agg(*named(**monthly_aggs))


def build_store_activity(
    plan: DataFrame,
    monthly_visits: DataFrame,
    monthly_orders: DataFrame,
    *rule_sets: Rules,
) -> DataFrame:
    """Build the input for all KPIs: one row per planned store, month and rule set (``rule_no``).

    Visits and orders are pre-aggregated per store and month, so busy stores don't skew the join.

    Args:
        monthly_visits, monthly_orders: Outputs of :func:`visit_months` and :func:`order_months`
            for the same rule sets.
    """

    def build_variant(rule_no: int, suffix: str, rules: Rules) -> Column:
        fields = named(
            rule_no=lit(rule_no),
            tracked=flags.is_tracked(rules),
            planned_day=daysets.from_date("planned_date"),
            window=daysets.days_from("planned_date", rules.window_days + 1),
            **{name: name + suffix for name in (*_VISIT_COLUMNS, *_ORDER_COLUMNS)},
        )
        return struct(*fields)

    variants = [
        build_variant(n, *pair) for n, pair in enumerate(_with_suffixes(rule_sets))
    ]
    joined = plan.join(monthly_visits, STORE_MONTH_KEY, "left").join(
        monthly_orders, STORE_MONTH_KEY, "left"
    )
    variant = explode(array(*variants)) if len(variants) > 1 else variants[0]
    return (
        joined.withColumn("variant", variant)
        .select(*STORE_MONTH_KEY, "rep_id", "planned_date", "variant.*")
        .fillna(0, ["visit_days", "order_days"])
        .selectExpr(
            "*",
            "tracked AND visit_days & planned_day != 0 AS visited_on_day",
            "coalesce(element_at(order_totals, -1).value, 0) AS month_value",
        )
    )


def window_total_sql(field: str) -> str:
    """Return SQL for a store's in-window ``n_orders``, ``value`` or ``qty`` (null if no orders)."""
    earlier_days = "planned_day - 1"
    return daysets.total_between(
        "order_totals", field, "order_days", earlier_days, f"{earlier_days} + window"
    )


def store_month(
    activity: DataFrame,
    visits: DataFrame,
    dim_store: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the monthly store report with store names, totals and a contact status.

    ``minutes`` and ``n_checkins`` refer to the planned day. The status is 2 for a visit on that
    day plus 1 for an order in the window.
    """
    daily_visits = (
        visits.filter(flags.is_valid_visit(rules))
        .groupBy("store_id", col("visit_date").alias("planned_date"))
        .agg(*named(minutes="max(minutes)", n_checkins="sum(n_checkins)"))
    )
    stores = (
        activity.join(dim_store.select("store_id", "store_name"), "store_id", "left")
        .join(daily_visits, ["store_id", "planned_date"], "left")
        .withColumn("month_totals", element_at("order_totals", -1))
    )
    return stores.selectExpr(
        *"month store_id store_name rep_id planned_date tracked visited_on_day minutes".split(),
        "coalesce(n_checkins, 0) AS n_checkins",
        "bigint(bit_count(visit_days)) AS days_visited",
        "bigint(bit_count(visit_days & ~planned_day)) AS off_days",
        "first_visit",
        "last_visit",
        f"coalesce({window_total_sql('n_orders')}, 0) AS window_orders",
        f"cast(coalesce({window_total_sql('value')}, 0) AS {MONEY}) AS window_value",
        f"cast(coalesce({window_total_sql('qty')}, 0) AS {MONEY}) AS window_qty",
        "coalesce(month_totals.n_orders, 0) AS month_orders",
        "month_value",
        "coalesce(month_totals.qty, 0) AS month_qty",
        "2 * int(visited_on_day) + int(order_days & window != 0) AS store_status",
    )


def with_service_status(activity: DataFrame, months: DataFrame) -> DataFrame:
    """Classify stores in reported months as ``served``, ``open`` or ``upcoming`` at ``as_of``.

    A tracked store counts as served from its first visit, an untracked one from its first order.
    """
    first_contact = "if(tracked, first_visit, first_order)"
    return (
        activity.join(broadcast(months.select("month", "as_of")), "month")
        .selectExpr(
            "*", f"if({first_contact} <= as_of, {first_contact}, NULL) AS served_on"
        )
        .selectExpr(
            "*",
            "CASE WHEN planned_date > as_of THEN 'upcoming'"
            " WHEN served_on IS NOT NULL THEN 'served' ELSE 'open' END AS situation",
        )
    )
