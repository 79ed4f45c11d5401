"""KPI cube with route execution, visit time and revenue measures per group and report period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from callcycle.operators import kpis, revenue
from callcycle.operators.calendar import PERIOD_KEY
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.revenue import REP_DAY_SET
from callcycle.operators.workdays import aggregate_visit_time
from callcycle.relational import named, sum_measures
from callcycle.rules import DEFAULT_RULES, Rules

_ROUTE_MEASURES = """
    planned visited_on_day off_day visited_to_date with_order visit_and_order no_contact
    order_value phone_planned phone_with_order phone_value
""".split()
# Measures that can be summed exactly. Minutes and the target are derived after aggregation.
ADDITIVE_MEASURES = {
    **{name: kpis.ADDITIVE_KPIS[name] for name in _ROUTE_MEASURES},
    "paired_visits": "bigint",
    "seconds_sum": "bigint",
    **revenue.SELLIN_MEASURES,
}
CUBE_MEASURES = [
    *_ROUTE_MEASURES,
    "paired_visits",
    "minutes_sum",
    *revenue.SELLIN_COLUMNS,
]


def build_kpi_cube(
    activity: DataFrame,
    workdays: DataFrame,
    plan: DataFrame,
    billing: revenue.Billing,
    periods: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the 19 cube measures per rep and report period.

    Covers reps who have stores that month or worked in the period. A rep with stores gets a row
    for every period, zero-filled where there was no activity. The route, time and revenue
    aggregates share a grouping key, so joining them needs no additional shuffle.
    """
    route_kpis = kpis.compute_additive_kpis(
        kpis.repartition_by_group_month(activity), periods, ["rep_id"], rules
    )
    totals = (
        revenue.aggregate_sellin(plan, billing, periods, rules)
        .join(route_kpis.select(*REP_DAY_SET, *_ROUTE_MEASURES), REP_DAY_SET, "left")
        .join(aggregate_visit_time(workdays, periods), REP_DAY_SET, "full")
    )
    return _with_minutes(revenue.expand_to_periods(totals, periods))


def compute_portfolio_coverage(
    linked_plan: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count stores planned without a rep code, named stores and events per rep and month."""
    uncoded_count_sql = (
        "count(name_link)" if "name_link" in linked_plan.columns else "0L"
    )
    agg_exprs = named(
        uncoded_stores=uncoded_count_sql,
        named_stores="count(registered)",
        n_events="sum(count)",
    )
    return (
        linked_plan.join(
            events.groupBy(*STORE_MONTH_KEY).count(), STORE_MONTH_KEY, "left"
        )
        .join(
            registry.selectExpr("store_id", "store_name AS registered"),
            "store_id",
            "left",
        )
        .groupBy("rep_id", "month")
        .agg(*agg_exprs)
    )


def rep_totals(
    rep_cube: DataFrame,
    total_periods: DataFrame,
    chains: DataFrame,
    portfolios: DataFrame,
) -> DataFrame:
    """Return the cube's total row per rep and month, with the supervisor and portfolio counts."""
    count_columns = portfolios.drop("rep_id", "month").columns
    return (
        rep_cube.join(
            broadcast(total_periods.select(PERIOD_KEY)), PERIOD_KEY, "left_semi"
        )
        .join(portfolios, ["rep_id", "month"], "left")
        .join(chains.select("rep_id", "n3_id"), "rep_id", "left")
        .fillna(0, count_columns)
        .select("month", "rep_id", "end_date", "n3_id", *count_columns, *CUBE_MEASURES)
    )


def roll_up(cube: DataFrame, by: list[str], **extra_measures: str) -> DataFrame:
    """Aggregate cube rows to a coarser grain. ``by`` must include the period's ``target_pct``."""
    totals = sum_measures(cube, by, ADDITIVE_MEASURES | extra_measures)
    return _with_minutes(revenue.with_target(totals))


def _with_minutes(totals: DataFrame) -> DataFrame:
    return totals.withColumn("minutes_sum", expr("seconds_sum / 60"))
