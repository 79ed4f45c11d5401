"""Views: the subset of the business visible to each head, manager and supervisor.

A view is defined by its supervisors and includes every rep who reports to one of them. Membership
is an ordinary table join, so a head who covers most of the company needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from callcycle.functions import flags, labels
from callcycle.operators import cube
from callcycle.operators.calendar import PERIOD_KEY
from callcycle.operators.kpis import ORG_CODES, RATES
from callcycle.operators.ordering import GroupOrder
from callcycle.relational import MONEY, named
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.storage.scratch import materialize_compact

VIEW_KEY = ["view_level", "view_code"]
VIEW_MONTH = [*VIEW_KEY, "month"]
TOTAL_MEASURES = """
    n_reps n_stores planned visited_on_day off_day visited_to_date with_order visit_and_order
    no_contact phone_planned phone_with_order paired_visits budget target invoiced backlog
    invoiced_stores
""".split()


def dim_view(named_hierarchy: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the view dimension: one row per view with its supervisors and URL/path-safe names."""
    view_aggs = named(
        n3_ids="array_join(sort_array(collect_set(n3_id)), ',')", n_positions="count(*)"
    )
    views = (
        _positions_per_view(named_hierarchy, rules)
        .withColumn(
            "name", expr("decode(view_level, 'N1', n1_name, 'N2', n2_name, n3_name)")
        )
        .groupBy(
            *VIEW_KEY, labels.format_code_and_name("view_code", "name").alias("label")
        )
        .agg(*view_aggs)
    )
    return views.withColumns(
        {"slug": labels.slug("label"), "folder": labels.folder_name("label")}
    )


def view_supervisors(hierarchy: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per view and supervisor (``n3_id``) in that view."""
    view_positions = _positions_per_view(hierarchy, rules).filter("n3_id IS NOT NULL")
    return view_positions.select(*VIEW_KEY, "n3_id").distinct()


def view_reps(hierarchy: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Return one row per view and rep in that view."""
    return hierarchy.select("rep_id", "n3_id").join(supervisors, "n3_id")


def _positions_per_view(hierarchy: DataFrame, rules: Rules) -> DataFrame:
    levels = [
        f"'{level}', {ORG_CODES[level]}" for level in dict.fromkeys(rules.view_levels)
    ]
    unpivot_sql = (
        f"stack({len(levels)}, {', '.join(levels)}) AS (view_level, view_code)"
    )
    return hierarchy.selectExpr("*", unpivot_sql).filter("view_code IS NOT NULL")


def build_view_roster(
    plan: DataFrame,
    named_hierarchy: DataFrame,
    supervisors: DataFrame,
    app_users: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """List the reps with planned stores per view and reported month, numbered in display order.

    Positions can be reassigned, so closed months use the rep name from that month's plan and only
    the current month uses the name from the hierarchy.
    """
    portfolios = (
        plan.join(broadcast(months.select("month", "closed")), "month")
        .groupBy("rep_id", "month", "closed")
        .agg(*named(n_stores="count(*)", plan_name="min_by(rep_name, row_id)"))
    )
    reps = (
        portfolios.join(app_users, ["rep_id", "month"], "left")
        .join(named_hierarchy, "rep_id")
        .join(supervisors, "n3_id")
        .selectExpr(
            *VIEW_MONTH,
            "rep_id",
            "n3_id",
            "n3_name",
            "if(closed, plan_name, n4_name) AS rep_name",
            "initcap(if(closed, plan_name, n4_name)) AS display_name",
            "uses_app IS NOT NULL AS uses_app",
            "n_stores",
        )
    )
    reps = materialize_compact(reps, "roster")
    display_order = [
        asc_nulls_last(column) for column in ("n3_name", "rep_name", "rep_id")
    ]
    return GroupOrder(reps, VIEW_MONTH, display_order).numbered(reps, "list_no")


def compute_view_kpis(rep_cube: DataFrame, roster: DataFrame) -> DataFrame:
    """Join the rep cube to the roster, returning one row per view, rep and period."""
    return rep_cube.join(roster.select(*VIEW_MONTH, "rep_id"), ["rep_id", "month"])


def compute_view_totals(
    views: DataFrame, kpis: DataFrame, total_periods: DataFrame
) -> DataFrame:
    """Compute headline totals per view and reported month, with zeros where a view has no reps.

    Args:
        kpis: Output of :func:`compute_view_kpis`.
        total_periods: One period per reported month, from ``calendar.select_total_periods``.
    """
    total_dates = total_periods.select("month", "end_date").collect()
    month_ends = map_from_arrays(
        lit([row.month for row in total_dates]).cast("array<string>"),
        lit([row.end_date for row in total_dates]).cast("array<date>"),
    )
    view_months = views.select(
        *VIEW_KEY, explode(month_ends).alias("month", "total_date")
    )
    monthly_kpis = kpis.filter("scope = 'month'").filter(
        col("end_date") == month_ends[col("month")]
    )
    reps = monthly_kpis.withColumn("n_reps", lit(1))
    totals = cube.roll_up(reps, [*VIEW_MONTH, "target_pct"], n_reps="bigint")
    return view_months.join(totals, VIEW_MONTH, "left").selectExpr(
        *VIEW_MONTH, "total_date", *(f"coalesce({m}, 0) AS {m}" for m in TOTAL_MEASURES)
    )


def compute_view_scorecards(
    rep_cube: DataFrame,
    hierarchy: DataFrame,
    supervisors: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute execution and revenue ratios per view and period, with red/amber/green statuses.

    Ratios are computed from summed measures and never averaged. The cube is repartitioned by
    manager and period, so supervisor totals need no further shuffle and each task can partially
    aggregate the higher levels before the next one.
    """
    period_cols = [*PERIOD_KEY, "target_pct"]
    manager_sql = "coalesce(min(view_code) FILTER (WHERE view_level = 'N2'), n3_id)"
    managers = supervisors.groupBy("n3_id").agg(*named(manager=manager_sql))
    reps = materialize_compact(
        hierarchy.select("rep_id", "n3_id").join(managers, "n3_id"), "managed_reps"
    )
    rep_kpis = rep_cube.filter("n_stores > 0").join(reps, "rep_id")
    team_totals = cube.roll_up(
        rep_kpis.repartition("manager", *PERIOD_KEY), ["n3_id", "manager", *period_cols]
    )
    view_teams = team_totals.join(supervisors, "n3_id")
    upper_totals = cube.roll_up(
        view_teams.filter("view_level != 'N3'"), [*VIEW_KEY, *period_cols]
    )
    totals = upper_totals.unionByName(
        view_teams.filter("view_level = 'N3'").select(upper_totals.columns)
    )
    return totals.select(
        *VIEW_KEY,
        *PERIOD_KEY,
        *named(
            **{
                rate: flags.percent(numerator, "planned")
                for rate, numerator in RATES.items()
            },
            pct_budget=flags.percent("invoiced", "budget"),
            pct_target=flags.percent("invoiced", "target"),
            pct_with_backlog=flags.percent("invoiced + backlog", "budget"),
            pct_stores_invoiced=flags.percent("invoiced_stores", "n_stores"),
            mean_minutes="try_divide(minutes_sum, paired_visits)",
            to_go=f"cast(budget - invoiced AS {MONEY})",
            adherence_band=flags.rag_status(
                "visited_to_date", "planned", rules.adherence_limits
            ),
            target_band=flags.rag_status(
                "100 * invoiced", "budget * target_pct", rules.target_limits
            ),
        ),
    )
