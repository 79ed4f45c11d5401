"""Working time, attributed to the rep who checked in rather than the store's assigned rep."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callcycle.functions import daysets
from callcycle.operators import calendar, kpis
from callcycle.operators.org import with_login_rep
from callcycle.relational import named
from callcycle.rules import DEFAULT_RULES, Rules


def aggregate_rep_workdays(visits: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate valid visits per rep and day, including visits to off-plan stores.

    A rep has one login and a login has one visit per store and day, so the visit count equals
    the store count.
    """
    workday_aggs = named(
        n_stores="count(*)",
        first_checkin="min(first_checkin)",
        last_checkout="max(last_checkout)",
        paired_visits="count(seconds)",
        seconds_sum="coalesce(sum(seconds), 0)",
    )
    login_days = (
        visits.filter("counted")
        .groupBy("login", "visit_date", "month")
        .agg(*workday_aggs)
    )
    return (
        with_login_rep(login_days, positions)
        .filter("login_rep_id IS NOT NULL")
        .withColumnsRenamed({"visit_date": "work_date", "login_rep_id": "rep_id"})
        .drop("login")
        .selectExpr(
            "*",
            "seconds_sum / 60 AS minutes_sum",
            "try_divide(seconds_sum / 60, paired_visits) AS mean_minutes",
        )
    )


def aggregate_visit_time(workdays: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum paired visits and in-store seconds per rep and day set with at least one workday."""
    return (
        kpis.repartition_by_group_month(
            workdays.withColumn("work_day", daysets.from_date("work_date"))
        )
        .join(calendar.get_distinct_day_sets(periods), "month")
        .filter("work_day & days != 0")
        .groupBy("rep_id", *calendar.DAY_SET_KEY)
        .agg(*named(paired_visits="sum(paired_visits)", seconds_sum="sum(seconds_sum)"))
    )


def rep_daily(
    activity: DataFrame,
    workdays: DataFrame,
    route_days: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return KPIs per route day and rep, left-joined to that day's working time."""
    daily_kpis = kpis.compute_route_kpis(activity, route_days, ["rep_id"], rules)
    workday_cols = [
        "n_stores",
        "first_checkin",
        "last_checkout",
        "paired_visits",
        "mean_minutes",
    ]
    work_time = workdays.selectExpr(
        "rep_id", "month", "work_date AS end_date", *workday_cols
    )
    return daily_kpis.join(
        work_time, ["rep_id", "month", "end_date"], "left"
    ).selectExpr("end_date AS route_date", "rep_id", "month", *kpis.KPIS, *workday_cols)
