"""KPI queries for route execution, working time and revenue, by period and org level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcycle.operators import calendar, kpis, revenue, workdays
from callcycle.operators.calendar import PERIOD_KEY
from callcycle.operators.cube import CUBE_MEASURES
from callcycle.operators.org import with_managers
from callcycle.plans.model import (
    ACTIVITY_TABLES,
    ATTENDANCE_TABLES,
    BILLING_TABLES,
    CUBE_TABLES,
    ORG_TABLES,
    VISIT_TABLES,
    Model,
)
from callcycle.rules import Rules


def month_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visited share of stores due to date, per reporting month and supervisor."""
    model = Model.from_landing(spark, folder, timed=False).share(
        *ATTENDANCE_TABLES, *ORG_TABLES
    )
    due_stores = kpis.due_stores(model.plan, model.visit_months, model.months)
    return kpis.month_adherence(with_managers(due_stores, model.chains), ["n3_id"])


def kpis_month_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 18 KPIs per rep and reporting month, based on month-to-date store activity."""
    model = Model.from_landing(spark, folder, timed=False).share(*ACTIVITY_TABLES)
    return kpis.compute_route_kpis(
        model.activity, model.months_to_date, ["rep_id"]
    ).drop("end_date")


def kpis_window_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 18 KPIs per supervisor and period, using only the planned day and order window."""
    model = Model.from_landing(spark, folder, Rules(order_rule="window"), timed=False)
    model.share(*ACTIVITY_TABLES, *ORG_TABLES)
    store_activity = kpis.repartition_by_group_month(
        with_managers(model.activity, model.chains), "n3_id"
    )
    periods = model.periods.select(*PERIOD_KEY, "days")
    return kpis.compute_route_kpis(store_activity, periods, ["n3_id"], model.rules)


def kpis_monday_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 18 week-to-date KPIs per rep and route day, with weeks starting on Monday."""
    model = Model.from_landing(spark, folder, Rules(week_mode="monday"), timed=False)
    model.share(*ACTIVITY_TABLES)
    weeks = model.periods.filter("scope = 'week'").select(
        "month", "start_date", "end_date", "days"
    )
    return kpis.compute_route_kpis(model.activity, weeks, ["rep_id"])


def kpis_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 18 month-to-date KPIs per manager and day of the week."""
    model = Model.from_landing(spark, folder, timed=False).share(
        *ACTIVITY_TABLES, *ORG_TABLES
    )
    store_activity = with_managers(model.activity, model.chains)
    result = kpis.compute_route_kpis(
        store_activity, calendar.build_weekday_periods(model.months), ["n2_id"]
    )
    return result.select("month", "weekday_no", "n2_id", "end_date", *kpis.KPIS)


def org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up month-to-date KPIs by rep, supervisor, manager and head, with a grand total."""
    model = Model.from_landing(spark, folder, timed=False).share(
        *ACTIVITY_TABLES, *ORG_TABLES
    )
    return kpis.org_rollup(model.activity, model.chains, model.months_to_date).drop(
        "end_date"
    )


def rep_workday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store count, first check-in, last check-out and time in store per rep and day."""
    columns = """work_date rep_id n_stores first_checkin last_checkout paired_visits minutes_sum
                 mean_minutes"""
    return (
        Model.from_landing(spark, folder)
        .share(*VISIT_TABLES)
        .workdays.select(columns.split())
    )


def rep_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-to-date paired visits and minutes in store per rep and reporting month."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES, "months")
    totals = workdays.aggregate_visit_time(model.workdays, model.months_to_date)
    return totals.selectExpr(
        "month", "rep_id", "paired_visits", "seconds_sum / 60 AS minutes_sum"
    )


def rep_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs and hours worked per route day and rep."""
    return (
        Model.from_landing(spark, folder)
        .share(*VISIT_TABLES, "plan", "orders", "visits")
        .rep_daily
    )


def target_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue targets across categories per store and month, including unbilled months."""
    targets = revenue.sum_revenue_targets(Model.from_landing(spark, folder).targets)
    return targets.select("month", "store_id", "budget")


def store_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly store budgets from the target file, falling back to the billing summary."""
    model = Model.from_landing(spark, folder).share("targets", "summary")
    return revenue.resolve_store_budget(model.targets, model.summary)


def sellin_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return budget, target, net invoiced revenue and backlog per rep and period."""
    model = Model.from_landing(spark, folder, timed=False).share(
        "plan", "periods", *BILLING_TABLES
    )
    result = revenue.compute_sellin_kpis(model.plan, model.billing, model.periods)
    return result.select(*PERIOD_KEY, "rep_id", *revenue.SELLIN_COLUMNS)


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 19 execution, time and revenue measures per rep and period."""
    model = Model.from_landing(spark, folder).share(*CUBE_TABLES)
    return model.rep_cube(model.periods).select(*PERIOD_KEY, "rep_id", *CUBE_MEASURES)
