"""Star schema queries: visits, facts, dimensions, the calendar and monthly store summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcycle.operators import calendar, org, stores, visits
from callcycle.plans import reports
from callcycle.plans.model import (
    ACTIVITY_TABLES,
    ORG_TABLES,
    REP_NAMES,
    STORE_NAMES,
    VISIT_TABLES,
    Model,
)
from callcycle.quality.findings import as_findings, enforce
from callcycle.storage.scratch import new_scratch_path


def visit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair store check-ins with their matching check-outs."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES)
    return visits.pair_visit_events(model.events, model.event_order)


def store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one visit per login, store and day, with event stats, max duration and counted flag."""
    model = Model.from_landing(spark, folder, details=["user_name"]).share(
        *VISIT_TABLES
    )
    columns = """login store_id visit_date month user_name first_event last_event first_checkin
                 last_checkout n_checkins n_checkouts n_pairs minutes counted"""
    return model.visits.select(columns.split())


def fact_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits attributed to the store's planned rep and to the rep who checked in."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES, "plan")
    columns = """login store_id visit_date month minutes counted on_plan owner_rep_id planned_date
                 tracked on_planned_day login_rep_id business_day"""
    return model.fact_visit.select(columns.split())


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders attributed to the store's planned rep, with validity and order window flags."""
    columns = """order_id month store_id issue_date order_status order_total quantity on_plan
                 owner_rep_id planned_date tracked valid in_window"""
    model = Model.from_landing(spark, folder, details=["order_id"]).share("plan")
    return model.fact_order.select(columns.split())


def resolve_org_chain(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Resolve each position's supervisor, manager and head. Strict mode requires a unique chain."""
    chains = Model.from_landing(spark, folder).share("org_base").named_chains
    if strict:
        enforce(as_findings(chains.filter("n_chains != 1"), "no_chain", "rep_id"))
    return chains


def fact_plan(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    """Return planned stores with their rep's managers. Strict mode requires a position per rep."""
    facts = Model.from_landing(spark, folder).share(*ORG_TABLES).fact_plan
    if strict:
        enforce(as_findings(facts.filter("NOT has_position"), "no_position", "rep_id"))
    columns = "month store_id rep_id channel planned_date tracked has_position n1_id n2_id n3_id"
    return facts.select(columns.split())


def link_plan_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Match plan rows to positions by rep name only, and flag whether the rep code agrees."""
    model = Model.from_landing(spark, folder, details=REP_NAMES).share(
        "plan", "org_base"
    )
    columns = "month store_id rep_name verdict linked_rep_id n3_id agrees"
    return org.link_by_name(model.plan, model.named_chains).select(columns.split())


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return every store in the plan, visits or orders, with its highest-precedence name."""
    return Model.from_landing(spark, folder, details=STORE_NAMES, timed=False).dim_store


def dim_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Return every position with its labels, app usage and portfolio."""
    return (
        Model.from_landing(spark, folder, timed=False).share("plan", "org_base").dim_rep
    )


def dim_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report scope and file names for each head, manager and supervisor who gets one."""
    columns = "view_level view_code label n3_ids n_positions slug folder"
    return (
        Model.from_landing(spark, folder)
        .share("org_base")
        .dim_view.select(columns.split())
    )


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return every date in the planned months, with its week band and route cycle position."""
    return Model.from_landing(spark, folder).dim_calendar


def week_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week band's share of the budget and of the planned stores, per planned month."""
    return calendar.week_weights(Model.from_landing(spark, folder).plan)


def report_months(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Return the date coverage of both daily feeds and the resulting reporting months."""
    model = Model.from_landing(spark, folder, timed=False)
    months = calendar.build_report_months(
        model.events, model.orders, model.plan, strict=strict
    )
    return months.drop("route_days")


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day, week, month and span periods ending on each route day, with budget shares."""
    months = Model.from_landing(spark, folder, timed=False).months
    return calendar.build_report_periods(months).drop("days")


def store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize visits, orders and contact status per planned store and month."""
    model = Model.from_landing(spark, folder, details=STORE_NAMES)
    return model.share(*VISIT_TABLES, "plan", "orders").store_month


def store_situation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each planned store as served, open or upcoming as of its month's reporting date."""
    model = Model.from_landing(spark, folder, timed=False).share(*ACTIVITY_TABLES)
    columns = "month store_id rep_id planned_date tracked served_on situation"
    return stores.with_service_status(model.activity, model.months).select(
        columns.split()
    )


def store_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visits, orders and invoices per planned store; export them as nested records."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES, "plan")
    reports.export_timelines(model, new_scratch_path(spark, "timelines"))
    return model.timeline_entries.drop("rep_id")
