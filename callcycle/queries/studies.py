"""Analytical queries: behaviour against the plan, rule sensitivity, estimates and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcycle.analysis import behaviour, estimates, propensity, territories
from callcycle.operators import kpis
from callcycle.operators.org import with_managers
from callcycle.plans import forecasts
from callcycle.plans.model import ATTENDANCE_TABLES, ORG_TABLES, VISIT_TABLES, Model
from callcycle.storage.scratch import new_scratch_path


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline KPIs per reporting month under the default rules and three variants."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES, "plan", "orders")
    result = behaviour.compute_kpis_per_rule_set(
        model.plan,
        model.visits,
        model.orders,
        model.months_to_date,
        behaviour.build_rule_variants(),
    )
    columns = """month rule_set planned visited_on_day visited_to_date off_day with_order no_contact
                 order_value pct_adherence"""
    return result.select(columns.split())


def app_usage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return adherence per manager and month, with and without reps who never checked in."""
    model = Model.from_landing(spark, folder, timed=False).share(
        *ATTENDANCE_TABLES, *ORG_TABLES
    )
    due_stores = kpis.due_stores(model.plan, model.visit_months, model.months)
    return behaviour.compute_app_usage_impact(
        with_managers(due_stores, model.chains), model.app_users, by="n2_id"
    )


def visit_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits before, on and after the planned day, per rep and month."""
    model = Model.from_landing(spark, folder, timed=False)
    return behaviour.compute_visit_timing(model.visits, model.plan)


def visit_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate of visits with an order by the next business day, per rep and month."""
    model = Model.from_landing(spark, folder, timed=False)
    return behaviour.compute_visit_order_conversion(
        model.visits, model.orders, model.plan
    )


def territory_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group reps into territories based on the stores reassigned between them."""
    return territories.assign_territories(Model.from_landing(spark, folder).plan)


def approx_store_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct store and login counts per month and state, with rollups."""
    return estimates.estimate_store_reach(
        Model.from_landing(spark, folder, details=["state_code"]).events
    )


def approx_visit_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate visit duration percentiles per month and manager."""
    model = Model.from_landing(spark, folder).share(*VISIT_TABLES, *ORG_TABLES)
    return estimates.estimate_visit_duration_percentiles(
        model.visits, model.positions, model.chains
    )


def fit_week_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the distribution of invoiced revenue across week bands with the configured weights."""
    model = Model.from_landing(spark, folder, timed=False).share("plan", "months")
    return estimates.fitted_week_weights(model.invoices, model.plan, model.months)


def order_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each store's order probability in the latest closed month, training on prior months."""
    model = Model.from_landing(
        spark, folder, details=propensity.PLAN_FEATURES, timed=False
    )
    model.share(*ATTENDANCE_TABLES, "orders")
    return forecasts.fit_order_propensity(model, new_scratch_path(spark, "forecast"))
