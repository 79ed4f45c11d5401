"""Queries for exception reports and cross-source data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcycle.plans import curated, reviews
from callcycle.plans.model import (
    ACTIVITY_TABLES,
    ATTENDANCE_TABLES,
    NAMED_ORG_TABLES,
    ORG_TABLES,
    REP_NAMES,
    STORE_NAMES,
    VISIT_TABLES,
    Model,
)
from callcycle.quality import billing, exceptions, integrity, organisation
from callcycle.quality.findings import enforce, review
from callcycle.sources.landing import Landing
from callcycle.storage.scratch import keep, new_scratch_path


def visit_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """List visits that are unpaired, too short or long, off plan, on a day off or by another rep."""
    model = Model.from_landing(spark, folder, details=STORE_NAMES)
    model.share(*VISIT_TABLES, "plan", "dim_store")
    flagged_visits = exceptions.visit_exceptions(model.fact_visit, model.dim_store)
    return flagged_visits.select(exceptions.VISIT_COLUMNS)


def unmapped_logins(spark: SparkSession, folder: str) -> DataFrame:
    """List logins whose visits cannot be attributed to a position, with their most likely rep."""
    model = Model.from_landing(spark, folder, details=["user_name"]).share(
        *VISIT_TABLES, "plan"
    )
    return exceptions.unmapped_logins(model.fact_visit)


def reps_without_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """List positions that never used the app, with the stores left untracked as a result."""
    model = Model.from_landing(spark, folder, timed=False).share("plan", "org_base")
    return exceptions.reps_without_checkins(model.dim_rep)


def orders_outside_window(spark: SparkSession, folder: str) -> DataFrame:
    """List valid orders from planned stores issued outside the planned date's order window."""
    model = Model.from_landing(spark, folder, details=["order_id", "store_name"]).share(
        "plan"
    )
    return exceptions.orders_outside_window(model.fact_order)


def _model_for_lists(
    spark: SparkSession, folder: str, *extra_shared_tables: str
) -> Model:
    model = Model.from_landing(
        spark, folder, details=[*STORE_NAMES, "user_name", "order_id"]
    )
    shared_tables = (
        *VISIT_TABLES,
        "plan",
        "org_base",
        "orders",
        "fact_visit",
        "dim_store",
        "dim_rep",
    )
    return model.share(*shared_tables, *extra_shared_tables)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the visit, login, rep and order exception lists, and return the quality metrics."""
    model = _model_for_lists(spark, folder)
    return reviews.build_quality_report(model, new_scratch_path(spark, "quality"))


def export_exception_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write all twelve exception lists as CSV for spreadsheets, and return the lines written."""
    model = _model_for_lists(spark, folder, "summary", "targets", "positions")
    return reviews.export_exception_lists(model, new_scratch_path(spark, "lists"))


def check_org(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    """Find reps and logins that are inconsistent across positions, hierarchy, plan and check-ins."""
    model = Model.from_landing(spark, folder, details=["supervisor"], timed=False)
    model.share(*ATTENDANCE_TABLES, *NAMED_ORG_TABLES)
    mismatches = organisation.org_disagreements(
        model.positions, model.named_chains, model.plan, model.events, model.months
    )
    if strict:
        enforce(organisation.org_findings(mismatches))
    return mismatches


def rep_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find reps whose name differs between the plan and the hierarchy."""
    model = Model.from_landing(spark, folder, details=REP_NAMES).share(
        "plan", "org_base"
    )
    return organisation.rep_name_drift(model.plan, model.named_chains)


def owner_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find planned stores that are missing from the hierarchy or assigned to another rep there.

    Also writes the result as CSV.
    """
    model = Model.from_landing(spark, folder)
    return reviews.list_owner_mismatches(model, new_scratch_path(spark, "owners"))


def name_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count planned stores with a registered name, and log a warning for those without one."""
    model = Model.from_landing(spark, folder, details=["store_name"])
    matches = keep(organisation.registry_matches(model.plan, model.registry))
    review(organisation.unnamed_store_findings(matches), strict=False)
    return organisation.name_coverage(matches)


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure store code and month overlap between the plan and the check-in and order feeds."""
    model = Model.from_landing(spark, folder)
    return organisation.key_overlap(model.plan, model.events, model.orders)


def sellin_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores whose billing summary does not match the backlog, invoices or targets."""
    model = Model.from_landing(spark, folder).share("summary", "targets")
    return billing.sellin_diffs(model.billing)


def sellin_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find store and rep mismatches between the billing summary and the plan."""
    model = Model.from_landing(spark, folder).share("summary", "plan", "positions")
    return billing.sellin_coverage(model.summary, model.plan, model.positions)


def reconcile_sellin(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Validate the billing files, write the discrepancies, and return a monthly summary."""
    output_path = new_scratch_path(spark, "billing")
    return reviews.reconcile_billing(Landing(spark, folder), output_path, strict=strict)


def check_additivity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that KPIs by level and by day sum to each monthly total, raising on a mismatch."""
    model = Model.from_landing(spark, folder, timed=False).share(
        *ACTIVITY_TABLES, *ORG_TABLES, "activity"
    )
    comparison = keep(curated.reconcile_model_rollups(model))
    enforce(integrity.mismatch_findings(comparison, "additivity"))
    return comparison


def check_model(spark: SparkSession, folder: str) -> DataFrame:
    """Check that fact tables neither drop nor duplicate plan rows, events, orders or order value."""
    model = Model.from_landing(spark, folder, details=[*STORE_NAMES, "order_id"])
    return curated.reconcile_model_facts(
        model.share(*VISIT_TABLES, "orders", *ORG_TABLES, "dim_store")
    )
