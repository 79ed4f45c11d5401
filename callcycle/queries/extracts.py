"""Queries that stage landed extracts as typed tables and run file-level quality checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from callcycle.operators import ingest
from callcycle.operators.parsing import PLAN_HISTORY
from callcycle.plans import staging
from callcycle.quality import extracts
from callcycle.quality.findings import enforce
from callcycle.relational import union_by_name
from callcycle.sources.landing import Landing
from callcycle.sources.snapshots import classify_snapshot_files
from callcycle.storage.scratch import new_scratch_path


def _stage_source(
    spark: SparkSession, folder: str, source: ingest.Source, strict: bool, columns: str
) -> DataFrame:
    output_path = new_scratch_path(spark, "staging")
    staged = staging.stage_sources(
        Landing(spark, folder), output_path, [source], strict=strict
    )
    return staged.accepted(source).select(columns.split())


def _parse_sources(
    spark: SparkSession, folder: str, sources: Iterable[ingest.Source]
) -> extracts.ParsedSources:
    return {source: source.parsed(Landing(spark, folder)) for source in sources}


def ingest_checkins(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest check-ins as typed events, dropping duplicates, invalid rows and test logins."""
    columns = """row_id source_file month event_date ts login user_name store_id store_name city
                 state_code kind"""
    return _stage_source(spark, folder, ingest.CHECKINS, strict, columns)


def ingest_orders(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest order extracts as one typed row per order, reconciled with each file's footer."""
    columns = """order_id row_id source_file month store_id store_name issue_date delivery_date
                 invoice_date order_status order_total quantity gross_total discount_total agent
                 city state_code"""
    return _stage_source(spark, folder, ingest.ORDERS, strict, columns)


def ingest_route_plan(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest monthly visit plans as one typed row per month and store."""
    columns = f"""month store_id row_id source_file rep_id rep_name supervisor store_name channel
                  planned_date city {" ".join(PLAN_HISTORY)}"""
    return _stage_source(spark, folder, ingest.PLAN, strict, columns)


def ingest_positions(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest rep positions with their app login and closing date."""
    columns = "rep_id login app_name closed_on active"
    return _stage_source(spark, folder, ingest.POSITIONS, strict, columns)


def ingest_org_base(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest the latest hierarchy snapshot with each store's head, manager, supervisor and rep."""
    columns = "store_id row_id n1_id n1_name n2_id n2_name n3_id n3_name n4_id n4_name"
    return _stage_source(spark, folder, ingest.ORG_BASE, strict, columns)


def ingest_store_registry(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest the latest store name snapshot, deduplicating stores and flagging name conflicts."""
    columns = "store_id store_name n_rows name_conflict"
    return _stage_source(spark, folder, ingest.REGISTRY, strict, columns)


def ingest_targets(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest targets per month, store, category and metric."""
    columns = "month store_id category metric amount source_file"
    return _stage_source(spark, folder, ingest.TARGETS, strict, columns)


def ingest_sellin_summary(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest billing totals per month and store, extracting the rep code from its label."""
    columns = """month store_id rep_id store_name banner city n1_label n2_label n3_label n4_label
                 budget backlog revenue revenue_last_year source_file"""
    return _stage_source(spark, folder, ingest.SUMMARY, strict, columns)


def ingest_sellin_backlog(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest open orders per month."""
    columns = "month order_id order_date store_id backlog source_file"
    return _stage_source(spark, folder, ingest.BACKLOG, strict, columns)


def ingest_sellin_invoices(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest invoices and returns per month, order and invoice date."""
    columns = "month order_id invoice_date order_date store_id revenue source_file"
    return _stage_source(spark, folder, ingest.INVOICES, strict, columns)


def rejected_rows(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Return the quarantined rows from all ten sources, with their rejection reasons."""
    output_path = new_scratch_path(spark, "quarantine")
    quarantine = staging.quarantine_sources(
        Landing(spark, folder), output_path, strict=strict
    )
    return quarantine.drop("raw_cells")


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows read, dropped (by reason) and accepted for each plan, check-in and order file."""
    parsed = staging.parse_sources(Landing(spark, folder), ingest.FEEDS)
    accepted = {source: source.accepted(df) for source, df in parsed.items()}
    return extracts.profile_files(parsed, accepted)


def latest_snapshot(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Classify each hierarchy and registry snapshot file as current, superseded or misnamed."""
    landing = Landing(spark, folder)
    tables = [source.table for source in ingest.SOURCES if source.is_snapshot]
    files = union_by_name(
        classify_snapshot_files(table, landing.read(table)) for table in tables
    )
    if strict:
        enforce(extracts.snapshot_findings(files))
    return files


def sellin_month_sets(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Check that each billing folder has a complete, consistent set of exports for its month."""
    folders = extracts.check_billing_folders(
        _parse_sources(spark, folder, ingest.BILLING_EXPORTS)
    )
    if strict:
        enforce(extracts.billing_folder_findings(folders))
    return folders


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find event kinds, target types, channels and order statuses outside their allowed values."""
    return extracts.find_unexpected_values(
        _parse_sources(spark, folder, extracts.DOMAIN_CHECKED_SOURCES)
    )


def check_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find rep, hierarchy and store codes that map to more than one name or supervisor."""
    landing = Landing(spark, folder)
    return union_by_name(
        [
            extracts.rep_conflicts(ingest.PLAN.load(landing)),
            extracts.org_name_conflicts(ingest.ORG_BASE.load(landing)),
            extracts.find_store_name_conflicts(ingest.REGISTRY.parsed(landing)),
        ]
    )


def check_control_totals(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Reconcile each order and billing file's column sums with its footer totals."""
    totals = extracts.control_totals(
        _parse_sources(spark, folder, extracts.CONTROL_TOTAL_SOURCES)
    )
    if strict:
        enforce(extracts.control_total_findings(totals))
    return totals


def check_month_ownership(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Find months a branch delivered in multiple files, and plan files spanning multiple months."""
    conflicts = extracts.find_month_conflicts(
        _parse_sources(spark, folder, extracts.MONTHLY_SOURCES)
    )
    if strict:
        enforce(extracts.month_conflict_findings(conflicts))
    return conflicts
