"""Jobs that write data quality and billing reconciliation lists for manual review."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from callcycle.errors import DataQualityError
from callcycle.operators import ingest
from callcycle.plans.model import Model
from callcycle.quality import billing, exceptions, extracts, organisation
from callcycle.quality.findings import FATAL, WARNING, as_findings, review
from callcycle.relational import ObservedMetrics, create_local_df, named, union_by_name
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.session import run_concurrently
from callcycle.sources.landing import SIDE_TABLES, Landing
from callcycle.sources.listing import branch_deliveries
from callcycle.storage.lists import read_lines, write_list
from callcycle.storage.scratch import keep, materialize_compact
from callcycle.storage.versions import Version, VersionStore

_SUMMARY_LABELS = "store_name banner city n1_label n2_label n3_label n4_label".split()


def preflight(
    landing: Landing, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Check and return branch deliveries. Missing ones fail in strict mode; stale ones warn."""
    deliveries = materialize_compact(
        branch_deliveries(landing.listings(), rules), "deliveries"
    )
    review(delivery_findings(deliveries), strict)
    return deliveries


def require_sources(landing: Landing, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the side sources missing from the landing zone, raising if any is mandatory."""
    missing = [
        name
        for name, tables in SIDE_TABLES.items()
        if not all(map(landing.has, tables))
    ]
    if missing_mandatory := [
        name for name in missing if name in rules.mandatory_sources
    ]:
        raise DataQualityError(
            f"mandatory sources are absent: {', '.join(missing_mandatory)}"
        )
    return missing


def delivery_findings(deliveries: DataFrame) -> DataFrame:
    """Convert missing and stale deliveries to findings."""
    severity = when(col("verdict") == "missing", FATAL).otherwise(WARNING)
    return as_findings(
        deliveries.filter("verdict != 'ok'"), "deliveries", "branch", severity
    )


def write_lists(version: Version, lists: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write CSV lists concurrently and return their row counts.

    Empty lists are also written, so they are not mistaken for missing output.
    """

    def write_and_count(name: str, df: DataFrame) -> tuple[str, int]:
        observed = ObservedMetrics(df, n_rows="count(*)")
        write_list(observed.rows, f"{version.path}/lists/{name}")
        return name, observed.values()["n_rows"]

    return dict(
        run_concurrently(
            version.spark, (partial(write_and_count, *entry) for entry in lists.items())
        )
    )


def write_quality_report(model: Model, version: Version) -> DataFrame:
    """Write the visit, login, rep and order exception lists, then write and return the metrics.

    Visit and order metrics are observed while building the lists, avoiding extra fact table scans.
    """

    def write_visit_lists() -> dict:
        named_visits = exceptions.with_store_names(model.fact_visit, model.dim_store)
        observed = ObservedMetrics(
            named_visits, **exceptions.visit_metrics(model.rules)
        )
        flagged_visits = exceptions.per_reason(observed.rows, model.rules)
        visit_exceptions = keep(
            flagged_visits.select(exceptions.VISIT_COLUMNS), "visit_exceptions"
        )
        reasons = exceptions.visit_reasons(model.rules)
        write_lists(
            version,
            {
                f"visits_{r}": visit_exceptions.filter(f"reason = '{r}'")
                for r in reasons
            },
        )
        return observed.values()

    def write_other_lists() -> dict:
        observed_orders = ObservedMetrics(model.fact_order, **exceptions.ORDER_METRICS)
        lists = {
            "unmapped_logins": exceptions.unmapped_logins(model.fact_visit),
            "reps_without_checkins": model.dim_rep.filter("NOT uses_app"),
            "orders_outside_window": exceptions.orders_outside_window(
                observed_orders.rows
            ),
        }
        return write_lists(version, lists) | observed_orders.values()

    def compute_store_metrics() -> dict:
        return (
            model.store_month.agg(*named(**exceptions.STORE_METRICS)).first().asDict()
        )

    results = run_concurrently(
        model.spark, [write_visit_lists, write_other_lists, compute_store_metrics]
    )
    metrics = [metric for result in results for metric in result.items()]
    report = create_local_df(model.spark, metrics, "metric string, metric_value double")
    version.write("quality_metrics", report.coalesce(1))
    return version.read("quality_metrics")


def export_exception_lists(model: Model, folder: str) -> DataFrame:
    """Write all twelve exception lists as a new version, then read back and return their lines.

    Headers are deduplicated, so a list that spans several files returns its header once.
    """
    with VersionStore(model.spark, folder).new() as version:
        writes = [
            lambda: write_quality_report(model, version),
            lambda: write_lists(
                version, build_ownership_lists(model) | build_billing_lists(model)
            ),
        ]
        run_concurrently(model.spark, writes)
    list_name_expr = r"regexp_extract(file_path, r'\A(?:visits_)?([^/]*)') AS list_name"
    lines = read_lines(model.spark, f"{version.path}/lists")
    lines = keep(
        lines.selectExpr(list_name_expr, "csv_line", "is_header"), "list_lines"
    )
    return lines.filter("is_header").distinct().union(lines.filter("NOT is_header"))


def build_quality_report(model: Model, folder: str) -> DataFrame:
    """Replace the quality report and all its lists with a new version, and return the metrics."""
    with VersionStore(model.spark, folder).new() as version:
        return write_quality_report(model, version)


def list_owner_mismatches(model: Model, folder: str) -> DataFrame:
    """Write and return planned stores that the hierarchy omits or assigns to a different rep."""
    mismatches = keep(
        organisation.owner_mismatches(model.plan, model.org_base), "mismatches"
    )
    with VersionStore(model.spark, folder).new() as version:
        write_lists(version, {"owner_mismatches": mismatches})
    return mismatches


def build_ownership_lists(model: Model) -> dict[str, DataFrame]:
    """Return the stores whose rep differs between plan and hierarchy, keyed by file name."""
    return {
        "owner_mismatches": organisation.owner_mismatches(model.plan, model.org_base)
    }


def build_billing_lists(model: Model) -> dict[str, DataFrame]:
    """Return the billing discrepancy lists, keyed by file name."""
    return {
        "sellin_coverage": billing.sellin_coverage(
            model.summary, model.plan, model.positions
        ),
        "sellin_diffs": billing.sellin_diffs(model.billing, model.rules),
    }


def reconcile_billing(
    landing: Landing, folder: str, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Validate the billing files, write the discrepancy lists, and return a monthly summary.

    Discrepancies only warn. Strict mode fails on data in the wrong month folder or a control total
    mismatch.
    """
    spark = landing.spark
    base_model = Model.from_landing(spark, landing.folder, rules)

    def parse(export: ingest.Source) -> DataFrame:
        return keep(export.parsed(landing, rules).drop(*_SUMMARY_LABELS), export.table)

    parse_tasks = [partial(parse, export) for export in ingest.BILLING_EXPORTS]
    *exports, _ = run_concurrently(
        spark, [*parse_tasks, lambda: base_model.share("plan", "targets")]
    )
    parsed = dict(zip(ingest.BILLING_EXPORTS, exports))
    accepted = {export: export.accepted(df) for export, df in parsed.items()}
    accepted |= {ingest.PLAN: base_model.plan, ingest.TARGETS: base_model.targets}
    model = base_model.with_sources(accepted).share("summary")

    check_results = [
        extracts.billing_folder_findings(extracts.check_billing_folders(parsed)),
        extracts.control_total_findings(extracts.control_totals(parsed, rules)),
        billing.unplanned_month_findings(model.summary, model.plan, "sellin"),
    ]
    lists = build_billing_lists(model)
    materialize_tasks = [partial(keep, df, name) for name, df in lists.items()]
    findings, *materialized = run_concurrently(
        spark,
        [partial(review, union_by_name(check_results), strict), *materialize_tasks],
    )
    with VersionStore(spark, folder).new(findings=findings) as version:
        write_lists(version, dict(zip(lists, materialized)))
    return billing.monthly_reconciliation(model.billing, model.plan, *materialized)
