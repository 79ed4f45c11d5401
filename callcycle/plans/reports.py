"""Manager reports: one audited dataset per view, containing only that view's data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from callcycle.errors import DeliveryError
from callcycle.functions import flags
from callcycle.operators import (
    calendar,
    documents,
    store_lists,
    stores,
    teams,
    timelines,
    views,
)
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.views import VIEW_KEY, VIEW_MONTH
from callcycle.plans import publishing
from callcycle.plans.model import CUBE_TABLES, NAMED_ORG_TABLES, Model
from callcycle.quality import audits
from callcycle.quality.findings import as_findings, review
from callcycle.relational import (
    MONEY,
    filter_to_months_of,
    fits_single_task,
    money_sum,
    named,
    union_by_name,
)
from callcycle.session import run_concurrently
from callcycle.sources.listing import month_freshness
from callcycle.storage.datasets import FOLDER_KEY, Datasets
from callcycle.storage.lists import write_csv
from callcycle.storage.scratch import keep, materialize_compact, materialize_compressed
from callcycle.storage.versions import Version, VersionStore

# Model tables that are read more than once while building reports.
SHARED_TABLES = (*CUBE_TABLES, *NAMED_ORG_TABLES, "orders", "invoices", "view_reps")
_HOURS_COLUMNS = [
    "work_date",
    "n_stores",
    "first_checkin",
    "last_checkout",
    "paired_visits",
    "minutes_sum",
]
# Sections whose rows are identical in every view that includes them.
_TEAM_SECTIONS = ("kpis", "hours", "stores", "entries")


@dataclass(frozen=True)
class ReportMetrics:
    """Materialized metrics for reports and documents, computed once per rep or store."""

    cube: DataFrame
    stores: DataFrame
    entries: DataFrame


@dataclass(frozen=True)
class Reports:
    """The sections of all reports. Every row includes the key of its target view.

    Store timelines are flattened into ``entries``, so row size does not grow with store activity.
    """

    totals: DataFrame
    days: DataFrame
    roster: DataFrame
    kpis: DataFrame
    hours: DataFrame
    stores: DataFrame
    entries: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union all sections. ``section`` names the struct column populated in each row."""
        return union_by_name(
            df.select(
                *VIEW_MONTH,
                lit(section).alias("section"),
                expr(f"struct(* EXCEPT ({', '.join(VIEW_KEY)})) AS {section}"),
            )
            for section, df in vars(self).items()
        )

    def to_views(self, supervisors: DataFrame) -> Reports:
        """Return a copy with team-level rows fanned out to each team's views."""
        view_sections = {
            name: teams.to_views(getattr(self, name), supervisors)
            for name in _TEAM_SECTIONS
        }
        return replace(self, **view_sections)


def build_store_list(model: Model) -> DataFrame:
    """Return the planned stores for the reported months, with the store list columns."""
    planned = filter_to_months_of(model.plan, model.months).select(
        *STORE_MONTH_KEY,
        "rep_id",
        "planned_date",
        flags.is_tracked(model.rules).alias("tracked"),
    )
    store_names = model.dim_store.select("store_id", "store_name", "city")
    return planned.join(store_names, "store_id", "left")


def compute_report_metrics(
    model: Model, materialize_cube: Callable[[DataFrame], DataFrame] = keep
) -> ReportMetrics:
    """Materialize the reported months' metrics and the view mapping tables concurrently."""
    *metrics, _ = run_concurrently(
        model.spark,
        [
            lambda: materialize_cube(model.rep_cube(model.periods)),
            lambda: materialize_compact(build_store_list(model), "stores"),
            lambda: materialize_compact(
                filter_to_months_of(model.timeline_entries, model.months), "entries"
            ),
            lambda: model.share("view_supervisors", "view_reps", "dim_view", "roster"),
        ],
    )
    return ReportMetrics(*metrics)


def assemble_reports(model: Model, metrics: ReportMetrics) -> Reports:
    """Build each view's report sections from the metrics."""
    return assemble_team_reports(model, metrics).to_views(model.view_supervisors)


def assemble_team_reports(model: Model, metrics: ReportMetrics) -> Reports:
    """Build all reports, with rows shared by several views keyed by team instead of by view."""
    members = teams.of_teams(
        model.roster.select(*VIEW_MONTH, "rep_id", "n3_id"), model.rules
    )
    team_roster = members.drop("n3_id")
    team_reps = teams.of_teams(model.view_reps, model.rules)
    kpis = views.compute_view_kpis(metrics.cube, model.roster)
    total_periods = calendar.select_total_periods(model.periods)
    totals = materialize_compact(
        views.compute_view_totals(model.dim_view, kpis, total_periods), "totals"
    )
    route_days = broadcast(documents.route_day_labels(model.months, model.rules))
    return Reports(
        totals=totals,
        days=totals.select(VIEW_MONTH).join(route_days, "month"),
        roster=model.roster,
        kpis=views.compute_view_kpis(metrics.cube, team_roster),
        hours=team_roster.join(
            model.workdays.select("rep_id", "month", *_HOURS_COLUMNS),
            ["rep_id", "month"],
        ),
        stores=metrics.stores.join(team_reps, "rep_id"),
        entries=metrics.entries.join(team_reps, "rep_id"),
    )


def combine_report_datasets(
    team_reports: Reports, model: Model, n_folders: int
) -> DataFrame:
    """Combine :func:`assemble_team_reports` output into one table, ready to write by view."""
    df = team_reports.as_one_table()
    return teams.gathered_by_view(df, model.view_supervisors, n_folders, model.rules)


def failed_views(reports: Reports, model: Model) -> DataFrame:
    """Return one row per view and failed ``audit``."""
    supervisors = model.view_supervisors
    rules = model.rules
    entitled = audits.entitled_stores(model.fact_plan, supervisors, model.months)
    delivered = union_by_name([reports.stores, reports.entries, reports.roster])
    recount = audits.detail_recount(
        reports.kpis, reports.stores, reports.entries, model.summary, rules
    )
    violations = {
        "isolation": audits.isolation(delivered, entitled),
        "kpi_rows": audits.incomplete_kpis(reports.kpis, reports.roster, model.periods),
        "store_count": audits.miscounted_stores(reports.totals, reports.stores),
        "detail": recount.filter("NOT agrees"),
    }
    if "N3" in rules.view_levels:
        sums = audits.level_sums(reports.totals, reports.totals, supervisors, rules)
        violations["levels"] = sums.filter("verdict != 'ok'")
    failed = union_by_name(
        df.select(*VIEW_KEY, lit(audit).alias("audit"))
        for audit, df in violations.items()
    )
    return materialize_compact(failed.distinct(), "failed_views")


def count_view_folders(model: Model) -> int:
    """Count the report folders, or skip the count and return 0 if the views fit in one task."""
    return 0 if fits_single_task(model.dim_view) else model.dim_view.count()


def write_reports(
    reports: Reports | DataFrame,
    failed: DataFrame,
    version: Version,
    n_folders: int = 0,
) -> None:
    """Write one folder per view that passed the audits, and record and log the failed views.

    Args:
        reports: Output of :func:`assemble_reports` or :func:`combine_report_datasets`.
    """
    needs_repartition = isinstance(reports, Reports)
    valid_rows = (reports.as_one_table() if needs_repartition else reports).join(
        failed, VIEW_KEY, "left_anti"
    )
    write_valid = partial(
        version.write, "reports", valid_rows, VIEW_KEY, n_folders, needs_repartition
    )
    run_concurrently(
        version.spark, [write_valid, partial(write_failures, failed, version)]
    )


def write_failures(failed: DataFrame, version: Version) -> None:
    """Record and log the views excluded for failing an audit."""
    version.write("failed_views", failed)
    findings = as_findings(failed, "failed_views", "view_level || ' ' || view_code")
    version.notes["failed_views"] = review(findings, strict=False)


def build_reports(model: Model, folder: str) -> Reports:
    """Assemble, audit and write all reports as a new version, with no views from earlier runs."""
    team_reports = assemble_team_reports(model, compute_report_metrics(model))
    reports = team_reports.to_views(model.view_supervisors)
    datasets = combine_report_datasets(team_reports, model, count_view_folders(model))
    with VersionStore(model.spark, folder).new() as version:
        write_reports(datasets, failed_views(reports, model), version)
    return reports


def build_store_datasets(
    model: Model, store_months: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each view's store-month rows, and the views that fail the isolation audit."""
    datasets = store_months.join(model.view_reps, "rep_id")
    entitled = audits.entitled_stores(
        model.fact_plan, model.view_supervisors, model.months
    )
    failed = materialize_compact(
        audits.isolation(datasets, entitled).select(VIEW_KEY), "failed_views"
    )
    return datasets.drop("n3_id"), failed


def repair_store_datasets(model: Model, destination: str) -> DataFrame:
    """Republish each view's store-month rows to a destination without creating manager folders.

    Returns each view's status, with the ``total_value`` in its folder after the repair.
    """
    datasets, failed = build_store_datasets(
        model, filter_to_months_of(model.store_month, model.months)
    )
    publication = publishing.Publication(
        destination, "live", live_enabled=True, create_folders=False
    )
    try:
        statuses = publishing.publish(datasets, model.dim_view, publication, failed)
    except DeliveryError as error:
        statuses = error.statuses
    published_rows = Datasets(
        model.spark, destination, datasets.drop(*VIEW_KEY).schema, "parquet"
    ).rows()
    totals = published_rows.groupBy(*FOLDER_KEY).agg(
        *named(total=money_sum("month_value"))
    )
    total_value = (
        f"cast(if(error IS NULL, coalesce(total, 0), NULL) AS {MONEY}) AS total_value"
    )
    current = statuses.filter("action != 'retired'").join(totals, FOLDER_KEY, "left")
    return current.selectExpr(*statuses.drop("error").columns, total_value)


def export_timelines(model: Model, folder: str) -> None:
    """Write nested timelines for every planned store and month, including unreported months."""
    nested = timelines.build_nested_timelines(
        model.plan.select(STORE_MONTH_KEY), model.timeline_entries
    )
    with VersionStore(model.spark, folder).new() as version:
        version.write("store_timelines", nested, ["month"])


def export_store_lists(model: Model, folder: str) -> DataFrame:
    """Write each view's store list as CSV in its own folder, and return the numbered stores.

    Rows are sorted by month. A long list may span several files, ordered by file name.
    """
    store_statuses = stores.with_service_status(model.activity, model.months).join(
        model.dim_store.select("store_id", "store_name"), "store_id", "left"
    )
    export_rows = store_statuses.select("month", *store_lists.EXPORT_FIELDS)
    numbered_stores = keep(
        store_lists.numbered_stores(export_rows, model.view_reps), "numbered_stores"
    )
    sort_columns = [*VIEW_MONTH, "list_no"]
    fields = [field.alias(name) for name, field in store_lists.export_fields().items()]
    sorted_rows = numbered_stores.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    with VersionStore(model.spark, folder).new() as version:
        write_csv(
            sorted_rows.select(*VIEW_KEY, *fields),
            f"{version.path}/store_lists",
            VIEW_KEY,
        )
    return numbered_stores


def compute_freshness(model: Model, listings: DataFrame) -> DataFrame:
    """Return the latest source file and each feed's latest date, per month."""
    return month_freshness(
        model.plan, model.events, model.orders, model.invoices, listings
    )


def build_dashboard_documents(
    model: Model,
    metrics: ReportMetrics,
    freshness: DataFrame,
    reported_months: DataFrame,
) -> DataFrame:
    """Build each view's JSON documents, including source freshness for each month.

    Args:
        reported_months: All reported months. Headings list them even if the model has a subset.
    """
    section_builders = [
        lambda: documents.heading_documents(
            model.dim_view, reported_months, model.periods, freshness, model.rules
        ),
        lambda: documents.rep_documents(model.roster, metrics.cube, model.workdays),
        lambda: documents.store_documents(
            store_lists.numbered_stores(metrics.stores, model.view_reps)
        ),
        lambda: documents.timeline_documents(metrics.entries, model.view_reps),
    ]
    return union_by_name(run_concurrently(model.spark, section_builders))


def export_documents(
    model: Model, listings: DataFrame, folder: str, gzip: bool = False
) -> DataFrame:
    """Write each view's dashboard documents as JSON lines in its own folder, and return them.

    Args:
        gzip: Compress the files. Uncompressed, they are many times the size of all sources.
    """
    metrics = compute_report_metrics(model)
    freshness = compute_freshness(model, listings)
    result = materialize_compressed(
        build_dashboard_documents(model, metrics, freshness, model.months), "documents"
    )
    sort_columns = documents.DOCUMENT_KEY
    sorted_rows = result.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with VersionStore(model.spark, folder).new() as version:
        writer = sorted_rows.select(*VIEW_KEY, "document").write.partitionBy(*VIEW_KEY)
        writer.text(f"{version.path}/documents", compression="gzip" if gzip else None)
    return result
