"""End-to-end jobs: the daily refresh, the curated layer, and incremental and streaming updates.

The landing zone retains earlier listings and superseded extracts. The incremental queries load that
earlier state first and then update it; the streaming queries replay the full history.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from callcycle.functions import paths
from callcycle.operators import ingest
from callcycle.operators.visits import VISIT_KEY, build_store_visits
from callcycle.plans import (
    curated,
    incremental,
    refresh,
    serving,
    staging,
    stored_reports,
)
from callcycle.plans.files import land_files
from callcycle.plans.model import MONTHLY_SOURCES, NAMED_ORG_TABLES, Model
from callcycle.plans.publishing import Publication
from callcycle.rules import DEFAULT_RULES
from callcycle.session import run_concurrently
from callcycle.sources import inbox
from callcycle.sources.landing import Landing
from callcycle.sources.layouts import LANDING_LAYOUTS, layouts_from_json
from callcycle.sources.listing import delivered_files
from callcycle.storage.scratch import keep, new_scratch_path
from callcycle.streaming.checkins import CheckinIngest, VisitStream
from callcycle.streaming.orders import OrderStream
from callcycle.streaming.progress import PlanProgress
from callcycle.streaming.runner import replay

_CURATED_INPUTS = (*NAMED_ORG_TABLES, "events", "orders", "dim_store", "dim_rep")
_REPORT_INPUTS = (*NAMED_ORG_TABLES, *MONTHLY_SOURCES, "dim_store")
# Layout overrides: swap two order columns and add a second sheet name for plans.
CORRECTED_LAYOUTS = """{
    "orders": {
        "headers": {"order_total": "Valor total bruto", "gross_total": "Valor total do pedido"}
    },
    "plan": {"sheet": ["Base de Clientes", "Folha 1"]}
}"""


def _scratch_database_name() -> str:
    """Return a unique database name so that scratch output never replaces production tables."""
    return f"scratch_{uuid.uuid4().hex}"


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily refresh and return its totals per reporting month."""
    output_path = new_scratch_path(spark, "refresh")
    return refresh.full_refresh(
        spark, folder, output_path, database=_scratch_database_name()
    ).totals()


def refresh_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the delivered files only and return monthly totals per rep."""
    files = inbox.read_inbox_with_supplement(Landing(spark, folder))
    output_path = new_scratch_path(spark, "refresh")
    return refresh.refresh_from_files(
        files, output_path, database=_scratch_database_name()
    ).rep_totals()


def publish_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh, publish in rehearsal mode, and return the saved run summary."""
    output_path = new_scratch_path(spark, "refresh")
    publication = Publication(
        f"{output_path}/published", "rehearsal", f"{output_path}/rehearsal", gzip=True
    )
    options = {"publication": publication, "database": _scratch_database_name()}
    return refresh.full_refresh(spark, folder, output_path, **options).summary.metrics()


def curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the nine curated tables, then read them back and return their sizes."""
    model = Model.from_landing(spark, folder, details=None).share(*_CURATED_INPUTS)
    return curated.summarize_tables(
        curated.build_curated(model, new_scratch_path(spark, "curated"))
    )


def _build_initial_and_latest_models(
    spark: SparkSession, folder: str, shared_tables: tuple[str, ...]
) -> list[Model]:
    """Build one model from the initial check-in and order extracts and one from the latest."""
    landing = Landing(spark, folder)
    latest = Model.from_landing(spark, folder, details=None)
    initial = latest.with_sources(
        {
            source: source.ingested(incremental.earlier_extracts(landing, source))
            for source in (ingest.CHECKINS, ingest.ORDERS)
        }
    )
    per_model_tables = [
        name
        for name in shared_tables
        if name in ("events", "orders", "dim_store", "dim_rep")
    ]
    common_tables = [name for name in shared_tables if name not in per_model_tables]
    initial.build_with(
        **{
            name: lambda _, n=name: getattr(latest.share(n), n)
            for name in common_tables
        }
    )
    return run_concurrently(
        spark,
        [
            partial(initial.share, *per_model_tables),
            partial(latest.share, *shared_tables),
        ],
    )


def refresh_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Build curated tables from the initial extracts, update them, and compare monthly metrics."""
    models = _build_initial_and_latest_models(spark, folder, _CURATED_INPUTS)
    output_path = new_scratch_path(spark, "curated")
    return curated.compare_monthly_figures(
        *(curated.build_curated(model, output_path) for model in models)
    )


def refresh_changed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build reports from the initial extracts, update them, and return the changes per manager."""
    listings = Landing(spark, folder).read("file_listing")
    output_path = new_scratch_path(spark, "reports")
    models = _build_initial_and_latest_models(spark, folder, _REPORT_INPUTS)
    versions = [
        stored_reports.update_reports(model, listings, output_path) for model in models
    ]
    return stored_reports.document_changes(*versions)


def serve_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the initial tables once and the latest twice, then list every stored slice."""
    initial, latest = _build_initial_and_latest_models(spark, folder, _CURATED_INPUTS)
    output_path = new_scratch_path(spark, "curated")
    database = _scratch_database_name()
    versions = []
    for model in (initial, latest, latest):
        versions.append(curated.build_curated(model, output_path))
        serving.serve(versions[-1], database)
    slices = serving.with_served_rows(
        serving.stored_slices(spark, output_path), database
    )
    run_no = array_position(
        lit([version.number for version in versions]), col("version")
    )
    numbered_slices = slices.withColumn("run_no", run_no.cast("int"))
    return numbered_slices.select(
        "table_name", "month", "run_no", "n_rows", "expirable", "served_rows"
    )


def withdraw_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both feeds, withdraw duplicate and unreconciled files, and list the removed rows."""
    output_path = new_scratch_path(spark, "staging")
    feeds = (ingest.CHECKINS, ingest.ORDERS)
    initial_staging = staging.stage_sources(Landing(spark, folder), output_path, feeds)
    filtered_landing = Landing(
        spark, folder, withdrawn=keep(initial_staging.doubtful_files(), "withdrawn")
    )
    return staging.trace_withdrawn_rows(
        initial_staging, staging.stage_sources(filtered_landing, output_path, feeds)
    )


def reload_changed_layouts(
    spark: SparkSession, folder: str, *, corrections: str = CORRECTED_LAYOUTS
) -> DataFrame:
    """Stage the delivered files, restage with corrected layouts, and compare totals per file."""
    files = inbox.read_inbox_with_supplement(Landing(spark, folder))
    output_path = new_scratch_path(spark, "reload")
    rules = refresh.rules_for_files(DEFAULT_RULES)
    staged = []
    for layouts in (LANDING_LAYOUTS, layouts_from_json(corrections)):
        landed = land_files(
            files, f"{output_path}/landing", datetime.now(UTC), layouts=layouts
        )
        landing = Landing(spark, landed.path)
        staged.append(
            staging.stage_sources(landing, f"{output_path}/staging", rules=rules)
        )
    return staging.compare_file_totals(*staged)


def restage_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the previous listing, refresh to the latest, and return the action taken per file."""
    landing = Landing(spark, folder)
    listings = landing.read("file_listing")
    file_staging = incremental.FileStaging(landing, new_scratch_path(spark, "files"))
    file_staging.refresh(delivered_files(listings, age=1))
    actions = file_staging.refresh(delivered_files(listings))
    return actions.join(
        file_staging.staged_rows(), ["file_path", "source_kind"], "left"
    ).fillna(0)


def _read_superseded_rows(landing: Landing, source: ingest.Source) -> DataFrame:
    raw = landing.read_for_parsing(source.table).filter(
        paths.is_superseded("source_file")
    )
    return source.accepted(source.parse(raw, DEFAULT_RULES))


def replace_order_months(spark: SparkSession, folder: str) -> DataFrame:
    """Load superseded orders, apply the current ones, and count changes per branch and month."""
    landing = Landing(spark, folder)
    table = incremental.order_month_table(spark, new_scratch_path(spark, "orders"))
    incremental.replace_order_months(
        table, _read_superseded_rows(landing, ingest.ORDERS)
    )
    return incremental.replace_order_months(table, ingest.ORDERS.load(landing))


def merge_late_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Load visits from the initial extracts, merge the re-extracted events, and return changes."""
    landing = Landing(spark, folder)
    columns = "row_id source_file login store_id ts kind event_date month".split()
    superseded, events = run_concurrently(
        spark,
        [
            lambda: keep(
                _read_superseded_rows(landing, ingest.CHECKINS).select(columns)
            ),
            lambda: keep(ingest.CHECKINS.load(landing).select(columns)),
        ],
    )
    table = incremental.visit_table(spark, new_scratch_path(spark, "visits"))
    table.rewrite(
        build_store_visits(incremental.as_first_extracted(superseded, events))
    )
    return incremental.merge_visits(table, events, months=superseded)


def stream_checkin_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all check-ins into staging and return the daily activity counts."""
    stream = CheckinIngest(spark, new_scratch_path(spark, "checkin_stream"))
    replay(Landing(spark, folder), ["checkin_log"], stream.start)
    return stream.activity.read()


def stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all check-ins into the visit table and return it."""
    stream = VisitStream(spark, new_scratch_path(spark, "visit_stream"))
    replay(Landing(spark, folder), ["checkin_log"], stream.start)
    measures = "first_event last_event n_checkins n_checkouts n_pairs minutes counted"
    return stream.visits.read().select(*VISIT_KEY, *measures.split())


def stream_order_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order extracts, including superseded ones, and return each order's latest state."""
    stream = OrderStream(spark, new_scratch_path(spark, "order_stream"))
    replay(Landing(spark, folder), ["order_log"], stream.start)
    return stream.orders.read()


def stream_plan_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream check-ins and orders and return each route's progress against the plan."""
    plan = Model.from_landing(spark, folder).share("plan").plan
    stream = PlanProgress(plan, new_scratch_path(spark, "progress_stream"))
    replay(Landing(spark, folder), ["checkin_log", "order_log"], stream.start)
    return stream.progress.read()
