"""Queries on the arrival, freshness and contents of delivered files.

Queries on file contents read ``inbox_files.parquet``, falling back to the raw files under
``inbox/`` if it does not exist.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callcycle.operators import file_loads
from callcycle.plans import files, reviews
from callcycle.plans.model import Model
from callcycle.sources import inbox, listing
from callcycle.sources.landing import Landing
from callcycle.sources.scan import scan_files
from callcycle.storage.scratch import new_scratch_path


def _read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.read_inbox_files(Landing(spark, folder))


def preflight_sources(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Check that every branch delivered its plan, check-ins and orders, and report freshness."""
    return reviews.preflight(Landing(spark, folder), strict=strict)


def source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify files as added, removed, changed or unchanged since the previous listing."""
    return listing.source_changes(Landing(spark, folder).read("file_listing"))


def month_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest source file timestamp and the latest date in each feed, per month."""
    model = Model.from_landing(spark, folder, details=["source_file"])
    listings = Landing(spark, folder).read("file_listing")
    return listing.month_freshness(
        model.plan, model.events, model.orders, model.invoices, listings
    )


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the inbox files a run must read, with their size, timestamp and hash."""
    return files.save_inventory(
        _read_inbox(spark, folder), new_scratch_path(spark, "manifest")
    )


def scan_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all non-empty cells from the readable CSV files in the inbox."""
    scan = files.scan_inbox(
        _read_inbox(spark, folder), new_scratch_path(spark, "scan"), files.CSV_KINDS
    )
    return scan.cells().drop("cell_type")


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed, non-empty cells from the relevant sheet of each readable inbox workbook."""
    output_path = new_scratch_path(spark, "scan")
    return files.scan_inbox(
        _read_inbox(spark, folder), output_path, files.WORKBOOK_KINDS
    ).cells()


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map declared fields to columns in each inbox file, with a reason for any unmapped field."""
    return scan_files(inbox.filter_eligible(_read_inbox(spark, folder))).header_map()


def load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load order files and return each one's status, with order count and value if accepted."""
    load_result = file_loads.load_order_files(_read_inbox(spark, folder))
    files.save_load(load_result, new_scratch_path(spark, "orders"))
    return load_result.verdicts.drop("accepted")


def load_plan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed rows from the plan workbooks that pass file-level validation."""
    load_result = file_loads.load_plan_workbooks(_read_inbox(spark, folder))
    columns = """file_path row_no month store_id rep_id rep_name supervisor channel planned_date
                 city sales_prev sales_curr"""
    return files.save_load(load_result, new_scratch_path(spark, "plans")).select(
        columns.split()
    )


def land_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land all delivered files and return each one's row count, or why no rows were loaded."""
    inbox_files = inbox.read_inbox_with_supplement(Landing(spark, folder))
    output_path = new_scratch_path(spark, "landing")
    file_statuses = files.land_files(inbox_files, output_path, datetime.now(UTC)).read(
        "files"
    )
    return file_statuses.select(
        "file_path", "verdict", "landed_rows", "unreadable_cells"
    )
