"""Parse order files and plan workbooks into typed rows, accepting or rejecting whole files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from callcycle.functions import cells
from callcycle.operators import parsing
from callcycle.relational import money_sum, named
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.sources.inbox import filter_eligible
from callcycle.sources.layouts import INBOX_LAYOUTS
from callcycle.sources.scan import scan_files
from callcycle.storage.scratch import keep


@dataclass(frozen=True)
class FileLoadResult:
    """The validation result (``verdict``) per file and the typed rows of ``accepted`` files."""

    verdicts: DataFrame
    rows: DataFrame


def load_order_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> FileLoadResult:
    """Load order extracts, validating footer control totals, required values and key uniqueness."""
    conformed, raw = _read_files(files, "orders")
    parsed = keep(parsing.parse_orders(raw, rules), "order_rows")
    is_footer = f"outcome = '{parsing.FOOTER}'"
    total_diffs = [
        f"sum(if({is_footer}, {measure}, NULL)) - {money_sum(measure, where=f'NOT {is_footer}')}"
        for measure in parsing.CONTROL_MEASURES["order_log"]
    ]
    file_stats = parsed.groupBy(col("source_file").alias("file_path")).agg(
        *named(
            n_footers=f"count_if({is_footer})",
            totals_agree=" AND ".join(
                f"abs({diff}) <= {rules.total_tolerance}" for diff in total_diffs
            ),
            incomplete=f"bool_or(outcome = '{parsing.MISSING_REQUIRED}')",
            n_orders="count(order_id)",
            n_keys="count(DISTINCT order_id)",
            order_value=money_sum("order_total", where=f"NOT {is_footer}"),
        )
    )
    verdict_sql = """CASE WHEN fault IS NOT NULL THEN fault
                      WHEN n_footers > 1 THEN 'many_footers'
                      WHEN n_footers = 1 AND totals_agree IS NOT TRUE THEN 'totals_differ'
                      WHEN incomplete THEN 'missing_required'
                      WHEN n_keys < n_orders THEN 'repeated_key'
                      WHEN n_footers = 1 THEN 'accepted' ELSE 'accepted_no_footer' END"""
    verdicts = _with_verdict(
        conformed.join(file_stats, "file_path", "left"), verdict_sql
    ).selectExpr(
        "file_path",
        "verdict",
        "accepted",
        "if(accepted, coalesce(n_orders, 0), NULL) AS n_orders",
        "if(accepted, coalesce(order_value, 0), NULL) AS order_value",
    )
    return _load(verdicts, parsed.filter(f"NOT {is_footer}"))


def load_plan_workbooks(files: DataFrame) -> FileLoadResult:
    """Load and validate manually created plan workbooks.

    A valid workbook covers one month, lists each store once and has consistent rep details.
    The rep code column is optional, but if present it must be populated in every row.
    """
    conformed, raw = _read_files(files, "plan")
    raw_with_dates = raw.withColumn(
        "planned_date", cells.parse_iso_date("planned_date")
    )
    parsed = keep(
        parsing.parse_plan(raw_with_dates, Rules(link_plan_by="name")), "plan_rows"
    )
    rows = parsed.withColumnRenamed("source_file", "file_path")
    file_stats = rows.groupBy("file_path").agg(
        *named(
            incomplete=f"bool_or(outcome = '{parsing.MISSING_REQUIRED}')",
            uncoded="bool_or(rep_id IS NULL)",
            mixed_months="last_day(min(planned_date)) < max(planned_date)",
            repeats="count(DISTINCT store_id) < count(store_id)",
        )
    )
    rep_conflicts = (
        rows.filter("rep_id IS NOT NULL")
        .groupBy("file_path", "rep_id")
        .agg(
            *named(
                varies="min(rep_name) != max(rep_name) OR min(supervisor) != max(supervisor)"
            )
        )
        .groupBy("file_path")
        .agg(*named(rep_conflict="bool_or(varies)"))
    )
    verdict_sql = """CASE WHEN fault IS NOT NULL THEN fault
                      WHEN incomplete THEN 'missing_required'
                      WHEN uncoded AND columns['rep_code'] IS NOT NULL THEN 'missing_rep_code'
                      WHEN mixed_months THEN 'mixed_months'
                      WHEN repeats THEN 'repeated_key'
                      WHEN rep_conflict THEN 'rep_conflict' ELSE 'accepted' END"""
    file_checks = conformed.join(file_stats, "file_path", "left").join(
        rep_conflicts, "file_path", "left"
    )
    return _load(
        _with_verdict(file_checks, verdict_sql).select(
            "file_path", "verdict", "accepted"
        ),
        parsed,
    )


def _read_files(files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    layouts = {kind: INBOX_LAYOUTS[kind]}
    scan = scan_files(filter_eligible(files, layouts), layouts)
    conformed = scan.conformed_files()
    return conformed, scan.named_rows(conformed, kind)


def _with_verdict(file_checks: DataFrame, verdict_sql: str) -> DataFrame:
    verdicts = file_checks.withColumn("verdict", expr(verdict_sql))
    return verdicts.withColumn("accepted", col("verdict").startswith("accepted"))


def _load(verdicts: DataFrame, rows: DataFrame) -> FileLoadResult:
    verdicts = keep(verdicts, "file_verdicts")
    rows_with_lineage = rows.withColumnRenamed("source_file", "file_path").selectExpr(
        "int(row_id) AS row_no", "* EXCEPT (row_id, outcome)"
    )
    return FileLoadResult(
        verdicts,
        rows_with_lineage.join(verdicts.filter("accepted"), "file_path", "left_semi"),
    )
