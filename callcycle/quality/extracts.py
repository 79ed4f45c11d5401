"""Data quality checks on source extracts, run on parsed rows before any are dropped or rejected."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, map_filter, when

from callcycle.functions import paths
from callcycle.operators import ingest, parsing
from callcycle.operators.ingest import Source
from callcycle.operators.org import unpivot_org_levels
from callcycle.operators.parsing import CONTROL_MEASURES
from callcycle.quality.findings import FATAL, WARNING, as_findings
from callcycle.relational import MONEY, first_per_key, money_sum, named, union_by_name
from callcycle.rules import DEFAULT_RULES, EVENT_KINDS, Rules
from callcycle.sources.landing import FILE_KEY
from callcycle.storage.scratch import keep

ParsedSources = Mapping[Source, DataFrame]

# Sources with a column restricted to a set of allowed values, and sources with footer totals.
DOMAIN_CHECKED_SOURCES = (*ingest.FEEDS, ingest.TARGETS)
CONTROL_TOTAL_SOURCES = (ingest.ORDERS, *ingest.BILLING_EXPORTS)
# Sources that must have exactly one file per branch and month.
MONTHLY_SOURCES = (*ingest.FEEDS, ingest.TARGETS)
_FEED_DATES = {
    "checkin_log": "event_date",
    "order_log": "issue_date",
    "route_plan": "planned_date",
}
_PRIVATE_CELLS = ("store_address", "event_note", "latitude", "longitude", "tax_id")
_IS_FOOTER = f"outcome = '{parsing.FOOTER}'"


def _select_with_source(source: Source, df: DataFrame, *columns: str) -> DataFrame:
    """Select columns tagged with their source, so a check can union sources and aggregate once."""
    return df.selectExpr(f"'{source.table}' AS source_table", "source_file", *columns)


def find_unexpected_values(
    parsed: ParsedSources,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = ("source_table",),
) -> DataFrame:
    """Return each value outside its source's allowed values, with its row count."""
    domains = {
        ingest.CHECKINS: ("kind", EVENT_KINDS, FATAL),
        ingest.TARGETS: ("target_type", rules.target_types, FATAL),
        ingest.PLAN: ("channel", rules.expected_channels, WARNING),
        ingest.ORDERS: ("order_status", rules.expected_statuses, WARNING),
    }

    def select_unexpected(source: Source, df: DataFrame) -> DataFrame:
        column, expected, severity = domains[source]
        unexpected = df.filter(f"NOT {_IS_FOOTER}").filter(
            ~col(column).isin(list(expected))
        )
        return _select_with_source(
            source, unexpected, f"{column} AS found_value", f"'{severity}' AS severity"
        )

    values = union_by_name(select_unexpected(*pair) for pair in parsed.items()).filter(
        "found_value IS NOT NULL"
    )
    counts = values.groupBy(*per, "found_value", "severity").count()
    return counts.selectExpr(*per, "found_value", "count AS n_rows", "severity")


def control_totals(parsed: ParsedSources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each file's column sums with its footer totals to detect truncated extracts."""

    def unpivot_control_measures(source: Source, df: DataFrame) -> DataFrame:
        # Billing exports leave the total of an empty column blank; order footers never do.
        fill_value = 0 if source in ingest.BILLING_EXPORTS else "NULL"
        stack_args = [
            f"'{name}', coalesce({name}, {fill_value})"
            for name in CONTROL_MEASURES[source.table]
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value)"
        )
        return _select_with_source(source, df, "outcome", stack_expr)

    is_data = f"outcome IN ('{parsing.USABLE}', '{parsing.MISSING_REQUIRED}')"
    aggregates = named(
        row_sum=money_sum(f"if({is_data}, value, NULL)"),
        n_footers=f"count_if({_IS_FOOTER})",
        stated=f"cast(max(value) FILTER (WHERE {_IS_FOOTER}) AS {MONEY})",
    )
    return (
        union_by_name(unpivot_control_measures(*pair) for pair in parsed.items())
        .groupBy("source_table", "source_file", "measure")
        .agg(*aggregates)
        .selectExpr(
            "source_table",
            "source_file",
            "measure",
            "row_sum",
            "n_footers",
            "if(n_footers = 1, stated, NULL) AS footer_value",
            f"""CASE WHEN n_footers = 0 THEN 'no_footer' WHEN n_footers > 1 THEN 'many_footers'
                     WHEN stated IS NULL THEN 'unreadable'
                     WHEN abs(stated - row_sum) > {rules.total_tolerance} THEN 'mismatch'
                     ELSE 'ok' END AS verdict""",
        )
    )


def control_total_findings(
    totals: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Report incorrect footers as fatal findings and missing footers as warnings."""
    severity = when(col("verdict") == "no_footer", WARNING).otherwise(FATAL)
    failures = totals.filter("verdict != 'ok'")
    return as_findings(
        failures, "control_totals", "source_file", severity, extra_columns
    )


def find_month_conflicts(parsed: ParsedSources) -> DataFrame:
    """Find months a branch delivered in multiple files, and plan files spanning multiple months."""
    months = union_by_name(
        _select_with_source(s, df.filter(f"NOT {_IS_FOOTER}"), "month")
        for s, df in parsed.items()
    )
    return _find_file_month_conflicts(
        months.groupBy(*FILE_KEY, "month").agg(*named(n_rows="count(month)"))
    )


def _find_file_month_conflicts(file_months: DataFrame) -> DataFrame:
    file_months = file_months.filter("n_rows > 0").withColumn(
        "branch", paths.branch("source_file")
    )
    # These windows run over pre-aggregated data (one row per file and month), not the raw rows.
    files_with_month = count("*").over(
        Window.partitionBy("source_table", "branch", "month")
    )
    months_in_file = count("*").over(Window.partitionBy("source_table", "source_file"))
    has_mixed_months = (months_in_file > 1) & (col("source_table") == ingest.PLAN.table)
    findings_expr = (
        "array(if(n_files > 1, 'shared_month', NULL), if(mixed, 'mixed_months', NULL))"
    )
    return file_months.withColumns(
        {"n_files": files_with_month, "mixed": has_mixed_months}
    ).selectExpr(
        "source_table",
        "source_file",
        "month",
        f"explode(array_compact({findings_expr})) AS finding",
        "n_rows",
    )


def month_conflict_findings(conflicts: DataFrame) -> DataFrame:
    """Report month conflicts as fatal, since the authoritative file cannot be determined."""
    return as_findings(conflicts, "month_ownership", "source_file")


def snapshot_findings(files: DataFrame) -> DataFrame:
    """Report undated snapshots as fatal, since any of them could be the latest."""
    return as_findings(
        files.filter("verdict = 'bad_name'"), "snapshot_name", "source_file"
    )


def rep_conflicts(plan: DataFrame) -> DataFrame:
    """Find reps with more than one name or supervisor within a plan file."""
    stack_expr = (
        "stack(2, 'rep_name', rep_name, 'supervisor', supervisor) AS (rule, value)"
    )
    with_rep_id = plan.filter("rep_id IS NOT NULL")
    return _find_conflicting_values(
        with_rep_id.selectExpr(
            "source_file AS file_scope", "rep_id AS code", stack_expr
        )
    )


def org_name_conflicts(org_base: DataFrame) -> DataFrame:
    """Find hierarchy codes with more than one name."""
    names = unpivot_org_levels(org_base).selectExpr(
        "level || '_name' AS rule", "'ALL' AS file_scope", "code", "name AS value"
    )
    return _find_conflicting_values(names)


def find_store_name_conflicts(parsed_registry: DataFrame) -> DataFrame:
    """Find registered stores with more than one name, counting null as a distinct name."""
    names = ingest.filter_usable_rows(parsed_registry).selectExpr(
        "'store_name' AS rule",
        "'ALL' AS file_scope",
        "store_id AS code",
        "coalesce(store_name, '') AS value",
    )
    return _find_conflicting_values(names)


def _find_conflicting_values(values: DataFrame) -> DataFrame:
    counts = values.groupBy("rule", "file_scope", "code").agg(
        *named(n_values="count(DISTINCT value)")
    )
    return counts.filter("n_values > 1")


def find_files_without_revenue(parsed_targets: DataFrame) -> DataFrame:
    """Find target files that have no revenue rows to derive a budget from."""
    counts = named(n_rows="count(*)", revenue_rows="count_if(metric = 'revenue')")
    return parsed_targets.groupBy("source_file").agg(*counts).filter("revenue_rows = 0")


def check_billing_folders(parsed: ParsedSources) -> DataFrame:
    """Check that each billing folder has all three exports, with the same month and filter.

    A branch's root folder holds the current month; its ``yyyy-MM`` subfolders hold closed months.
    """
    n_exports = len(ingest.BILLING_EXPORTS)
    export_metadata = union_by_name(
        parsed[source].selectExpr(
            "source_file", "month", "note", f"{1 << bit} AS export"
        )
        for bit, source in enumerate(ingest.BILLING_EXPORTS)
    ).distinct()
    not_in_all_exports = f"bit_count(exports) < {n_exports}"
    folders = (
        export_metadata.groupBy(
            paths.parent("source_file").alias("folder"), "month", "note"
        )
        .agg(*named(exports="bit_or(export)"))
        .groupBy("folder")
        .agg(
            *named(
                n_exports="bit_count(bit_or(exports))",
                months="sort_array(collect_list(month))",
                months_differ=f"bool_or(month IS NOT NULL AND {not_in_all_exports})",
                filters_differ=f"bool_or(note IS NOT NULL AND {not_in_all_exports})",
                name=paths.basename("folder"),
                parent=paths.parent("folder"),
            )
        )
        .withColumn("closed", col("name").rlike(r"\A[0-9]{4}-[0-9]{2}\z"))
    )
    folders = keep(folders, "billing_folders")
    parents = folders.selectExpr("folder AS parent", "months AS parent_months")
    return folders.join(parents, "parent", "left").selectExpr(
        "folder",
        "closed",
        "n_exports",
        "array_join(months, ',') AS months",
        f"""CASE WHEN n_exports < {n_exports} THEN 'incomplete'
                 WHEN if(closed, months != array(name), size(months) != 1) THEN 'wrong_month'
                 WHEN closed AND array_contains(parent_months, name) THEN 'also_in_root'
                 WHEN months_differ THEN 'months_differ'
                 WHEN filters_differ THEN 'filters_differ' ELSE 'ok' END AS verdict""",
    )


def billing_folder_findings(folders: DataFrame) -> DataFrame:
    """Report misplaced months and incomplete closed months as fatal, and other issues as warnings.

    An incomplete root folder is only a warning because its files may still be arriving.
    """
    is_fatal = "verdict IN ('wrong_month', 'also_in_root') OR verdict = 'incomplete' AND closed"
    severity = when(expr(is_fatal), FATAL).otherwise(WARNING)
    return as_findings(
        folders.filter("verdict != 'ok'"), "billing_folders", "folder", severity
    )


def profile_files(parsed: ParsedSources, accepted: ParsedSources) -> DataFrame:
    """Count the dropped, rejected and accepted rows in each plan, check-in or order file.

    The parsed rows must cover all files unless they already carry their deduplication status.
    """

    def tag_rows_by_role(source: Source, df: DataFrame) -> Iterator[DataFrame]:
        value_expr = (
            "order_total" if source is ingest.ORDERS else f"cast(NULL AS {MONEY})"
        )
        detail_columns = (
            f"{_FEED_DATES[source.table]} AS day",
            "month",
            "store_id",
            f"{value_expr} AS value",
        )
        yield _select_with_source(source, df, "'read' AS role", "outcome")
        yield _select_with_source(
            source, accepted[source], "'kept' AS role", *detail_columns
        )
        if source is ingest.CHECKINS:
            # Check-ins are deduplicated before validation; other sources are deduplicated after.
            unusable = df.filter(f"outcome != '{parsing.USABLE}'")
            if "kept_row_id" in df.columns:
                deduplicated = unusable.filter("kept_row_id IS NULL")
            else:
                deduplicated = first_per_key(unusable, source.key)
            yield _select_with_source(
                source, deduplicated, "'set_aside' AS role", "outcome"
            )

    aggregates = named(
        rows_read="count_if(role = 'read')",
        footers=f"count_if({_IS_FOOTER})",
        set_aside="count_if(role = 'set_aside')",
        test_rows=f"count_if(role = 'set_aside' AND outcome = '{parsing.TEST_LOGIN}')",
        kept="count_if(role = 'kept')",
        first_date="min(day)",
        last_date="max(day)",
        n_months="count(DISTINCT month)",
        n_stores="count(DISTINCT store_id)",
        order_value=f"if(source_table = '{ingest.ORDERS.table}', {money_sum('value')}, NULL)",
    )
    duplicate_count = (
        f"if(source_table = '{ingest.CHECKINS.table}', rows_read - kept - set_aside, 0)"
    )
    tagged_rows = union_by_name(
        part for pair in parsed.items() for part in tag_rows_by_role(*pair)
    )
    file_stats = tagged_rows.groupBy("source_table", "source_file").agg(*aggregates)
    return file_stats.withColumn("repeats", expr(duplicate_count)).selectExpr(
        *"source_table source_file rows_read repeats test_rows footers".split(),
        "rows_read - repeats - test_rows - footers - kept AS rejected",
        *"kept first_date last_date n_months n_stores order_value".split(),
    )


def reject_findings(quarantine: DataFrame) -> DataFrame:
    """Report rejected rows as fatal, omitting sensitive fields because findings are logged."""
    redacted_cells = map_filter(
        "raw_cells", lambda name, _: ~name.isin(*_PRIVATE_CELLS)
    )
    return as_findings(
        quarantine.withColumn("raw_cells", redacted_cells),
        "rejected_rows",
        "source_file",
    )


def findings_within_files(
    parsed: ParsedSources, rules: Rules = DEFAULT_RULES
) -> Iterator[DataFrame]:
    """Yield findings from single-file checks, each including the file's ``FILE_KEY`` columns."""
    if domain_sources := _select_sources(parsed, DOMAIN_CHECKED_SOURCES):
        unexpected = find_unexpected_values(domain_sources, rules, per=FILE_KEY)
        yield as_findings(
            unexpected, "domains", "source_file", col("severity"), FILE_KEY
        )
    if footer_sources := _select_sources(parsed, CONTROL_TOTAL_SOURCES):
        yield control_total_findings(control_totals(footer_sources, rules), FILE_KEY)
    if ingest.TARGETS in parsed:
        no_revenue = _select_with_source(
            ingest.TARGETS, find_files_without_revenue(parsed[ingest.TARGETS]), "n_rows"
        )
        yield as_findings(
            no_revenue, "no_revenue_targets", "source_file", kept=FILE_KEY
        )


def findings_across_files(
    parsed: ParsedSources, accepted: ParsedSources, file_months: DataFrame
) -> Iterator[DataFrame]:
    """Yield findings from cross-file consistency checks.

    Args:
        file_months: Precomputed ``n_rows`` per file and month, to avoid scanning the feeds.
    """
    is_monthly_source = col("source_table").isin(
        [source.table for source in MONTHLY_SOURCES]
    )
    yield month_conflict_findings(
        _find_file_month_conflicts(file_months.filter(is_monthly_source))
    )
    if len(_select_sources(parsed, ingest.BILLING_EXPORTS)) == len(
        ingest.BILLING_EXPORTS
    ):
        yield billing_folder_findings(check_billing_folders(parsed))
    for source, find_conflicts in (
        (ingest.PLAN, rep_conflicts),
        (ingest.ORG_BASE, org_name_conflicts),
    ):
        if source in accepted:
            yield as_findings(find_conflicts(accepted[source]), "dependencies", "code")


def _select_sources(parsed: ParsedSources, sources: Iterable[Source]) -> ParsedSources:
    return {source: parsed[source] for source in sources if source in parsed}
