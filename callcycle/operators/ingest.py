"""Definitions of the ten sources, with row validation and deduplication across files.

When a key is duplicated, the row that landed first is kept and the others are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from callcycle.functions import cells, paths
from callcycle.operators import parsing
from callcycle.relational import (
    ObservedMetrics,
    first_per_key,
    fits_single_task,
    named,
    union_by_name,
)
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.sieve import sparse_join, split_duplicate_candidates
from callcycle.sources.landing import EXTRACT_CELLS, Landing
from callcycle.sources.snapshots import get_snapshot_rows
from callcycle.storage.scratch import keep

DUPLICATE_KEY = "repeated_key"
# Columns used only for validation and deduplication, and dropped from accepted rows.
_WORKING_COLUMNS = ("outcome", "line_digest", "note", "target_type")
# Added by with_row_status: the ID of the row kept instead, and the rejection reason, if any.
DEDUP_STATUS_COLUMNS = ("kept_row_id", "reason")
IS_RETAINED = f"outcome = '{parsing.USABLE}' AND kept_row_id IS NULL"


def filter_usable_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with valid data, including duplicates."""
    return parsed.filter(f"outcome = '{parsing.USABLE}'")


def filter_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that fail row-level validation."""
    return parsed.filter(col("outcome").isin(*parsing.REJECT_REASONS))


def filter_retained_rows(rows_with_status: DataFrame) -> DataFrame:
    """Return the usable rows whose status columns do not mark them as duplicates."""
    return rows_with_status.filter(IS_RETAINED)


@dataclass(frozen=True)
class Source:
    """Parsing and deduplication rules for one type of extract.

    Attributes:
        table: Name of the landing table.
        key: Unique key of accepted rows, most selective column first for faster sorts.
        parse: Function that converts raw rows to typed rows with an ``outcome`` column.
        is_snapshot: Whether only the latest dated file is used.
        has_months: Whether its rows belong to months.
        key_spans_months: Whether rows of different months can have the same key.
    """

    table: str
    key: tuple[str, ...]
    parse: Callable[[DataFrame, Rules], DataFrame]
    is_snapshot: bool = False
    has_months: bool = True
    key_spans_months: bool = False

    def in_force(self, raw: DataFrame) -> DataFrame:
        """Return the current raw rows, excluding superseded files and older snapshots."""
        if self.is_snapshot:
            return get_snapshot_rows(raw)
        return raw.filter(~paths.is_superseded("source_file"))

    def parsed(self, landing: Landing, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Parse the current landing rows into typed rows with an ``outcome`` column."""
        return self.parse(landing.read_for_parsing(self.table, self.in_force), rules)

    def load(self, landing: Landing, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Read the landing table and return its accepted rows."""
        return self.ingested(landing.read_for_parsing(self.table, self.in_force), rules)

    def ingested(self, raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Parse the given raw rows and return the accepted ones."""
        return self.accepted(self.parse(raw, rules))

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Deduplicate the usable rows, keeping the first row per key."""
        return first_per_key(filter_usable_rows(parsed), self.key).drop(
            *_WORKING_COLUMNS
        )

    def standing(self, rows_with_status: DataFrame) -> DataFrame:
        """Return the :meth:`accepted` rows, using existing status columns to avoid a shuffle."""
        return filter_retained_rows(rows_with_status).drop(
            *_WORKING_COLUMNS, *DEDUP_STATUS_COLUMNS
        )

    def raw_cells(self) -> Column:
        """Build a map of column name to raw cell value, to help users fix the source file."""
        entries = ", ".join(
            f"'{cell}', string({cell})" for cell in EXTRACT_CELLS[self.table]
        )
        return expr(f"map({entries})")

    def claim(self) -> dict[str, Column]:
        """Return expressions for a row's deduplication ``key``, if any, and its ``variant``.

        The first row per key is kept. Duplicates with the same variant are dropped, and those
        with a different variant are rejected.
        """
        key_sql = f"binary(concat_ws('\\n', {', '.join(self.key)}))"
        dedup_key = when(col("outcome") == parsing.USABLE, expr(key_sql))
        return {"key": dedup_key, "variant": col("row_id")}

    def suspects(self, parsed: DataFrame) -> DataFrame:
        """Return the subset of parsed rows needed to determine rejections."""
        return parsed.filter(
            col("outcome").isin(parsing.USABLE, *parsing.REJECT_REASONS)
        )


class _EventSource(Source):
    """Source whose cumulative extracts overlap by design, so duplicates are dropped, not rejected."""

    def ingested(self, raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Parse and deduplicate events.

        For large inputs, only rows that may share a login, time, store and event kind are hashed
        and shuffled.
        """
        if fits_single_task(raw):
            return super().ingested(raw, rules)
        candidates, unique_raw = split_duplicate_candidates(
            raw, ["login", "event_time", "store_code", "event_kind"]
        )
        unique_events = filter_usable_rows(self.parse(unique_raw, rules)).drop(
            *_WORKING_COLUMNS
        )
        return unique_events.unionByName(super().ingested(candidates, rules))

    def claim(self) -> dict[str, Column]:
        return {"key": col("line_digest"), "variant": lit(0)}

    def suspects(self, parsed: DataFrame) -> DataFrame:
        return filter_invalid_rows(parsed)


class _RegistrySource(Source):
    """Source that allows duplicate rows for a store as long as they have the same name."""

    def claim(self) -> dict[str, Column]:
        return super().claim() | {"variant": xxhash64("store_name")}

    def standing(self, rows_with_status: DataFrame) -> DataFrame:
        return self.accepted(rows_with_status)

    def accepted(self, parsed: DataFrame) -> DataFrame:
        agg_exprs = named(
            row_id="min(row_id)",
            source_file="min_by(source_file, row_id)",
            store_name="min_by(store_name, row_id)",
            n_rows="count(*)",
            name_conflict="min(coalesce(store_name, '')) != max(coalesce(store_name, ''))",
        )
        return filter_usable_rows(parsed).groupBy("store_id").agg(*agg_exprs)


def _parse_plan_files(raw: DataFrame, rules: Rules) -> DataFrame:
    """Parse complete plan files.

    With automatic linking, a file that has any rep code must have one in every row.
    """
    plan = parsing.parse_plan(raw, rules)
    if rules.link_plan_by != "auto":
        return plan
    files_with_codes = raw.filter(cells.code("rep_code").isNotNull()).selectExpr(
        "source_file", "true AS coded"
    )
    outcome = expr(
        f"if(coded AND rep_id IS NULL, '{parsing.MISSING_REQUIRED}', outcome)"
    )
    flagged_plan = plan.join(
        keep(files_with_codes.distinct(), "coded_files"), "source_file", "left"
    )
    return flagged_plan.withColumn("outcome", outcome).select(plan.columns)


CHECKINS = _EventSource("checkin_log", ("line_digest",), parsing.parse_checkins)
ORDERS = Source("order_log", ("order_id",), parsing.parse_orders, key_spans_months=True)
PLAN = Source("route_plan", ("store_id", "month"), _parse_plan_files)
POSITIONS = Source(
    "rep_positions", ("rep_id",), parsing.parse_positions, has_months=False
)
ORG_BASE = Source(
    "org_base",
    ("store_id",),
    parsing.parse_org_base,
    is_snapshot=True,
    has_months=False,
)
REGISTRY = _RegistrySource(
    "store_registry",
    ("store_id",),
    parsing.parse_registry,
    is_snapshot=True,
    has_months=False,
)
TARGETS = Source(
    "store_targets", ("store_id", "month", "category", "metric"), parsing.parse_targets
)
SUMMARY = Source("sellin_summary", ("store_id", "month"), parsing.parse_sellin_summary)
BACKLOG = Source("sellin_backlog", ("order_id", "month"), parsing.parse_sellin_backlog)
INVOICES = Source(
    "sellin_invoices",
    ("order_id", "month", "invoice_date"),
    parsing.parse_sellin_invoices,
)

FEEDS = (CHECKINS, ORDERS, PLAN)
BILLING_EXPORTS = (SUMMARY, BACKLOG, INVOICES)
SOURCES = (*FEEDS, POSITIONS, ORG_BASE, REGISTRY, TARGETS, *BILLING_EXPORTS)


def with_row_status(parsed: Mapping[Source, DataFrame]) -> dict[Source, DataFrame]:
    """Add ``DEDUP_STATUS_COLUMNS`` to each source's rows without dropping any.

    All sources are checked in one pass. Duplicate keys are normally rare, so only rows that may
    have one are shuffled for the join. No single task receives all the rows for a key, however
    many duplicates it has.
    """
    keyed_rows = {
        source: rows.withColumns(source.claim()) for source, rows in parsed.items()
    }
    all_keys = union_by_name(
        rows.selectExpr(f"'{source.table}' AS source_table", "key", "variant", "row_id")
        for source, rows in keyed_rows.items()
    )
    agg_exprs = named(
        first_row="min(row_id)", kept="min_by(variant, row_id)", n_claims="count(*)"
    )
    key_stats = (
        all_keys.filter("key IS NOT NULL")
        .groupBy("key", "source_table")
        .agg(*agg_exprs)
    )
    metrics = ObservedMetrics(
        key_stats.filter("n_claims > 1"), tables="collect_set(source_table)"
    )
    duplicate_keys = keep(metrics.rows, "contested")
    tables = metrics.values()["tables"]
    status_columns = named(
        kept_row_id="nullif(first_row, row_id)",
        reason=f"""CASE WHEN variant != kept THEN '{DUPLICATE_KEY}'
                        WHEN first_row != row_id THEN NULL
                        WHEN outcome IN {parsing.REJECT_REASONS} THEN outcome END""",
    )

    def add_status(source: Source) -> DataFrame:
        if source.table in tables:
            source_duplicates = duplicate_keys.filter(
                f"source_table = '{source.table}'"
            )
            rows = sparse_join(keyed_rows[source], source_duplicates, ["key"], "left")
        else:
            # Spark optimizes away a join with a relation that it knows is empty.
            rows = keyed_rows[source].join(
                duplicate_keys.filter("false"), "key", "left"
            )
        return rows.select(*parsed[source].columns, *status_columns)

    return {source: add_status(source) for source in parsed}


def filter_rejected(rows_with_status: Mapping[Source, DataFrame]) -> DataFrame:
    """Union the rejected rows of all sources, given the output of :func:`with_row_status`."""
    return union_by_name(
        rows.filter("reason IS NOT NULL").selectExpr(
            f"'{source.table}' AS source_table",
            "row_id",
            "source_file",
            "reason",
            "kept_row_id",
        )
        for source, rows in rows_with_status.items()
    )


def get_rejected_rows(parsed: Mapping[Source, DataFrame]) -> DataFrame:
    """Return the sources' rejected rows with the reason and, for duplicates, the kept row's ID."""
    return filter_rejected(
        with_row_status({s: s.suspects(rows) for s, rows in parsed.items()})
    )


def with_raw_cells(
    rejected: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add ``raw_cells`` to rejected rows, reading only the landing tables that have rejections."""
    metrics = ObservedMetrics(rejected, tables="collect_set(source_table)")
    rejected, tables = keep(metrics.rows, "rejected"), metrics.values()["tables"]

    def join_raw_cells(source: Source) -> DataFrame:
        source_rejected = rejected.filter(col("source_table") == source.table)
        joined = sparse_join(
            read_table(source.table).drop("source_file"),
            source_rejected,
            ["row_id"],
            "inner",
        )
        return joined.select(*rejected.columns, source.raw_cells().alias("raw_cells"))

    empty_df = rejected.limit(0).withColumn(
        "raw_cells", lit(None).cast("map<string,string>")
    )
    return union_by_name(
        [
            empty_df,
            *(join_raw_cells(source) for source in SOURCES if source.table in tables),
        ]
    )
