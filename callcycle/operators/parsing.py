"""Row-level parsers that convert raw extracts to typed columns.

Each parser returns every input row with typed columns, lineage and an ``outcome``. Rows are parsed
independently, so the same parser works on full tables, single files and streams. Addresses, notes,
coordinates and tax ids are dropped at this stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from callcycle.functions import cells, dates
from callcycle.relational import named
from callcycle.rules import DEFAULT_RULES, EVENT_KINDS, Rules
from callcycle.sources.landing import EXTRACT_CELLS

USABLE = "usable"
# Outcomes for rows that are expected in an extract but contain no data.
FOOTER = "footer"
NOTE = "note"
BLANK = "blank"
TEST_LOGIN = "test_login"
# Outcomes for rejected rows.
STRAY_ROW = "stray_row"
MISSING_REQUIRED = "missing_required"
UNKNOWN_VALUE = "unknown_value"
REJECT_REASONS = (STRAY_ROW, MISSING_REQUIRED, UNKNOWN_VALUE)

# First-cell labels that identify a billing export's total row and applied-filters note.
_TOTAL_LABEL = "Total"
_NOTE_LABEL = "Filtros aplicados"
# Columns with a control total in the file footer, by table.
CONTROL_MEASURES = {
    "order_log": ("order_total", "quantity", "gross_total"),
    "sellin_summary": ("budget", "backlog", "revenue", "revenue_last_year"),
    "sellin_backlog": ("backlog",),
    "sellin_invoices": ("revenue",),
}

ORG_LEVELS = ("n1", "n2", "n3", "n4")
PLAN_HISTORY = tuple(
    f"{measure}_{year}"
    for measure in ("sales", "frequency", "volume")
    for year in ("prev", "curr")
)


def parse_checkins(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, **carried: Column
) -> DataFrame:
    """Parse check-in and check-out events, adding any ``carried`` columns derived from raw cells.

    ``line_digest`` is a hash of the full raw line, so duplicates can be detected without shuffling
    notes that run to thousands of characters.
    """
    line_json = (
        f"to_json(array({', '.join(EXTRACT_CELLS['checkin_log'])}, other_cells))"
    )
    required = {
        "ts": cells.time("event_time"),
        "login": cells.text("login"),
        "store_id": cells.code("store_code"),
        "kind": cells.text("event_kind"),
    }
    events = _select_typed_columns(
        raw,
        required,
        user_name=cells.text("user_name", keep_case=True),
        **_text_columns("store_name", "city", "state_code"),
        line_digest=f"unhex(sha2({line_json}, 256))",
        **carried,
    )
    ignored_logins = [login.upper() for login in rules.ignored_logins]
    outcome = _resolve_outcome(
        _check_required(required),
        when(~col("kind").isin(*EVENT_KINDS), UNKNOWN_VALUE),
        when(col("login").isin(ignored_logins), TEST_LOGIN),
    )
    events = events.withColumn("event_date", to_date("ts"))
    return events.withColumns(
        {"month": dates.month_of("event_date"), "outcome": outcome}
    )


def parse_orders(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse orders. A row without an order number is treated as the file's totals footer."""
    required = {
        "order_id": cells.text("order_no"),
        "store_id": cells.code("store_code"),
        "issue_date": cells.day("issue_date"),
        "order_total": cells.amount("order_total"),
    }
    orders = _select_typed_columns(
        raw,
        required,
        order_status=cells.text("order_status", keep_case=True),
        **{name: cells.day(name) for name in ("delivery_date", "invoice_date")},
        **{
            name: cells.amount(name)
            for name in ("quantity", "gross_total", "discount_total")
        },
        **_text_columns("store_name", "agent", "city", "state_code"),
    )
    outcome = _resolve_outcome(
        when(isnull("order_id"), FOOTER), _check_required(required)
    )
    return orders.withColumns(
        {"month": dates.month_of("issue_date"), "outcome": outcome}
    )


def parse_plan(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse planned stores. The rep code is optional only if the rules allow linking by name."""
    fields = {
        "store_id": cells.code("store_code"),
        "rep_id": cells.code("rep_code"),
        "rep_name": cells.text("rep_name"),
        "supervisor": cells.text("supervisor", keep_case=True),
        "planned_date": "planned_date",
    }
    plan = _select_typed_columns(
        raw,
        fields,
        month=dates.month_of("planned_date"),
        **_text_columns("store_name", "channel", "city"),
        **{name: cells.number(name) for name in PLAN_HISTORY},
    )
    required = [
        name for name in fields if name != "rep_id" or rules.link_plan_by == "code"
    ]
    return plan.withColumn("outcome", _resolve_outcome(_check_required(required)))


def parse_positions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse rep positions. Any closing date, even a future one, makes a position inactive."""
    required = {"rep_id": cells.code("rep_code")}
    positions = _select_typed_columns(
        raw,
        required,
        login=cells.text("login"),
        app_name=cells.text("app_name", keep_case=True),
        closed_on="closed_on",
        active="closed_on IS NULL",
    )
    return positions.withColumn("outcome", _resolve_outcome(_check_required(required)))


def parse_org_base(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each store's head, manager, supervisor and rep. Rows without a store are ``BLANK``."""
    codes = {f"{level}_id": cells.code(f"{level}_code") for level in ORG_LEVELS}
    names = _text_columns(*(f"{level}_name" for level in ORG_LEVELS))
    base = _select_typed_columns(
        raw, {"store_id": cells.code("store_code")}, **codes, **names
    )
    clean_names = {
        name: cells.without_own_code(name, code) for name, code in zip(names, codes)
    }
    return base.withColumns(
        clean_names | {"outcome": _resolve_outcome(when(isnull("store_id"), BLANK))}
    )


def parse_registry(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse store ids and their registered names."""
    required = {"store_id": cells.code("store_code")}
    stores = _select_typed_columns(raw, required, **_text_columns("store_name"))
    return stores.withColumn("outcome", _resolve_outcome(_check_required(required)))


def parse_targets(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse targets per store, category, month and metric."""
    required = {
        "month": cells.period_month("period_text"),
        "store_id": cells.code("store_code"),
        **_text_columns("category", "target_type"),
        "amount": "amount",
    }
    metric = coalesce(
        *(
            when(col("target_type") == kind, name)
            for kind, name in rules.target_types.items()
        )
    )
    outcome = _resolve_outcome(
        _check_required(required), when(metric.isNull(), UNKNOWN_VALUE)
    )
    return _select_typed_columns(raw, required).withColumns(
        {"metric": metric, "outcome": outcome}
    )


def parse_sellin_summary(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse billing totals per month and store."""
    return _parse_billing_export(
        raw,
        {
            "store_id": cells.code("store_code"),
            "rep_id": cells.code_in_label("n4_label"),
        },
        **_text_columns(
            "store_name", "banner", "city", *(f"{level}_label" for level in ORG_LEVELS)
        ),
        **{
            name: name for name in ("budget", "backlog", "revenue", "revenue_last_year")
        },
    )


def parse_sellin_backlog(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse open orders per month."""
    return _parse_billing_export(raw, _billing_order_columns(), backlog="backlog")


def parse_sellin_invoices(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse invoices and returns per month, order and date."""
    return _parse_billing_export(
        raw,
        _billing_order_columns() | {"invoice_date": "invoice_date"},
        revenue="revenue",
    )


def _billing_order_columns() -> dict[str, Column | str]:
    return {
        "order_id": cells.text("order_no"),
        "order_date": "order_date",
        "store_id": cells.code("store_code"),
    }


def _parse_billing_export(
    raw: DataFrame, required: dict[str, Column | str], **extra_cols: Column | str
) -> DataFrame:
    """Parse a billing export, using the first cell to separate data from totals, notes and blanks.

    ``month`` is set only on data rows, and ``note`` only on note rows.
    """
    all_null = " AND ".join(
        f"{name} IS NULL" for name in raw.drop("row_id", "source_file").columns
    )
    typed = _select_typed_columns(
        raw,
        required | {"label": cells.trim_whitespace("year_month")},
        empty=all_null,
        **extra_cols,
    )
    label = col("label")
    is_data = label.rlike(r"\A[0-9]{4}/[0-9]{2}\z")
    is_note = label.startswith(_NOTE_LABEL)
    outcome = (
        when(is_data, _resolve_outcome(_check_required(required)))
        .when(label == _TOTAL_LABEL, FOOTER)
        .when(is_note, NOTE)
        .when(col("empty"), BLANK)
        .otherwise(STRAY_ROW)
    )
    derived_cols = {
        "month": when(is_data, expr("replace(label, '/', '-')")),
        "note": when(is_note, label),
        "outcome": outcome,
    }
    return typed.withColumns(derived_cols).drop("label", "empty")


def _select_typed_columns(
    raw: DataFrame,
    outcome_inputs: Mapping[str, Column | str],
    **extra_cols: Column | str,
) -> DataFrame:
    """Select the lineage columns and the given typed columns.

    Columns that determine the row's outcome go through a single-row generator, which blocks
    predicate pushdown. Their regexes are then evaluated once per row instead of once per
    reference. ``extra_cols`` stay plain projections, so Spark can prune them when unused.
    """
    packed = raw.select(
        "row_id",
        "source_file",
        struct(*named(**outcome_inputs)).alias("deciding"),
        *named(**extra_cols),
    )
    return packed.selectExpr(
        "row_id", "source_file", "inline(array(deciding))", *extra_cols
    )


def _text_columns(*names: str) -> dict[str, Column]:
    return {name: cells.text(name) for name in names}


def _check_required(required: Sequence[str] | Mapping[str, object]) -> Column:
    return when(
        expr(" OR ".join(f"{name} IS NULL" for name in required)), MISSING_REQUIRED
    )


def _resolve_outcome(*checks: Column) -> Column:
    """Return the first non-null check result, defaulting to ``USABLE``."""
    return coalesce(*checks, lit(USABLE))
