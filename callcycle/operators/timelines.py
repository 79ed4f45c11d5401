"""Daily timelines of visits, orders and invoices for each planned store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, dayofmonth, sort_array, struct

from callcycle.functions import flags
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.ordering import GroupOrder
from callcycle.operators.revenue import sum_daily_invoices
from callcycle.relational import named, union_by_name
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.storage.scratch import materialize_compact

ENTRY_COLUMNS = (
    "month store_id kind entry_no day_of_month n_records minutes amount".split()
)
_CENTS = "decimal(28,2)"


def timeline_entries(
    plan: DataFrame,
    visits: DataFrame,
    orders: DataFrame,
    invoices: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union planned stores' valid visits, daily valid orders and daily invoices, adding the rep."""
    visit_entries = visits.filter(flags.is_valid_visit(rules)).selectExpr(
        *STORE_MONTH_KEY,
        "'visit' AS kind",
        "day(visit_date) AS day_of_month",
        "login",
        "n_checkins AS n_records",
        "cast(seconds / 60.0 AS decimal(10,1)) AS minutes",
    )
    order_value = f"cast(coalesce(sum({rules.value_column}), 0) AS {_CENTS})"
    order_entries = (
        orders.filter(flags.is_valid_order(rules))
        .groupBy(*STORE_MONTH_KEY, dayofmonth("issue_date").alias("day_of_month"))
        .agg(*named(kind="'order'", n_records="count(*)", amount=order_value))
    )
    invoice_entries = sum_daily_invoices(invoices).selectExpr(
        *STORE_MONTH_KEY,
        "'invoice' AS kind",
        "day(invoice_date) AS day_of_month",
        "n_invoices AS n_records",
        f"cast(revenue AS {_CENTS}) AS amount",
    )
    store_reps = plan.select(*STORE_MONTH_KEY, "rep_id")
    return union_by_name([visit_entries, order_entries, invoice_entries]).join(
        store_reps, STORE_MONTH_KEY
    )


def with_entry_numbers(entries: DataFrame) -> DataFrame:
    """Add ``entry_no``, the row number within each store, month and kind, and drop ``login``."""
    entries = materialize_compact(entries, "timeline_entries")
    ordering = GroupOrder(
        entries, [*STORE_MONTH_KEY, "kind"], ["day_of_month", "login"]
    )
    return ordering.numbered(entries, "entry_no").select(*ENTRY_COLUMNS, "rep_id")


def build_nested_timelines(stores: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one row per store and month with sorted ``visits``, ``orders`` and ``invoices`` arrays.

    To limit skew, entries are first collected and sorted per day in parallel, so the final task
    for a high-volume store concatenates at most 31 sorted arrays. An array is empty when there
    are no entries of that kind.
    """
    value_cols = {"visit": "minutes", "order": "amount", "invoice": "amount"}
    daily_aggs = {
        f"{kind}s": f"""sort_array(collect_list(struct(entry_no, day_of_month, n_records, {value_col}))
                                   FILTER (WHERE kind = '{kind}'))"""
        for kind, value_col in value_cols.items()
    }
    timelines = (
        entries.groupBy(*STORE_MONTH_KEY, "day_of_month")
        .agg(*named(**daily_aggs))
        .groupBy(*STORE_MONTH_KEY)
        .agg(
            sort_array(collect_list(struct("day_of_month", *daily_aggs))).alias("days")
        )
    )
    return stores.join(timelines, STORE_MONTH_KEY, "left").selectExpr(
        *stores.columns,
        *(f"coalesce(flatten(days.{name}), array()) AS {name}" for name in daily_aggs),
    )
