"""Reconciliation checks on the model. A failure indicates a pipeline bug, not bad source data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.kpis import ORG_CODES
from callcycle.operators.org import UNASSIGNED
from callcycle.operators.visits import VISIT_KEY
from callcycle.quality.findings import as_findings
from callcycle.relational import MONEY, money_sum, named, union_by_name
from callcycle.rules import DEFAULT_RULES, Rules

TOLERANCE = Decimal("0.01")
_LEVEL_MEASURES = """
    planned visited_on_day with_order visit_and_order no_contact off_day phone_planned
    phone_with_order order_value
""".split()
# For each breakdown, the measures that must sum to the monthly total.
_MEASURES_BY_BREAKDOWN = {
    **dict.fromkeys(ORG_CODES, _LEVEL_MEASURES),
    "daily": ["planned", "visited_on_day"],
    "adherence": ["visited_to_date"],
}


def reconcile_facts(
    sources: tuple[DataFrame, DataFrame, DataFrame],
    facts: tuple[DataFrame, DataFrame, DataFrame],
    dim_store: DataFrame,
) -> DataFrame:
    """Reconcile each fact table with its source, by month.

    Compares row counts, event counts and order value. Also counts duplicate keys and keys whose
    store is missing from the dimension, both of which should be zero.

    Args:
        sources: The accepted plan rows, events and orders.
        facts: The plan, visit and order fact tables built from those sources.
    """
    (plan, events, orders), (fact_plan, fact_visit, fact_order) = sources, facts
    order_aggregates = {"rows": "count(*)", "order_value": "sum(order_total)"}
    expected = union_by_name(
        [
            _aggregate_by_month(plan, "fact_plan", rows="count(*)"),
            _aggregate_by_month(events, "fact_visit", events="count(*)"),
            _aggregate_by_month(orders, "fact_order", **order_aggregates),
        ]
    )
    known_stores = dim_store.selectExpr("store_id", "true AS known")

    def aggregate_fact(
        fact: DataFrame, table_name: str, key_columns: list[str], **aggregates: str
    ) -> DataFrame:
        per_key = fact.groupBy(*key_columns).agg(
            *named(
                copies="count(*)",
                a_month="min(month)",
                a_store="min(store_id)",
                **aggregates,
            )
        )
        totals = {measure: f"sum({measure})" for measure in aggregates}
        # Pre-aggregate by store and month so high-volume stores (depots) don't skew the join.
        per_store = per_key.groupBy(*named(store_id="a_store", month="a_month")).agg(
            *named(n_keys="count(*)", repeated_keys="count_if(copies > 1)", **totals)
        )
        return _aggregate_by_month(
            per_store.join(known_stores, "store_id", "left"),
            table_name,
            **totals,
            repeated_keys="sum(repeated_keys)",
            unknown_stores="sum(if(known, 0, n_keys))",
        )

    actual = union_by_name(
        [
            aggregate_fact(fact_plan, "fact_plan", STORE_MONTH_KEY, rows="count(*)"),
            aggregate_fact(
                fact_visit,
                "fact_visit",
                VISIT_KEY,
                events="sum(n_checkins + n_checkouts)",
            ),
            aggregate_fact(fact_order, "fact_order", ["order_id"], **order_aggregates),
        ]
    )
    combined = union_by_name(
        [
            expected.withColumnRenamed("value", "expected"),
            actual.withColumnRenamed("value", "found"),
        ]
    )
    return (
        combined.groupBy("table_name", "month", "measure")
        .agg(*named(expected=money_sum("expected"), found=money_sum("found")))
        .selectExpr(
            "*", f"if(abs(expected - found) > {TOLERANCE}, 'mismatch', 'ok') AS verdict"
        )
    )


def _aggregate_by_month(df: DataFrame, table_name: str, **aggregates: str) -> DataFrame:
    monthly_totals = df.groupBy("month").agg(
        *named(table_name=lit(table_name), **aggregates)
    )
    return unpivot_measures(
        monthly_totals, ["table_name", "month"], list(aggregates), "value"
    )


def reconcile_rollups(
    totals: DataFrame,
    org_rollup: DataFrame,
    daily: DataFrame,
    adherence: DataFrame,
    fact_plan: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check that KPIs by hierarchy level and by day sum to each reported month's total.

    A level is ``skipped`` if any planned store has no manager at that level. Adherence counts
    visits on any day, so it is only compared with the total under the ``month`` order rule.

    Args:
        totals: Ungrouped month-to-date KPIs, computed from store-level data, not from the rollups.
    """
    daily_with_cutoff = daily.join(
        broadcast(totals.selectExpr("month", "end_date AS as_of")), "month"
    )
    # Stores with an unknown rep form their own group, so the rep level always sums to the total.
    is_assigned_or_rep_level = f"org_code != '{UNASSIGNED}' OR org_level = 'N4'"
    breakdown_rows = union_by_name(
        [
            org_rollup.filter(is_assigned_or_rep_level).withColumnRenamed(
                "org_level", "cut"
            ),
            daily_with_cutoff.filter("end_date <= as_of").selectExpr(
                "month", "'daily' AS cut", *_MEASURES_BY_BREAKDOWN["daily"]
            ),
            adherence.selectExpr(
                "month", "'adherence' AS cut", "visited_stores AS visited_to_date"
            ),
        ]
    )
    measures = [*_LEVEL_MEASURES, "visited_to_date"]
    sums = breakdown_rows.groupBy("month", "cut").agg(
        *named(**{m: f"sum({m})" for m in measures})
    )
    breakdown_totals = unpivot_measures(sums, ["month", "cut"], measures, "parts_value")

    null_checks = {
        level: f"bool_or({code} IS NULL)" for level, code in ORG_CODES.items()
    }
    unassigned_flags = fact_plan.groupBy("month").agg(*named(**null_checks))
    skip_flags = unassigned_flags.unpivot("month", list(null_checks), "cut", "skipped")
    stack_args = [
        f"'{breakdown}', '{measure}', cast({measure} AS {MONEY})"
        for breakdown, breakdown_measures in _MEASURES_BY_BREAKDOWN.items()
        if breakdown != "adherence" or rules.order_rule == "month"
        for measure in breakdown_measures
    ]
    return (
        totals.selectExpr(
            "month",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (cut, measure, total_value)",
        )
        .join(broadcast(breakdown_totals), ["month", "cut", "measure"], "left")
        .join(broadcast(skip_flags), ["month", "cut"], "left")
        .withColumn("parts_value", expr("coalesce(parts_value, 0)"))
        .selectExpr(
            "month",
            "cut",
            "measure",
            "parts_value",
            "total_value",
            f"""CASE WHEN skipped THEN 'skipped'
                     WHEN abs(parts_value - total_value) > {TOLERANCE} THEN 'mismatch'
                     ELSE 'ok' END AS verdict""",
        )
    )


def mismatch_findings(comparison: DataFrame, check_name: str) -> DataFrame:
    """Report mismatches from :func:`reconcile_facts` or :func:`reconcile_rollups` as fatal."""
    return as_findings(comparison.filter("verdict = 'mismatch'"), check_name, "month")


def unpivot_measures(
    df: DataFrame, id_columns: list[str], measures: list[str], value_column: str
) -> DataFrame:
    """Unpivot counts and amounts to one row per measure, cast to decimal for exact comparison."""
    decimal_df = df.selectExpr(
        *id_columns, *(f"cast({name} AS {MONEY}) AS {name}" for name in measures)
    )
    return decimal_df.unpivot(id_columns, measures, "measure", value_column)
