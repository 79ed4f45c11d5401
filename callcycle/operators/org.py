"""The sales hierarchy: heads (N1), managers (N2), supervisors (N3) and rep positions (N4)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from callcycle.operators.parsing import ORG_LEVELS
from callcycle.relational import named, prepare_for_skew_join
from callcycle.rules import Rules

CHAIN_IDS = ["n1_id", "n2_id", "n3_id"]
UNASSIGNED = "NONE"


def resolve_chains(
    positions: DataFrame, org_base: DataFrame, plan: DataFrame
) -> DataFrame:
    """Resolve each position's management chain: supervisor, manager and head.

    The hierarchy is recorded per store, so a rep's stores can have conflicting chains. Stores that
    are also planned for the rep take precedence (basis ``plan``), falling back to all the rep's
    stores (``base``). The IDs are null unless those stores have exactly one distinct chain.
    """
    planned_stores = plan.selectExpr("store_id", "rep_id AS n4_id", "true AS planned")
    candidate_chains = (
        org_base.join(planned_stores, ["store_id", "n4_id"], "left")
        .groupBy("n4_id", *CHAIN_IDS)
        .agg(*named(planned="count(planned) > 0"))
        .groupBy("n4_id")
        .agg(
            *named(
                basis="if(bool_or(planned), 'plan', 'base')",
                n_chains="if(bool_or(planned), count_if(planned), count(*))",
                **{column: f"max_by({column}, planned)" for column in CHAIN_IDS},
            )
        )
    )
    return (
        positions.selectExpr("rep_id AS n4_id")
        .join(candidate_chains, "n4_id", "left")
        .selectExpr(
            "n4_id AS rep_id",
            "coalesce(basis, 'none') AS basis",
            "coalesce(n_chains, 0) AS n_chains",
            *(f"if(n_chains = 1, {column}, NULL) AS {column}" for column in CHAIN_IDS),
        )
    )


def unpivot_org_levels(org_base: DataFrame) -> DataFrame:
    """Unpivot the hierarchy into ``level``, ``code`` and ``name``, one row per store and level."""
    stack_args = ", ".join(
        f"'{level}', {level}_id, {level}_name" for level in ORG_LEVELS
    )
    unpivoted = org_base.selectExpr(
        "row_id", f"stack(4, {stack_args}) AS (level, code, name)"
    )
    return unpivoted.filter("code IS NOT NULL")


def with_names(chains: DataFrame, org_base: DataFrame) -> DataFrame:
    """Add names for all four levels to the chains, taking each code's name from its first row."""
    names = (
        unpivot_org_levels(org_base)
        .groupBy("level", "code")
        .agg(*named(name="min_by(name, row_id)"))
    )
    stack_args = "'n1', n1_id, 'n2', n2_id, 'n3', n3_id, 'n4', rep_id"
    name_exprs = {
        f"{level}_name": f"max(name) FILTER (WHERE level = '{level}')"
        for level in ORG_LEVELS
    }
    return (
        chains.selectExpr("*", f"stack(4, {stack_args}) AS (level, code)")
        .join(prepare_for_skew_join(names), ["code", "level"], "left")
        .groupBy(*chains.columns)
        .agg(*named(**name_exprs))
    )


def with_managers(rows: DataFrame, chains: DataFrame) -> DataFrame:
    """Add the IDs of the rep's three managers as grouping columns.

    Reps without a chain are assigned to ``NONE`` so that every level still sums to the total.
    """
    joined = rows.join(chains.select("rep_id", *CHAIN_IDS), "rep_id", "left")
    return joined.fillna(UNASSIGNED, CHAIN_IDS)


def resolve_login_reps(positions: DataFrame) -> DataFrame:
    """Count positions per login and set ``login_rep_id`` where there is exactly one."""
    agg_exprs = named(
        n_positions="count(*)", login_rep_id="if(count(*) = 1, min(rep_id), NULL)"
    )
    return positions.filter("login IS NOT NULL").groupBy("login").agg(*agg_exprs)


def with_login_rep(visits: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the rep who made each visit, or null unless the login matches exactly one position."""
    return visits.join(
        prepare_for_skew_join(resolve_login_reps(positions).drop("n_positions")),
        "login",
        "left",
    )


def link_by_name(plan: DataFrame, chains: DataFrame) -> DataFrame:
    """Link plan rows to positions by rep name where exactly one position matches.

    Vacant positions share one name, so ``verdict`` distinguishes ``ambiguous`` from ``unknown``.
    """
    name_lookup = chains.groupBy(col("n4_name").alias("rep_name")).agg(
        *named(
            verdict="if(count(*) = 1, 'linked', 'ambiguous')",
            linked_rep_id="if(count(*) = 1, min(rep_id), NULL)",
            n3_id="if(count(*) = 1, min(n3_id), NULL)",
        )
    )
    linked = plan.join(prepare_for_skew_join(name_lookup), "rep_name", "left").fillna(
        "unknown", "verdict"
    )
    return linked.withColumn("agrees", expr("linked_rep_id = rep_id"))


def fill_rep_codes(plan: DataFrame, named_chains: DataFrame, rules: Rules) -> DataFrame:
    """Fill missing rep codes in the plan from the position with the same rep name.

    ``name_link`` holds the match result for rows that had no code and is null otherwise. Stores
    without a unique match stay in the totals, under ``NONE`` if linking is automatic and under the
    rep name otherwise.
    """
    fallback_rep_id = (
        lit(UNASSIGNED) if rules.link_plan_by == "auto" else col("rep_name")
    )
    fill_exprs = {
        "rep_id": coalesce("rep_id", "linked_rep_id", fallback_rep_id),
        "name_link": when(isnull("rep_id"), col("verdict")),
    }
    return (
        link_by_name(plan, named_chains)
        .withColumns(fill_exprs)
        .select(*plan.columns, "name_link")
    )
