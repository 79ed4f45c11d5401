"""Store and rep dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from callcycle.functions import flags, labels
from callcycle.relational import named, prepare_for_skew_join, union_by_name
from callcycle.rules import DEFAULT_RULES, Rules


def dim_store(
    plan: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the store dimension, with one row per store found in the plan, events or orders.

    The name comes from the latest record of the highest-precedence source that has one.
    Timestamp ties are broken by preferring events over orders, then by the greatest name.
    """
    name_candidates = union_by_name(
        [
            registry.selectExpr("store_id", "store_name", "'registry' AS name_source"),
            plan.selectExpr(
                "store_id", "store_name", "'plan' AS name_source", "month", "city"
            ),
            _get_store_names_last_seen(events, "ts", is_event=True),
            _get_store_names_last_seen(orders, "issue_date", is_event=False),
        ]
    )
    ascending_precedence = lit(list(reversed(rules.name_precedence))).cast(
        "array<string>"
    )
    return (
        name_candidates.withColumn(
            "trust", array_position(ascending_precedence, col("name_source"))
        )
        .groupBy("store_id")
        .agg(
            *named(
                best="max(struct(trust, month, seen_at, is_event, store_name, name_source))"
                " FILTER (WHERE trust > 0 AND store_name IS NOT NULL)",
                city="max_by(city, month)",
                on_plan="bool_or(name_source = 'plan')",
                in_use="bool_or(name_source != 'registry')",
            )
        )
        .filter("in_use")
        .select("store_id", "best.store_name", "best.name_source", "city", "on_plan")
    )


def _get_store_names_last_seen(
    feed: DataFrame, time_column: str, is_event: bool
) -> DataFrame:
    """Return the latest timestamp at which each spelling of a store's name appears in a feed."""
    seen_at_sql = f"cast(max({time_column}) AS timestamp_ntz)"
    return feed.groupBy("store_id", "store_name").agg(
        *named(name_source="'feeds'", seen_at=seen_at_sql, is_event=lit(is_event))
    )


def dim_rep(
    positions: DataFrame,
    chains: DataFrame,
    plan: DataFrame,
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the rep dimension: each position with its labels, app usage flag and portfolio size."""
    portfolios = (
        plan.withColumn("tracked", flags.is_tracked(rules))
        .groupBy("rep_id")
        .agg(*named(n_stores="count(DISTINCT store_id)", n_tracked="count_if(tracked)"))
    )
    used_logins = events.groupBy("login").agg(*named(uses_app="true"))
    return (
        positions.join(chains, "rep_id", "left")
        .join(portfolios, "rep_id", "left")
        .join(prepare_for_skew_join(used_logins), "login", "left")
        .select(
            "rep_id",
            "login",
            "closed_on",
            "active",
            *named(
                n1_label=labels.format_code_and_name("n1_id", "n1_name"),
                n2_label=labels.format_code_and_name("n2_id", "n2_name"),
                n3_label=labels.format_code_and_name("n3_id", "n3_name"),
                n4_label=labels.format_code_and_name("rep_id", "n4_name"),
                uses_app="uses_app IS NOT NULL",
                n_stores="coalesce(n_stores, 0)",
                n_tracked_store_months="coalesce(n_tracked, 0)",
            ),
        )
    )


def app_users(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each rep and month with at least one event for the rep's login, even if shared."""
    active_logins = prepare_for_skew_join(events.select("login", "month").distinct())
    return positions.join(active_logins, "login").selectExpr(
        "rep_id", "month", "true AS uses_app"
    )
