"""Pair check-in and check-out events into stays and aggregate them into visits.

Events have no visit id. A visit consists of all events for one login, store and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from callcycle.functions import dates, flags
from callcycle.operators.ordering import GroupOrder
from callcycle.relational import named
from callcycle.rules import CHECKIN, CHECKOUT, DEFAULT_RULES, Rules

VISIT_KEY = ["login", "store_id", "visit_date"]


def event_order(events: DataFrame) -> GroupOrder:
    """Return the ordering of each visit's events: by timestamp, then by ingestion order."""
    return GroupOrder(events, ["store_id", "login", "event_date"], ["ts", "row_id"])


def pair_visit_events(
    events: DataFrame, ordering: GroupOrder | None = None
) -> DataFrame:
    """Return one row per stay, pairing each check-out with the check-in directly before it."""
    ordering = ordering or event_order(events)
    stays = _with_stay_durations(events, ordering).filter("stay_seconds IS NOT NULL")
    return ordering.numbered(stays, "pair_no").selectExpr(
        "login",
        "store_id",
        "event_date AS visit_date",
        "int(pair_no) AS pair_no",
        "previous_ts AS checkin_ts",
        "ts AS checkout_ts",
        "stay_seconds / 60 AS minutes",
    )


def build_store_visits(
    events: DataFrame, rules: Rules = DEFAULT_RULES, ordering: GroupOrder | None = None
) -> DataFrame:
    """Build one row per visit. Duration is the longest stay (not the sum), or null with no stays.

    ``seconds`` is the same duration as ``minutes``, stored as an integer so that sums don't depend
    on aggregation order.
    """
    visit_aggs = named(
        first_event="min(ts)",
        last_event="max(ts)",
        first_checkin=f"min(ts) FILTER (WHERE kind = '{CHECKIN}')",
        last_checkout=f"max(ts) FILTER (WHERE kind = '{CHECKOUT}')",
        n_checkins=f"count_if(kind = '{CHECKIN}')",
        n_checkouts=f"count_if(kind = '{CHECKOUT}')",
        n_pairs="count(stay_seconds)",
        seconds="max(stay_seconds)",
        minutes="max(stay_seconds) / 60",
    )
    if "user_name" in events.columns:
        first_user_name = (
            "min_by(user_name, struct(ts, row_id)) FILTER (WHERE user_name IS NOT NULL)"
        )
        visit_aggs += named(user_name=first_user_name)
    visits = (
        _with_stay_durations(events, ordering or event_order(events))
        .withColumnRenamed("event_date", "visit_date")
        .groupBy("store_id", "login", "visit_date")
        .agg(*visit_aggs)
    )
    return visits.withColumns(
        {"month": dates.month_of("visit_date"), "counted": flags.is_valid_visit(rules)}
    )


def events_as_untimed_visits(events: DataFrame) -> DataFrame:
    """Project each event to a visit row, for queries that only need the login, store and date.

    Duplicates and event order don't affect those queries, so no shuffle or deduplication is
    needed.
    """
    return events.selectExpr(
        "login",
        "store_id",
        "event_date AS visit_date",
        "month",
        f"bigint(kind = '{CHECKIN}') AS n_checkins",
        f"bigint(kind = '{CHECKOUT}') AS n_checkouts",
    )


def _with_stay_durations(events: DataFrame, ordering: GroupOrder) -> DataFrame:
    """Add ``stay_seconds``: the stay duration for matched check-outs, null for other events.

    A check-out matches the latest check-in since the previous check-out. With only two event
    kinds, the match can only be the immediately preceding event.
    """
    return ordering.with_previous(events, "kind", "ts").selectExpr(
        "*",
        f"if(kind = '{CHECKOUT}' AND previous_kind = '{CHECKIN}',"
        " timestampdiff(SECOND, previous_ts, ts), NULL) AS stay_seconds",
    )
