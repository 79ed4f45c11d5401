"""Track daily route progress by joining the check-in and order streams to a static plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from callcycle.functions import dates, daysets, flags
from callcycle.operators import ingest
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.relational import (
    filter_to_months_of,
    named,
    prepare_for_skew_join,
    union_by_name,
)
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.storage.tables import MicroBatch, MergeOnReadTable
from callcycle.streaming import runner

ROUTE_KEY = ["planned_date", "rep_id"]


class PlanProgress:
    """Maintains ``progress``: per-route counts of stores visited as planned and stores with orders.

    Both streams are reduced to *contacts* with a planned store, which set a flag but never clear
    it. An order may therefore arrive before its visit, and either may be arbitrarily late.
    """

    def __init__(self, plan: DataFrame, folder: str, rules: Rules = DEFAULT_RULES):
        if rules.minimum_minutes is not None:
            raise ValueError(
                "live progress counts single events and can't apply a minimum stay"
            )
        self._folder, self._rules = folder, rules
        self._stores = plan.filter(flags.is_tracked(rules)).select(
            *STORE_MONTH_KEY, *ROUTE_KEY
        )
        spark = plan.sparkSession
        self._contacts = MergeOnReadTable(
            spark, f"{folder}/contacts", partition_by=["planned_date"]
        )
        self.progress = MergeOnReadTable(spark, f"{folder}/progress", key=ROUTE_KEY)

    def start(
        self, checkins_df: DataFrame, orders_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on raw streams. Orders must arrive in ingestion order."""
        activity_df = self._visits(checkins_df).unionByName(self._orders(orders_df))
        return runner.start(activity_df, self._apply, self._folder, interval)

    def _usable(self, source: ingest.Source, raw_df: DataFrame) -> DataFrame:
        return ingest.filter_usable_rows(
            source.parse(source.in_force(raw_df), self._rules)
        )

    def _visits(self, checkins_df: DataFrame) -> DataFrame:
        events_df = self._usable(ingest.CHECKINS, checkins_df)
        return (
            events_df.filter(col("kind").isin(*self._rules.counting_events))
            .filter(~dates.is_day_off("event_date", self._rules))
            .selectExpr(*STORE_MONTH_KEY, "event_date AS day", "false AS is_order")
        )

    def _orders(self, orders_df: DataFrame) -> DataFrame:
        """Return valid orders, using streaming state to keep only each order's first row."""
        first_row_expr = (
            "min(struct(row_id, store_id, month, issue_date, order_status))"
        )
        return (
            self._usable(ingest.ORDERS, orders_df)
            .groupBy("order_id")
            .agg(*named(first=first_row_expr))
            .select("first.*")
            .filter(flags.is_valid_order(self._rules))
            .selectExpr(*STORE_MONTH_KEY, "issue_date AS day", "true AS is_order")
        )

    def _apply(self, activity_df: DataFrame, batch: MicroBatch) -> None:
        stores_df = filter_to_months_of(self._stores, activity_df)
        with runner.cached(
            _contacts(stores_df, activity_df, self._rules)
        ) as contacts_df:
            self._contacts.append(contacts_df, batch)
            history_df = self._contacts.read_partitions(contacts_df)
            # The first batch initializes all routes; later ones recompute only the affected routes.
            df = union_by_name([self._stores, history_df])
            if batch.number > 0:
                routes_df = prepare_for_skew_join(
                    contacts_df.select(ROUTE_KEY).distinct()
                )
                df = union_by_name([stores_df, history_df]).join(
                    routes_df, ROUTE_KEY, "left_semi"
                )
            self.progress.replace(_aggregate_route_progress(df), batch=batch)


def _contacts(stores_df: DataFrame, activity_df: DataFrame, rules: Rules) -> DataFrame:
    """Return a row per store visited on its planned date, and per store ordering within the window.

    Activity is pre-aggregated into day bitmasks by join key, so it is shuffled only once and even
    a heavily skewed key contributes a single row.
    """
    grouped = activity_df.withColumn("days", daysets.from_date("day")).groupBy(
        *STORE_MONTH_KEY
    )
    visited, ordered = (
        f"bit_or(if({cond}, days, 0))" for cond in ("NOT is_order", "is_order")
    )
    window_mask = daysets.days_from("planned_date", rules.window_days + 1)
    order_mask = when(col("is_order"), window_mask.bitwiseAND(col("ordered")))
    visit_mask = daysets.from_date("planned_date").bitwiseAND(col("visited"))
    return (
        stores_df.join(
            grouped.agg(*named(visited=visited, ordered=ordered)), STORE_MONTH_KEY
        )
        .withColumn("is_order", explode(lit([False, True])))
        .filter(order_mask.otherwise(visit_mask) != 0)
        .drop("visited", "ordered")
    )


def _aggregate_route_progress(stores_and_contacts_df: DataFrame) -> DataFrame:
    store_flags_df = stores_and_contacts_df.groupBy("store_id", *ROUTE_KEY).agg(
        *named(visited="count_if(NOT is_order) > 0", ordered="count_if(is_order) > 0")
    )
    return store_flags_df.groupBy(*ROUTE_KEY).agg(
        *named(
            planned="count(*)",
            visited_on_day="count_if(visited)",
            with_order="count_if(ordered)",
            visit_and_order="count_if(visited AND ordered)",
            no_contact="count_if(NOT visited AND NOT ordered)",
        )
    )
