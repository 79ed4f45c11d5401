"""The data model: every named table, and what it is made from."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from callcycle.operators import (
    calendar,
    cube,
    dimensions,
    facts,
    ingest,
    kpis,
    org,
    revenue,
    stores,
    timelines,
    views,
    visits,
    workdays,
)
from callcycle.operators.ordering import GroupOrder
from callcycle.relational import (
    ObservedMetrics,
    collect_to_local_df,
    coalesce_if_small,
    of_months,
    with_known_months,
)
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.session import run_concurrently
from callcycle.sources.landing import Landing
from callcycle.storage.scratch import keep

# Groups of tables that jobs tend to share together.
ATTENDANCE_TABLES = ("plan", "visit_months", "months")
ACTIVITY_TABLES = (*ATTENDANCE_TABLES, "order_months")
VISIT_TABLES = ("events", "event_order")
ORG_TABLES = ("plan", "positions", "org_base", "chains")
NAMED_ORG_TABLES = ("plan", "positions", "org_base", "named_chains")
BILLING_TABLES = ("summary", "targets")
CUBE_TABLES = (*ACTIVITY_TABLES, *VISIT_TABLES, *BILLING_TABLES, "visits", "periods")

# The model's names for the sources that have months.
MONTHLY_SOURCES = {
    "plan": ingest.PLAN,
    "events": ingest.CHECKINS,
    "orders": ingest.ORDERS,
    "targets": ingest.TARGETS,
    "summary": ingest.SUMMARY,
    "backlog": ingest.BACKLOG,
    "invoices": ingest.INVOICES,
}
# The tables that more than one month has a say in.
_CROSS_MONTH_TABLES = (
    """plan months chains named_chains dim_store dim_rep dim_view view_supervisors
                    view_reps""".split()
)

# What the KPIs read from each source. Parsing text is the costliest step of all, so a model read
# straight from the landing zone only has further columns where they are asked for as *details*.
_CORE_COLUMNS = {
    ingest.CHECKINS: "login store_id kind event_date month",
    ingest.ORDERS: "month store_id issue_date order_status order_total quantity",
    ingest.PLAN: "month store_id rep_id channel planned_date",
    ingest.POSITIONS: "rep_id login closed_on active",
    ingest.ORG_BASE: "row_id store_id n1_id n1_name n2_id n2_name n3_id n3_name n4_id n4_name",
    ingest.REGISTRY: "store_id store_name",
    ingest.TARGETS: "month store_id metric amount",
    ingest.SUMMARY: "month store_id rep_id budget backlog revenue",
    ingest.BACKLOG: "month store_id backlog",
    ingest.INVOICES: "month store_id invoice_date revenue",
}
STORE_NAMES = ("store_name", "city", "ts")
REP_NAMES = ("row_id", "rep_name")


def _required_columns(source: ingest.Source, rules: Rules, timed: bool) -> list[str]:
    """A source's core columns, and those that the rules and the pairing of events add."""
    columns = [*_CORE_COLUMNS[source].split(), rules.value_column]
    if source is ingest.CHECKINS and timed:
        columns += ["row_id", "ts"]
    if source is ingest.PLAN and rules.link_plan_by != "code":
        columns += ["rep_name"]
    return columns


def _stored(table: DataFrame, name: str) -> DataFrame:
    """A stored copy. Where others filter by the table's months, those are noted on the way."""
    if name not in ("plan", "summary"):
        return coalesce_if_small(keep(table, name))
    tally = ObservedMetrics(table, months="collect_set(month)")
    return with_known_months(
        coalesce_if_small(keep(tally.rows, name)), tally.values()["months"]
    )


def _table(build: Callable) -> property:
    """A property that is built once, by whichever thread asks first, and stored if shared."""

    @wraps(build)
    def get(model: Model):
        name = build.__name__
        with model._locks.setdefault(name, threading.Lock()):
            if name not in model._tables:
                model._tables[name] = model._recipes.get(name, build)(model)
            if name in model._shared and name not in model._stored:
                table = model._tables[name]
                if isinstance(table, DataFrame) and not table.isLocal():
                    model._tables[name] = _stored(table, name)
                model._stored.add(name)
        return model._tables[name]

    return property(get)


class Model:
    """All tables of the model as lazy DataFrames over one set of accepted source rows.

    A job calls :meth:`share` for the tables that it reads more than once.

    Args:
        load: Gives the accepted rows of a source. It is only called for sources that are used.
        timed: Whether visits have durations and event counts. Most KPIs need neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[ingest.Source], DataFrame],
        rules: Rules = DEFAULT_RULES,
        timed: bool = True,
    ):
        self.spark = spark
        self.rules = rules
        self._load = load
        self._timed = timed
        self._tables: dict[str, object] = {}
        self._recipes: dict[str, Callable[[Model], DataFrame]] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._shared: set[str] = set()
        self._stored: set[str] = set()

    @classmethod
    def from_landing(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        details: Iterable[str] | None = (),
        timed: bool = True,
    ) -> Model:
        """A model over the landing zone.

        Args:
            details: Columns to keep besides those that the KPIs read; ``None`` keeps all.
            timed: If false, repeated check-in lines are left in and events are not paired, which
                saves two shuffles and reading the notes. Rules with a minimum stay override it.
        """
        landing = Landing(spark, folder)
        timed = timed or rules.minimum_minutes is not None

        def load(source: ingest.Source) -> DataFrame:
            if source is ingest.CHECKINS and not timed:
                rows = ingest.filter_usable_rows(source.parsed(landing, rules))
            else:
                rows = source.load(landing, rules)
            if details is None:
                return rows
            wanted = {*_required_columns(source, rules, timed), *details}
            return rows.select([column for column in rows.columns if column in wanted])

        return cls(spark, load, rules, timed)

    def with_sources(self, accepted: Mapping[ingest.Source, DataFrame]) -> Model:
        """A new model with some sources replaced, such as the hierarchy by an earlier one."""

        def load(source: ingest.Source) -> DataFrame:
            return accepted[source] if source in accepted else self._load(source)

        return Model(self.spark, load, self.rules, self._timed)

    def of_months(self, months: Collection[str]) -> Model:
        """A model that computes only these months, with the very rows that this one has there."""

        def inherited(name: str, _: Model):
            table = getattr(self, name)
            if not isinstance(table, DataFrame) or "month" not in table.columns:
                return table
            rows = of_months(table, months)
            return collect_to_local_df(rows) if table.isLocal() else rows

        part = Model(self.spark, self._load, self.rules, self._timed)
        part._stored = self._shared | self._recipes.keys()
        names = {*MONTHLY_SOURCES, *_CROSS_MONTH_TABLES, *part._stored}
        part.build_with(**{name: partial(inherited, name) for name in names})
        return part

    def build_with(self, **recipes: Callable[[Model], DataFrame]) -> None:
        """Make some tables in another way, such as from stored results, once they are needed."""
        self._recipes.update(recipes)

    def share(self, *names: str) -> Model:
        """Compute these tables now, side by side, and let all later steps read stored copies."""
        self._shared.update(names)
        run_concurrently(
            self.spark, (partial(getattr, self, name) for name in dict.fromkeys(names))
        )
        return self

    @_table
    def events(self) -> DataFrame:
        """Accepted check-ins and check-outs."""
        return self._load(ingest.CHECKINS)

    @_table
    def orders(self) -> DataFrame:
        """Accepted orders of any status."""
        return self._load(ingest.ORDERS)

    @_table
    def plan(self) -> DataFrame:
        """One row per planned store and month."""
        plan = self._load(ingest.PLAN)
        if self.rules.link_plan_by == "code":
            return plan
        return keep(
            org.fill_rep_codes(plan, self.named_chains, self.rules), "linked_plan"
        )

    @_table
    def positions(self) -> DataFrame:
        """Rep positions with their logins."""
        return self._load(ingest.POSITIONS)

    @_table
    def org_base(self) -> DataFrame:
        """The hierarchy in force, per store."""
        return self._load(ingest.ORG_BASE)

    @_table
    def registry(self) -> DataFrame:
        """Registered store names."""
        return self._load(ingest.REGISTRY)

    @_table
    def targets(self) -> DataFrame:
        """Targets per store, category, month and metric."""
        return self._load(ingest.TARGETS)

    @_table
    def summary(self) -> DataFrame:
        """Billing totals per store and month."""
        return self._load(ingest.SUMMARY)

    @_table
    def backlog(self) -> DataFrame:
        """Open billing orders."""
        return self._load(ingest.BACKLOG)

    @_table
    def invoices(self) -> DataFrame:
        """Invoices and returns."""
        return self._load(ingest.INVOICES)

    @property
    def billing(self) -> revenue.Billing:
        """The four tables behind sell-in."""
        return revenue.Billing(self.summary, self.backlog, self.invoices, self.targets)

    @_table
    def event_order(self) -> GroupOrder:
        """The order of events within their visit."""
        return visits.event_order(self.events)

    @_table
    def visits(self) -> DataFrame:
        """One row per login, store and day; in an untimed model, one per event."""
        if not self._timed:
            return visits.events_as_untimed_visits(self.events)
        return visits.build_store_visits(self.events, self.rules, self.event_order)

    @_table
    def visit_months(self) -> DataFrame:
        """The days on which each store was visited. Events are only paired for a minimum stay."""
        needs_stays = self.rules.minimum_minutes is not None
        calls = (
            self.visits if needs_stays else visits.events_as_untimed_visits(self.events)
        )
        return stores.visit_months(calls, self.rules)

    @_table
    def order_months(self) -> DataFrame:
        """The days on which each store ordered, with running totals."""
        return stores.order_months(self.orders, self.rules)

    @_table
    def chains(self) -> DataFrame:
        """Each position's managers."""
        if "named_chains" in self._shared:
            return self.named_chains
        return self._resolve_chains()

    @_table
    def named_chains(self) -> DataFrame:
        """Each position's managers, with their names and its own."""
        return org.with_names(self._resolve_chains(), self.org_base)

    def _resolve_chains(self) -> DataFrame:
        """Only plan rows that came with a rep code have a say in that rep's chain."""
        coded = (
            self.plan if self.rules.link_plan_by == "code" else self._load(ingest.PLAN)
        )
        return org.resolve_chains(self.positions, self.org_base, coded)

    @_table
    def months(self) -> DataFrame:
        """The months that reports cover."""
        events, orders = self.events, self.orders
        if "visit_months" in self._shared:
            events = self.visit_months.withColumnRenamed("last_event", "event_date")
        if "order_months" in self._shared:
            orders = self.order_months.withColumnRenamed("last_order", "issue_date")
        return calendar.build_report_months(events, orders, self.plan, self.rules)

    @_table
    def periods(self) -> DataFrame:
        """The days, weeks, months and spans that reports show: about 150 per reported month."""
        return collect_to_local_df(
            calendar.build_report_periods(self.months, self.rules)
        )

    @_table
    def route_days(self) -> DataFrame:
        """Every route day of every planned month as a period."""
        return collect_to_local_df(calendar.build_daily_periods(self.plan))

    @_table
    def months_to_date(self) -> DataFrame:
        """Each reported month as one period."""
        return calendar.months_to_date(self.months)

    @_table
    def fact_plan(self) -> DataFrame:
        """Planned stores with their management chain."""
        return facts.fact_plan(self.plan, self.chains, self.rules)

    @_table
    def fact_visit(self) -> DataFrame:
        """Visits attributed to owners and logins."""
        return facts.fact_visit(self.visits, self.plan, self.positions, self.rules)

    @_table
    def fact_order(self) -> DataFrame:
        """Orders attributed to owners."""
        return facts.fact_order(self.orders, self.plan, self.rules)

    @_table
    def dim_calendar(self) -> DataFrame:
        """The days of planned months."""
        return calendar.dim_calendar(self.plan, self.rules)

    @_table
    def dim_store(self) -> DataFrame:
        """Stores with their best names; needs the ``STORE_NAMES`` details."""
        return dimensions.dim_store(
            self.plan, self.events, self.orders, self.registry, self.rules
        )

    @_table
    def dim_rep(self) -> DataFrame:
        """Positions with labels and portfolios."""
        return dimensions.dim_rep(
            self.positions, self.named_chains, self.plan, self.events, self.rules
        )

    @_table
    def dim_view(self) -> DataFrame:
        """The people who get a report."""
        return views.dim_view(self.named_chains, self.rules)

    @_table
    def activity(self) -> DataFrame:
        """Each planned store's month, in the form that KPIs are computed from."""
        return stores.build_store_activity(
            self.plan, self.visit_months, self.order_months, self.rules
        )

    @_table
    def month_totals(self) -> DataFrame:
        """The KPIs of each reported month to date, over all planned stores."""
        return collect_to_local_df(
            kpis.compute_route_kpis(
                self.activity, self.months_to_date, rules=self.rules
            )
        )

    @_table
    def store_month(self) -> DataFrame:
        """Each planned store's month, in the form that people read."""
        return stores.store_month(
            self.activity, self.visits, self.dim_store, self.rules
        )

    @_table
    def workdays(self) -> DataFrame:
        """Each rep's working days."""
        return workdays.aggregate_rep_workdays(self.visits, self.positions)

    @_table
    def rep_daily(self) -> DataFrame:
        """Daily KPIs and hours per rep."""
        return workdays.rep_daily(
            self.activity, self.workdays, self.route_days, self.rules
        )

    @_table
    def timeline_entries(self) -> DataFrame:
        """What happened at each planned store, day by day."""
        feeds = (self.visits, self.orders, self.invoices)
        return timelines.with_entry_numbers(
            timelines.timeline_entries(self.plan, *feeds, self.rules)
        )

    @_table
    def app_users(self) -> DataFrame:
        """The reps who used the app, per month."""
        return dimensions.app_users(self.positions, self.events)

    @_table
    def view_supervisors(self) -> DataFrame:
        """The supervisors that define each view."""
        return views.view_supervisors(self.chains, self.rules)

    @_table
    def view_reps(self) -> DataFrame:
        """The reps that each view holds."""
        return views.view_reps(self.chains, self.view_supervisors)

    @_table
    def roster(self) -> DataFrame:
        """Each view's reps with stores, per reported month."""
        return views.build_view_roster(
            self.plan,
            self.named_chains,
            self.view_supervisors,
            self.app_users,
            self.months,
        )

    def rep_cube(self, periods: DataFrame) -> DataFrame:
        """The reporting cube per rep, for some or all of :attr:`periods`."""
        return cube.build_kpi_cube(
            self.activity, self.workdays, self.plan, self.billing, periods, self.rules
        )
