"""Curated layer: the star schema and its two derived tables, validated before they are written."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from callcycle.operators import facts, kpis
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.org import with_managers
from callcycle.operators.visits import build_store_visits
from callcycle.plans.digests import ALL, Digests, differing, month_digests
from callcycle.plans.model import Model
from callcycle.quality import integrity
from callcycle.quality.findings import enforce
from callcycle.relational import (
    MONEY,
    create_local_df,
    named,
    of_months,
    union_by_name,
    sum_measures,
)
from callcycle.session import run_concurrently
from callcycle.storage.scratch import keep, materialize_compact
from callcycle.storage.versions import Version, VersionStore

MONTHLY_TABLES = (
    "fact_plan fact_visit fact_order dim_calendar store_month rep_daily".split()
)
SNAPSHOT_TABLES = "dim_store dim_rep dim_view".split()
TABLES = MONTHLY_TABLES + SNAPSHOT_TABLES
# Each table's inputs, for change detection. The small dimensions are hashed on their own rows.
_INPUTS = {
    "fact_plan": ["plan", "named_chains"],
    "fact_visit": ["plan", "events", "positions"],
    "fact_order": ["plan", "orders"],
    "dim_calendar": ["plan"],
    "store_month": ["plan", "events", "orders", "planned_names"],
    "rep_daily": ["plan", "events", "orders", "positions"],
    **{name: [name] for name in SNAPSHOT_TABLES},
}
_ALL_INPUTS = sorted({name for names in _INPUTS.values() for name in names})
_SIDES = ("old", "new")


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def reconcile_model_facts(
    model: Model, months: Collection[str] | None = None
) -> DataFrame:
    """Reconcile the fact tables against their sources, optionally only for the given months."""
    sources = (model.plan, model.events, model.orders)
    fact_dfs = (model.fact_plan, model.fact_visit, model.fact_order)
    if months is not None:
        sources, fact_dfs = (
            tuple(of_months(df, months) for df in dfs) for dfs in (sources, fact_dfs)
        )
    return integrity.reconcile_facts(sources, fact_dfs, model.dim_store)


def reconcile_model_rollups(model: Model) -> DataFrame:
    """Reconcile the org-level and daily KPIs against the monthly totals."""
    due_stores_df = kpis.due_stores(
        model.plan, model.visit_months, model.months, model.rules
    )
    return integrity.reconcile_rollups(
        model.month_totals,
        kpis.org_rollup(
            model.activity, model.chains, model.months_to_date, model.rules
        ),
        kpis.compute_route_kpis(
            model.activity, model.route_days, ["rep_id"], model.rules
        ),
        kpis.month_adherence(with_managers(due_stores_df, model.chains), ["n3_id"]),
        model.fact_plan,
        model.rules,
    )


def validate_additivity(model: Model) -> None:
    """Fail the job unless the org-level and daily KPIs sum to the monthly totals."""
    enforce(integrity.mismatch_findings(reconcile_model_rollups(model), "additivity"))


class CuratedUpdate:
    """Incremental update of the nine curated tables from a previous version to match a model.

    Each month partition has a signature derived from its input rows, the rules and the code.
    Partitions with an unchanged signature are not rebuilt, and their events are not paired into
    visits again. A rebuilt partition is only written if its rows differ from the stored ones.
    """

    def __init__(
        self, model: Model, earlier: Version | None, digests: Digests | None = None
    ):
        self._model = model
        self._digests = digests or Digests(model)
        self._earlier = earlier if earlier and "signatures" in earlier.notes else None
        model.build_with(fact_visit=self._fact_visit, visits=lambda _: model.fact_visit)

    def stale(self, table: str) -> set[str]:
        """Return the table's added, changed or deleted months; ``ALL`` for a changed dimension."""
        previous_signatures = (
            self._earlier.notes["signatures"][table] if self._earlier else {}
        )
        return differing(self._signatures[table], previous_signatures)

    def prove(self) -> None:
        """Fail the job if the months about to be written drop or duplicate source data."""
        months = self._stale_months() if self._earlier else None
        enforce(
            integrity.mismatch_findings(
                reconcile_model_facts(self._model, months), "conservation"
            )
        )

    def write(self, version: Version) -> None:
        """Write changed data, tagged with the version's run ID, and carry over the rest."""
        scoped_model = (
            self._model.of_months(self._stale_months())
            if self._earlier
            else self._model
        )
        scoped_model.share("activity")
        run_concurrently(
            scoped_model.spark,
            (partial(self._write, version, scoped_model, table) for table in TABLES),
        )
        version.notes.update(
            digests=self._digests.of(_ALL_INPUTS), signatures=self._signatures
        )

    @cached_property
    def _signatures(self) -> dict[str, dict[str, str]]:
        input_digests = self._digests.of(_ALL_INPUTS)

        def get_months(table: str) -> set[str]:
            input_months = {
                month for name in _INPUTS[table] for month in input_digests[name]
            }
            return input_months - {ALL} if table in MONTHLY_TABLES else {ALL}

        return {
            table: {
                month: self._digests.signature(inputs, month)
                for month in get_months(table)
            }
            for table, inputs in _INPUTS.items()
        }

    def _stale_months(self) -> set[str]:
        return set().union(*map(self.stale, MONTHLY_TABLES))

    def _write(self, version: Version, model: Model, table: str) -> None:
        path = f"curated/{table}"
        is_monthly = table in MONTHLY_TABLES

        def write_with_run_id(df: DataFrame) -> None:
            output_df = df.withColumn("run_id", lit(version.notes["run_id"]))
            version.write(path, output_df, ["month"] if is_monthly else [])

        if not self._earlier or not is_monthly and self._dimension_changed(table):
            write_with_run_id(getattr(model, table))
        elif not is_monthly:
            version.carry_over(path, self._earlier)
        else:
            if changed_months := self.stale(table):
                new_df = keep(of_months(getattr(model, table), changed_months), table)
                old_df = of_months(self._earlier.read(path), changed_months).drop(
                    "run_id"
                )
                if new_df.dtypes == old_df.dtypes:
                    changed_months = differing(
                        *month_digests({"old": old_df, "new": new_df}).values()
                    )
                if changed_months:
                    write_with_run_id(of_months(new_df, changed_months))
            version.carry_over(
                path, self._earlier, self._signatures[table].keys() - changed_months
            )

    def _dimension_changed(self, table: str) -> bool:
        stored_df = self._earlier.read(f"curated/{table}").drop("run_id")
        digests_match = (
            self._earlier.notes["digests"].get(table)
            == self._digests.of([table])[table]
        )
        return (
            not digests_match or stored_df.dtypes != getattr(self._model, table).dtypes
        )

    def _fact_visit(self, model: Model) -> DataFrame:
        events_df, reused_dfs = model.events, []
        if self._earlier:
            stale_months = self.stale("fact_visit")
            events_df = of_months(events_df, stale_months)
            if unchanged_months := self._signatures["fact_visit"].keys() - stale_months:
                stored_df = self._earlier.read("curated/fact_visit").drop("run_id")
                reused_dfs.append(of_months(stored_df, unchanged_months))
        visits_df = build_store_visits(events_df, model.rules)
        rebuilt_df = facts.fact_visit(
            visits_df, model.plan, model.positions, model.rules
        )
        return union_by_name(
            [materialize_compact(rebuilt_df, "fact_visit"), *reused_dfs]
        )


def load_curated_model(model: Model, version: Version) -> Model:
    """Return a model over the same sources that reads the curated tables from ``version``."""
    curated_model = model.with_sources({})
    builders = {
        t: lambda _, t=t: version.read(f"curated/{t}").drop("run_id") for t in TABLES
    }
    curated_model.build_with(plan=lambda _: model.plan, **builders)
    return curated_model


def build_curated(model: Model, output_dir: str) -> Version:
    """Update all nine curated tables in one commit, rebuilding only the months that changed.

    Nothing is written if validation fails or the tables are already up to date.
    """
    version_store = VersionStore(model.spark, output_dir)
    earlier = version_store.latest()
    update = CuratedUpdate(model, earlier)
    if earlier and not any(map(update.stale, _INPUTS)):
        return earlier
    update.prove()
    with version_store.new(run_id=new_run_id()) as version:
        update.write(version)
    return version


def compare_monthly_figures(before: Version, after: Version) -> DataFrame:
    """Compare two versions' monthly metrics and flag months whose check-ins or orders changed."""
    old_digests, new_digests = (version.notes["digests"] for version in (before, after))
    feeds = ("events", "orders")
    changed_months = {
        month
        for feed in feeds
        for month in differing(old_digests[feed], new_digests[feed])
    }
    months = {
        month
        for digests in (old_digests, new_digests)
        for name in (*feeds, "plan")
        for month in digests[name]
    }

    def read_store_metrics(version: Version, side: str) -> DataFrame:
        metrics_expr = f"struct(* EXCEPT (store_name, run_id)) AS {side}"
        return version.read("curated/store_month").selectExpr(
            *STORE_MONTH_KEY, metrics_expr
        )

    def read_visits(version: Version, side: str) -> DataFrame:
        return version.read("curated/fact_visit").selectExpr(
            "month", f"int(counted) {side}_visits"
        )

    joined_df = read_store_metrics(before, "old").join(
        read_store_metrics(after, "new"), STORE_MONTH_KEY, "full"
    )
    store_diff_df = joined_df.selectExpr(
        "month",
        "int(NOT old <=> new) AS changed_stores",
        *(
            f"int({side}.tracked AND {side}.days_visited > 0) {side}_visited"
            for side in _SIDES
        ),
        *(f"{side}.month_value AS {side}_value" for side in _SIDES),
    )
    months_df = create_local_df(
        after.spark, [(month,) for month in months], "month string"
    )
    count_cols = "changed_stores old_visits new_visits old_visited new_visited".split()
    measures = dict.fromkeys(count_cols, "bigint") | dict.fromkeys(
        ["old_value", "new_value"], MONEY
    )
    combined_df = union_by_name(
        [
            store_diff_df,
            read_visits(before, "old"),
            read_visits(after, "new"),
            months_df,
        ]
    )
    action = when(col("month").isin(sorted(changed_months)), "rebuilt").otherwise(
        "kept"
    )
    totals_df = sum_measures(combined_df, ["month"], measures)
    return totals_df.select("month", action.alias("action"), *measures)


def summarize_tables(version: Version) -> DataFrame:
    """Return the row count, event count and order value per stored curated table and month."""

    def summarize_table(name: str) -> DataFrame:
        events_expr = (
            "sum(n_checkins + n_checkouts)" if name == "fact_visit" else "NULL"
        )
        value_expr = "sum(order_total)" if name == "fact_order" else "NULL"
        measures = named(
            n_rows="count(*)",
            n_events=f"bigint({events_expr})",
            order_value=f"cast({value_expr} AS {MONEY})",
        )
        df = version.read(f"curated/{name}")
        if name in MONTHLY_TABLES:
            summary_df = df.groupBy("month").agg(*measures)
        else:
            summary_df = df.agg(*named(month="'ALL'"), *measures)
        return summary_df.select(lit(name).alias("table_name"), "*")

    return union_by_name(summarize_table(name) for name in TABLES)
