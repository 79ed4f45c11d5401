"""Group reps into territories: connected components of reps linked by store reassignments.

A rep's results shift when stores are reassigned, but reassigned stores stay in the same territory
by definition, so territory results are comparable from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from callcycle.graph import connected_components
from callcycle.relational import named, prepare_for_skew_join
from callcycle.storage.scratch import keep


def assign_territories(plan: DataFrame) -> DataFrame:
    """Return each planned rep's territory, identified by its minimum rep id, and its size."""
    # A store has one rep per month, which bounds the collected set. Linking each rep only to the
    # minimum rep id yields the same components as linking all pairs.
    reps_per_store = plan.groupBy("store_id").agg(*named(reps="collect_set(rep_id)"))
    edges = keep(
        reps_per_store.selectExpr("explode(reps) AS node", "array_min(reps) AS lower")
        .groupBy("node", "lower")
        .agg(*named(n_stores="count(*)")),
        "handovers",
    )
    components = connected_components(
        edges.filter("node != lower").select("node", "lower")
    )
    reps = (
        edges.groupBy("node")
        .agg(*named(own_stores="sum(if(node = lower, n_stores, 0))"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS rep_id", "coalesce(lower, node) AS territory_id", "own_stores"
        )
    )
    sizes = reps.groupBy("territory_id").agg(
        *named(n_reps="count(*)", n_stores="sum(own_stores)")
    )
    return reps.join(prepare_for_skew_join(sizes), "territory_id").select(
        "rep_id", "territory_id", "n_reps", "n_stores"
    )
