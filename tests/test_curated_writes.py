"""Tests for the lineage of curated tables at write time."""

from callcycle.plans.curated import build_curated
from tests.support import parquet_writes


def test_initial_build_aggregates_feeds_to_store_activity_once(model, tmp_path):
    fresh_model = model.with_sources({})
    materialized_tables = "plan events orders positions named_chains dim_store".split()
    fresh_model.build_with(
        **{
            name: lambda _, name=name: getattr(model, name)
            for name in materialized_tables
        }
    )
    with parquet_writes() as written_dfs:
        version = build_curated(fresh_model, tmp_path)
    feed_files = {*model.events.inputFiles(), *model.orders.inputFiles()}
    for table in ("store_month", "rep_daily"):
        assert feed_files.isdisjoint(
            written_dfs[f"{version.path}/curated/{table}"].inputFiles()
        )
    assert version.read("curated/store_month").count() == model.plan.count()
