"""Tests that compare query output with reference results on the sample landing zone."""

from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from callcycle import Rules
from callcycle.operators import ingest
from callcycle.plans.files import land_files
from callcycle.queries import (
    jobs,
)
from callcycle.session import run_concurrently
from callcycle.sources.inbox import read_inbox_with_supplement
from callcycle.sources.landing import EXTRACT_CELLS, Landing
from callcycle.sources.layouts import LANDING_LAYOUTS, layouts_from_json
from tests.builders import write_landing
from tests.support import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


def copy_with_original_extracts(source_dir, target_dir) -> None:
    """Copy a landing zone, restoring each superseded feed file in place of its newer version."""
    listing = pq.read_table(source_dir / "file_listing.parquet")
    active_paths = pc.replace_substring(
        listing["file_path"], "/_versions/", "/earlier/"
    )
    pq.write_table(
        listing.set_column(3, "file_path", active_paths),
        target_dir / "file_listing.parquet",
    )
    for name in EXTRACT_CELLS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in ("checkin_log", "order_log"):
            paths = table["source_file"].to_pylist()
            active_paths = [path.replace("/_versions/", "/earlier/") for path in paths]
            newer_paths = {
                path.replace("/_versions/", "/")
                for path in paths
                if "/_versions/" in path
            }
            table = table.set_column(1, "source_file", pa.array(active_paths))
            table = table.filter([path not in newer_paths for path in paths])
        pq.write_table(table, target_dir / f"{name}.parquet")


def test_reload_with_corrected_layouts_matches_full_loads(spark, folder, tmp_path):
    def run_full_load(name, layouts):
        inbox_df = read_inbox_with_supplement(Landing(spark, folder))
        version = land_files(
            inbox_df, tmp_path / name, datetime(2026, 12, 1), layouts=layouts
        )
        zone = Landing(spark, version.path)
        rules = Rules(link_plan_by="auto")
        totals = Counter()
        for source in ingest.FEEDS:
            for row in source.load(zone, rules).toArrow().to_pylist():
                totals[row["source_file"], "rows"] += 1
                totals[row["source_file"], "value"] += row.get("order_total", 0)
        return totals

    corrected_layouts = layouts_from_json(jobs.CORRECTED_LAYOUTS)
    runs = [
        partial(run_full_load, "old", LANDING_LAYOUTS),
        partial(run_full_load, "new", corrected_layouts),
    ]
    runs.append(partial(jobs.reload_changed_layouts, spark, folder))
    *load_totals, actual = run_concurrently(spark, runs)
    actual = actual.fillna(0).collect()
    assert {row.source_file for row in actual} == {
        file for totals in load_totals for file, _ in totals
    }
    for _, file, *metrics in actual:
        assert metrics == [
            totals[file, metric]
            for metric in ("rows", "value")
            for totals in load_totals
        ]
    assert load_totals[0] != load_totals[1]
