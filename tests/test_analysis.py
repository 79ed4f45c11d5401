"""Tests for territory assignment, approximate distinct counts and the order propensity forecast."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from callcycle.analysis import propensity, territories
from callcycle.plans.forecasts import fit_order_propensity
from callcycle.plans.model import ACTIVITY_TABLES, Model
from callcycle.queries import studies
from callcycle.queries.expected import build_expected_sql
from callcycle.relational import create_local_df
from callcycle.storage.scratch import keep
from callcycle.storage.versions import VersionStore
from tests.builders import IN, make_event_row, make_order_row, make_plan_row
from tests.support import rows, run_sql


def test_assign_territories_handles_long_chains_hubs_and_isolated_reps(spark):
    reps = [str(rep) for rep in random.Random(2).sample(range(1, 5000), 400)]
    chain = reps[:300]
    hub = reps[300:390]
    isolated = reps[390:]
    stores = [
        *zip(chain, chain[1:]),
        *((hub[0], rep) for rep in hub),
        *((rep,) for rep in isolated),
    ]
    plan = [
        (str(store), rep)
        for store, store_reps in enumerate(stores)
        for rep in store_reps
    ]
    result_df = territories.assign_territories(
        create_local_df(spark, plan, "store_id string, rep_id string")
    )
    assert rows(result_df) == sorted(
        (
            rep,
            min(component),
            len(component),
            sum(store_reps[0] in component for store_reps in stores),
        )
        for component in [chain, hub, *([rep] for rep in isolated)]
        for rep in component
    )


def test_approx_store_reach_is_within_five_percent(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    groups = defaultdict(list)
    for row in run_sql(build_expected_sql("ingest_checkins"), landing_dir).to_pylist():
        for month in (row["month"], "(all)"):
            for state in (row["state_code"] or "(none)", "(all)"):
                groups[month, state].append(row)
    estimates = studies.approx_store_reach(spark, landing_dir).collect()
    actual = {(row.month, row.state_code): row for row in estimates}
    assert actual.keys() == groups.keys()
    for key, events in groups.items():
        assert actual[key].n_events == len(events)
        for approx_col, source_col in [
            ("approx_stores", "store_id"),
            ("approx_logins", "login"),
        ]:
            exact_count = len({row[source_col] for row in events})
            assert actual[key][approx_col] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_forecast_generalizes_to_holdout_month(spark, data_dir, tmp_path):
    model = Model.from_landing(spark, data_dir / "sf0.01", details=None).share(
        *ACTIVITY_TABLES
    )
    forecast_df = fit_order_propensity(model, tmp_path)
    version = VersionStore(spark, tmp_path).latest()
    scores = forecast_df.collect()
    negative_scores = sorted(row.score for row in scores if not row.ordered)
    ranks = [
        (
            bisect_left(negative_scores, row.score)
            + bisect_right(negative_scores, row.score)
        )
        / 2
        for row in scores
        if row.ordered
    ]
    auc = fmean(ranks) / len(negative_scores)
    assert auc >= 0.60
    assert abs(fmean(row.score - row.ordered for row in scores)) <= 0.10
    assert version.notes["quality"]["auc"] == pytest.approx(auc, abs=0.01)

    month = scores[0].month
    history_dfs = (
        df.filter(f"month < '{month}'") for df in (model.visits, model.orders)
    )
    backtest = propensity.forecast_month(
        keep(propensity.build_propensity_features(model.plan, *history_dfs)), month
    )
    assert rows(backtest.scores, "store_id score") == rows(
        forecast_df, "store_id score"
    )

    coefficients = PipelineModel.load(f"{version.path}/model").stages[-1].coefficients
    assert list(coefficients) == pytest.approx(
        list(backtest.model.stages[-1].coefficients)
    )


@pytest.mark.parametrize(
    "months, buyers, score",
    [((9, 10), (), 0.5), ((8, 9, 10), (), 0.0), ((8, 9, 10), (1, 2), 1.0)],
    ids=["no history", "nobody ordered", "everybody ordered"],
)
def test_forecast_handles_empty_or_single_class_training_data(
    spark, landing, months, buyers, score
):
    landing_dir = landing(
        route_plan=[
            make_plan_row(store, 5, month=month) for month in months for store in (1, 2)
        ],
        checkin_log=[make_event_row(1, 5, "9:00", IN)],
        order_log=[
            make_order_row(9, 1, 5, 1),
            *(make_order_row(store, store, 5, 1, month=8) for store in buyers),
        ],
    )
    assert (
        rows(studies.order_propensity(spark, landing_dir), "month score")
        == [("2026-09", score)] * 2
    )
