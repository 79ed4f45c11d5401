"""Job that trains, evaluates and saves the order propensity model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from callcycle.analysis import propensity
from callcycle.plans.model import Model
from callcycle.session import run_concurrently
from callcycle.storage.scratch import keep
from callcycle.storage.versions import VersionStore

log = logging.getLogger(__name__)


def fit_order_propensity(model: Model, output_dir: str) -> DataFrame:
    """Train on earlier months, score the latest closed month, and return its scores.

    That month is held out of training for an unbiased evaluation. The new version under
    ``output_dir`` contains the fitted ``model`` and the ``scores``, with the evaluation metrics in
    its notes.
    """
    holdout_month = max(
        (row.month for row in model.months.collect() if row.closed), default=None
    )
    features_df = propensity.build_propensity_features(
        model.plan, model.visits, model.orders, model.rules
    )
    forecast = propensity.forecast_month(keep(features_df, "cases"), holdout_month)

    with VersionStore(model.spark, output_dir).new(held_out=holdout_month) as version:

        def save_model() -> None:
            if forecast.model:
                forecast.model.save(f"{version.path}/model")

        def save_scores() -> None:
            version.write("scores", forecast.scores)
            version.notes["quality"] = propensity.evaluate_forecast(
                version.read("scores")
            )

        run_concurrently(model.spark, [save_model, save_scores])
    log.info("order propensity for %s: %s", holdout_month, version.notes["quality"])
    return version.read("scores")
