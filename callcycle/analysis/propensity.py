"""Monthly order propensity for planned stores: logistic regression on point-in-time features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    months_between,
)

from callcycle.functions import dates, flags
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.relational import named, union_by_name
from callcycle.rules import DEFAULT_RULES, Rules

# Use only last year's plan columns to avoid leakage: this year's can include the target month.
PLAN_FEATURES = ("sales_prev", "frequency_prev", "volume_prev")
FEATURES = {
    "is_tracked": "int(tracked)",
    "is_new": "int(past_months = 0)",
    "planned_day": "day(planned_date) / 31",
    "order_odds": "ln((past_ordering + 1) / (past_months - past_ordering + 1))",
    "visit_odds": "ln((past_visited + 1) / (past_months - past_visited + 1))",
    "orders_per_month": "ln(1 + past_orders / greatest(past_months, 1))",
    "ordered_last_month": "last_ordering",
    **{f"log_{name}": f"ln(1 + greatest({name}, 0))" for name in PLAN_FEATURES},
    **{f"no_{name}": f"int({name} IS NULL)" for name in PLAN_FEATURES},
}
# Floating-point sums vary slightly with summation order; rounding keeps scores reproducible.
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class Forecast:
    """A month's ``scores`` and the fitted ``model`` (``None`` if there was no training data)."""

    scores: DataFrame
    model: PipelineModel | None


def build_propensity_features(
    plan: DataFrame, visits: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the ``ordered`` label and point-in-time features for each planned store and month."""
    flagged_plan = plan.withColumn("tracked", flags.is_tracked(rules))
    plan_columns = ["planned_date", "tracked", *PLAN_FEATURES]
    records = union_by_name(
        [
            flagged_plan.select(*STORE_MONTH_KEY, *plan_columns),
            visits.filter(flags.is_valid_visit(rules)).select(
                *STORE_MONTH_KEY, "visit_date"
            ),
            orders.filter(flags.is_valid_order(rules)).select(
                *STORE_MONTH_KEY, "issue_date"
            ),
        ]
    )
    store_months = records.groupBy(*STORE_MONTH_KEY).agg(
        *named(
            **{name: f"max({name})" for name in plan_columns},
            n_orders="count(issue_date)",
            ordered="count(issue_date) > 0",
            visited="count(visit_date) > 0",
            month_no=months_between(dates.first_day("month"), lit("2000-01-01")).cast(
                "int"
            ),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("month_no")
    history_window = store_window.rangeBetween(Window.unboundedPreceding, -1)
    with_history = store_months.withColumns(
        {
            "past_months": count("*").over(history_window),
            "past_ordering": count_if("ordered").over(history_window),
            "past_visited": count_if("visited").over(history_window),
            "past_orders": coalesce(F.sum("n_orders").over(history_window), lit(0)),
            "last_ordering": count_if("ordered").over(
                store_window.rangeBetween(-1, -1)
            ),
        }
    )
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    return with_history.filter("planned_date IS NOT NULL").selectExpr(
        "month", "store_id", "ordered", *feature_exprs
    )


def forecast_month(samples: DataFrame, month: str | None) -> Forecast:
    """Train on earlier months and score the given month; scores are 0.5 without training data."""
    train_df = samples.filter(col("month") < month).withColumn(
        "label", expr("double(ordered)")
    )
    month_df = samples.filter(col("month") == month)
    if train_df.isEmpty():
        return Forecast(
            month_df.selectExpr("month", "store_id", "ordered", "0.5D AS score"), None
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    # Clear the training summary: it references the session, which Spark 4.1 can't serialise for
    # tasks once an Observation has been used in it.
    model.stages[-1]._java_obj.setSummary(
        samples.sparkSession._jvm.scala.Option.empty()
    )
    # A model trained only on stores without orders has no positive class.
    probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    score = F.round(probability, _SCORE_DIGITS).alias("score")
    return Forecast(
        model.transform(month_df).select("month", "store_id", "ordered", score), model
    )


def evaluate_forecast(scores: DataFrame) -> dict[str, float | None]:
    """Evaluate scores against actual outcomes: ROC AUC, calibration and Brier score."""
    metrics = scores.agg(
        *named(
            n_stores="count(*)",
            ordering_share="avg(int(ordered))",
            mean_score="avg(score)",
            brier_score="avg(power(score - int(ordered), 2))",
        )
    ).first()
    auc = None
    if metrics.n_stores and 0 < metrics.ordering_share < 1:
        labelled = scores.selectExpr("score", "double(ordered) AS label")
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return metrics.asDict() | {"auc": auc}
