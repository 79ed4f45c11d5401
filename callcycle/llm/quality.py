"""Document quality classifier that learns a small set of interpretable rules from labelled data.

Scores depend only on the text, so identical texts get the same score. Null text is treated as
empty. Long texts are not truncated, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from callcycle.llm.rule_ensemble import RuleEnsemble, fit_rules
from callcycle.llm.text_statistics import STATISTICS, text_statistics
from callcycle.relational import unique_column_name
from callcycle.storage.scratch import keep

MAX_EXAMPLES = 30_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> RuleEnsemble:
    """Train a model on ``quality`` labels (1 is good, 0 is bad) joined to documents on ``doc_id``.

    Null ids and labels other than 0 or 1 (including null) are ignored. Multiple labels for one
    document are averaged. With no training examples, the model scores every text 0.5.

    Args:
        max_examples: Maximum training sample size, which also limits the rows broadcast or
            collected to the driver. The sample is the labelled ids with the smallest hashes.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = keep(
        doc_labels.orderBy(sample_hash, "doc_id").limit(max_examples), "labelled_sample"
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            sample_hash.alias("draw"),
            "label",
            text_statistics("text").alias("statistics"),
        )
        .select("draw", "label", "statistics.*")
    )
    # Reapply the limit, since duplicate document ids can fan out the join.
    examples = features_df.orderBy(*features_df.columns).limit(max_examples).toArrow()
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, examples["label"].to_numpy(), seed=seed)


def with_quality_score(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that the full ``text`` is high quality."""
    stats_col = unique_column_name(f"{output_col}_statistics", docs)
    features_df = docs.withColumn(stats_col, text_statistics("text"))
    return features_df.withColumn(output_col, model.probability(col(stats_col))).drop(
        stats_col
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name("score", docs)
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
