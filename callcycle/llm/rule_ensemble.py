"""A sparse, interpretable classifier built from weighted conjunctions of threshold conditions.

Based on RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008): shallow
boosted trees generate one candidate rule per root-to-node path, and lasso logistic regression
selects a sparse subset. The fitted model is compiled to a Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a Spark struct column or a mapping of numpy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model: the log-odds of label 1 are the intercept plus matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1, given a struct column of statistics."""
        terms = (
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_conditions: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules to labels in [0, 1]. With under two distinct labels, predict the smoothed mean.

    Args:
        penalty: L1 regularisation strength relative to the mean log loss. Higher values select
            fewer rules.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(intercept, {})
    candidate_rules = _generate_boosted_paths(
        statistics, labels, intercept, n_trees, max_conditions, seed
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rule_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(set(candidate_rules), key=lambda rule: (len(rule), rule)):
        rule_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rule_by_mask.values())
    indicators = [
        np.ones(len(labels), bool),
        *(_evaluate_rule(rule, statistics) for rule in rules),
    ]
    intercept, *weights = _lasso_logistic(
        np.column_stack(indicators), labels, penalty
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    intercept: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), intercept)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        curvature = probs * (1 - probs)
        # Subsample half of the examples and statistics per tree to diversify the rules.
        names = rng.choice(
            list(statistics), (len(statistics) + 1) // 2, replace=False
        ).tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while nodes:
            path, rows = nodes.pop()
            if path:
                yield _path_to_rule(path)
            if len(path) < max_depth and (
                split := _find_best_split(statistics, names, rows, residuals)
            ):
                for above in (False, True):
                    condition = Condition(split[0], above, split[1])
                    nodes.append(
                        ((*path, condition), rows[condition.holds(statistics)[rows]])
                    )
            elif path:
                leaf_value = residuals[rows].sum() / (curvature[rows].sum() + 1)
                log_odds[_evaluate_rule(path, statistics)] += (
                    _LEARNING_RATE * leaf_value
                )


def _path_to_rule(path: Sequence[Condition]) -> Rule:
    """Convert a tree path to a rule, dropping conditions made redundant by later, tighter ones."""
    tightest_bounds = {
        (condition.statistic, condition.above): condition for condition in path
    }
    return tuple(sorted(tightest_bounds.values()))


def _find_best_split(
    statistics: dict[str, np.ndarray],
    names: Sequence[str],
    rows: np.ndarray,
    errors: np.ndarray,
) -> tuple[str, float] | None:
    """Return the statistic and threshold that most reduce squared error on ``rows``, if any."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    centred_errors = errors[rows] - errors[rows].mean()
    n_left = np.arange(1, len(rows))
    n_right = len(rows) - n_left
    best_split, best_gain = None, _TOLERANCE
    for name in names:
        order = np.argsort(statistics[name][rows])
        values = statistics[name][rows[order]]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(centred_errors[order])[:-1] ** 2
            * (1 / n_left + 1 / n_right)
        )
        if gains[index := gains.argmax()] > best_gain:
            best_split = (name, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def _lasso_logistic(
    outcomes: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit boolean feature weights by proximal Newton; column 0 (the intercept) is unpenalised."""
    # Aggregate examples that match the same rules into one weighted row.
    packed = np.packbits(outcomes, axis=1)
    _, first_indices, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    design = outcomes[first_indices].astype(np.float32)
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights.astype(np.float32)
        loss = sample_weights @ np.logaddexp(0, log_odds) - positive_weights @ log_odds
        return loss + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(design @ weights.astype(np.float32))
        gradient = (sample_weights * probs - positive_weights).astype(
            np.float32
        ) @ design
        curvature = (sample_weights * (probs * (1 - probs)).clip(1e-5)).astype(
            np.float32
        )
        step = _coordinate_descent(
            (design.T * curvature) @ design, gradient, weights, penalties
        )
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the step from ``start`` that minimises a quadratic model plus the lasso penalty."""
    weights = start.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[index, index] * weights[index] - gradient[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0)
                / hessian[index, index]
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - previous_weights).max() <= _TOLERANCE / 10:
            break
    return weights - start
