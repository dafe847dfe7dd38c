"""Sparse rule ensemble for binary classification (Friedman and Popescu, "RuleFit", 2008).

Gradient-boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Lasso logistic regression then selects a small subset, which is compiled into a single Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.2
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 0.1


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on feature values, given as a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1, reading each feature from the column of the same name."""
        terms = (
            F.when(
                reduce(and_, (cond.holds(F.col(cond.statistic)) for cond in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble on in-memory data. ``penalty`` is the L1 strength relative to the mean log loss.

    Unless both classes are present, the model has no rules and predicts the smoothed frequency of label 1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    unique_rules = {}
    for rule in sorted(
        set(_generate_tree_paths(features, labels, prior, num_trees, max_depth)),
        key=lambda rule: (len(rule), rule),
    ):
        unique_rules.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(unique_rules.values())
    indicators = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    # Penalize longer rules slightly more, so a condition is kept only if it improves the fit.
    intercept, *weights = fit_lasso_logistic(
        indicators, labels, [0, *(penalty * len(rule) ** 0.25 for rule in rules)]
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Fit one weight per boolean row of ``indicators``, minimizing mean log loss plus ``penalties @ abs(weights)``.

    Uses coordinate descent on successive quadratic approximations (Friedman, Hastie and Tibshirani, 2010).
    """
    indicators, weights = indicators.astype(np.float32), np.zeros(len(indicators))
    for _ in range(30):
        probability = _sigmoid(weights.astype(np.float32) @ indicators)
        gradient = (indicators @ (probability - labels).astype(np.float32)).astype(
            float
        ) / len(labels)
        weighted = indicators * np.sqrt(
            np.maximum(probability * (1 - probability), 1e-3)
        )
        hessian = (weighted @ weighted.T).astype(float) / len(labels)
        prev_weights = weights.copy()
        for _ in range(40):
            for index in np.flatnonzero(
                (weights != 0) | (np.abs(gradient) > penalties)
            ):
                rho = hessian[index, index] * weights[index] - gradient[index]
                new_weight = (
                    np.sign(rho)
                    * max(abs(rho) - penalties[index], 0)
                    / hessian[index, index]
                )
                gradient += hessian[index] * (new_weight - weights[index])
                weights[index] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced binary tree, so the expression stays shallow even with many rules."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (np.tanh(logits / 2) + 1) / 2


def _evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (cond.holds(features[cond.statistic]) for cond in rule))


def _generate_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Train gradient-boosted trees, each on a random half of the features, and yield the path to each non-root node."""
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), prior)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    for _ in range(num_trees):
        probability = _sigmoid(logits)
        residuals = labels - probability
        hessians = probability * (1 - probability)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack = [((), np.ones(len(labels), bool))]
        while stack:
            path, row_mask = stack.pop()
            splits = []
            for name in sampled_features if len(path) < max_depth else []:
                order = sort_indices[name][row_mask[sort_indices[name]]]
                splits.append(
                    (
                        *_find_best_split(
                            features[name][order], residuals[order], hessians[order]
                        ),
                        name,
                    )
                )
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < _MIN_GAIN:
                logits[row_mask] += (
                    _SHRINKAGE
                    * residuals[row_mask].sum()
                    / (hessians[row_mask].sum() + 1)
                )
                continue
            for branch in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                # Drop earlier conditions with the same feature and direction, since the new threshold is tighter.
                rule = tuple(
                    sorted([*(cond for cond in path if cond[:2] != branch[:2]), branch])
                )
                stack.append(((*path, branch), row_mask & branch.holds(features[name])))
                yield rule


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the best split of sorted values. The threshold is the midpoint at the split."""
    candidates = np.flatnonzero(values[:-1] < values[1:])
    candidates = candidates[
        (candidates + 1 >= _MIN_LEAF_ROWS) & (len(values) - candidates > _MIN_LEAF_ROWS)
    ]
    if not len(candidates):
        return 0.0, 0.0
    cum_residuals = np.cumsum(residuals)
    cum_hessians = np.cumsum(hessians)
    left_scores = cum_residuals[candidates] ** 2 / (cum_hessians[candidates] + 1)
    right_scores = (cum_residuals[-1] - cum_residuals[candidates]) ** 2 / (
        cum_hessians[-1] - cum_hessians[candidates] + 1
    )
    gains = left_scores + right_scores - cum_residuals[-1] ** 2 / (cum_hessians[-1] + 1)
    best_index = candidates[gains.argmax()]
    return float(gains.max()), float((values[best_index] + values[best_index + 1]) / 2)
