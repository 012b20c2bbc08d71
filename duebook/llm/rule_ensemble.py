"""A sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow gradient-boosted trees generate one candidate rule per root-to-node path. Lasso logistic
regression selects a sparse subset, which is compiled into a single Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 0.05
_MAX_NEWTON_STEPS = 30
_MAX_COORDINATE_SWEEPS = 20
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column of features or a dict of feature arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1]. A larger L1 ``penalty`` selects fewer rules.

    If no rule is useful (e.g. a single class or no rows), the model predicts the smoothed base
    rate of label 1.
    """
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, prior, num_trees, max_depth), key=len
    ):
        by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.column_stack(
        [np.ones(len(labels)), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights) if w != 0}
    )


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield every root-to-node path of boosted trees, each fit on a random half of the features."""
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: Sequence[str]
    ) -> Iterator[Rule]:
        predicted = _sigmoid(log_odds[rows])
        residuals = labels[rows] - predicted
        hessians = predicted * (1 - predicted)
        values = {name: features[name][rows] for name in feature_names}
        split = (
            _find_best_split(values, residuals, hessians)
            if len(path) < max_depth
            else None
        )
        if split is None:
            log_odds[rows] += _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            return
        for condition in (split, split._replace(above=False)):
            yield (*path, condition)
            yield from grow_tree(
                rows[condition.holds(values)], (*path, condition), feature_names
            )

    rng = np.random.default_rng(0)
    for _ in range(num_trees):
        feature_names = rng.permutation(list(features))[: (len(features) + 1) // 2]
        yield from grow_tree(np.arange(len(labels)), (), feature_names.tolist())


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the split that most reduces the logistic loss, or None if no split qualifies.

    Candidate thresholds are the midpoints between adjacent feature values.
    """
    if len(residuals) < 2 * _MIN_LEAF_ROWS:
        return None
    best_split, best_gain = None, _MIN_GAIN
    res_sum = residuals.sum()
    hess_sum = hessians.sum()
    cuts = np.arange(_MIN_LEAF_ROWS, len(residuals) - _MIN_LEAF_ROWS + 1)
    for name, column in features.items():
        order = np.argsort(column)
        lower = column[order[cuts - 1]]
        upper = column[order[cuts]]
        res_left = np.cumsum(residuals[order])[cuts - 1]
        hess_left = np.cumsum(hessians[order])[cuts - 1]
        gains = res_left**2 / (hess_left + 1) + (res_sum - res_left) ** 2 / (
            hess_sum - hess_left + 1
        )
        gains = np.where(lower < upper, gains - res_sum**2 / (hess_sum + 1), 0)
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_split = Condition(name, True, float(lower[idx] + upper[idx]) / 2)
            best_gain = gains[idx]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise mean logistic loss plus ``penalty`` times their L1 norm.

    The first weight is the intercept and is not penalised. Each proximal Newton step is solved by
    coordinate descent, then halved until the loss decreases (backtracking line search).
    """
    penalties = np.concatenate([[0], np.full(design.shape[1] - 1, penalty)])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalties @ abs(
            weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        scaled = (
            design
            * np.sqrt((predicted * (1 - predicted) + 1e-6) / len(labels))[:, None]
        )
        hessian = scaled.T @ scaled
        gradient = design.T @ (predicted - labels) / len(labels)
        candidate = weights.copy()
        for j in list(range(len(weights))) * _MAX_COORDINATE_SWEEPS:
            rho = candidate[j] * hessian[j, j] - gradient[j]
            soft_thresholded = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            )
            if soft_thresholded != candidate[j]:
                gradient += hessian[j] * (soft_thresholded - candidate[j])
                candidate[j] = soft_thresholded
        previous_loss = loss(weights)
        while (improvement := previous_loss - loss(candidate)) < -_TOLERANCE:
            candidate = (candidate + weights) / 2
        weights = candidate
        if improvement < _TOLERANCE:
            break
    return weights
