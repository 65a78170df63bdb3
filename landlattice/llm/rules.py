"""Sparse rule ensembles, based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).

Every path from the root of a boosted tree is a conjunctive rule. Lasso logistic regression selects a small subset,
which is compiled into a single SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from landlattice.functions.sql import double

_MAX_SPLITS_PER_FEATURE = 255
_LEARNING_RATE = 0.2
_MIN_SAMPLES_PER_LEAF = 2


class Condition(NamedTuple):
    """A threshold test on the feature at index ``feature``: ``> bound`` if ``is_above``, otherwise ``<= bound``."""

    feature: int
    is_above: bool
    bound: float


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A model where a row's log-odds are ``intercept`` plus the weights of the rules it satisfies."""

    intercept: float
    weights: dict[Rule, float]

    def to_sql(self, features: Sequence[str]) -> str:
        """Build SQL for the predicted probability, given a SQL expression for each feature."""
        terms = [double(self.intercept)]
        for rule, weight in self.weights.items():
            predicates = (
                f"{features[idx]} {'>' if is_above else '<='} {double(threshold)}"
                for idx, is_above, threshold in rule
            )
            terms.append(f"IF({' AND '.join(predicates)}, {double(weight)}, 0D)")
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.all(
        [
            (features[:, idx] > threshold) == is_above
            for idx, is_above, threshold in rule
        ],
        axis=0,
    )


class _TreeBuilder:
    """Grows shallow regression trees on quantile-binned features."""

    def __init__(self, features: np.ndarray, rng: np.random.Generator):
        bin_edges = np.quantile(
            features, np.linspace(0, 1, _MAX_SPLITS_PER_FEATURE), axis=0, method="lower"
        )
        self._bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges.T, features.T)
        ]
        self._features, self._random = features, rng

    def grow(
        self, rows, residuals, hessians, depth: int, path: Rule = ()
    ) -> Iterator[tuple[Rule, float]]:
        """Yield the path to every non-root node, with the Newton step for leaves and zero for internal nodes."""
        split = (
            self._best_split(rows, residuals[rows], hessians[rows]) if depth else None
        )
        if path:
            yield path, (
                0 if split else residuals[rows].sum() / (hessians[rows].sum() + 1)
            )
        for is_above in (False, True) if split else ():
            condition = Condition(split[0], is_above, split[1])
            rule = tuple(
                sorted(
                    [
                        *(
                            existing
                            for existing in path
                            if existing[:2] != condition[:2]
                        ),
                        condition,
                    ]
                )
            )
            child_rows = rows[_evaluate_rule((condition,), self._features[rows])]
            yield from self.grow(child_rows, residuals, hessians, depth - 1, rule)

    def _best_split(self, rows, residuals, hessians) -> tuple[int, float] | None:
        """Find the best split over a random half of the features, with the threshold midway between the two sides."""
        best_gain, best_split = 1e-6, None
        for feature in self._random.permutation(len(self._bins))[
            : (len(self._bins) + 1) // 2
        ].tolist():
            bins = self._bins[feature][rows]
            cum_count, cum_residual, cum_hessian = np.cumsum(
                [
                    np.bincount(bins, weights, 1)
                    for weights in (None, residuals, hessians)
                ],
                axis=1,
            )
            gains = cum_residual**2 / (cum_hessian + 1) + (
                cum_residual[-1] - cum_residual
            ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
            gains = np.where(
                np.minimum(cum_count, len(rows) - cum_count) >= _MIN_SAMPLES_PER_LEAF,
                gains - gains[-1],
                0,
            )
            if gains.max() > best_gain:
                values = self._features[rows, feature]
                is_left = bins <= gains.argmax()
                best_gain = gains.max()
                best_split = (
                    feature,
                    float(values[is_left].max() + values[~is_left].min()) / 2,
                )
        return best_split


def _generate_boosted_rules(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    depth: int,
    seed: int,
):
    rng = np.random.default_rng(seed)
    builder = _TreeBuilder(features, rng)
    log_odds = np.full(len(labels), prior)
    rules = set()
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for rule, step in builder.grow(
            rows, labels - probs, probs * (1 - probs), depth
        ):
            rules.add(rule)
            log_odds += _LEARNING_RATE * step * _evaluate_rule(rule, features)
    return sorted(rules, key=lambda rule: (len(rule), rule))


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize mean log-loss with per-weight L1 ``penalties``. Row i occurs ``counts[i]`` times.

    Each proximal Newton step is solved by coordinate descent, and halved until it lowers the objective.
    """
    sample_weights = counts / counts.sum()

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    while True:
        probs = _sigmoid(design @ weights)
        gradient = (sample_weights * (probs - labels)) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        hessian = (
            design[:, active].T * (sample_weights * probs * (1 - probs))
        ) @ design[:, active] + 1e-9 * np.eye(len(active))
        gradient = gradient[active]
        step = np.zeros(len(weights))
        for _ in range(20):
            for i, column in enumerate(active.tolist()):
                current = weights[column] + step[column]
                rho = current * hessian[i, i] - gradient[i]
                if (
                    delta := np.sign(rho)
                    * max(abs(rho) - penalties[column], 0)
                    / hessian[i, i]
                    - current
                ):
                    step[column] += delta
                    gradient += delta * hessian[i]
        prev_objective = objective(weights)
        while objective(weights + step) > prev_objective:
            step /= 2
        weights += step
        if prev_objective - objective(weights) < 1e-7:
            return np.where(np.abs(weights) > 1e-9, weights, 0)


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to features and labels in [0, 1]. With fewer than two distinct labels, return only a prior."""
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, {})
    rules_by_mask = {}
    for rule in _generate_boosted_rules(features, labels, prior, trees, depth, seed):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(np.frombuffer(mask, bool) for mask in rules_by_mask),
        ]
    )
    _, unique_idx, inverse, counts = np.unique(
        np.packbits(design, axis=1), True, True, True, axis=0
    )
    penalties = np.append(0, np.full(len(rules_by_mask), penalty))
    mean_labels = np.bincount(inverse, labels) / counts
    intercept, *weights = fit_lasso_logistic(
        design[unique_idx].astype(float), mean_labels, counts, penalties
    )
    return RuleEnsemble(
        float(intercept),
        {
            rule: float(weight)
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )
