"""Decision lists learned by sequential covering, with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label predicted for rows that satisfy it."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule gives the prediction, falling back to ``default``."""

    rules: Sequence[Rule] = ()
    default: bool = True

    @classmethod
    def learn(
        cls, features: Features, labels: np.ndarray, min_support: float = 0.002
    ) -> DecisionList:
        """Learn rules for the minority class by sequential covering.

        Rows should be in random order. With no training rows, the model always predicts true.

        Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third. Training stops at the
        first rule that is mostly wrong on the pruning set, or whose true positives make up less than the fraction
        ``min_support`` of all rows.
        """
        default = bool(2 * labels.sum() >= len(labels))
        is_target, rules = labels != default, []
        while is_target.any():
            prune_mask = (
                np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3
                == 0
            )
            conditions = _grow_rule(
                _rows(features, ~prune_mask), is_target[~prune_mask]
            )
            if not conditions:
                break
            rule = _prune_rule(
                Rule(conditions, not default),
                _rows(features, prune_mask),
                is_target[prune_mask],
            )
            covered = rule.covers(features)
            is_accurate = (
                _score_rule(covered & prune_mask, is_target) >= 0
                and _score_rule(covered, is_target) > 0
            )
            if not is_accurate or is_target[covered].sum() < max(
                2, min_support * len(labels)
            ):
                break
            rules.append(rule)
            features = _rows(features, ~covered)
            is_target = is_target[~covered]
        return cls(tuple(rules), default)

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single CASE expression."""
        return self._first_match(
            features, [rule.verdict for rule in self.rules], lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as text, or null if the default applies."""
        return self._first_match(
            features, list(map(str, self.rules)), lit(None).cast("string")
        )

    def _first_match(
        self,
        features: Mapping[str, Column],
        values: Sequence[object],
        otherwise: Column,
    ) -> Column:
        case = when(lit(False), otherwise)
        for rule, value in zip(self.rules, values):
            case = case.when(rule.covers(features), value)
        return case.otherwise(otherwise)


def _rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _score_rule(covered: np.ndarray, is_target: np.ndarray) -> float:
    """Return true positives minus false positives, as a smoothed fraction of the covered rows."""
    return (2 * is_target[covered].sum() - covered.sum()) / (covered.sum() + 2)


def _prune_rule(rule: Rule, features: Features, is_target: np.ndarray) -> Rule:
    """Return the shortest rule prefix that scores within one standard error of the best on the pruning set."""
    candidates = [
        Rule(rule.conditions[:length], rule.verdict)
        for length in range(1, len(rule.conditions) + 1)
    ]
    coverage_masks = [candidate.covers(features) for candidate in candidates]
    scores = np.array([_score_rule(covered, is_target) for covered in coverage_masks])
    if scores.max() <= 0:
        return rule
    std_error = np.sqrt(
        (1 - scores.max() ** 2) / (coverage_masks[scores.argmax()].sum() + 2)
    )
    return candidates[np.argmax(scores >= scores.max() - std_error)]


def _grow_rule(features: Features, is_target: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add conditions until only target rows are covered or no condition has positive gain."""
    conditions = []
    while not is_target.all():
        splits = (
            _find_best_split(name, above, features[name], is_target)
            for name in features
            for above in (True, False)
        )
        (gain, _), condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_target = _rows(features, covered), is_target[covered]
    return tuple(conditions)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Find the midpoint threshold with the highest FOIL gain. The gap between its adjacent values breaks ties."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gaps = np.abs(np.diff(sorted_values))
    gains = np.where(
        gaps > 0, true_positives * np.log2(precision / is_target.mean()), 0
    )
    best = np.argmax(gains)
    return (gains[best], gaps[best] / (values.std() or 1)), Condition(
        name, above, float(sorted_values[best : best + 2].mean())
    )
